"""A stored statistics table that rows are merged into as they arrive.

Two tables lie below the store's folder, both partitioned by day. ``stats`` holds
one row per key and period. ``facts`` holds what it was counted from: views and
clicks per key, period and user, in one folder for each merge that brought events
of the day. A merge adds its own facts, reads the stored ones of the periods it
touches and replaces the statistics of exactly these.

Merges are numbered. One that was stopped is run again under its number: it
replaces the facts it had written and changes nothing else, so no event is lost
or counted twice. Its statistics are written aside before the days they belong to
are replaced, so a stop in between loses none. Every ``WHOLE_EVERY`` merges, a
day's facts are written as a whole, and later merges read from there on. The
folders before it can be expired by the storage's own retention.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.timecols import day_start
from adtally.operators import stats
from adtally.sources import filesystem
from adtally.sources.sinks import overwrite_partitions

#: Merges of one day after which its facts are written as a whole.
WHOLE_EVERY = 32
#: How Spark names the folder of rows without a value in a partition column.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Days whose folders are listed in one call.
LISTED_AT_ONCE = 200


def _stats_schema(key: str) -> str:
    return f"period_start bigint, `{key}` string, views bigint, clicks bigint, distinct_users bigint, day bigint"


def _facts_schema(key: str) -> str:
    return f"period_start bigint, `{key}` string, user_id string, views bigint, clicks bigint, day bigint, merge bigint, whole boolean"


def _one_of(column: str, values: list[int | None]):
    """The column holds one of the values, NULL included."""
    known = [v for v in values if v is not None]
    return F.coalesce(F.col(column).isin(*known) if known else F.lit(False), F.lit(None in values) & F.col(column).isNull())


def _fact_folders(spark: SparkSession, facts: str, days: list[int | None], merges: set[int] | None, number: int) -> dict[int | None, list[str]]:
    """Per day, the fact folders that make up its events before merge ``number``.

    ``merges`` are the finished merges; None says that all earlier ones are.
    """
    found: dict[int | None, dict[int, tuple[bool, str]]] = defaultdict(dict)
    names = [NO_VALUE if d is None else str(d) for d in days]
    for begin in range(0, len(names), LISTED_AT_ONCE):
        pattern = f"{facts}/day={{{','.join(names[begin : begin + LISTED_AT_ONCE])}}}/merge=*/whole=*"
        for path in filesystem.glob_files(spark, pattern):
            day, merge, whole = (part.split("=", 1)[1] for part in path.rsplit("/", 3)[1:])
            if int(merge) < number and (merges is None or int(merge) in merges):
                found[None if day == NO_VALUE else int(day)][int(merge)] = (whole == "true", path)
    needed = {}
    for day, folders in found.items():
        newest_whole = max((m for m, (whole, _) in folders.items() if whole), default=-1)
        needed[day] = [path for m, (_, path) in folders.items() if m >= newest_whole]
    return needed


def _replace_days(spark: SparkSession, root: str, aside: str, key: str) -> None:
    overwrite_partitions(spark.read.schema(_stats_schema(key)).parquet(aside), f"{root}/stats", ["day"])


def merge_events(
    spark: SparkSession, events: DataFrame, root: str, number: int, key: str, grain: str = "hour", merges: set[int] | None = None
) -> None:
    """Merge events into the store below ``root`` as merge ``number``.

    ``merges`` names the merges that have finished; by default all with a lower
    number have. Merges of one store run one after the other, and a stopped one
    is run again before the next.
    """
    root = root.rstrip("/")
    facts, aside = f"{root}/facts", f"{root}/aside/merge={number}"
    if filesystem.exists(spark, f"{aside}/_SUCCESS"):
        _replace_days(spark, root, aside, key)
        return
    counted = stats.user_facts(events, key, grain).withColumn("day", day_start("period_start"))
    counted.write.mode("overwrite").parquet(f"{root}/arrived/merge={number}")
    new = spark.read.schema(counted.schema).parquet(f"{root}/arrived/merge={number}")
    # What a merge touches is bounded by the calendar, not by its rows.
    touched = new.select("day", "period_start").distinct().collect()
    if not touched:
        return
    periods, days = [r.period_start for r in touched], list({r.day for r in touched})
    earlier = _fact_folders(spark, facts, days, merges, number)
    full = [day for day, folders in earlier.items() if len(folders) >= WHOLE_EVERY]
    both = new
    if earlier:
        old = spark.read.schema(_facts_schema(key)).option("basePath", facts).parquet(*[p for folders in earlier.values() for p in folders])
        both = new.unionByName(old.where(_one_of("period_start", periods) | _one_of("day", full)).select(*new.columns))
    written = new.where(~_one_of("day", full)).withColumn("whole", F.lit(False))
    if full:
        sums = [F.sum(c).alias(c) for c in ("views", "clicks")]
        whole = both.where(_one_of("day", full)).groupBy("period_start", key, "user_id", "day").agg(*sums)
        written = written.unionByName(whole.withColumn("whole", F.lit(True)))
    overwrite_partitions(written.withColumn("merge", F.lit(number).cast("bigint")), facts, ["day", "merge", "whole"])
    current = stats.stats_of_facts(both, key, unique=not earlier).withColumn("day", day_start("period_start"))
    if filesystem.exists(spark, f"{root}/stats"):
        stored = spark.read.schema(_stats_schema(key)).parquet(f"{root}/stats").where(_one_of("day", days))
        untouched = stored.where(~_one_of("period_start", periods) & ~_one_of("day", full))
        current = current.unionByName(untouched)
    current.write.mode("overwrite").parquet(aside)
    _replace_days(spark, root, aside, key)


def read_stats(spark: SparkSession, root: str, key: str, grain: str = "hour") -> DataFrame:
    """The stored table, labelled like the batch reports; empty before the first merge."""
    path = f"{root.rstrip('/')}/stats"
    exists = filesystem.exists(spark, path)
    table = spark.read.schema(_stats_schema(key)).parquet(path) if exists else spark.createDataFrame([], _stats_schema(key))
    return stats.labelled_stats(table, key, grain)
