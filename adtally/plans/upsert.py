"""A stored hourly statistics table kept current while files arrive late.

Groups of newly arrived files are merged into a ``stats_store``. A ledger names
the merge that brought each file, so a file merged before is skipped and
merging it twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.timecols import epoch_seconds
from adtally.operators.delivery import epoch_of
from adtally.plans import stats_store
from adtally.sources import filesystem
from adtally.sources.sinks import write_table

STARTED_SCHEMA = "merge_id string, number bigint"
LEDGER_SCHEMA = "source_file string, merge_id string, number bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if filesystem.exists(spark, path) else spark.createDataFrame([], schema)


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file merged so far, with the name and number of its merge."""
    return _read(spark, f"{root.rstrip('/')}/merged_files", LEDGER_SCHEMA)


def read_stats(spark: SparkSession, root: str, key: str = "placement_id") -> DataFrame:
    """The stored hourly statistics."""
    return stats_store.read_stats(spark, root, key)


def merge_files(spark: SparkSession, events: DataFrame, root: str, merge_id: str, key: str = "placement_id") -> None:
    """Merge the rows of a group of files into the stored table.

    A merge that was stopped is run again under its name, before others. Once
    it has finished, its name is taken: merging other files under it raises
    ``ValueError``.
    """
    root = root.rstrip("/")
    done = merged_files(spark, root)
    finished = dict(done.select("merge_id", "number").distinct().collect())
    if merge_id in finished:
        if events.join(done, "source_file", "left_anti").isEmpty():
            return
        raise ValueError(f"merge {merge_id!r} has finished; merge further files under another name")
    started = {r.merge_id: r.number for r in _read(spark, f"{root}/started_merges", STARTED_SCHEMA).collect()}
    number = started.get(merge_id, len(started))
    if merge_id not in started:
        spark.createDataFrame([(merge_id, number)], STARTED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/started_merges")
    # Mostly no file was merged before, and then the rows need no join.
    repeated = bool(finished) and not events.select("source_file").distinct().join(done, "source_file", "left_semi").isEmpty()
    new_rows = events.join(done.select("source_file"), "source_file", "left_anti") if repeated else events
    stats_store.merge_events(spark, new_rows, root, number, key, merges=set(finished.values()))
    names = new_rows.select("source_file", F.lit(merge_id).alias("merge_id"), F.lit(number).cast("bigint").alias("number"))
    names.distinct().write.mode("append").parquet(f"{root}/merged_files")


def build_and_merge(
    spark: SparkSession,
    events: DataFrame,
    listing: DataFrame,
    root: str,
    cutoff: str,
    merge_seconds: int = 86400,
    key: str = "placement_id",
) -> DataFrame:
    """Build the table from files that landed before ``cutoff``, then merge
    the later files in arrival order, one merge per ``merge_seconds`` of
    arrival time, and return the stored table.

    One pass over the events sorts them by arrival window, with the columns the
    statistics need; each merge then reads its own window only. Files that the
    listing doesn't hold come last.
    """
    arrival = listing.select(F.col("path").alias("source_file"), epoch_seconds("modified_at").alias("_landed"))
    cut_s = F.lit(epoch_of(cutoff))
    window = F.when(F.col("_landed") < cut_s, -1).otherwise(F.floor((F.col("_landed") - cut_s) / merge_seconds)).cast("bigint")
    columns = ["timestamp", "event_type", key, "user_id", "source_file"]
    staged = f"{root.rstrip('/')}/arrivals-{uuid.uuid4().hex}"
    arrived = events.select(*columns).join(arrival, "source_file", "left").select(*columns, window.alias("window"))
    write_table(arrived, staged, partition_by=["window"])
    names = [path.rsplit("=", 1)[1] for path in filesystem.glob_files(spark, f"{staged}/window=*")]
    schema = events.select(*columns).schema
    for name in sorted(names, key=lambda n: (n == stats_store.NO_VALUE, int(n) if n != stats_store.NO_VALUE else 0)):
        merge_files(spark, spark.read.schema(schema).parquet(f"{staged}/window={name}"), root, f"window {name}", key)
    return read_stats(spark, root, key)
