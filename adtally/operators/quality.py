"""Data-quality operators: the opt-in completeness filter, its survival
report, and reproducible null injection for exercising both on real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.timecols import DAY, HOUR, bucket_start, hour_start_label, utc_date_label
from adtally.operators.file_profile import dealt_by_value

_HASH_BUCKETS = 10000
# Repeats of one row that one task writes out at a time.
_PART_OF_REPEATS = 10000


def drop_incomplete(events: DataFrame, key: str, user: str = "user_id") -> DataFrame:
    """Drop events without a user or a grouping value; empty strings stay."""
    return events.where(F.col(user).isNotNull() & F.col(key).isNotNull())


def survival_report(events: DataFrame, key: str, grain: str = "hour", user: str = "user_id") -> DataFrame:
    """Per UTC period: rows seen, rows missing the user or key, rows kept.

    ``survival_rate`` is kept / seen. All rows with a NULL timestamp form one
    period with a NULL label. One aggregation, combined map-side.
    """
    size = {"hour": HOUR, "day": DAY}[grain]
    user_missing = F.col(user).isNull()
    key_missing = F.col(key).isNull()
    agg = events.groupBy(bucket_start("timestamp", size).alias("_p")).agg(
        F.count(F.lit(1)).alias("events_seen"),
        F.count_if(user_missing).alias("missing_user"),
        F.count_if(key_missing).alias("missing_key"),
        F.count_if(~user_missing & ~key_missing).alias("kept"),
    )
    label = hour_start_label("_p") if grain == "hour" else utc_date_label("_p")
    return agg.select(
        label.alias("start_time_utc" if grain == "hour" else "date"),
        "events_seen",
        "missing_user",
        "missing_key",
        "kept",
        (F.col("kept").cast("double") / F.col("events_seen").cast("double")).alias("survival_rate"),
    )


def inject_nulls(events: DataFrame, column: str, percent: float, seed_columns: list[str] | None = None) -> DataFrame:
    """Blank about ``percent`` % of ``column``, the same rows on every run.

    Equal rows are counted and numbered, and a row is chosen by a hash of its
    values, its number and the column name. So the share holds however many rows
    are equal, and the choice does not depend on partitioning, retries or row
    order. Rows are never added, dropped or otherwise changed. ``seed_columns``
    limits the hash to some of the values.

    A row that occurs very often is written out again in parts, by many tasks.
    """
    cols = events.columns
    counted = dealt_by_value(events, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    last_part = F.floor((F.col("_n") - 1) / _PART_OF_REPEATS)
    parts = counted.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), last_part)))
    parts = parts.repartition(*[F.col(c) for c in cols], F.col("_part"))
    begin = F.col("_part") * _PART_OF_REPEATS
    rows = parts.withColumn("_no", F.explode(F.sequence(begin, F.least(begin + _PART_OF_REPEATS, F.col("_n")) - 1)))
    h = F.pmod(F.xxhash64(F.lit(column), F.col("_no"), *[F.col(c) for c in seed_columns or cols]), F.lit(_HASH_BUCKETS))
    threshold = int(round(percent * _HASH_BUCKETS / 100.0))
    return rows.withColumn(column, F.when(h >= threshold, F.col(column))).select(*cols)


# DuckDB statement stating what the survival report returns, over ``ad_events``;
# ``{key}`` is the grouping field. The filtered statistics are the plain
# statistics over ``COMPLETE_EVENTS_SQL``.
SURVIVAL_REPORT_SQL = """
SELECT strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:00:00') AS start_time_utc,
       COUNT(*) AS events_seen,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS missing_user,
       COUNT(*) FILTER (WHERE {key} IS NULL) AS missing_key,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND {key} IS NOT NULL) AS kept,
       CAST(COUNT(*) FILTER (WHERE user_id IS NOT NULL AND {key} IS NOT NULL) AS DOUBLE) / COUNT(*) AS survival_rate
FROM (SELECT *, "timestamp" - ((("timestamp" % 3600) + 3600) % 3600) AS h FROM ad_events)
GROUP BY h
"""

COMPLETE_EVENTS_SQL = "(SELECT * FROM ad_events WHERE user_id IS NOT NULL AND {key} IS NOT NULL)"
