"""Per-file profiles of delivered event rows: lateness, repeats and missing values.

Each report is one aggregation keyed by ``source_file`` and combined map-side,
so a very large file costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.batchnames import batch_hour, last_segment
from adtally.functions.timecols import HOUR, hour_start, hour_start_label
from adtally.schema import EVENT_COLUMNS

# Parts that the rows of one split of the input are dealt into: a split of
# 128 MB holds up to 20 million events.
PARTS_PER_SPLIT = 16


def late_event_report(events: DataFrame) -> DataFrame:
    """Per file: rows before, after and without the file's hour, and the
    largest lateness in seconds.

    Rows are first combined per (file, event hour), which needs no parsing
    of the file name; the hour in the name is read once per file and event
    hour afterwards. Since the file's hour starts on an hour boundary, an
    event is before it exactly when its event hour is.
    """
    per_hour = events.groupBy("source_file", hour_start("timestamp").alias("_eh")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_min_ts")
    )
    h = batch_hour(last_segment("source_file"))
    tagged = per_hour.withColumn("_h", h)
    late = F.col("_eh") < F.col("_h")
    agg = tagged.groupBy("source_file").agg(
        F.first("_h").alias("_h"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("_eh") >= F.col("_h") + HOUR, F.col("_n"))), F.lit(0)).cast("bigint").alias("early_rows"),
        F.coalesce(F.sum(F.when(F.col("_eh").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_time_rows"),
        F.max(F.when(late, F.col("_h") - F.col("_min_ts"))).alias("max_lateness_seconds"),
    )
    return agg.select(
        "source_file",
        hour_start_label("_h").alias("batch_timestamp"),
        "rows",
        "late_rows",
        "early_rows",
        "null_time_rows",
        "max_lateness_seconds",
    )


def parts_of(events: DataFrame) -> int:
    """How many parts to deal events into, growing with the splits that they are read in."""
    return max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_SPLIT * events.rdd.getNumPartitions())


def dealt_by_value(events: DataFrame, columns: list[str]) -> DataFrame:
    """The rows dealt out by their values, in parts whose number grows with the input.

    Nearly all events differ, so counting equal ones where they are read would
    keep a whole file split in memory and combine next to nothing.
    """
    return events.repartition(parts_of(events), *columns)


def duplicate_row_report(events: DataFrame) -> DataFrame:
    """Per file: rows, distinct six-column tuples (NULL equals NULL) and repeats."""
    tuples = dealt_by_value(events, ["source_file", *EVENT_COLUMNS]).groupBy("source_file", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    agg = tuples.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return agg.select("source_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def field_null_profile(events: DataFrame) -> DataFrame:
    """Per file: missing values per column and event types other than 0 or 1."""
    et = F.col("event_type")
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(et.isNull()).alias("null_event_type"),
        F.count_if(F.col("banner_id").isNull()).alias("null_banner"),
        F.count_if(F.col("placement_id").isNull()).alias("null_placement"),
        F.count_if(F.col("page_id").isNull()).alias("null_page"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(et.isNotNull() & ~et.isin(0, 1)).alias("bad_event_type"),
    )


# DuckDB statements stating what the per-file profiles return, over ``ad_events``.
LATE_EVENT_REPORT_SQL = """
SELECT source_file, strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:00:00') AS batch_timestamp,
       COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE "timestamp" < h) AS late_rows,
       COUNT(*) FILTER (WHERE "timestamp" >= h + 3600) AS early_rows,
       COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS null_time_rows,
       MAX(h - "timestamp") FILTER (WHERE "timestamp" < h) AS max_lateness_seconds
FROM (SELECT *, epoch(strptime(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2}_\\d{2})-00-00_sample_data\\.csv$', 1),
                               '%Y-%m-%d_%H'))::BIGINT AS h
      FROM ad_events)
GROUP BY source_file, h
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT source_file, SUM(n)::BIGINT AS "rows", COUNT(*) AS distinct_rows, SUM(n)::BIGINT - COUNT(*) AS repeated_rows
FROM (SELECT source_file, COUNT(*) AS n FROM ad_events
      GROUP BY source_file, "timestamp", event_type, banner_id, placement_id, page_id, user_id)
GROUP BY source_file
"""

FIELD_NULL_PROFILE_SQL = """
SELECT source_file, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       COUNT(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
       COUNT(*) FILTER (WHERE banner_id IS NULL) AS null_banner,
       COUNT(*) FILTER (WHERE placement_id IS NULL) AS null_placement,
       COUNT(*) FILTER (WHERE page_id IS NULL) AS null_page,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user,
       COUNT(*) FILTER (WHERE event_type NOT IN (0, 1)) AS bad_event_type
FROM ad_events GROUP BY source_file
"""
