"""Reconciling batch and streaming statistics.

The batch layer recomputes finished hours from the delivered files; the
streaming layer covers hours the batch has not finished. Both produce the
same columns, keyed by (key, start_time_utc). Hour labels sort as text in
time order, so the cut-off is a string comparison. Where the hours are finished
one by one, the run log tells which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.timecols import DAY, HOUR, hour_start
from adtally.schema import HOURLY, SUCCESS


def serve_lambda(batch_stats: DataFrame, stream_stats: DataFrame, cutoff: str) -> DataFrame:
    """Batch rows before ``cutoff``, stream rows from it on, tagged by source.

    Moving the cut-off forward swaps the stream rows of the newly finished
    hours for batch rows; nothing else changes.
    """
    cols = batch_stats.columns
    b = batch_stats.where(F.col("start_time_utc") < cutoff).withColumn("source", F.lit("batch"))
    s = stream_stats.select(*cols).where(F.col("start_time_utc") >= cutoff).withColumn("source", F.lit("stream"))
    return b.unionByName(s)


def finished_hours(records: DataFrame, key: str) -> DataFrame:
    """``hour`` (epoch seconds) and ``start_time_utc`` of every hour whose batch reports by ``key`` are finished.

    An hour is finished once a report of it succeeded and none of its files is
    left with another outcome: per file, all records with the latest log time
    must be successes. Records that don't name their file only count as a success.
    """
    hourly = records.where(
        (F.col("batch_type") == HOURLY)
        & (F.col("grouping_id") == key)
        & F.col("batch_timestamp").rlike(r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):00:00\z")
    )
    success = F.col("status") == SUCCESS
    # The latest outcome of a file: of equal log times, one that isn't a success counts.
    latest = F.max(F.struct("log_timestamp", (~success).alias("failed")))["failed"]
    per_file = hourly.groupBy("batch_timestamp", "input_path").agg(latest.alias("failed"), F.max(success).alias("succeeded"))
    open_file = F.col("input_path").isNotNull() & F.col("failed")
    per_hour = per_file.groupBy("batch_timestamp").agg(F.max("succeeded").alias("succeeded"), F.max(open_file).alias("open"))
    day = F.unix_date(F.substring("batch_timestamp", 1, 10).try_cast("date")).cast("bigint")
    hour = day * DAY + F.substring("batch_timestamp", 12, 2).cast("bigint") * HOUR
    done = per_hour.where(F.col("succeeded") & ~F.col("open")).select(hour.alias("hour"), F.col("batch_timestamp").alias("start_time_utc"))
    return done.where("hour IS NOT NULL")


def events_of_hours(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Events of the hours in ``hours`` (``hour``, epoch seconds).

    The first and last hour bound the scan, so files and row groups outside them
    are skipped. There is one short row per hour, so the hours fit every task.
    """
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        return events.limit(0)
    within = events.where((F.col("timestamp") >= first) & (F.col("timestamp") < last + HOUR))
    return within.join(hours.select("hour"), hour_start("timestamp") == F.col("hour"), "left_semi")


def serve_finished(batch_stats: DataFrame, stream_stats: DataFrame, hours: DataFrame) -> DataFrame:
    """Batch rows of the finished ``hours``, stream rows of all others, tagged by source.

    ``batch_stats`` holds finished hours only (see ``events_of_hours``).
    """
    stream = stream_stats.join(hours.select("start_time_utc"), "start_time_utc", "left_anti").select(*batch_stats.columns)
    return batch_stats.withColumn("source", F.lit("batch")).unionByName(stream.withColumn("source", F.lit("stream")))


def stats_diff(batch_stats: DataFrame, stream_stats: DataFrame, key: str) -> DataFrame:
    """Every (key, hour) present on either side where a side is missing or a
    figure differs (NULL equal to NULL); a missing side shows NULL figures."""
    b = batch_stats.select(
        F.col(key).alias("_bk"),
        F.col("start_time_utc").alias("_bh"),
        F.col("views").alias("batch_views"),
        F.col("clicks").alias("batch_clicks"),
        F.col("distinct_users").alias("batch_users"),
        F.lit(True).alias("_in_batch"),
    )
    s = stream_stats.select(
        F.col(key).alias("_sk"),
        F.col("start_time_utc").alias("_sh"),
        F.col("views").alias("stream_views"),
        F.col("clicks").alias("stream_clicks"),
        F.col("distinct_users").alias("stream_users"),
        F.lit(True).alias("_in_stream"),
    )
    joined = b.join(s, b["_bk"].eqNullSafe(s["_sk"]) & (b["_bh"] == s["_sh"]), "full")
    same = (
        F.col("_in_batch").isNotNull()
        & F.col("_in_stream").isNotNull()
        & F.col("batch_views").eqNullSafe(F.col("stream_views"))
        & F.col("batch_clicks").eqNullSafe(F.col("stream_clicks"))
        & F.col("batch_users").eqNullSafe(F.col("stream_users"))
    )
    return joined.where(~same).select(
        F.when(F.col("_in_batch").isNotNull(), F.col("_bk")).otherwise(F.col("_sk")).alias(key),
        F.coalesce("_bh", "_sh").alias("start_time_utc"),
        "batch_views",
        "stream_views",
        "batch_clicks",
        "stream_clicks",
        "batch_users",
        "stream_users",
    )


# DuckDB statements over views ``batch_hourly`` and ``stream_hourly`` (hourly
# statistics per placement without the NULL-time rows) stating what the
# served and compared tables hold.
LAMBDA_SQL = """
SELECT *, 'batch' AS source FROM batch_hourly WHERE start_time_utc < '{cutoff}'
UNION ALL
SELECT *, 'stream' AS source FROM stream_hourly WHERE start_time_utc >= '{cutoff}'
"""

# ``{key}`` is the grouping field whose reports the run log tells to be finished.
FINISHED_HOURS_SQL = """
WITH logged AS (
  SELECT *, MAX(log_timestamp) OVER (PARTITION BY batch_timestamp, input_path) AS last_time FROM run_log
  WHERE batch_type = 'hourly' AND grouping_id = '{key}'),
finished AS (
  SELECT batch_timestamp FROM logged GROUP BY batch_timestamp
  HAVING BOOL_OR(status = 'SUCCESS')
     AND NOT BOOL_OR(input_path IS NOT NULL AND log_timestamp = last_time AND status != 'SUCCESS'))
SELECT *, 'batch' AS source FROM batch_hourly WHERE start_time_utc IN (SELECT batch_timestamp FROM finished)
UNION ALL
SELECT *, 'stream' AS source FROM stream_hourly WHERE start_time_utc NOT IN (SELECT batch_timestamp FROM finished)
"""

DIFF_SQL = """
SELECT COALESCE(b.placement_id, s.placement_id) AS placement_id,
       COALESCE(b.start_time_utc, s.start_time_utc) AS start_time_utc,
       b.views AS batch_views, s.views AS stream_views, b.clicks AS batch_clicks, s.clicks AS stream_clicks,
       b.distinct_users AS batch_users, s.distinct_users AS stream_users
FROM batch_hourly b FULL JOIN stream_hourly s
  ON b.placement_id IS NOT DISTINCT FROM s.placement_id AND b.start_time_utc = s.start_time_utc
WHERE b.start_time_utc IS NULL OR s.start_time_utc IS NULL
   OR b.views IS DISTINCT FROM s.views OR b.clicks IS DISTINCT FROM s.clicks
   OR b.distinct_users IS DISTINCT FROM s.distinct_users
"""
