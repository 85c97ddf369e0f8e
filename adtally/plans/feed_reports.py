"""Reports over the broker feed (``event_messages``).

Stream reports read the feed table of a data folder as a file stream,
process everything available, and return the table their sink keeps.
Outputs and checkpoints go to a fresh folder below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import messages as msg
from adtally.operators import stats
from adtally.operators.delivery import epoch_of
from adtally.operators.reconcile import events_of_hours, finished_hours, serve_finished, serve_lambda, stats_diff
from adtally.plans.workspace import run_dir
from adtally.sources.sinks import write_table
from adtally.sources.tables import read_table, read_table_stream
from adtally.streaming import feed_health, feed_stats, stats_table
from adtally.streaming.keyed_log import await_all

FEED = "event_messages"


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, FEED)


def parse_stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages as typed six-column events with their broker position."""
    return msg.parse_messages(read_table(spark, folder, FEED))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable broker messages with their reason, kept by a stream."""
    out = run_dir(spark, "stream_quarantine")
    await_all([feed_health.start_quarantine(_stream(spark, folder), out)])
    return feed_health.quarantine_table(spark, out)


def stream_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range and missing offsets per broker partition."""
    out = run_dir(spark, "stream_offset_gaps")
    await_all([feed_health.start_offset_counts(_stream(spark, folder), out)])
    return feed_health.offset_gap_table(spark, out)


def stream_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages repeating an earlier message's key and payload, per partition."""
    out = run_dir(spark, "stream_redelivery")
    await_all(feed_health.start_redelivery_counts(_stream(spark, folder), out))
    return feed_health.redelivery_table(spark, out)


def stream_event_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 99th percentile and worst lag per arrival hour."""
    out = run_dir(spark, "stream_lags")
    await_all([feed_health.start_lag_summaries(_stream(spark, folder), out)])
    return feed_health.lag_table(spark, out)


def stream_late_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events per event hour a 10-minute watermark would drop as too late."""
    return msg.late_drop_report(read_table(spark, folder, FEED))


def _feed_stats(spark: SparkSession, folder: str, key: str, grain: str) -> DataFrame:
    out = run_dir(spark, f"feed_{grain}_{key}")
    return stats_table.run_stats_table(spark, _stream(spark, folder), key, grain, out)


def streaming_hourly_stats_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly placement statistics kept current from the broker feed."""
    return _feed_stats(spark, folder, "placement_id", "hour")


def streaming_hourly_stats_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly page statistics kept current from the broker feed."""
    return _feed_stats(spark, folder, "page_id", "hour")


def streaming_daily_stats_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily placement statistics kept current from the broker feed."""
    return _feed_stats(spark, folder, "placement_id", "day")


def streaming_daily_stats_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Daily page statistics kept current from the broker feed."""
    return _feed_stats(spark, folder, "page_id", "day")


def streaming_approx_daily_users_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily views and sketch-estimated users per placement, bounded state."""
    out = run_dir(spark, "feed_sketches")
    await_all([feed_stats.start_feed_user_sketches(_stream(spark, folder), "placement_id", out)])
    return feed_stats.feed_approx_daily_users(spark, out, "placement_id")


def feed_hourly_stats(messages: DataFrame, key: str) -> DataFrame:
    """Hourly statistics of the feed computed in one batch pass."""
    return stats.hourly_stats(msg.feed_events(messages), key)


def feed_hourly_reconciled_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly placement statistics of the feed with redelivered messages counted once."""
    return stats.hourly_stats(msg.events_delivered_once(read_table(spark, folder, FEED)), "placement_id")


def stream_batch_diff_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Hours where the feed's placement figures differ from the files'."""
    batch = stats.hourly_stats(read_table(spark, folder, "ad_events").where(F.col("timestamp").isNotNull()), "placement_id")
    stream = feed_hourly_stats(read_table(spark, folder, FEED), "placement_id")
    return stats_diff(batch, stream, "placement_id")


def lambda_hourly_stats_by_placement(spark: SparkSession, folder: str, cutoff: str = "2024-03-11T00:00:00") -> DataFrame:
    """Batch figures before the cut-off hour, streaming figures from it on."""
    events = read_table(spark, folder, "ad_events").where(F.col("timestamp") < epoch_of(cutoff))
    stream = streaming_hourly_stats_by_placement(spark, folder)
    return serve_lambda(stats.hourly_stats(events, "placement_id"), stream, cutoff)


def lambda_stats_by_finished_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Batch figures for every hour that the run log shows finished, streaming
    figures for all others; the finished hours are kept in a table."""
    path = run_dir(spark, "finished_hours")
    write_table(finished_hours(read_table(spark, folder, "run_log"), "placement_id"), path)
    hours = spark.read.parquet(path)
    batch = stats.hourly_stats(events_of_hours(read_table(spark, folder, "ad_events"), hours), "placement_id")
    return serve_finished(batch, streaming_hourly_stats_by_placement(spark, folder), hours)
