"""Feed health checks run as streams: quarantine, offset gaps, redeliveries
and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators import messages as msg
from adtally.streaming.keyed_log import AVAILABLE_NOW, latest_rows, start_keyed_updates

QUARANTINE_SCHEMA = "partition int, offset bigint, payload string, reason string"


def start_quarantine(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append unreadable messages to a Parquet table. The file sink commits
    each micro-batch once in its own log, so a restart adds no duplicates."""
    return (
        msg.quarantine_messages(messages)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table kept by ``start_quarantine``; empty while every message was readable."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine")


def start_offset_counts(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep first and last offset and message count per partition."""
    return start_keyed_updates(
        msg.offset_counts(messages), f"{out_dir}/offsets", f"{out_dir}/_checkpoints/offsets", trigger
    )


def offset_gap_table(spark: SparkSession, out_dir: str) -> DataFrame:
    empty = "partition int, first_offset bigint, last_offset bigint, messages bigint"
    return msg.offset_gaps(latest_rows(spark, f"{out_dir}/offsets", ["partition"], empty))


def start_redelivery_counts(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep messages and distinct (key, payload) pairs per partition; the
    distinct pairs are the first sightings kept by streaming deduplication."""
    total = messages.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"))
    distinct = msg.delivery_digests(messages).groupBy("partition").agg(F.count(F.lit(1)).alias("distinct_messages"))
    return [
        start_keyed_updates(total, f"{out_dir}/messages", f"{out_dir}/_checkpoints/messages", trigger),
        start_keyed_updates(distinct, f"{out_dir}/distinct", f"{out_dir}/_checkpoints/distinct", trigger),
    ]


def redelivery_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return msg.redelivery_report(
        latest_rows(spark, f"{out_dir}/messages", ["partition"], "partition int, messages bigint"),
        latest_rows(spark, f"{out_dir}/distinct", ["partition"], "partition int, distinct_messages bigint"),
    )


def start_lag_summaries(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep message count, quantile summary and worst lag per arrival hour."""
    return start_keyed_updates(
        msg.lag_percentiles(msg.message_lags(messages)), f"{out_dir}/lags", f"{out_dir}/_checkpoints/lags", trigger
    )


def lag_table(spark: SparkSession, out_dir: str) -> DataFrame:
    empty = "broker_hour string, messages bigint, p50_lag bigint, p99_lag bigint, max_lag bigint"
    return latest_rows(spark, f"{out_dir}/lags", ["broker_hour"], empty)
