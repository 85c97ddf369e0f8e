"""One stored statistics table per report, kept current from the broker feed.

A single streaming query hands each micro-batch to a ``stats_store``, which
merges it into the stored rows of the periods it touches. The micro-batch id is
the number of the merge. After a stop, Spark repeats the last micro-batch with
the same id and input, which replaces what it had written. A micro-batch only
starts once all earlier ones are committed, so these are never merged again.

Every message counts, however late, and Spark keeps no state between
micro-batches: what has been seen lies in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.messages import feed_events
from adtally.plans import stats_store
from adtally.streaming.keyed_log import AVAILABLE_NOW, await_all


def start_stats_table(messages: DataFrame, key: str, grain: str, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep views, clicks and distinct users per key and period of the feed current below ``out_dir``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        stats_store.merge_events(batch.sparkSession, batch, f"{out_dir}/table", batch_id, key, grain)

    return (
        feed_events(messages)
        .select("timestamp", "event_type", key, "user_id")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/table")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_stats_table(spark: SparkSession, out_dir: str, key: str, grain: str) -> DataFrame:
    """The table that ``start_stats_table`` keeps, labelled like the batch reports."""
    return stats_store.read_stats(spark, f"{out_dir}/table", key, grain)


def run_stats_table(spark: SparkSession, messages: DataFrame, key: str, grain: str, out_dir: str) -> DataFrame:
    """Merge everything available now, then return the table."""
    await_all([start_stats_table(messages, key, grain, out_dir)])
    return read_stats_table(spark, out_dir, key, grain)
