"""Exactly-once sinks for streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the rows whose
aggregate changed, with their new cumulative values. ``start_keyed_updates``
appends those rows to a change log, one folder per micro-batch id. On a
restart Spark replays an unfinished micro-batch with the same id and the same
input, and the write replaces that folder, so nothing is lost or counted
twice. ``latest_rows`` serves the current table: for each key the row of the
newest micro-batch, chosen with ``max_by`` (a combining aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.sources import filesystem

AVAILABLE_NOW = {"availableNow": True}


def start_keyed_updates(
    aggregated: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a change log."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _latest_snapshot(spark: SparkSession, log_dir: str) -> tuple[str, int] | None:
    snaps = filesystem.glob_files(spark, f"{log_dir}_snapshots/upto=*")
    if not snaps:
        return None
    upto = max(int(p.rsplit("=", 1)[1]) for p in snaps)
    return f"{log_dir}_snapshots/upto={upto}", upto


def latest_rows(
    spark: SparkSession, log_dir: str, keys: list[str], empty_schema: str | None = None, upto: int | None = None
) -> DataFrame:
    """Current value of every key of a change log: its newest row.

    Reads the newest snapshot (see ``compact``) and only the micro-batch
    folders written after it, which the filter on ``batch_id`` prunes. A log
    no micro-batch has written to yet is an empty table of ``empty_schema``.
    With ``upto``, micro-batches after that one don't count.
    """
    if empty_schema is not None and not filesystem.exists(spark, log_dir):
        return spark.createDataFrame([], empty_schema)
    log = spark.read.parquet(log_dir)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snapshot = _latest_snapshot(spark, log_dir)
    if snapshot is not None:
        path, covered = snapshot
        log = log.where(F.col("batch_id") > covered).unionByName(
            spark.read.parquet(path).withColumn("batch_id", F.lit(covered).cast(log.schema["batch_id"].dataType))
        )
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def compact(spark: SparkSession, log_dir: str, keys: list[str]) -> int | None:
    """Write the current table of a change log as a snapshot, so later reads
    skip the folders before it. Returns the micro-batch id covered, or None
    where there is nothing to cover yet.

    The newest micro-batch is left out: after a stop Spark may write it again,
    with other rows. All before it are committed, since micro-batches run one
    after the other. Nothing is deleted; old micro-batch folders can be expired
    by the storage's own retention."""
    newest = spark.read.parquet(log_dir).agg(F.max("batch_id")).first()[0]
    snapshot = _latest_snapshot(spark, log_dir)
    if newest is None or newest <= (0 if snapshot is None else snapshot[1] + 1):
        return None
    upto = int(newest) - 1
    latest_rows(spark, log_dir, keys, upto=upto).write.mode("overwrite").parquet(f"{log_dir}_snapshots/upto={upto}")
    return upto


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with a finite trigger, raising their failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
