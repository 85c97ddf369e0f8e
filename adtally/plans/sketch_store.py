"""A stored table of hourly distinct-user sketches.

Hourly sketches are appended, partitioned by day. An hour whose rows arrive
in several loads has several sketches. Reading merges them into daily or
whole-span user counts without reading events again, and merging the same
users twice changes nothing, so late rows and repeated loads are both safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import stats
from adtally.sources.sinks import write_table


def store_hourly_sketches(events: DataFrame, path: str, key: str = "placement_id") -> None:
    """Add the hourly sketches of ``events`` to the store."""
    write_table(stats.hourly_user_sketches(events, key).hint("rebalance", "day"), path, partition_by=["day"])


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("day", F.col("day").cast("string"))


def users_from_store(spark: SparkSession, path: str, key: str = "placement_id") -> DataFrame:
    """Daily and whole-span distinct users per key from the stored sketches."""
    return stats.users_from_sketches(read_sketches(spark, path), key)
