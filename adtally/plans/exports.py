"""Exports: events as hourly CSV batches, and hourly statistics as CSV files.

Both write many named files in one distributed pass (see
``sinks.write_named_csv``) and return a small DataFrame describing what was
written, computed from the data by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.batchnames import batch_name_for_hour
from adtally.operators import stats
from adtally.plans.workspace import run_dir
from adtally.schema import EVENT_COLUMNS, EVENT_SCHEMA
from adtally.sources.sinks import read_exported_csv, write_named_csv
from adtally.sources.tables import read_table

STATS_COLUMNS = ["start_time_utc", "end_time_utc", "views", "clicks", "distinct_users"]


def export_hourly_batches(events: DataFrame, out_root: str) -> DataFrame:
    """Write events as one CSV per UTC hour named like a delivered batch.

    Rows without a timestamp cannot be placed in an hour and are not
    written. Returns one row per file with its row count, plus a row with a
    NULL file name counting the rows left out.
    """
    named = events.select(*EVENT_COLUMNS).withColumn(
        "file_name", F.when(F.col("timestamp").isNotNull(), batch_name_for_hour("timestamp"))
    )
    # A filter on the name itself would work it out anew for every mention of the timestamp in it.
    write_named_csv(named.where(F.col("timestamp").isNotNull()), out_root, "file_name", EVENT_COLUMNS)
    return named.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))


def read_hourly_batches(spark: SparkSession, out_root: str) -> DataFrame:
    """Read exported batches back with the six-column schema."""
    return read_exported_csv(spark, f"{out_root.rstrip('/')}/*_sample_data.csv", EVENT_SCHEMA)


def export_hourly_stats(events: DataFrame, out_root: str, key: str = "placement_id") -> DataFrame:
    """Write hourly statistics as ``stats/hourly/<key>/<yyyy-MM-ddTHH-00-00>_stats.csv``,
    one file per hour; rows without a timestamp have no hour and are not
    written. Returns one row per file: its path below ``out_root`` and rows."""
    timed = events.where(F.col("timestamp").isNotNull())
    hourly = stats.hourly_stats(timed, key)
    path = F.concat(
        F.lit(f"stats/hourly/{key}/"),
        F.regexp_replace(F.col("start_time_utc"), ":", "-"),
        F.lit("_stats.csv"),
    )
    named = hourly.withColumn("path", path)
    write_named_csv(named, out_root, "path", [key, *STATS_COLUMNS])
    return named.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))


def hourly_batch_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``ad_events`` as hourly batch files into a fresh folder."""
    return export_hourly_batches(read_table(spark, folder, "ad_events"), run_dir(spark, "hourly_batches"))


def stats_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export hourly placement statistics as per-hour CSV files into a fresh folder."""
    return export_hourly_stats(read_table(spark, folder, "ad_events"), run_dir(spark, "stats_export"))


# DuckDB statements stating what the exports return, over ``ad_events``.
HOURLY_BATCH_EXPORT_SQL = """
SELECT CASE WHEN "timestamp" IS NOT NULL THEN
         strftime(make_timestamp(("timestamp" - ((("timestamp" % 3600) + 3600) % 3600)) * 1000000), '%Y-%m-%d_%H-00-00')
         || '_sample_data.csv' END AS file_name,
       COUNT(*) AS "rows"
FROM ad_events GROUP BY 1
"""

STATS_CSV_EXPORT_SQL = """
SELECT 'stats/hourly/placement_id/' || strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H-00-00') || '_stats.csv' AS path,
       COUNT(DISTINCT placement_id) + MAX(CASE WHEN placement_id IS NULL THEN 1 ELSE 0 END) AS "rows"
FROM (SELECT *, "timestamp" - ((("timestamp" % 3600) + 3600) % 3600) AS h FROM ad_events WHERE "timestamp" IS NOT NULL)
GROUP BY h
"""
