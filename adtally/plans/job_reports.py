"""The hourly and daily jobs run over a data folder, writing to a fresh
output folder below the shared folder; each returns its statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.timecols import hour_start_label
from adtally.operators import delivery
from adtally.plans import jobs
from adtally.plans.delivery_reports import REPORTING_SPAN
from adtally.plans.workspace import run_dir
from adtally.schema import GROUPING_FIELDS
from adtally.sources.tables import read_table

# Log time of these runs: the morning after the reporting span.
RUN_TIME = "2024-03-18T00:10:00"


def _run(spark: SparkSession, folder: str, key: str, daily: bool) -> DataFrame:
    out = run_dir(spark, "daily_job" if daily else "hourly_job")
    events = read_table(spark, folder, "ad_events")
    listing = read_table(spark, folder, "batch_files")
    if daily:
        span = (REPORTING_SPAN[0][:10], REPORTING_SPAN[1][:10])
        return jobs.run_daily_job(spark, events, listing, key, out, f"{out}/logs", RUN_TIME, check_span=span)
    return jobs.run_hourly_job(spark, events, listing, key, out, f"{out}/logs", RUN_TIME, check_span=REPORTING_SPAN)


def hourly_job_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly report per delivered file and placement, written and logged."""
    return _run(spark, folder, "placement_id", daily=False)


def hourly_job_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly report per delivered file and page, written and logged."""
    return _run(spark, folder, "page_id", daily=False)


def hourly_stats_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both hourly reports on every delivered hourly file, also those without
    events; lists each run with its stats file and the rows in it."""
    out = run_dir(spark, "hourly_stats_files")
    events, listing = read_table(spark, folder, "ad_events"), read_table(spark, folder, "batch_files")
    files = delivery.classify_files(listing).where("is_batch").select(F.col("path").alias("source_file"), "batch_hour")
    found, root = [], jobs.delivery_root(listing)
    for key in GROUPING_FIELDS:
        report = jobs.run_hourly_job(spark, events, listing, key, out, f"{out}/logs", RUN_TIME, runs=files, root=root)
        rows = report.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
        found.append(
            files.join(rows, "source_file", "left").select(
                F.col("source_file").alias("input_path"),
                F.lit(key).alias("grouping_id"),
                hour_start_label("batch_hour").alias("batch_timestamp"),
                F.concat(F.lit(f"{out}/"), jobs.hourly_stats_path(key, root=root)).alias("stats_path"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("stats_rows"),
            )
        )
    return found[0].unionByName(found[1])


def daily_job_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report per feed folder, day and placement, checked, written and logged."""
    return _run(spark, folder, "placement_id", daily=True)


def daily_job_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report per feed folder, day and page, checked, written and logged."""
    return _run(spark, folder, "page_id", daily=True)
