"""Delivery and per-file reports over the ``batch_files`` listing and ``ad_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import delivery, file_profile
from adtally.plans import jobs
from adtally.plans.workspace import run_dir
from adtally.schema import GROUPING_FIELDS
from adtally.sources.tables import read_table

# The reporting span of the data folder's traffic: first and last hour (UTC).
REPORTING_SPAN = ("2024-03-04T00:00:00", "2024-03-17T23:00:00")


def batch_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed file with folder, validity, batch hour and emptiness."""
    return delivery.batch_file_catalog(read_table(spark, folder, "batch_files"))


def missing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Expected hourly batches never delivered, per feed folder, over the span;
    each is logged as not found for both grouping fields."""
    missing = delivery.missing_batches(read_table(spark, folder, "batch_files"), *REPORTING_SPAN)
    jobs.log_missing_batches(missing, GROUPING_FIELDS, jobs.now_label(), run_dir(spark, "missing_batches"))
    return missing


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered batch hours per feed folder and day; a warning is logged below 24."""
    days = delivery.daily_completeness(read_table(spark, folder, "batch_files"), REPORTING_SPAN[0][:10], REPORTING_SPAN[1][:10])
    jobs.log_incomplete_days(days, jobs.now_label(), run_dir(spark, "daily_completeness"))
    return days


def late_batch_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that landed after the hourly job's last retry."""
    return delivery.late_batch_deliveries(read_table(spark, folder, "batch_files"))


def stray_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files in delivery folders that are not valid batches, and their kind."""
    return delivery.stray_files(read_table(spark, folder, "batch_files"))


def batches_without_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid batches that gave no event rows."""
    return delivery.batches_without_rows(read_table(spark, folder, "batch_files"), read_table(spark, folder, "ad_events"))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly file: events outside the file's hour and the largest lateness."""
    return file_profile.late_event_report(read_table(spark, folder, "ad_events"))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly file: rows repeating another row of the same file."""
    return file_profile.duplicate_row_report(read_table(spark, folder, "ad_events"))


def field_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly file: missing values per column and invalid event types."""
    return file_profile.field_null_profile(read_table(spark, folder, "ad_events"))
