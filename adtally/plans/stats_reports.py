"""Statistics reports over the ``ad_events`` table of a data folder.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import quality, stats
from adtally.sources.tables import read_event_csv, read_table

EVENT_FIELDS = ["timestamp", "event_type", "banner_id", "placement_id", "page_id", "user_id"]


def ad_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_events")


def hourly_stats_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Views, clicks and exact distinct users per placement and UTC hour."""
    return stats.hourly_stats(ad_events(spark, folder), "placement_id")


def hourly_stats_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Views, clicks and exact distinct users per page and UTC hour."""
    return stats.hourly_stats(ad_events(spark, folder), "page_id")


def daily_stats_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Views, clicks and exact distinct users per placement and UTC day."""
    return stats.daily_stats(ad_events(spark, folder), "placement_id")


def daily_stats_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Views, clicks and exact distinct users per page and UTC day."""
    return stats.daily_stats(ad_events(spark, folder), "page_id")


def hourly_stats_both_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics per placement and per page in one table."""
    return stats.hourly_stats_both_keys(ad_events(spark, folder))


def pooled_stats_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Per placement over the whole table, labelled by its earliest event's day."""
    return stats.pooled_stats(ad_events(spark, folder), "placement_id")


def stats_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First twenty hourly placement rows in a stable order."""
    return stats.stats_preview(hourly_stats_by_placement(spark, folder))


def approx_hourly_users_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly placement statistics with sketch-estimated distinct users."""
    return stats.approx_hourly_stats(ad_events(spark, folder), "placement_id")


def approx_daily_users_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Daily page statistics with sketch-estimated distinct users."""
    return stats.approx_daily_stats(ad_events(spark, folder), "page_id")


def quality_filtered_hourly_stats_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly placement statistics over events that have a user and a placement."""
    events = quality.drop_incomplete(ad_events(spark, folder), "placement_id")
    return stats.hourly_stats(events, "placement_id")


def quality_filtered_daily_stats_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Daily page statistics over events that have a user and a page."""
    events = quality.drop_incomplete(ad_events(spark, folder), "page_id")
    return stats.daily_stats(events, "page_id")


def survival_report_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: events seen, missing user or placement, kept, and the kept share."""
    return quality.survival_report(ad_events(spark, folder), "placement_id", "hour")


def null_injection(spark: SparkSession, folder: str, column: str = "user_id", percent: float = 10.0) -> DataFrame:
    """The event table with a reproducible share of one column blanked."""
    events = ad_events(spark, folder)
    return quality.inject_nulls(events, column, percent, seed_columns=EVENT_FIELDS + ["source_file"])


def report_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date naming a daily placement report run over the whole table."""
    return stats.report_date(daily_stats_by_placement(spark, folder))


def csv_folder_daily_stats(spark: SparkSession, csv_folder: str, key: str = "page_id") -> DataFrame:
    """Daily statistics over a folder of hourly CSV batches, read as delivered
    files are read: header skipped, six columns by position, unreadable
    values NULL, only ``*.csv`` names."""
    return stats.daily_stats(read_event_csv(spark, csv_folder), key)


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """The headline report: hourly views, clicks and users per placement."""
    return hourly_stats_by_placement(spark, folder).orderBy(
        F.col("start_time_utc").asc_nulls_first(), F.col("placement_id").asc_nulls_first()
    )
