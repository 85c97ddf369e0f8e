"""Stored tables built from the data folder: the ingested event table, the
upserted hourly statistics and the hourly sketch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import ingest, sketch_store, upsert
from adtally.plans.workspace import run_dir
from adtally.sources.tables import read_table

INGEST_COLUMNS = ["source_file", "line_no", "timestamp", "event_type", "banner_id", "placement_id", "page_id", "user_id"]


def events_table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing batch file into the event table; a second load
    right after finds nothing new. Returns the event table."""
    root = run_dir(spark, "events_table")
    lines = read_table(spark, folder, "batch_lines")
    ingest.ingest_lines(spark, lines, root)
    ingest.ingest_lines(spark, lines, root)
    return ingest.read_events_table(spark, root).select(*INGEST_COLUMNS)


def hourly_stats_upsert(spark: SparkSession, folder: str, cutoff: str = "2024-03-11T00:00:00") -> DataFrame:
    """Hourly placement statistics built before the cut-off and merged with
    later-arriving files, returned after the last merge."""
    return upsert.build_and_merge(
        spark,
        read_table(spark, folder, "ad_events"),
        read_table(spark, folder, "batch_files"),
        run_dir(spark, "upsert"),
        cutoff=cutoff,
    )


def daily_users_from_hourly_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and whole-span users per placement merged from stored hourly sketches."""
    path = run_dir(spark, "sketches")
    sketch_store.store_hourly_sketches(read_table(spark, folder, "ad_events"), path)
    return sketch_store.users_from_store(spark, path)
