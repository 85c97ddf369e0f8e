"""Reports on visitors over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.batchnames import last_segment
from adtally.operators import visitors
from adtally.plans.workspace import run_dir
from adtally.sources.tables import read_table


def views_before_click(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per banner by how many views of it the visitor had before."""
    return visitors.views_before_click(read_table(spark, folder, "ad_events"))


def new_and_returning_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new and returning visitors per placement, from stored visits to which each day's files are one load."""
    root = run_dir(spark, "visits")
    events = read_table(spark, folder, "ad_events").withColumn("load", F.substring(last_segment("source_file"), 1, 10))
    visitors.store_visits(events, root, "load")
    return visitors.new_and_returning(spark, root)
