"""How often visitors come back, and how often they see an ad before they click it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.timecols import day_start, utc_date_label
from adtally.sources.sinks import overwrite_partitions


def views_before_click(events: DataFrame) -> DataFrame:
    """Per banner, the clicks by how many views of it the visitor had by then, the second of the click included.

    Events are first counted per banner, visitor and second. So a visitor's
    history of a banner has at most one row for each second, however many events
    a crawler makes.
    """
    seen = events.where("event_type IN (0, 1) AND timestamp IS NOT NULL AND user_id IS NOT NULL AND banner_id IS NOT NULL")
    per_second = seen.groupBy("banner_id", "user_id", "timestamp").agg(
        F.count_if(F.col("event_type") == 0).alias("views"), F.count_if(F.col("event_type") == 1).alias("clicks")
    )
    so_far = Window.partitionBy("banner_id", "user_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    counted = per_second.withColumn("views_before", F.sum("views").over(so_far)).where("clicks > 0")
    return counted.groupBy("banner_id", "views_before").agg(F.sum("clicks").alias("clicks"))


def store_visits(events: DataFrame, root: str, load: str) -> None:
    """Add events to the stored visits below ``root``, by the load that their column ``load`` names.

    ``first_visits`` holds each visitor's first day within a load, ``visits`` the
    days on which they came to each placement. Storing a load again replaces it.
    """
    seen = events.where("timestamp IS NOT NULL AND user_id IS NOT NULL")
    visits = seen.select(F.col(load).alias("load"), "placement_id", day_start("timestamp").alias("day"), "user_id").distinct()
    overwrite_partitions(visits, f"{root}/visits", ["load"])
    loads = [r[0] for r in events.select(load).distinct().collect()]
    stored = read_visits(events.sparkSession, root).where(F.col("load").isin(*loads))
    overwrite_partitions(stored.groupBy("load", "user_id").agg(F.min("day").alias("day")), f"{root}/first_visits", ["load"])


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("placement_id string, day bigint, user_id string, load string").parquet(f"{root}/visits")


def new_and_returning(spark: SparkSession, root: str) -> DataFrame:
    """Per placement and day, the visitors whose first day anywhere it is, and all others.

    The first day is the earliest of all loads, so an event that arrives late
    corrects the days reported before.
    """
    firsts = spark.read.schema("user_id string, day bigint, load string").parquet(f"{root}/first_visits")
    first = firsts.groupBy("user_id").agg(F.min("day").alias("first_day"))
    visits = read_visits(spark, root).select("placement_id", "day", "user_id").distinct().join(first, "user_id")
    is_new = F.col("day") == F.col("first_day")
    per_day = visits.groupBy("placement_id", "day").agg(F.count_if(is_new).alias("new_users"), F.count_if(~is_new).alias("returning_users"))
    return per_day.select("placement_id", utc_date_label("day").alias("date"), "new_users", "returning_users")


# DuckDB statements stating what the reports return, over ``ad_events``.
VIEWS_BEFORE_CLICK_SQL = """
WITH seen AS (
  SELECT banner_id, event_type,
         COUNT(*) FILTER (WHERE event_type = 0) OVER (PARTITION BY banner_id, user_id ORDER BY "timestamp"
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS views_before
  FROM ad_events WHERE event_type IN (0, 1) AND "timestamp" IS NOT NULL AND user_id IS NOT NULL AND banner_id IS NOT NULL)
SELECT banner_id, views_before, COUNT(*) AS clicks FROM seen WHERE event_type = 1 GROUP BY ALL
"""

NEW_AND_RETURNING_SQL = """
WITH seen AS (
  SELECT DISTINCT placement_id, user_id, "timestamp" - ((("timestamp" % 86400) + 86400) % 86400) AS day
  FROM ad_events WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL),
dated AS (SELECT *, MIN(day) OVER (PARTITION BY user_id) AS first_day FROM seen)
SELECT placement_id, strftime(make_timestamp(day * 1000000), '%Y-%m-%d') AS "date",
       COUNT(*) FILTER (WHERE day = first_day) AS new_users, COUNT(*) FILTER (WHERE day > first_day) AS returning_users
FROM dated GROUP BY placement_id, day
"""
