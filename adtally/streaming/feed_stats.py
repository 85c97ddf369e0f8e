"""Statistics computed continuously from the broker feed.

By default every message counts once however late it arrives, so no
watermark drops anything; correctness comes from Spark's state store plus the
exactly-once change logs of ``keyed_log``. An optional allowed lateness
trades that for state bounded by the periods still open.

Exact distinct users need a second aggregation over deduplicated
(key, period, user) triples. Spark runs one streaming aggregation per query,
so the figures come from two queries over the same source, each with its own
checkpoint: views and clicks per (key, period), and the count of first
sightings of (key, period, user). Their state is spread over the triples'
hash, so a hot key or a crawler does not pile up in one task. Without a
lateness bound, state keeps every triple ever seen; use the RocksDB state
store provider at scale.

The approximate variant keeps one fixed-size sketch per (key, period) as its
state, so its state is bounded by keys times periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.timecols import DAY, HOUR, bucket_start, hour_end_label, hour_start_label, utc_date_label
from adtally.operators.messages import feed_events
from adtally.operators.stats import clicks, user_sketch, views
from adtally.streaming.keyed_log import await_all, latest_rows, start_keyed_updates

_GRAIN = {"hour": HOUR, "day": DAY}


def _with_period(messages: DataFrame, grain: str) -> DataFrame:
    return feed_events(messages).withColumn("_p", bucket_start("timestamp", _GRAIN[grain]))


def start_feed_stats(
    messages: DataFrame,
    key: str,
    grain: str,
    out_dir: str,
    trigger: dict | None = None,
    allowed_lateness_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Start the two queries that keep views, clicks and distinct users per
    (key, period) of the broker feed current under ``out_dir``.

    By default every message counts however late, and state keeps every
    (key, period, user) seen. With ``allowed_lateness_seconds`` a watermark on
    the period start closes a period that long after the latest period start
    seen: its state is dropped, and events arriving for it later are not
    counted. This bounds state by the periods still open.
    """
    events = _with_period(messages, grain)
    group = [key, "_p"]
    if allowed_lateness_seconds is not None:
        events = events.withColumn("_t", F.timestamp_seconds("_p")).withWatermark(
            "_t", f"{int(allowed_lateness_seconds)} seconds"
        )
        group = [key, "_t"]
    counts = events.groupBy(*group).agg(views().alias("views"), clicks().alias("clicks"))
    users = (
        events.where(F.col("user_id").isNotNull())
        .dropDuplicates([*group, "user_id"])
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("distinct_users"))
    )
    if allowed_lateness_seconds is not None:
        counts = counts.select(key, F.unix_seconds("_t").alias("_p"), "views", "clicks")
        users = users.select(key, F.unix_seconds("_t").alias("_p"), "distinct_users")
    return [
        start_keyed_updates(counts, f"{out_dir}/counts", f"{out_dir}/_checkpoints/counts", trigger),
        start_keyed_updates(users, f"{out_dir}/users", f"{out_dir}/_checkpoints/users", trigger),
    ]


def feed_stats_table(spark: SparkSession, out_dir: str, key: str, grain: str) -> DataFrame:
    """Current statistics kept by ``start_feed_stats``, labelled like the
    batch reports."""
    counts = latest_rows(spark, f"{out_dir}/counts", [key, "_p"], f"{key} string, _p bigint, views bigint, clicks bigint")
    users = (
        latest_rows(spark, f"{out_dir}/users", [key, "_p"], f"{key} string, _p bigint, distinct_users bigint")
        .withColumnRenamed(key, "_k")
        .withColumnRenamed("_p", "_up")
    )
    joined = counts.join(users, counts[key].eqNullSafe(users["_k"]) & (counts["_p"] == users["_up"]), "left")
    n_users = F.coalesce(F.col("distinct_users"), F.lit(0)).cast("bigint")
    if grain == "hour":
        return joined.select(
            counts[key],
            hour_start_label("_p").alias("start_time_utc"),
            hour_end_label("_p").alias("end_time_utc"),
            "views",
            "clicks",
            n_users.alias("distinct_users"),
        )
    return joined.select(
        counts[key],
        utc_date_label("_p").alias("date"),
        F.col("views").alias("n_views"),
        F.col("clicks").alias("n_clicks"),
        n_users.alias("distinct_users"),
    )


def run_feed_stats(spark: SparkSession, messages: DataFrame, key: str, grain: str, out_dir: str) -> DataFrame:
    """Process everything available now, then return the current table."""
    await_all(start_feed_stats(messages, key, grain, out_dir))
    return feed_stats_table(spark, out_dir, key, grain)


def start_feed_user_sketches(
    messages: DataFrame, key: str, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Daily views and a distinct-user sketch per key, with bounded state."""
    events = _with_period(messages, "day")
    agg = events.groupBy(key, "_p").agg(views().alias("n_views"), user_sketch().alias("users_sketch"))
    return start_keyed_updates(agg, f"{out_dir}/sketches", f"{out_dir}/_checkpoints/sketches", trigger)


def feed_approx_daily_users(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Current daily views and estimated distinct users per key."""
    latest = latest_rows(spark, f"{out_dir}/sketches", [key, "_p"], f"{key} string, _p bigint, n_views bigint, users_sketch binary")
    return latest.select(
        F.col(key),
        utc_date_label("_p").alias("date"),
        "n_views",
        F.hll_sketch_estimate("users_sketch").alias("approx_users"),
    )
