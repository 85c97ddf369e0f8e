"""Views, clicks and distinct users per key and UTC period.

All metrics come out of one aggregation. Spark plans the single distinct
aggregate as partial aggregation on (key, period, user), a shuffle on that
triple, a merge, then partial and final counting on (key, period): two
exchanges, both fed by map-side combines. A hot key or a crawler's many rows
therefore shrink to one row per task before they cross the network, and the
first shuffle spreads a hot key over its users.

Daily figures are always computed from events: distinct users do not add up
over hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.timecols import (
    DAY,
    HOUR,
    bucket_start,
    hour_end_label,
    hour_start_label,
    utc_date_label,
)

# Distinct-count summaries keep 2^16 registers: relative standard error about
# 0.4%, small counts exact in the sketch's list mode.
SKETCH_LG_K = 16


def views(event_type: str = "event_type") -> Column:
    """Rows with event type 0; zero, never NULL, for a group without views."""
    return F.count_if(F.col(event_type) == 0)


def clicks(event_type: str = "event_type") -> Column:
    """Sum of the event type: other codes add their value, all-NULL gives NULL."""
    return F.sum(F.col(event_type)).cast("bigint")


def distinct_users(user: str = "user_id") -> Column:
    return F.count_distinct(F.col(user))


def _period(events: DataFrame, grain: str) -> tuple[DataFrame, int]:
    size = {"hour": HOUR, "day": DAY}[grain]
    return events.withColumn("_period", bucket_start("timestamp", size)), size


def hourly_stats(events: DataFrame, key: str) -> DataFrame:
    """One row per (key, UTC hour of the event) with views, clicks and users.

    NULL keys form one group; rows with a NULL timestamp form one group per
    key with NULL labels.
    """
    df, _ = _period(events, "hour")
    agg = df.groupBy(key, "_period").agg(
        views().alias("views"), clicks().alias("clicks"), distinct_users().alias("distinct_users")
    )
    return agg.select(
        F.col(key),
        hour_start_label("_period").alias("start_time_utc"),
        hour_end_label("_period").alias("end_time_utc"),
        "views",
        "clicks",
        "distinct_users",
    )


def user_facts(events: DataFrame, key: str, grain: str = "hour") -> DataFrame:
    """Views and clicks per period (``period_start``, epoch seconds), key and user.

    Facts of different events add up: ``stats_of_facts`` over all of them
    equals the statistics over the events.
    """
    df, _ = _period(events, grain)
    return df.groupBy(F.col("_period").alias("period_start"), key, "user_id").agg(views().alias("views"), clicks().alias("clicks"))


def stats_of_facts(facts: DataFrame, key: str, unique: bool = False) -> DataFrame:
    """Views, clicks and distinct users per ``period_start`` and key.

    ``unique`` says that no period, key and user occur together twice, as in the
    result of ``user_facts``: users then need no comparing, only counting.
    """
    users = F.count("user_id") if unique else distinct_users()
    return facts.groupBy("period_start", key).agg(
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), users.alias("distinct_users")
    )


def labelled_stats(table: DataFrame, key: str, grain: str = "hour") -> DataFrame:
    """Statistics per ``period_start`` with the labels and column names of the hourly or daily report."""
    if grain == "hour":
        labels = [hour_start_label("period_start").alias("start_time_utc"), hour_end_label("period_start").alias("end_time_utc")]
        return table.select(key, *labels, "views", "clicks", "distinct_users")
    date = utc_date_label("period_start").alias("date")
    return table.select(key, date, F.col("views").alias("n_views"), F.col("clicks").alias("n_clicks"), "distinct_users")


def daily_stats(events: DataFrame, key: str) -> DataFrame:
    """One row per (key, UTC day of the event) with views, clicks and users."""
    df, _ = _period(events, "day")
    agg = df.groupBy(key, "_period").agg(
        views().alias("n_views"), clicks().alias("n_clicks"), distinct_users().alias("distinct_users")
    )
    return agg.select(F.col(key), utc_date_label("_period").alias("date"), "n_views", "n_clicks", "distinct_users")


def hourly_stats_both_keys(events: DataFrame, keys: tuple[str, ...] = ("placement_id", "page_id")) -> DataFrame:
    """Hourly statistics for several grouping fields as one long table.

    One scan feeds all fields: grouping sets expand each row once per field
    and a single aggregation (the same two exchanges as one field) computes
    every (field, value, hour). ``grouping`` tells a rolled-up column from a
    NULL value, so NULL keys keep their own group.
    """
    df, _ = _period(events, "hour")
    sets = [[k, "_period"] for k in keys]
    agg = df.groupingSets(sets, *keys, "_period").agg(
        views().alias("views"),
        clicks().alias("clicks"),
        distinct_users().alias("distinct_users"),
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
    )
    field = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for k in reversed(keys):
        grouped_here = F.col(f"_g_{k}") == 0
        field = F.when(grouped_here, F.lit(k)).otherwise(field)
        value = F.when(grouped_here, F.col(k)).otherwise(value)
    return agg.select(
        field.alias("grouping_field"),
        value.alias("key_value"),
        hour_start_label("_period").alias("start_time_utc"),
        "views",
        "clicks",
        "distinct_users",
    )


def pooled_stats(events: DataFrame, key: str) -> DataFrame:
    """Statistics per key over the whole input, whatever the event times.

    The row is labelled with the UTC day of the group's earliest event, as a
    report run over a folder of many days does.
    """
    agg = events.groupBy(key).agg(
        F.min("timestamp").alias("_first"),
        views().alias("n_views"),
        clicks().alias("n_clicks"),
        distinct_users().alias("distinct_users"),
    )
    return agg.select(F.col(key), utc_date_label("_first").alias("date"), "n_views", "n_clicks", "distinct_users")


def pooled_hourly_stats(events: DataFrame, key: str) -> DataFrame:
    """Hourly-style statistics per key over the whole input, labelled with
    the UTC hour of the group's earliest event, as a report run over one
    delivered file pools its rows whatever their times."""
    agg = events.groupBy(key).agg(
        F.min("timestamp").alias("_first"),
        views().alias("views"),
        clicks().alias("clicks"),
        distinct_users().alias("distinct_users"),
    )
    first_hour = bucket_start("_first", HOUR)
    return agg.select(
        F.col(key),
        hour_start_label(first_hour).alias("start_time_utc"),
        hour_end_label(first_hour).alias("end_time_utc"),
        "views",
        "clicks",
        "distinct_users",
    )


def stats_preview(stats: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` statistics rows by start time, then key, NULLs first.

    Spark compares strings by UTF-8 bytes, which orders them by code point.
    The sort is a top-k: each task keeps only ``n`` rows.
    """
    key = stats.columns[0]
    return stats.orderBy(F.col("start_time_utc").asc_nulls_first(), F.col(key).asc_nulls_first()).limit(n)


def user_sketch(user: str = "user_id") -> Column:
    """Mergeable distinct-user summary (HLL sketch); NULL users are skipped."""
    return F.hll_sketch_agg(F.col(user), SKETCH_LG_K)


def approx_hourly_stats(events: DataFrame, key: str) -> DataFrame:
    """Hourly views and clicks (exact) with approximate distinct users.

    The user summary is a fixed-size sketch merged across tasks, so only one
    sketch per (key, hour) and task is shuffled instead of every distinct
    (key, hour, user) triple.
    """
    df, _ = _period(events, "hour")
    agg = df.groupBy(key, "_period").agg(
        views().alias("views"), clicks().alias("clicks"), user_sketch().alias("_users")
    )
    return agg.select(
        F.col(key),
        hour_start_label("_period").alias("start_time_utc"),
        "views",
        "clicks",
        F.hll_sketch_estimate("_users").alias("approx_users"),
    )


def approx_daily_stats(events: DataFrame, key: str) -> DataFrame:
    """Daily views and clicks (exact) with approximate distinct users."""
    df, _ = _period(events, "day")
    agg = df.groupBy(key, "_period").agg(
        views().alias("n_views"), clicks().alias("n_clicks"), user_sketch().alias("_users")
    )
    return agg.select(
        F.col(key),
        utc_date_label("_period").alias("date"),
        "n_views",
        "n_clicks",
        F.hll_sketch_estimate("_users").alias("approx_users"),
    )


def hourly_user_sketches(events: DataFrame, key: str) -> DataFrame:
    """Per (key, UTC hour) a binary distinct-user sketch, to be stored.

    Rows with a NULL timestamp are left out. Columns: key, ``hour_start``
    (epoch seconds), ``day`` (yyyy-MM-dd) and ``users_sketch``.
    """
    df = events.where(F.col("timestamp").isNotNull())
    df, _ = _period(df, "hour")
    return df.groupBy(key, "_period").agg(user_sketch().alias("users_sketch")).select(
        F.col(key),
        F.col("_period").alias("hour_start"),
        utc_date_label("_period").alias("day"),
        "users_sketch",
    )


def users_from_sketches(sketches: DataFrame, key: str) -> DataFrame:
    """Daily and whole-span distinct users per key from stored hourly sketches.

    Sketches merge by union, so no event is read again. Period is the day
    (yyyy-MM-dd) or ``all``.
    """
    daily = sketches.groupBy(key, F.col("day").alias("period")).agg(
        F.hll_union_agg("users_sketch", True).alias("_u")
    )
    # The whole span merges the daily unions, so each hourly sketch is read once.
    overall = daily.groupBy(key).agg(F.hll_union_agg("_u", True).alias("_u")).select(
        F.col(key), F.lit("all").alias("period"), "_u"
    )
    return daily.unionByName(overall).select(
        F.col(key), "period", F.hll_sketch_estimate("_u").alias("approx_users")
    )


# DuckDB statements stating what the statistics hold, over a view ``ad_events``.
# ``{key}`` is the grouping field. DuckDB's ``%`` keeps the sign of the
# dividend, so the floor bucket is written out.
HOURLY_STATS_SQL = """
SELECT {key},
       strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:00:00') AS start_time_utc,
       strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:59:59') AS end_time_utc,
       COUNT(*) FILTER (WHERE event_type = 0) AS views,
       CAST(SUM(event_type) AS BIGINT) AS clicks,
       COUNT(DISTINCT user_id) AS distinct_users
FROM (SELECT *, "timestamp" - ((("timestamp" % 3600) + 3600) % 3600) AS h FROM ad_events)
GROUP BY {key}, h
"""

DAILY_STATS_SQL = """
SELECT {key},
       strftime(make_timestamp(d * 1000000), '%Y-%m-%d') AS "date",
       COUNT(*) FILTER (WHERE event_type = 0) AS n_views,
       CAST(SUM(event_type) AS BIGINT) AS n_clicks,
       COUNT(DISTINCT user_id) AS distinct_users
FROM (SELECT *, "timestamp" - ((("timestamp" % 86400) + 86400) % 86400) AS d FROM ad_events)
GROUP BY {key}, d
"""

HOURLY_STATS_BOTH_KEYS_SQL = """
SELECT 'placement_id' AS grouping_field, placement_id AS key_value, start_time_utc, views, clicks, distinct_users
FROM ({placement})
UNION ALL
SELECT 'page_id', page_id, start_time_utc, views, clicks, distinct_users
FROM ({page})
""".format(placement=HOURLY_STATS_SQL.format(key="placement_id"), page=HOURLY_STATS_SQL.format(key="page_id"))

POOLED_STATS_SQL = """
SELECT {key},
       strftime(make_timestamp(min_d * 1000000), '%Y-%m-%d') AS "date",
       n_views, n_clicks, distinct_users
FROM (SELECT {key},
             MIN("timestamp" - ((("timestamp" % 86400) + 86400) % 86400)) AS min_d,
             COUNT(*) FILTER (WHERE event_type = 0) AS n_views,
             CAST(SUM(event_type) AS BIGINT) AS n_clicks,
             COUNT(DISTINCT user_id) AS distinct_users
      FROM ad_events GROUP BY {key})
"""

STATS_PREVIEW_SQL = (
    "SELECT * FROM ("
    + HOURLY_STATS_SQL.format(key="placement_id")
    + ") ORDER BY start_time_utc COLLATE C ASC NULLS FIRST, placement_id COLLATE C ASC NULLS FIRST LIMIT 20"
)


def report_date(daily: DataFrame) -> DataFrame:
    """The date a daily report over a whole input is named by: the earliest
    day among its rows (NULL when it has none)."""
    return daily.agg(F.min("date").alias("report_date"))


REPORT_DATE_SQL = 'SELECT MIN("date") AS report_date FROM ({daily})'
