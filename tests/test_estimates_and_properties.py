"""Approximate reports within their error bounds, null injection
properties, the late-drop model against a brute-force replay, and plan
shape checks."""

from __future__ import annotations

import contextlib
import io
import math
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from adtally.operators import messages, quality, stats
from adtally.plans import feed_reports, stats_reports, store_reports
from adtally.sources.tables import read_table

from .conftest import duck


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= (1 if exact < 50 else 0.02 * exact)


def test_approx_hourly_users_within_bound(spark, sf01):
    approx = {(r[0], r[1]): r for r in stats_reports.approx_hourly_users_by_placement(spark, sf01).collect()}
    exact = {(r[0], r[1]): r for r in stats_reports.hourly_stats_by_placement(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.views, a.clicks) == (e.views, e.clicks)
        assert _within(a.approx_users, e.distinct_users), (k, a.approx_users, e.distinct_users)


def test_approx_daily_users_within_bound(spark, sf01):
    approx = {(r[0], r[1]): r for r in stats_reports.approx_daily_users_by_page(spark, sf01).collect()}
    exact = {(r[0], r[1]): r for r in stats_reports.daily_stats_by_page(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k].approx_users, e.distinct_users) for k, e in exact.items())


def test_sketch_store_daily_and_span(spark, sf01):
    got = {(r[0], r[1]): r[2] for r in store_reports.daily_users_from_hourly_sketches(spark, sf01).collect()}
    ev = read_table(spark, sf01, "ad_events").where(F.col("timestamp").isNotNull())
    daily = stats.daily_stats(ev, "placement_id").select("placement_id", "date", "distinct_users")
    span = ev.groupBy("placement_id").agg(F.count_distinct("user_id")).withColumn("p", F.lit("all"))
    exact = {(r[0], r[1]): r[2] for r in daily.collect()}
    exact.update({(r[0], "all"): r[1] for r in span.collect()})
    assert got.keys() == exact.keys()
    assert all(_within(got[k], v) for k, v in exact.items())


def test_streaming_approx_daily_users(spark, sf01):
    got = {(r[0], r[1]): r for r in feed_reports.streaming_approx_daily_users_by_placement(spark, sf01).collect()}
    exact = {
        (r[0], r[1]): r
        for r in stats.daily_stats(messages.feed_events(read_table(spark, sf01, "event_messages")), "placement_id").collect()
    }
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert got[k].n_views == e.n_views and _within(got[k].approx_users, e.distinct_users)


def test_lag_percentiles_rank_bound(spark, sf01):
    got = {r.broker_hour: r for r in feed_reports.stream_event_lag_percentiles(spark, sf01).collect()}
    lags = messages.message_lags(read_table(spark, sf01, "event_messages")).collect()
    by_hour: dict[int, list[int]] = {}
    for r in lags:
        by_hour.setdefault(r.broker_hour_start, []).append(r.lag)
    assert len(got) == len(by_hour)
    for start, values in by_hour.items():
        label = datetime.fromtimestamp(start, timezone.utc).strftime("%Y-%m-%dT%H:00:00")
        row = got[label]
        values.sort()
        n = len(values)
        assert row.messages == n and row.max_lag == values[-1]
        for q, reported in ((0.5, row.p50_lag), (0.99, row.p99_lag)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == reported]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_null_injection_properties(spark, sf01):
    events = read_table(spark, sf01, "ad_events")
    first = stats_reports.null_injection(spark, sf01)
    second = stats_reports.null_injection(spark, sf01)
    assert first.count() == events.count()
    others = [c for c in events.columns if c != "user_id"]
    assert first.select(*others).exceptAll(events.select(*others)).count() == 0
    assert events.select(*others).exceptAll(first.select(*others)).count() == 0
    assert first.exceptAll(second).count() == 0
    before = events.where(F.col("user_id").isNotNull())
    blanked = quality.inject_nulls(before, "user_id", 10.0).where(F.col("user_id").isNull()).count()
    assert abs(blanked / before.count() - 0.10) <= 0.01


def test_late_drop_report_matches_a_stream(spark, workdir):
    # Messages made up for the test: (event second, broker second), one arrival per minute.
    pairs = [(1000, 1000), (3700, 3700), (3000, 3760), (4300, 4320), (3500, 4380), (3900, 4440), (7300, 7320), (100, 7380), (7350, 7440), (5000, 7500)]
    rows = [
        (0, i, datetime.fromtimestamp(b, timezone.utc), "k", f"{t},0,b,p,g,u", "ad-events")
        for i, (t, b) in enumerate(pairs)
    ]
    df = spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, msg_key string, payload string, topic string")
    report = messages.late_drop_report(df, delay_seconds=600, trigger_seconds=60).collect()
    assert sum(r.events for r in report) == len(pairs)

    _write_arrival(spark, workdir, pairs[0][0])
    counts = (
        spark.readStream.schema("t bigint").parquet(f"{workdir}/arrivals")
        .select(F.timestamp_seconds("t").alias("at"))
        .withWatermark("at", "600 seconds")
        .groupBy(F.window("at", "1 hour"))
        .count()
    )
    query = counts.writeStream.outputMode("update").format("memory").queryName("hourly_counts").option("checkpointLocation", f"{workdir}/state").start()
    try:
        query.processAllAvailable()
        for event, _ in pairs[1:]:
            _write_arrival(spark, workdir, event)
            query.processAllAvailable()
        kept = spark.sql("SELECT sum(n) FROM (SELECT max(count) AS n FROM hourly_counts GROUP BY window)").first()[0]
    finally:
        query.stop()
    assert sum(r.dropped_late for r in report) == len(pairs) - kept > 0


def _write_arrival(spark, workdir, event: int) -> None:
    spark.createDataFrame([(event,)], "t bigint").coalesce(1).write.mode("append").parquet(f"{workdir}/arrivals")


def _formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_hourly_plan_shape(spark, sf01):
    plan = _formatted_plan(stats_reports.hourly_stats_by_placement(spark, sf01))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, flags=re.M)
    assert nodes.count("Exchange") == 2 and nodes.count("HashAggregate") == 4
    assert not any("EvalPython" in n for n in nodes)
    assert "ReadSchema: struct<timestamp:bigint,event_type:int,placement_id:string,user_id:string>" in plan


def test_duck_helper_sees_tables(sf01):
    assert duck(sf01).sql("SELECT COUNT(*) FROM ad_events").fetchall()[0][0] > 0


def test_sketch_bound_in_dense_mode(spark):
    # 200,000 made-up visitors in one placement-hour, far beyond the sketch's
    # exact small-count mode, plus 50 in another hour.
    big = spark.range(200_000).select(
        F.lit(1709510400).cast("bigint").alias("timestamp"),
        F.lit(0).alias("event_type"),
        F.lit("b").alias("banner_id"),
        F.lit("p").alias("placement_id"),
        F.lit("g").alias("page_id"),
        F.concat(F.lit("user-"), F.col("id").cast("string")).alias("user_id"),
    )
    small = big.limit(50).withColumn("timestamp", F.lit(1709514000).cast("bigint"))
    got = {r.start_time_utc: r.approx_users for r in stats.approx_hourly_stats(big.unionByName(small), "placement_id").collect()}
    assert _within(got["2024-03-04T00:00:00"], 200_000)
    assert _within(got["2024-03-04T01:00:00"], 50)
