"""The stored statistics table: merges in any order, repeated after a stop, and
from the broker feed. Events and messages are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from adtally.operators import messages, stats
from adtally.plans import stats_store, upsert
from adtally.streaming import keyed_log, stats_table
from adtally.streaming.keyed_log import await_all

from .conftest import rows_of

EVENTS = "timestamp bigint, event_type int, banner_id string, placement_id string, page_id string, user_id string, source_file string"
MESSAGES = "partition int, offset bigint, broker_time timestamp, msg_key string, payload string, topic string"
DAY_ONE = 1709510400


def made_up(rng: random.Random, n: int, file: str, days: int = 3) -> list[tuple]:
    def one() -> tuple:
        at = rng.choice([None, DAY_ONE + rng.randrange(days * 86400), DAY_ONE + rng.randrange(7200), -5])
        return at, rng.choice([0, 0, 1, 2, None]), "b", rng.choice(["p", "P ", "", None]), "g", rng.choice(["u1", "u2", "u3", "", None]), file

    return [one() for _ in range(n)]


@pytest.mark.parametrize("whole_every", [1, 2, 32])
@pytest.mark.parametrize("grain", ["hour", "day"])
def test_merges_equal_statistics_over_all_events(spark, workdir, monkeypatch, whole_every, grain):
    monkeypatch.setattr(stats_store, "WHOLE_EVERY", whole_every)
    rng, merged = random.Random(3), []
    report = stats.hourly_stats if grain == "hour" else stats.daily_stats
    assert stats_store.read_stats(spark, workdir, "placement_id", grain).count() == 0
    for number in range(4):
        rows = made_up(rng, 40, f"f{number}")
        merged += rows
        for _ in range(2):  # the second time as after a stop
            stats_store.merge_events(spark, spark.createDataFrame(rows, EVENTS), workdir, number, "placement_id", grain)
    got = rows_of(stats_store.read_stats(spark, workdir, "placement_id", grain))
    assert got == rows_of(report(spark.createDataFrame(merged, EVENTS), "placement_id"))


def test_a_stop_before_the_statistics_are_replaced(spark, workdir, monkeypatch):
    rng = random.Random(4)
    first, second = made_up(rng, 60, "f1"), made_up(rng, 60, "f2")
    stats_store.merge_events(spark, spark.createDataFrame(first, EVENTS), workdir, 0, "placement_id")

    def stop(*_):
        raise RuntimeError("stopped")

    for name in ("_replace_days", "overwrite_partitions"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(stats_store, name, stop)
            stats_store.merge_events(spark, spark.createDataFrame(second, EVENTS), workdir, 1, "placement_id")
    stats_store.merge_events(spark, spark.createDataFrame(second, EVENTS), workdir, 1, "placement_id")
    expected = stats.hourly_stats(spark.createDataFrame(first + second, EVENTS), "placement_id")
    assert rows_of(stats_store.read_stats(spark, workdir, "placement_id")) == rows_of(expected)


def test_late_files_in_milliseconds_keep_every_hour(spark, workdir):
    # A feed that sends milliseconds: one event a day, each day in a file of its own.
    rows = [((DAY_ONE + k * 86400) * 1000, 0, "b", "p", "g", "u", f"f{k}") for k in range(4)]
    events = spark.createDataFrame(rows, EVENTS)
    for k in range(4):
        upsert.merge_files(spark, events.where(F.col("source_file") == f"f{k}"), workdir, f"day {k}")
    got = upsert.read_stats(spark, workdir)
    assert got.count() == 4 and rows_of(got) == rows_of(stats.hourly_stats(events, "placement_id"))
    with pytest.raises(ValueError):
        upsert.merge_files(spark, events.withColumn("source_file", F.lit("new")), workdir, "day 1")


def test_files_missing_in_the_listing_are_merged_last(spark, workdir):
    rng = random.Random(5)
    rows = [r for k in range(4) for r in made_up(rng, 20, f"f{k}")]
    landed = [(f"f{k}", datetime(2024, 3, 4 + 3 * k, tzinfo=timezone.utc)) for k in range(3)]
    listing = spark.createDataFrame(landed, "path string, modified_at timestamp")
    events = spark.createDataFrame(rows, EVENTS)
    got = upsert.build_and_merge(spark, events, listing, workdir, "2024-03-05T00:00:00")
    assert rows_of(got) == rows_of(stats.hourly_stats(events, "placement_id"))
    assert upsert.merged_files(spark, workdir).select("merge_id").distinct().count() == 4


def test_feed_table_over_restarts(spark, workdir):
    rng, sent = random.Random(6), []
    arrivals, out = f"{workdir}/arrivals", f"{workdir}/out"
    for wave in range(3):
        rows = [",".join("" if v is None else str(v) for v in r[:6]) for r in made_up(rng, 30, "")]
        batch = [(0, 100 * wave + k, datetime(2024, 3, 4, tzinfo=timezone.utc), "k", p, "ad-events") for k, p in enumerate(rows)]
        sent += batch
        spark.createDataFrame(batch, MESSAGES).write.parquet(f"{arrivals}/wave={wave}")
        stream = spark.readStream.schema(MESSAGES).option("recursiveFileLookup", True).parquet(arrivals)
        await_all([stats_table.start_stats_table(stream, "page_id", "hour", out)])
    got = stats_table.read_stats_table(spark, out, "page_id", "hour")
    expected = stats.hourly_stats(messages.feed_events(spark.createDataFrame(sent, MESSAGES)), "page_id")
    assert rows_of(got) == rows_of(expected)
    assert got.count() == got.select("page_id", "start_time_utc").distinct().count()


def test_a_snapshot_leaves_out_what_may_be_written_again(spark, workdir):
    log = f"{workdir}/log"

    def write(batch_id: int, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, "k string, n int").write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    write(0, [("a", 1), ("b", 1)])
    assert keyed_log.compact(spark, log, ["k"]) is None
    write(1, [("a", 2)])
    assert keyed_log.compact(spark, log, ["k"]) == 0
    write(1, [("a", 2), ("c", 5)])  # the same micro-batch again, with rows that came late
    assert rows_of(keyed_log.latest_rows(spark, log, ["k"])) == [("a", 2), ("b", 1), ("c", 5)]
    write(2, [("b", 3)])
    write(3, [("b", 4)])
    assert keyed_log.compact(spark, log, ["k"]) == 2
    assert rows_of(keyed_log.latest_rows(spark, log, ["k"])) == [("a", 2), ("b", 4), ("c", 5)]
