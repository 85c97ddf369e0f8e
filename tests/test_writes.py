"""Jobs that write: streams restarted between arrivals, exports read back,
job audit records, the catch-up rerun, ingest and merge idempotence."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from adtally.operators import audit, messages, stats
from adtally.operators.delivery import missing_batches
from adtally.plans import audit_reports, exports, ingest, jobs, sketch_store, upsert
from adtally.sources import sinks
from adtally.sources.tables import read_table
from adtally.streaming import feed_stats
from adtally.streaming import keyed_log
from adtally.streaming.keyed_log import await_all

from .conftest import duck, rows_of, sql_rows


# Reporting span of the test tables' traffic.
SPAN = ("2024-03-04T00:00:00", "2024-03-17T23:00:00")


def _visible(folder: str) -> list[str]:
    """Files of a folder without the local file system's hidden checksum files."""
    return [n for n in os.listdir(folder) if not n.startswith(".")]


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_feed_stats_survive_restart(spark, sf01, workdir):
    msgs = read_table(spark, sf01, "event_messages")
    arrivals = f"{workdir}/arrivals"
    out = f"{workdir}/stats"
    cut = msgs.approxQuantile("offset", [0.5], 0.0)[0]
    waves = [msgs.where(F.col("offset") <= cut), msgs.where(F.col("offset") > cut)]
    for i, wave in enumerate(waves):
        wave.repartition(3).write.parquet(f"{arrivals}/wave={i}")
        stream = spark.readStream.schema(msgs.schema).option("recursiveFileLookup", True).parquet(arrivals)
        await_all(feed_stats.start_feed_stats(stream, "placement_id", "hour", out))
        if i == 0:
            # Snapshot the logs between arrivals; later reads combine the
            # snapshot with the micro-batches written after it.
            for log in ("counts", "users"):
                keyed_log.compact(spark, f"{out}/{log}", ["placement_id", "_p"])
    # A run with nothing new changes nothing.
    stream = spark.readStream.schema(msgs.schema).option("recursiveFileLookup", True).parquet(arrivals)
    await_all(feed_stats.start_feed_stats(stream, "placement_id", "hour", out))
    got = feed_stats.feed_stats_table(spark, out, "placement_id", "hour")
    expected = stats.hourly_stats(messages.feed_events(msgs), "placement_id")
    assert rows_of(got) == rows_of(expected)
    # Compacting the change logs changes nothing that is served.
    for log in ("counts", "users"):
        keyed_log.compact(spark, f"{out}/{log}", ["placement_id", "_p"])
    assert rows_of(feed_stats.feed_stats_table(spark, out, "placement_id", "hour")) == rows_of(expected)


def test_hourly_batches_round_trip(spark, small, workdir):
    events = read_table(spark, small, "ad_events")
    counts = {r.file_name: r.rows for r in exports.export_hourly_batches(events, workdir).collect()}
    timed = events.where(F.col("timestamp").isNotNull()).drop("source_file")
    back = exports.read_hourly_batches(spark, workdir)
    assert rows_of(back) == rows_of(timed)
    names = sorted(n for n in os.listdir(workdir) if n.endswith("_sample_data.csv"))
    assert names == sorted(n for n in counts if n is not None)
    assert counts.get(None, 0) == events.where(F.col("timestamp").isNull()).count()
    with open(os.path.join(workdir, names[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "timestamp,event_type,banner_id,placement_id,page_id,user_id"
    exports.export_hourly_batches(events, workdir)
    assert sorted(n for n in _visible(workdir) if n.endswith(".csv")) == names
    assert rows_of(exports.read_hourly_batches(spark, workdir)) == rows_of(timed)


def test_stats_export_keeps_other_hours(spark, small, workdir):
    events = read_table(spark, small, "ad_events").where(F.col("timestamp").isNotNull())
    early = events.where(F.col("timestamp") < 1710000000)
    late = events.where(F.col("timestamp") >= 1710000000)
    exports.export_hourly_stats(early, workdir)
    exports.export_hourly_stats(late, workdir)
    exports.export_hourly_stats(late, workdir)
    schema = "placement_id string, start_time_utc string, end_time_utc string, views bigint, clicks bigint, distinct_users bigint"
    back = sinks.read_exported_csv(spark, f"{workdir}/stats/hourly/placement_id/*_stats.csv", schema)
    assert rows_of(back) == rows_of(stats.hourly_stats(events, "placement_id"))


def test_hourly_job_records_and_catch_up(spark, small, workdir):
    events = read_table(spark, small, "ad_events")
    listing = read_table(spark, small, "batch_files")
    log = f"{workdir}/log"
    for key in ("placement_id", "page_id"):
        jobs.run_hourly_job(spark, events, listing, key, workdir, log, "2024-03-18T00:10:00", check_span=SPAN)
    records = sinks.read_audit(spark, log)
    files = events.select("source_file").distinct().count()
    assert records.where("status = 'SUCCESS'").count() == 2 * files
    assert records.where("status = 'ERROR'").count() == 2 * missing_batches(listing, *SPAN).count()
    written = _visible(f"{workdir}/stats/hourly/placement_id/incoming")
    assert len(written) == files and all(n.endswith("_stats.csv") for n in written)
    pending = jobs.catch_up_hourly(spark, events, listing, workdir, log, "2024-03-18T01:00:00")
    assert pending.count() == audit.hourly_catchup(listing, records).count()
    # Only delivered files that hold events which nobody read stay pending.
    unread = listing.join(events, listing["path"] == events["source_file"], "left_anti").where("size_bytes > 64")
    left = audit.hourly_catchup(listing, sinks.read_audit(spark, log)).select("input_path").distinct()
    assert left.join(unread, left["input_path"] == unread["path"], "left_anti").count() == 0


def test_late_rows_add_to_stored_sketches(spark, workdir):
    # Events made up for the test: 30 users, then one more for the same hour.
    schema = "timestamp bigint, placement_id string, user_id string"
    first = spark.createDataFrame([(1709510400, "p", f"u{i}") for i in range(30)], schema)
    late = spark.createDataFrame([(1709510401, "p", "late")], schema)
    for load in (first, late, late):
        sketch_store.store_hourly_sketches(load, workdir)
    assert {r.approx_users for r in sketch_store.users_from_store(spark, workdir).collect()} == {31}


def test_audit_table_takes_each_record_once(spark, small, workdir):
    log = read_table(spark, small, "run_log")
    for _ in range(2):
        table = audit_reports.load_audit_table(spark, log, f"{workdir}/audit")
    assert table.count() == log.count()


def test_failed_hourly_run_is_logged(spark, small, workdir):
    events = read_table(spark, small, "ad_events")
    listing = read_table(spark, small, "batch_files")
    blocker = os.path.join(workdir, "not_a_folder")
    with open(blocker, "w") as f:
        f.write("x")
    with pytest.raises(Exception):
        jobs.run_hourly_job(spark, events, listing, "placement_id", blocker, f"{workdir}/log", "t", check_span=None)
    records = sinks.read_audit(spark, f"{workdir}/log")
    assert records.where("status = 'SUCCESS'").count() == 0
    failed = records.where("status = 'ERROR'").collect()
    assert failed and all("failed with traceback" in r.message for r in failed)


def test_daily_job_warns_and_reports(spark, small, workdir):
    events = read_table(spark, small, "ad_events")
    listing = read_table(spark, small, "batch_files")
    report = jobs.run_daily_job(
        spark, events, listing, "page_id", workdir, f"{workdir}/log", "2024-03-18T00:10:00", check_span=(SPAN[0][:10], SPAN[1][:10])
    )
    assert rows_of(report) == sql_rows(duck(small), jobs.DAILY_JOB_SQL.format(key="page_id"))
    records = sinks.read_audit(spark, f"{workdir}/log")
    warnings = records.where("status = 'WARNING'").collect()
    assert warnings and all(r.message.endswith("/24 batch files found") and r.grouping_id is None for r in warnings)
    assert records.where("status = 'SUCCESS'").count() == len(_visible(f"{workdir}/stats/daily/page_id/incoming"))


def test_merging_a_file_twice_changes_nothing(spark, small, workdir):
    events = read_table(spark, small, "ad_events")
    first_file = events.select("source_file").orderBy("source_file").first()[0]
    upsert.merge_files(spark, events.where(F.col("source_file") != first_file), workdir, "initial")
    upsert.merge_files(spark, events.where(F.col("source_file") == first_file), workdir, "late-1")
    before = rows_of(upsert.read_stats(spark, workdir))
    upsert.merge_files(spark, events.where(F.col("source_file") == first_file), workdir, "late-2")
    assert rows_of(upsert.read_stats(spark, workdir)) == before == rows_of(stats.hourly_stats(events, "placement_id"))


def test_feed_stats_lateness_bound(spark, workdir):
    # Messages made up for the test, delivered in three waves: an hour with
    # two events, a much later hour that moves the watermark, then a late
    # event for the first hour.
    def msgs(rows):
        return [
            (0, off, datetime.fromtimestamp(1709510400 + off, timezone.utc), "k", payload, "ad-events") for off, payload in rows
        ]

    waves = [
        msgs([(1, "1709510400,0,b,p1,g,u1"), (2, "1709510500,1,b,p1,g,u2")]),
        msgs([(3, "1709546400,0,b,p1,g,u3")]),
        msgs([(4, "1709510600,0,b,p1,g,u4")]),
    ]
    schema = "partition int, offset bigint, broker_time timestamp, msg_key string, payload string, topic string"
    results = {}
    for lateness in (None, 3600):
        arrivals, out = f"{workdir}/arrivals-{lateness}", f"{workdir}/stats-{lateness}"
        for i, wave in enumerate(waves):
            spark.createDataFrame(wave, schema).write.parquet(f"{arrivals}/wave={i}")
            stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(arrivals)
            await_all(feed_stats.start_feed_stats(stream, "placement_id", "hour", out, allowed_lateness_seconds=lateness))
        table = feed_stats.feed_stats_table(spark, out, "placement_id", "hour")
        results[lateness] = {r.start_time_utc: (r.views, r.clicks, r.distinct_users) for r in table.collect()}
    assert results[None]["2024-03-04T00:00:00"] == (2, 1, 3)
    assert results[3600]["2024-03-04T00:00:00"] == (1, 1, 2)
    assert results[None]["2024-03-04T10:00:00"] == results[3600]["2024-03-04T10:00:00"] == (1, 0, 1)


def test_feed_stats_before_any_message(spark, workdir):
    # An empty arrivals folder: the stream runs no micro-batch at all.
    schema = "partition int, offset bigint, broker_time timestamp, msg_key string, payload string, topic string"
    os.makedirs(f"{workdir}/arrivals")
    stream = spark.readStream.schema(schema).parquet(f"{workdir}/arrivals")
    await_all(feed_stats.start_feed_stats(stream, "page_id", "day", f"{workdir}/out"))
    table = feed_stats.feed_stats_table(spark, f"{workdir}/out", "page_id", "day")
    assert table.count() == 0
    assert table.columns == ["page_id", "date", "n_views", "n_clicks", "distinct_users"]
