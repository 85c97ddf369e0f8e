"""Tables of many files, and outputs of many files."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow as pa
import pytest

from adtally.operators import file_profile, late_reports, quality
from adtally.plans import exports, feed_reports, ingest, jobs, upsert
from adtally.sources import filesystem, sinks
from adtally.streaming import landing_ingest
from adtally.streaming.keyed_log import await_all

MESSAGE_SCHEMA = "partition int, offset bigint, broker_time timestamp, msg_key string, payload string, topic string"


def test_quarantine_reads_a_table_of_many_files(spark, workdir):
    # Messages made up for the test, one of them unreadable.
    at = datetime(2024, 3, 4, tzinfo=timezone.utc)
    good = [(0, n, at, "k", "1709510400,0,b,p,g,u", "ad-events") for n in range(4)]
    bad = (0, 4, at, "k", "1709510400,0,b", "ad-events")
    for folder, rows in (("clean", good), ("faulty", [*good, bad])):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(f"{workdir}/{folder}/event_messages.parquet")
    assert feed_reports.stream_quarantine(spark, f"{workdir}/clean").count() == 0
    found = feed_reports.stream_quarantine(spark, f"{workdir}/faulty").collect()
    assert [tuple(r) for r in found] == [(0, 4, "1709510400,0,b", "field_count")]
    gaps = feed_reports.stream_offset_gaps(spark, f"{workdir}/faulty").first()
    assert gaps.messages == 5


def test_named_files_are_written_by_the_tasks(spark, workdir, monkeypatch):
    def refuse(*_):
        pytest.fail("a file was moved by the driver")

    monkeypatch.setattr(filesystem, "move_files", refuse)
    # Texts made up for the test, with all that CSV has to quote.
    rows = [(f"stats/{n % 50}.csv", n, t) for n, t in enumerate(["a,b", 'say "x"', "two\nlines", "", None, " s "] * 50)]
    df = spark.createDataFrame(rows, "name string, n int, t string")
    names = spark.createDataFrame([("stats/0.csv",), ("other/empty.csv",)], "name string")
    # What Hadoop writes has a checksum beside it, which must not spoil the new file.
    earlier = f"{workdir}/stats/0.csv"
    fs, path = filesystem._fs(spark, earlier)
    fs.create(path).close()
    sinks.write_named_csv(df, workdir, "name", ["n", "t"], names=names)
    back = sinks.read_exported_csv(spark, f"{workdir}/stats/*.csv", "n int, t string")
    assert {r.n: r.t for r in back.collect()} == {n: t for _, n, t in rows}
    with open(f"{workdir}/other/empty.csv") as f:
        assert f.read() == "n,t\n"


def test_small_landing_files_share_a_micro_batch(spark, workdir):
    # One made-up event in each of 30 files.
    os.makedirs(f"{workdir}/landing")
    for n in range(30):
        with open(f"{workdir}/landing/2024-03-{n + 1:02}_00-00-00_sample_data.csv", "w") as f:
            f.write("1709510400,0,b,p,g,u\n")
    lines = landing_ingest.landing_file_lines(spark, f"{workdir}/landing", bytes_per_trigger=1 << 20)
    await_all([landing_ingest.start_landing_ingest(lines, f"{workdir}/out")])
    assert landing_ingest.read_streamed_events(spark, f"{workdir}/out").count() == 30
    batches = os.listdir(f"{workdir}/out/_checkpoints/events/commits")
    assert [b for b in batches if not b.startswith(".")] == ["0"]


def test_equal_rows_are_counted_in_parts_that_grow_with_the_input(spark):
    # Events made up for the test: each value occurs twice.
    schema = "timestamp bigint, event_type int, banner_id string, placement_id string, page_id string, user_id string, source_file string"
    rows = [(n // 2, 0, "b", "p", "g", "u", "f") for n in range(100)]
    events = spark.createDataFrame(rows, schema).repartition(5)
    parts = file_profile.dealt_by_value(events, events.columns)
    assert parts.rdd.getNumPartitions() == 5 * file_profile.PARTS_PER_SPLIT
    assert tuple(file_profile.duplicate_row_report(events).first()) == ("f", 100, 50, 50)
    plan = quality.inject_nulls(events, "user_id", 10)._jdf.queryExecution().executedPlan().toString()
    assert f", {5 * file_profile.PARTS_PER_SPLIT}), REPARTITION_BY_NUM" in plan


def test_event_table_has_a_folder_per_date_not_per_file(spark, workdir):
    # One made-up event in each of 24 files of a day.
    rows = [(f"feed/2024-03-04_{h:02}-00-00_sample_data.csv", 1, "1709510400,0,b,p,g,u") for h in range(24)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    assert ingest.ingest_lines(spark, lines, workdir).count() == 24
    events = ingest.table_paths(workdir)["events"]
    assert len(filesystem.glob_files(spark, f"{events}/load=*/*=*")) == 1
    # A load that stopped before its ledger was written leaves rows that do not count.
    sinks.write_table(ingest.read_events_table(spark, workdir), f"{events}/load=stopped", partition_by=["file_date"])
    assert ingest.read_events_table(spark, workdir).count() == 24


EVENTS = "timestamp bigint, event_type int, banner_id string, placement_id string, page_id string, user_id string, source_file string"
LISTING = "path string, file_name string, size_bytes bigint, modified_at timestamp"


def _delivered_hours(spark, hours: int, splits: int):
    """One made-up event in each hourly file of a day, and the files' listing."""
    names = [f"2024-03-04_{h:02}-00-00_sample_data.csv" for h in range(hours)]
    events = [(1709510400, 0, "b", "p", "g", f"u{n}", f"feed/{n}") for n in names]
    listing = [(f"feed/{n}", n, 1, datetime(2024, 3, 5, 12, tzinfo=timezone.utc)) for n in names]
    return spark.createDataFrame(events, EVENTS).repartition(splits), spark.createDataFrame(listing, LISTING)


def test_corrections_are_computed_in_parts_that_grow_with_the_events(spark):
    events, listing = _delivered_hours(spark, 3, splits=5)
    log = "log_timestamp string, batch_type string, status string, grouping_id string, batch_timestamp string, input_path string"
    report = ("2024-03-05T01:10:00", "daily", "SUCCESS", "placement_id", "2024-03-04T00:00:00", "feed")
    found = late_reports.daily_report_corrections(events, listing, spark.createDataFrame([report], log))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {5 * file_profile.PARTS_PER_SPLIT}), REPARTITION_BY_NUM") == 2
    assert [r.actual_users for r in found.collect()] == [3]


def test_arrivals_are_staged_by_the_tasks_that_read_them(spark, workdir):
    for name, table in zip(("events", "listing"), _delivered_hours(spark, 24, splits=3)):
        table.write.parquet(f"{workdir}/{name}")
    events, listing = spark.read.parquet(f"{workdir}/events"), spark.read.parquet(f"{workdir}/listing")
    stored = upsert.build_and_merge(spark, events, listing, workdir, "2024-03-11T00:00:00")
    assert [r.distinct_users for r in stored.collect()] == [24]
    assert len(filesystem.glob_files(spark, f"{workdir}/arrivals-*/window=*/part-*")) == 3


def test_lines_of_a_file_are_joined_before_python_sees_them():
    batch = pa.RecordBatch.from_pydict(
        {"name": ["a", "a", "a", "b", "c", None], "line": pa.array([b"1\n", b'"2\n2"\n', None, None, b"3\n", b"4\n"], pa.binary())}
    )
    found = [(name, text.as_py()) for name, text in sinks._text_by_name(batch)]
    assert found == [("a", b'1\n"2\n2"\n'), ("b", b""), ("c", b"3\n"), (None, b"4\n")]
    assert [(name, text.as_py()) for name, text in sinks._text_by_name(batch.slice(1, 2))] == [("a", b'"2\n2"\n')]
    assert list(sinks._text_by_name(batch.slice(0, 0))) == []


def test_export_picks_rows_without_naming_their_files(spark, workdir, monkeypatch):
    written = []
    monkeypatch.setattr(exports, "write_named_csv", lambda df, *_: written.append(df))
    events = spark.createDataFrame([(3600, 0, "b", "p", "g", "u"), (None, 0, "b", "p", "g", "u")], exports.EVENT_SCHEMA)
    events.write.parquet(f"{workdir}/events")
    exports.export_hourly_batches(spark.read.parquet(f"{workdir}/events"), workdir)
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert len(filters) == 1 and "concat" not in filters[0].lower()
    assert [r.file_name for r in written[0].collect()] == ["1970-01-01_01-00-00_sample_data.csv"]


def test_hourly_report_moves_events_once_and_keeps_no_table_of_users(spark, workdir):
    # Events made up for the test: repeated, missing and empty users, and missing types and keys.
    name = "feed/2024-03-04_05-00-00_sample_data.csv"
    rows = [(0, "p", "a"), (0, "p", "a"), (1, "p", "b"), (2, "p", None), (0, "p", ""), (None, None, "a"), (None, None, None)]
    events = [(1709510400, kind, "b", key, key, user, name) for kind, key, user in rows]
    spark.createDataFrame(events, EVENTS).repartition(3).write.parquet(f"{workdir}/events")
    report = jobs.hourly_report(spark.read.parquet(f"{workdir}/events"), "page_id")
    plan = report._jdf.queryExecution().executedPlan().toString()
    grouped = [line.split("functions=")[0] for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert grouped and not any("user_id" in keys for keys in grouped)
    assert plan.count("Exchange hashpartitioning") == 1
    assert {r.page_id: (r.views, r.clicks, r.distinct_users) for r in report.collect()} == {"p": (3, 3, 3), None: (0, None, 1)}


def test_finished_file_replaces_an_earlier_one(workdir):
    for text in ("first", "second"):
        with open(f"{workdir}/aside", "w") as f:
            f.write(text)
        sinks._put_in_place(f"{workdir}/aside", f"{workdir}/named")
        with open(f"{workdir}/named") as f:
            assert f.read() == text
        assert os.listdir(workdir) == ["named"]
