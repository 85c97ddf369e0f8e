"""Jobs that settle: refused and repaired files, long folder names, files and
days without events, finished hours and equal rows. All input is made up for
the tests."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from adtally.functions.csvline import split_fields
from adtally.operators import audit, late_reports, quality, reconcile
from adtally.plans import jobs, landing_jobs
from adtally.schema import AUDIT_SCHEMA
from adtally.sources import sinks
from adtally.sources.listing import list_delivery_files
from adtally.sources.tables import files_read, read_event_csv

from .conftest import rows_of

HEADER = "timestamp,event_type,banner_id,placement_id,page_id,user_id"
LINES = "file_path string, line_no bigint, line string"
EVENTS = "timestamp bigint, event_type int, banner_id string, placement_id string, page_id string, user_id string, source_file string"
LISTING = "path string, file_name string, size_bytes bigint, modified_at timestamp"


def _name(hour: int) -> str:
    return f"2024-03-04_{hour:02d}-00-00_sample_data.csv"


LANDING = {
    f"landing/f/{_name(0)}": ["﻿" + HEADER.upper() + "\r", "1,0,b,\"p,1\",g,u\r", "", "2,1,b,p2,g,u"],
    f"landing/f/{_name(1)}": ["timestamp,event_type,banner_id,Page_id,placement_id,user_id", "3,0,b,\"g,1\",p1,u", "4,0"],
    f"landing/f/{_name(2)}": ["﻿5,0,b,p1,g,u", "x,y,b,p1,g,u,extra"],
    f"landing/f/{_name(3)}": [HEADER],
    "landing/f/notes.txt": ["nothing"],
}


def _lines(spark, files):
    return spark.createDataFrame([(f, k + 1, line) for f, lines in files.items() for k, line in enumerate(lines)], LINES)


def test_strict_job_refuses_single_files(spark, workdir):
    lines = _lines(spark, LANDING)
    report = landing_jobs.run_strict_hourly_job(spark, lines.union(lines), "placement_id", workdir, f"{workdir}/log", "2024-03-05T00:00:00")
    at = ("2024-03-04T00:00:00", "2024-03-04T00:59:59")
    assert rows_of(report) == [(f"landing/f/{_name(0)}", "p,1", *at, 1, 0, 1), (f"landing/f/{_name(0)}", "p2", *at, 0, 1, 1)]
    records = {(r.status, r.input_path): r.message for r in sinks.read_audit(spark, f"{workdir}/log").collect()}
    assert set(records) == {(s, f"landing/f/{_name(k)}") for k, s in enumerate(["SUCCESS", "ERROR", "ERROR", "SUCCESS"])}
    assert records["ERROR", f"landing/f/{_name(1)}"].endswith("found timestamp,event_type,banner_id,Page_id,placement_id,user_id")
    written = {n for n in os.listdir(f"{workdir}/stats/hourly/placement_id/landing") if not n.startswith(".")}
    assert written == {"f_2024-03-04T00-00-00_stats.csv", "f_2024-03-04T03-00-00_stats.csv"}


def test_repaired_files_pass_the_strict_job(spark, workdir):
    events = landing_jobs.repair_refused_files(spark, _lines(spark, LANDING), f"{workdir}/repaired")
    one, two = (f"landing/f/{_name(k)}" for k in (1, 2))
    assert rows_of(events) == [
        (one, 2, 3, 0, "b", "p1", "g,1", "u"),
        (one, 3, 4, 0, None, None, None, None),
        (two, 1, 5, 0, "b", "p1", "g", "u"),
        (two, 2, None, None, "b", "p1", "g", "u"),
    ]
    repaired = {}
    for name in (one, two):
        with open(f"{workdir}/repaired/{name}", encoding="utf-8") as f:
            repaired[name] = f.read().splitlines()
    assert repaired[one] == [HEADER, '3,0,b,p1,"g,1",u', "4,0,,,,"]
    report = landing_jobs.run_strict_hourly_job(spark, _lines(spark, repaired), "placement_id", workdir, f"{workdir}/log")
    assert {r.source_file for r in report.collect()} == {one, two}
    assert sinks.read_audit(spark, f"{workdir}/log").where("status = 'ERROR'").count() == 0


@pytest.mark.parametrize("root", ["incoming", "/" + "/".join(["long-folder-name-" * 8] * 3), "hdfs://host:80/" + "ü" * 100])
def test_stats_files_of_long_folders(spark, workdir, root):
    feeds = [f"{root}/{feed}" for feed in ("feed", "a/feed", "b/feed", "x" * 230, "x" * 229 + "y")]
    rows = [(1, 0, "b", "p", "g", "u", f"{feed}/{_name(0)}") for feed in feeds]
    listing = spark.createDataFrame([(r[-1], _name(0), 99, None) for r in rows], LISTING)
    jobs.run_hourly_job(spark, spark.createDataFrame(rows, EVENTS), listing, "page_id", workdir, f"{workdir}/log", "t")
    found = [os.path.join(d, n) for d, _, names in os.walk(f"{workdir}/stats") for n in names if n.endswith("_stats.csv")]
    assert len(found) == len(feeds)


def test_catch_up_settles(spark, workdir):
    folder = f"{workdir}/incoming/feed 1+1 %20é"
    os.makedirs(folder)
    texts = [HEADER + "\n1,0,b,p,g,u\n", HEADER + "\n", "", HEADER + "," + "more columns " * 20 + "\n"]
    for hour, text in enumerate(texts):
        with open(f"{folder}/{_name(hour)}", "w", encoding="utf-8") as f:
            f.write(text)
    events = read_event_csv(spark, f"{workdir}/incoming")
    read = files_read(events)
    # This file lands after the others were read.
    with open(f"{folder}/{_name(7)}", "w", encoding="utf-8") as f:
        f.write(texts[0])
    listing = list_delivery_files(spark, f"{workdir}/incoming").checkpoint()
    log, nothing = f"{workdir}/log", spark.createDataFrame([], AUDIT_SCHEMA)
    first = jobs.catch_up_hourly(spark, events, listing, workdir, log, "2024-03-05T00:00:00", records=nothing, read_files=read)
    assert first.count() == 10
    second = audit.hourly_catchup(listing, sinks.read_audit(spark, log)).collect()
    assert {(os.path.basename(r.input_path), r.grouping_id) for r in second} == {(_name(7), "placement_id"), (_name(7), "page_id")}
    jobs.catch_up_hourly(spark, read_event_csv(spark, f"{workdir}/incoming"), listing, workdir, log, "2024-03-05T01:00:00")
    assert audit.hourly_catchup(listing, sinks.read_audit(spark, log)).count() == 0


def test_daily_rerun_settles_for_days_without_events(spark, workdir):
    files = [(f"incoming/f/{_name(h)}", _name(h), 60, datetime(2024, 3, 9, tzinfo=timezone.utc)) for h in range(2)]
    listing = spark.createDataFrame(files, LISTING)
    record = ("SUCCESS", "Daily report for 2024-03-04: DONE", "2024-03-05T03:10:00", "daily")
    log = [(*record, key, "2024-03-05T00:00:00", "incoming/f") for key in ("placement_id", "page_id")]
    records = spark.createDataFrame(log, AUDIT_SCHEMA)
    late = jobs.rerun_late_daily(spark, spark.createDataFrame([], EVENTS), listing, workdir, f"{workdir}/log", records)
    assert late.count() == 2
    records = records.unionByName(sinks.read_audit(spark, f"{workdir}/log"))
    assert late_reports.late_daily_reports(listing, records, clock_ahead_seconds=3600).count() == 0


def test_finished_hours(spark):
    hour = "2024-03-04T0{}:00:00"
    log = [
        (0, "SUCCESS", "1", "a"), (0, "SUCCESS", "1", "b"), (0, "ERROR", "0", "b"),  # finished after a retry
        (1, "SUCCESS", "1", "a"), (1, "ERROR", "2", "a"),  # failed later
        (2, "SUCCESS", "1", "a"), (2, "ERROR", "1", "a"),  # undecided
        (3, "SUCCESS", "1", None), (3, "ERROR", "2", None),  # older records without a file
        (4, "ERROR", "1", "a"),
        (5, "SUCCESS", "1", "a"), (5, "ERROR", "9", None),
    ]
    rows = [(status, "", at, "hourly", "placement_id", hour.format(h), path) for h, status, at, path in log]
    rows += [("SUCCESS", "", "1", "hourly", "page_id", hour.format(6), "a"), ("SUCCESS", "", "1", "daily", "placement_id", hour.format(7), "a")]
    finished = reconcile.finished_hours(spark.createDataFrame(rows, AUDIT_SCHEMA), "placement_id")
    assert rows_of(finished) == [(1709510400 + 3600 * h, hour.format(h)) for h in (0, 3, 5)]
    events = spark.range(1709510400 - 5, 1709510400 + 8 * 3600, 600).select(F.col("id").alias("timestamp"))
    kept = {(r.timestamp - 1709510400) // 3600 for r in reconcile.events_of_hours(events, finished).collect()}
    assert kept == {0, 3, 5}
    assert reconcile.events_of_hours(events, finished.limit(0)).count() == 0


def test_blanked_share_with_equal_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "_PART_OF_REPEATS", 1000)
    rows = spark.range(20_000).select(F.when(F.col("id") < 6000, "same").otherwise(F.col("id").cast("string")).alias("user"), F.lit(1).alias("n"))
    for column in ("user", "n"):
        blanked = quality.inject_nulls(rows, column, 10.0)
        assert abs(blanked.where(F.col(column).isNull()).count() / 20_000 - 0.1) < 0.01
        other = [c for c in rows.columns if c != column]
        assert rows_of(blanked.select(*other)) == rows_of(rows.select(*other))
        assert rows_of(quality.inject_nulls(rows.repartition(7), column, 10.0)) == rows_of(blanked)


def test_any_character_survives_in_quoted_lines(spark):
    line = 'a￿,"b,￿�￿,",￿￾'
    assert spark.createDataFrame([(line,)], "t string").select(split_fields("t")).first()[0] == ["a￿", '"b,￿�￿,"', "￿￾"]
