"""Day choice for daily runs, audit records as JSON text, and the retention
report against a brute-force reading of made-up listings and logs."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from adtally.operators import audit
from adtally.plans import audit_reports, jobs
from adtally.schema import AUDIT_SCHEMA
from adtally.sources import sinks


def test_day_to_report():
    assert jobs.day_to_report("2024-03-01T00:10:00", "yesterday") == "2024-02-29"
    assert jobs.day_to_report("2024-03-01T00:10:00", "today") == "2024-03-01"
    assert jobs.day_to_report("2024-12-31T23:59:59", "tomorrow") == "2025-01-01"


def test_audit_json_keeps_order_and_nulls(spark):
    # A made-up warning record.
    rec = [("WARNING", "22/24 batch files found", "2024-03-05T00:10:00", "daily", None, "2024-03-04T00:00:00", "f")]
    text = sinks.audit_json(spark.createDataFrame(rec, AUDIT_SCHEMA)).first()["record"]
    parsed = json.loads(text)
    assert list(parsed) == ["status", "message", "log_timestamp", "batch_type", "grouping_id", "batch_timestamp", "input_path"]
    assert parsed["grouping_id"] is None


def test_retention_candidates_brute_force(spark):
    # Listing and log rows made up for the test.
    def t(text: str) -> datetime:
        return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)

    listing = [
        ("in/f1/2024-03-04_00-00-00_sample_data.csv", "2024-03-04_00-00-00_sample_data.csv", 10, t("2024-03-04T01:01:00")),
        ("in/f1/2024-03-04_01-00-00_sample_data.csv", "2024-03-04_01-00-00_sample_data.csv", 10, t("2024-03-05T00:30:00")),
        ("in/f1/2024-03-05_00-00-00_sample_data.csv", "2024-03-05_00-00-00_sample_data.csv", 10, t("2024-03-05T01:00:00")),
        ("in/f2/2024-03-04_00-00-00_sample_data.csv", "2024-03-04_00-00-00_sample_data.csv", 10, t("2024-03-04T01:00:00")),
        ("in/f1/notes.txt", "notes.txt", 5, t("2024-03-04T01:00:00")),
    ]
    done = "Daily report for 2024-03-05: DONE"  # names the day of the run
    log = [
        ("SUCCESS", done, "2024-03-05T01:10:00", "daily", "placement_id", "2024-03-05T00:00:00", "in/f1"),
        ("ERROR", "failed", "2024-03-05T01:09:00", "daily", "page_id", "2024-03-05T00:00:00", "in/f1"),
        ("SUCCESS", done, "2024-03-05T01:11:00", "daily", "page_id", "2024-03-05T00:00:00", "in/f1"),
        ("SUCCESS", done, "2024-03-06T01:10:00", "daily", "placement_id", "2024-03-06T00:00:00", "in/f1"),
        ("SUCCESS", done, "2024-03-05T01:10:00", "daily", "placement_id", "2024-03-05T00:00:00", "in/f2"),
        ("SUCCESS", done, "2024-03-05T01:10:00", "daily", "page_id", "2024-03-05T00:00:00", "in/f2"),
        ("ERROR", "failed", "2024-03-05T01:30:00", "daily", "page_id", "2024-03-05T00:00:00", "in/f2"),
        ("SUCCESS", done, "2024-03-05T01:10:00", "daily", "placement_id", "2024-03-05T00:00:00", None),
    ]
    ls = spark.createDataFrame(listing, "path string, file_name string, size_bytes bigint, modified_at timestamp")
    lg = spark.createDataFrame(log, AUDIT_SCHEMA)
    got = sorted(r.path for r in audit.retention_candidates(ls, lg).collect())
    # Only f1's first hour of 2024-03-04. Its second hour landed after the
    # report, whose clock is an hour ahead; the 5th has only one field; a
    # failure followed f2's success.
    assert got == ["in/f1/2024-03-04_00-00-00_sample_data.csv"]


def test_audit_log_files_load_once(spark, workdir):
    # Records made up for the test, appended by two runs.
    first = [("SUCCESS", "Hourly report for 2024-03-04T00-00-00: DONE", "2024-03-04T01:02:00", "hourly", "page_id", "2024-03-04T00:00:00", "a")]
    second = [
        ("WARNING", "23/24 batch files found", "2024-03-05T00:10:00", "daily", "null", "2024-03-04T00:00:00", "f"),
        ("WARNING", "23/24 batch files found", "2024-03-05T00:10:00", "daily", "null", "2024-03-04T00:00:00", "f"),
    ]
    log, table = f"{workdir}/log", f"{workdir}/tables"
    sinks.write_audit(spark.createDataFrame(first, AUDIT_SCHEMA), log)
    assert audit_reports.load_new_log_files(spark, log, table).count() == 1
    sinks.write_audit(spark.createDataFrame(second, AUDIT_SCHEMA), log)
    loaded = audit_reports.load_new_log_files(spark, log, table)
    assert loaded.count() == 3
    assert audit_reports.load_new_log_files(spark, log, table).count() == 3
    assert loaded.where("grouping_id IS NULL").count() == 2 and loaded.where("is_failure").count() == 0
