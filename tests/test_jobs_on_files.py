"""The hourly and daily jobs run straight on a delivery folder of CSV files,
with the listing taken from the file system.

The delivery folder is made up for the test: two hours with rows, a
header-only hour, a zero-byte hour, a hidden in-flight copy, a marker, a
note and a misnamed copy; every other hour of the one-day span is missing.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adtally.operators import audit, delivery
from adtally.plans import jobs
from adtally.sources import sinks
from adtally.sources.listing import list_delivery_files
from adtally.sources.tables import read_event_csv

HEADER = "timestamp,event_type,banner_id,placement_id,page_id,user_id\n"
SPAN = ("2024-01-24T00:00:00", "2024-01-24T23:00:00")


def _deliver(root: str) -> str:
    feed = os.path.join(root, "incoming", "feed-00001")
    os.makedirs(feed)
    files = {
        "2024-01-24_00-00-00_sample_data.csv": HEADER
        + "1706054400,0,banner0,placement0,page0,u1\n1706054460,0,banner1,placement0,page0,u1\n"
        + "1706055000,1,banner0,placement0,page1,u2\n1706057999,1,banner2,placement1,page1,u1\n",
        "2024-01-24_01-00-00_sample_data.csv": HEADER
        + "1706058000,0,banner0,placement0,page0,u1\n1706059000,0,banner1,placement1,page0,u3\n"
        + "1706061599,1,banner1,placement1,page1,u3\n",
        "2024-01-24_02-00-00_sample_data.csv": HEADER,
        "2024-01-24_03-00-00_sample_data.csv": "",
        ".2024-01-24_04-00-00_sample_data.csv.tmp": HEADER,
        "_SUCCESS_2024-01-24": "",
        "notes.txt": "feed restarted at 05:00\n",
        # A misnamed copy with rows: read as CSV, but no job may count it.
        "2024-1-24_5_sample_data.csv": HEADER + "1706072400,0,banner0,placement0,page0,u9\n",
    }
    for name, text in files.items():
        with open(os.path.join(feed, name), "w", encoding="utf-8") as f:
            f.write(text)
    return os.path.join(root, "incoming")


def test_listing_sees_every_file(spark, workdir):
    root = _deliver(workdir)
    listing = list_delivery_files(spark, root)
    assert listing.count() == 8
    stray = {r.reason for r in delivery.stray_files(listing).collect()}
    assert stray == {"hidden", "marker", "text", "misnamed"}
    assert delivery.missing_batches(listing, *SPAN).count() == 20


def test_jobs_on_a_delivery_folder(spark, workdir):
    root = _deliver(workdir)
    listing = list_delivery_files(spark, root)
    events = read_event_csv(spark, root)
    out, log = os.path.join(workdir, "out"), os.path.join(workdir, "log")
    hourly = jobs.run_hourly_job(spark, events, listing, "placement_id", out, log, "2024-01-25T00:10:00", check_span=SPAN)
    got = {(r.placement_id, r.start_time_utc, r.views, r.clicks, r.distinct_users) for r in hourly.collect()}
    assert got == {
        ("placement0", "2024-01-24T00:00:00", 2, 1, 2),
        ("placement1", "2024-01-24T00:00:00", 0, 1, 1),
        ("placement0", "2024-01-24T01:00:00", 1, 0, 1),
        ("placement1", "2024-01-24T01:00:00", 1, 1, 1),
    }
    daily = jobs.run_daily_job(
        spark, events, listing, "placement_id", out, log, "2024-01-25T00:10:00", check_span=(SPAN[0][:10], SPAN[1][:10])
    )
    assert {(r.placement_id, r.n_views, r.n_clicks, r.distinct_users) for r in daily.collect()} == {
        ("placement0", 3, 1, 2),
        ("placement1", 1, 2, 2),
    }
    records = sinks.read_audit(spark, log)
    assert records.where("status = 'ERROR'").count() == 20
    assert records.where("status = 'SUCCESS' AND batch_type = 'hourly'").count() == 2
    warning = records.where("status = 'WARNING'").first()
    assert warning.message == "4/24 batch files found" and warning.batch_timestamp == "2024-01-24T00:00:00"
    stats_files = [n for n in os.listdir(os.path.join(out, "stats", "hourly", "placement_id")) if not n.startswith(".")]
    assert sorted(stats_files) == [
        "feed-00001_2024-01-24T00-00-00_stats.csv",
        "feed-00001_2024-01-24T01-00-00_stats.csv",
    ]
    # The header-only and zero-byte hours have no rows; the catch-up reruns
    # them, and afterwards nothing is pending.
    pending = jobs.catch_up_hourly(spark, events, listing, out, log, "2024-01-25T01:00:00")
    assert {(os.path.basename(r.input_path), r.grouping_id) for r in pending.where(F.col("grouping_id") == "placement_id").collect()} == {
        ("2024-01-24_02-00-00_sample_data.csv", "placement_id"),
        ("2024-01-24_03-00-00_sample_data.csv", "placement_id"),
    }
    assert audit.hourly_catchup(listing, sinks.read_audit(spark, log)).count() == 0
