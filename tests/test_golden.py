"""Hand-worked cases: two clean hours, one dirty hour, odd times and zones.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest

from adtally.operators import quality, stats
from adtally.schema import EVENT_SCHEMA

# Two clean hours: first and last second of an hour, click-only and
# view-only groups, users seen in both hours.
CLEAN = [
    (1706054400, 0, "banner0", "placement0", "page0", "u1"),
    (1706054460, 0, "banner1", "placement0", "page0", "u1"),
    (1706055000, 1, "banner0", "placement0", "page1", "u2"),
    (1706057999, 1, "banner2", "placement1", "page1", "u1"),
    (1706058000, 0, "banner0", "placement0", "page0", "u1"),
    (1706059000, 0, "banner1", "placement1", "page0", "u3"),
    (1706061599, 1, "banner1", "placement1", "page1", "u3"),
]

# One dirty hour: clean, no user, no placement, no event type, event type 2,
# unreadable time, and an event of the next hour.
DIRTY = [
    (1706061600, 0, "banner0", "placement0", "page0", "u1"),
    (1706061601, 1, "banner0", "placement0", "page0", None),
    (1706061602, 0, "banner0", None, "page0", "u2"),
    (1706061603, None, "banner0", "placement1", "page1", "u2"),
    (1706061604, 2, "banner0", "placement2", "page1", "u3"),
    (None, 0, "banner0", "placement0", "page0", "u4"),
    (1706065200, 0, "banner0", "placement0", "page0", "u5"),
]


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_hourly_clean(spark):
    got = {tuple(r) for r in stats.hourly_stats(_events(spark, CLEAN), "placement_id").collect()}
    assert got == {
        ("placement0", "2024-01-24T00:00:00", "2024-01-24T00:59:59", 2, 1, 2),
        ("placement1", "2024-01-24T00:00:00", "2024-01-24T00:59:59", 0, 1, 1),
        ("placement0", "2024-01-24T01:00:00", "2024-01-24T01:59:59", 1, 0, 1),
        ("placement1", "2024-01-24T01:00:00", "2024-01-24T01:59:59", 1, 1, 1),
    }
    pages = {tuple(r) for r in stats.hourly_stats(_events(spark, CLEAN), "page_id").collect()}
    assert pages == {
        ("page0", "2024-01-24T00:00:00", "2024-01-24T00:59:59", 2, 0, 1),
        ("page1", "2024-01-24T00:00:00", "2024-01-24T00:59:59", 0, 2, 2),
        ("page0", "2024-01-24T01:00:00", "2024-01-24T01:59:59", 2, 0, 2),
        ("page1", "2024-01-24T01:00:00", "2024-01-24T01:59:59", 0, 1, 1),
    }


def test_daily_users_are_not_a_sum_of_hours(spark):
    got = {tuple(r) for r in stats.daily_stats(_events(spark, CLEAN), "placement_id").collect()}
    assert got == {("placement0", "2024-01-24", 3, 1, 2), ("placement1", "2024-01-24", 1, 2, 2)}
    pages = {tuple(r) for r in stats.daily_stats(_events(spark, CLEAN), "page_id").collect()}
    assert pages == {("page0", "2024-01-24", 4, 0, 2), ("page1", "2024-01-24", 0, 3, 3)}


def test_dirty_hour_by_event_time(spark):
    got = {tuple(r) for r in stats.hourly_stats(_events(spark, DIRTY), "placement_id").collect()}
    assert got == {
        ("placement0", "2024-01-24T02:00:00", "2024-01-24T02:59:59", 1, 1, 1),
        ("placement0", "2024-01-24T03:00:00", "2024-01-24T03:59:59", 1, 0, 1),
        ("placement0", None, None, 1, 0, 1),
        ("placement1", "2024-01-24T02:00:00", "2024-01-24T02:59:59", 0, None, 1),
        ("placement2", "2024-01-24T02:00:00", "2024-01-24T02:59:59", 0, 2, 1),
        (None, "2024-01-24T02:00:00", "2024-01-24T02:59:59", 1, 0, 1),
    }


def test_pooled_labels_by_earliest_event(spark):
    got = {tuple(r) for r in stats.pooled_stats(_events(spark, DIRTY), "placement_id").collect()}
    assert got == {
        ("placement0", "2024-01-24", 3, 1, 3),
        ("placement1", "2024-01-24", 0, None, 1),
        ("placement2", "2024-01-24", 0, 2, 1),
        (None, "2024-01-24", 1, 0, 1),
    }


def test_quality_filter_and_survival(spark):
    ev = _events(spark, DIRTY)
    assert quality.drop_incomplete(ev, "placement_id").count() == 5
    assert quality.drop_incomplete(ev, "page_id").count() == 6
    rows = {r["start_time_utc"]: r for r in quality.survival_report(ev, "placement_id").collect()}
    two = rows["2024-01-24T02:00:00"]
    assert (two.events_seen, two.missing_user, two.missing_key, two.kept) == (5, 1, 1, 3)
    assert two.survival_rate == pytest.approx(0.6)
    assert rows[None].events_seen == 1


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_labels_ignore_session_zone(spark, zone):
    # Times made up for the test: epoch 0, one second before it, 2^31, a time
    # inside New York's 2024 daylight-saving gap, and a day in 2100.
    rows = [
        (0, 0, "b", "p", "g", "u"),
        (-1, 0, "b", "p", "g", "u"),
        (2147483648, 0, "b", "p", "g", "u"),
        (1710037800, 0, "b", "p", "g", "u"),
        (4102444800, 0, "b", "p", "g", "u"),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(r["start_time_utc"] for r in stats.hourly_stats(_events(spark, rows), "placement_id").collect())
        days = sorted(r["date"] for r in stats.daily_stats(_events(spark, rows), "placement_id").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [
        "1969-12-31T23:00:00",
        "1970-01-01T00:00:00",
        "2024-03-10T02:00:00",
        "2038-01-19T03:00:00",
        "2100-01-01T00:00:00",
    ]
    assert days == ["1969-12-31", "1970-01-01", "2024-03-10", "2038-01-19", "2100-01-01"]


def test_exact_string_keys(spark):
    # Identifier variants made up for the test: spaces, case, look-alikes, empty.
    rows = [(1706054400, 0, "b", k, "", "u") for k in ["placement7", " placement7", "Placement7", "placement７", ""]]
    got = stats.hourly_stats(_events(spark, rows), "placement_id").select("placement_id").collect()
    assert sorted(r[0] for r in got) == sorted(["placement7", " placement7", "Placement7", "placement７", ""])
    pages = stats.daily_stats(_events(spark, rows), "page_id").collect()
    assert len(pages) == 1 and pages[0]["page_id"] == "" and pages[0]["n_views"] == 5


def test_absurd_times_keep_their_own_periods(spark):
    # Times made up for the test: far beyond year 9999 and far before year 1, and one sent in milliseconds.
    rows = [(10**15, 0, "b", "p", "g", "u"), (-(10**15), 0, "b", "p", "g", "u"), (1706054400, 0, "b", "p", "g", "u"), (1706054400000, 0, "b", "p", "g", "u")]
    got = sorted(r["start_time_utc"] for r in stats.hourly_stats(_events(spark, rows), "placement_id").collect())
    assert got == ["-31686769-06-29T22:00:00", "2024-01-24T00:00:00", "31690708-07-05T01:00:00", "56032-09-17T00:00:00"]


def test_pooled_hourly_labels_by_earliest_hour(spark):
    got = {tuple(r) for r in stats.pooled_hourly_stats(_events(spark, DIRTY), "placement_id").collect()}
    assert got == {
        ("placement0", "2024-01-24T02:00:00", "2024-01-24T02:59:59", 3, 1, 3),
        ("placement1", "2024-01-24T02:00:00", "2024-01-24T02:59:59", 0, None, 1),
        ("placement2", "2024-01-24T02:00:00", "2024-01-24T02:59:59", 0, 2, 1),
        (None, "2024-01-24T02:00:00", "2024-01-24T02:59:59", 1, 0, 1),
    }
