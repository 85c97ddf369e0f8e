"""Statistics against a brute-force recomputation in plain Python, and the
relations that must hold between them, on random events.

The events are made up for the test from a seeded generator and include the
odd values real feeds carry: NULLs in every column, event types 2 and -1,
negative and far-off times, repeated rows, case and space variants.
"""

from __future__ import annotations

import contextlib
import io
import random
import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from adtally.operators import stats
from adtally.schema import EVENT_SCHEMA
from adtally.sources.tables import read_table


def _events(seed: int, n: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    base = 1709510400
    times = [base + rng.randrange(0, 3 * 86400) for _ in range(8)] + [-1, 0, 2**31, None]
    keys = ["placement0", "placement1", " placement1", "Placement1", "", None]
    pages = ["page0", "page1", "page1/a/b?ref=x", "", None]
    users = [f"user{i}" for i in range(15)] + [None]
    rows = []
    for _ in range(n):
        t = rng.choice(times)
        rows.append(
            (
                None if t is None else t + rng.randrange(0, 7200),
                rng.choice([0, 0, 0, 1, 1, 2, -1, None]),
                rng.choice(["banner0", None]),
                rng.choice(keys),
                rng.choice(pages),
                rng.choice(users),
            )
        )
    return rows + rows[: n // 20]


def _label(t, size):
    if t is None:
        return None
    start = t - t % size
    dt = datetime.fromtimestamp(start, timezone.utc)
    return dt.strftime("%Y-%m-%dT%H:00:00") if size == 3600 else dt.strftime("%Y-%m-%d")


def _brute(rows, key_index, size):
    groups = defaultdict(lambda: {"views": 0, "clicks": None, "users": set()})
    for r in rows:
        g = groups[(r[key_index], _label(r[0], size))]
        if r[1] == 0:
            g["views"] += 1
        if r[1] is not None:
            g["clicks"] = (g["clicks"] or 0) + r[1]
        if r[5] is not None:
            g["users"].add(r[5])
    return {k: (v["views"], v["clicks"], len(v["users"])) for k, v in groups.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_brute_force(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    for key, index in (("placement_id", 3), ("page_id", 4)):
        hourly = {(r[0], r[1]): (r.views, r.clicks, r.distinct_users) for r in stats.hourly_stats(df, key).collect()}
        assert hourly == _brute(rows, index, 3600)
        daily = {(r[0], r[1]): (r.n_views, r.n_clicks, r.distinct_users) for r in stats.daily_stats(df, key).collect()}
        assert daily == _brute(rows, index, 86400)


@pytest.mark.parametrize("seed", [4, 5])
def test_relations_between_reports(spark, seed):
    df = spark.createDataFrame(_events(seed), EVENT_SCHEMA)
    by_placement = stats.hourly_stats(df, "placement_id").collect()
    by_page = stats.hourly_stats(df, "page_id").collect()
    # Views and clicks per hour add up the same over either grouping field.
    def per_hour(rows):
        out = defaultdict(lambda: [0, 0])
        for r in rows:
            out[r.start_time_utc][0] += r.views
            out[r.start_time_utc][1] += r.clicks or 0
        return dict(out)

    assert per_hour(by_placement) == per_hour(by_page)
    # Daily views are the sum of the day's hourly views; daily users lie
    # between the largest hourly figure and the sum of the hourly figures.
    daily = {(r.placement_id, r.date): r for r in stats.daily_stats(df, "placement_id").collect()}
    hours = defaultdict(list)
    for r in by_placement:
        hours[(r.placement_id, r.start_time_utc[:10] if r.start_time_utc else None)].append(r)
    assert daily.keys() == hours.keys()
    for k, d in daily.items():
        assert d.n_views == sum(h.views for h in hours[k])
        assert max(h.distinct_users for h in hours[k]) <= d.distinct_users <= sum(h.distinct_users for h in hours[k])


def test_partitioning_does_not_matter(spark):
    df = spark.createDataFrame(_events(6), EVENT_SCHEMA)
    base = sorted(map(tuple, stats.hourly_stats(df, "placement_id").collect()), key=str)
    for n in (1, 7, 23):
        again = sorted(map(tuple, stats.hourly_stats(df.repartition(n), "placement_id").collect()), key=str)
        assert again == base


@pytest.mark.parametrize("report", [stats.hourly_stats, stats.daily_stats])
def test_one_scan_two_exchanges(spark, sf01, report):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        report(read_table(spark, sf01, "ad_events"), "page_id").explain("formatted")
    nodes = re.findall(r"^\(\d+\) (\w+)", out.getvalue(), flags=re.M)
    assert nodes.count("Scan") == 1 and nodes.count("Exchange") == 2
    assert not any("Python" in n for n in nodes)
