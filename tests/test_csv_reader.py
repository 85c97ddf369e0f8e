"""Reading delivered hourly CSV batches: a file, a folder, and odd files.

The files here are made up for the test.
"""

from __future__ import annotations

import os

from adtally.operators import stats
from adtally.sources.tables import read_event_csv

HEADER = "timestamp,event_type,banner_id,placement_id,page_id,user_id\n"


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_folder_of_batches(spark, workdir):
    _write(workdir, "2024-01-24_00-00-00_sample_data.csv", HEADER + "1706054400,0,banner0,placement0,page0,u1\n")
    _write(workdir, "2024-01-24_01-00-00_sample_data.csv", HEADER)  # header only
    _write(workdir, "2024-01-24_02-00-00_sample_data.csv", "")  # zero bytes
    _write(workdir, "notes.txt", "resend requested for hour 2\n")
    # Swapped header: columns still bind by position.
    _write(
        workdir,
        "2024-01-25_00-00-00_sample_data.csv",
        "timestamp,event_type,banner_id,page_id,placement_id,user_id\n"
        "1706140800,1,banner1,placement1,page1,u2\n"
        "abc,0,banner1,placement1,page1,u3\n"
        "2147483648,0,banner1,placement1\n"
        "1706140801,0,banner1,placement1,page1,u4,extra\n",
    )
    events = read_event_csv(spark, workdir)
    rows = sorted((r[:6] for r in events.collect()), key=lambda r: str(r))
    assert rows == sorted(
        [
            (1706054400, 0, "banner0", "placement0", "page0", "u1"),
            (1706140800, 1, "banner1", "placement1", "page1", "u2"),
            (None, 0, "banner1", "placement1", "page1", "u3"),
            (2147483648, 0, "banner1", "placement1", None, None),
            (1706140801, 0, "banner1", "placement1", "page1", "u4"),
        ],
        key=lambda r: str(r),
    )
    assert {os.path.basename(r.source_file) for r in events.select("source_file").distinct().collect()} == {
        "2024-01-24_00-00-00_sample_data.csv",
        "2024-01-25_00-00-00_sample_data.csv",
    }
    daily = {(r[0], r[1]): r for r in stats.daily_stats(events, "placement_id").collect()}
    assert daily[("placement1", "2024-01-25")].n_views == 1
    assert daily[("placement1", None)].n_views == 1


def test_single_file(spark, workdir):
    path = _write(workdir, "2024-01-24_00-00-00_sample_data.csv", HEADER + "1706054400,0,b,p,g,u\n1706054401,1,b,p,g,u\n")
    got = stats.hourly_stats(read_event_csv(spark, path), "placement_id").collect()
    assert [tuple(r) for r in got] == [("p", "2024-01-24T00:00:00", "2024-01-24T00:59:59", 1, 1, 1)]
