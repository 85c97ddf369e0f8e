"""Column functions: batch names, CSV lines, headers, log times.

Names and lines here are made up for the tests.
"""

from __future__ import annotations

import calendar

import pytest
from pyspark.sql import functions as F

from adtally.functions import batchnames, csvline
from adtally.operators.audit import parse_log_time
from adtally.plans import jobs


def _one(spark, value, fn, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name,hour",
    [
        ("2024-03-05_07-00-00_sample_data.csv", 1709622000),
        ("2024-02-29_23-00-00_sample_data.csv", 1709247600),
        ("2023-02-29_00-00-00_sample_data.csv", None),
        ("2024-02-30_00-00-00_sample_data.csv", None),
        ("2024-13-01_00-00-00_sample_data.csv", None),
        ("2024-03-05_24-00-00_sample_data.csv", None),
        ("2024-03-05_07-00-00_sample_data.CSV", None),
        ("2024-3-5_7_sample_data.csv", None),
        (".2024-03-05_07-00-00_sample_data.csv.tmp", None),
        ("_SUCCESS_2024-03-05", None),
        ("notes.txt", None),
        ("2024-03-05_07-30-00_sample_data.csv", None),
        (None, None),
    ],
)
def test_batch_hour(spark, name, hour):
    assert _one(spark, name, batchnames.batch_hour) == hour


def test_paths(spark):
    assert _one(spark, "incoming/feed-00001/x.csv", batchnames.folder_of) == "incoming/feed-00001"
    assert _one(spark, "x.csv", batchnames.folder_of) == ""
    assert _one(spark, "incoming/feed-00001/x.csv", batchnames.last_segment) == "x.csv"
    assert _one(spark, 1709622000 + 59, batchnames.batch_name_for_hour, "bigint") == "2024-03-05_07-00-00_sample_data.csv"


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ('1,0,b,"placement0,x",page1,u', ["1", "0", "b", '"placement0,x"', "page1", "u"]),
        ("", [""]),
        (",", ["", ""]),
        ('a,"b,c', ["a", '"b,c']),
        ('x"y,z"w,v', ['x"y,z"w', "v"]),
    ],
)
def test_split_fields(spark, line, fields):
    assert _one(spark, line, csvline.split_fields) == fields


def test_event_struct(spark):
    ev = _one(spark, '-5,1,"ban,ner",,page 1,u\r', lambda c: csvline.event_struct(csvline.strip_cr(c)))
    assert ev.asDict() == {
        "timestamp": -5,
        "event_type": 1,
        "banner_id": "ban,ner",
        "placement_id": None,
        "page_id": "page 1",
        "user_id": "u",
    }
    bad = _one(spark, "1.7095e9,view,b", csvline.event_struct)
    assert (bad.timestamp, bad.event_type, bad.banner_id, bad.placement_id, bad.user_id) == (None, None, "b", None, None)
    huge = _one(spark, "99999999999999999999,7", csvline.event_struct)
    assert (huge.timestamp, huge.event_type) == (None, 7)


@pytest.mark.parametrize(
    "line,status,header",
    [
        ("timestamp,event_type,banner_id,placement_id,page_id,user_id", "ok", True),
        ("\ufefftimestamp,event_type,banner_id,placement_id,page_id,user_id", "bom", True),
        ("Timestamp,Event_Type,Banner_ID,Placement_ID,Page_ID,User_ID", "case", True),
        ("timestamp,event_type,banner_id,page_id,placement_id,user_id", "reordered", True),
        ("1709510664,0,banner15,placement0,page138,u", "missing", False),
        ("timestamp,event_type,banner_id,placement_id,page_id", "missing", False),
    ],
)
def test_header(spark, line, status, header):
    assert _one(spark, line, csvline.header_status) == status
    assert _one(spark, line, csvline.is_event_header) is header


def test_strip_one_carriage_return(spark):
    assert _one(spark, "a\r\r", csvline.strip_cr) == "a\r"


@pytest.mark.parametrize(
    "text,ok",
    [("2024-03-04T05:06:07", True), ("2024-02-30T00:00:00", False), ("2024-03-04 05:06:07", False), ("junk", False)],
)
def test_log_time(spark, text, ok):
    assert (_one(spark, text, parse_log_time) is not None) is ok


def test_batch_names_hold_real_days_only(spark):
    """Every day from 0 to 32 of every month from 0 to 13, in years of all kinds."""
    names = spark.sql(
        "SELECT format_string('%04d-%02d-%02d_%02d-00-00_sample_data.csv', y, m, d, h) AS name, y, m, d, h "
        "FROM (SELECT explode(array(0, 1, 4, 1900, 2000, 2023, 2024, 2100)) AS y), (SELECT explode(sequence(0, 13)) AS m), "
        "(SELECT explode(sequence(0, 32)) AS d), (SELECT explode(array(0, 19, 23, 24)) AS h)"
    )
    for name, y, m, d, h, found in names.withColumn("found", batchnames.is_batch_name("name")).collect():
        real = y > 0 and 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1] and h < 24
        assert found is real, name


@pytest.mark.parametrize("report", [jobs.hourly_report, jobs.daily_report])
def test_reports_test_the_name_of_a_row_by_one_pattern(spark, report):
    """Spark runs tests of grouping columns on every event, so they must not take names apart into numbers."""
    events = spark.createDataFrame([], "source_file string, page_id string, event_type int, user_id string")
    plan = report(events.repartition(2), "page_id")._jdf.queryExecution().optimizedPlan().toString()
    tests = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("cast(" in line for line in tests), tests
    assert plan.count("RLIKE") == 1
