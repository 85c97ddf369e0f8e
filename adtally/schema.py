"""Fixed schemas of the ad-event data model.

Events carry no identifier, so repeated rows all count. Every column is
nullable; readers bind CSV columns by position and never infer a schema.
Timestamps are 64-bit epoch seconds so that times past 2038 stay readable.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Event columns in file order: time, view (0) or click (1), ad, ad slot, page, visitor.
EVENT_COLUMNS = ["timestamp", "event_type", "banner_id", "placement_id", "page_id", "user_id"]

EVENT_SCHEMA = StructType(
    [
        StructField("timestamp", LongType(), True),
        StructField("event_type", IntegerType(), True),
        StructField("banner_id", StringType(), True),
        StructField("placement_id", StringType(), True),
        StructField("page_id", StringType(), True),
        StructField("user_id", StringType(), True),
    ]
)

# Grouping fields the reports support.
GROUPING_FIELDS = ("placement_id", "page_id")

# Audit record keys, in the order they are written.
AUDIT_COLUMNS = [
    "status",
    "message",
    "log_timestamp",
    "batch_type",
    "grouping_id",
    "batch_timestamp",
    "input_path",
]

AUDIT_SCHEMA = StructType([StructField(c, StringType(), True) for c in AUDIT_COLUMNS])

AUDIT_TABLE_SCHEMA = StructType(
    [
        StructField("status", StringType(), True),
        StructField("message", StringType(), True),
        StructField("log_time", TimestampNTZType(), True),
        StructField("batch_type", StringType(), True),
        StructField("grouping_id", StringType(), True),
        StructField("batch_time", TimestampNTZType(), True),
        StructField("input_path", StringType(), True),
        StructField("is_failure", BooleanType(), True),
    ]
)

# Audit statuses and record texts the jobs write.
SUCCESS = "SUCCESS"
ERROR = "ERROR"
WARNING = "WARNING"
HOURLY = "hourly"
DAILY = "daily"


def check_grouping_field(key: str) -> str:
    if key not in GROUPING_FIELDS:
        raise ValueError(f"grouping field must be one of {GROUPING_FIELDS}, got {key!r}")
    return key
