"""Broker messages of the real-time feed: parsing, faults and feed health.

Messages carry one event as a CSV line in the six-column order. All
operators here are projections, filters and aggregations that work the same
on a static table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.csvline import (
    bad_number,
    fields_event_struct,
    first_field_unquoted,
    is_integer_text,
    split_fields,
    unquote,
)
from adtally.functions.timecols import HOUR, bucket_start, epoch_seconds, hour_start_label
from adtally.schema import EVENT_COLUMNS


def parse_messages(messages: DataFrame) -> DataFrame:
    """One typed event per message with a payload, with its broker position.

    NULL payloads (tombstones) give no row; an empty payload gives an
    all-NULL event. Redeliveries stay.
    """
    ev = fields_event_struct(F.col("_fields"))
    return (
        messages.where(F.col("payload").isNotNull())
        .withColumn("_fields", split_fields("payload"))
        .select("partition", "offset", "broker_time", *[ev[c].alias(c) for c in EVENT_COLUMNS])
    )


def feed_events(messages: DataFrame) -> DataFrame:
    """Events of the feed usable for statistics: parsed, with a timestamp."""
    return parse_messages(messages).where(F.col("timestamp").isNotNull())


def message_fault(payload: str = "payload"):
    """First fault of a message: null, empty, field_count, timestamp,
    event_type; NULL for a readable message."""
    p = F.col(payload)
    fields = split_fields(p)
    six = F.size(fields) == len(EVENT_COLUMNS)
    return (
        F.when(p.isNull(), "null")
        .when(p == "", "empty")
        .when(~six, "field_count")
        .when(bad_number(unquote(F.get(fields, 0))), "timestamp")
        .when(bad_number(unquote(F.get(fields, 1))), "event_type")
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read as one event, with the first fault."""
    return messages.select("partition", "offset", "payload", message_fault().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def offset_counts(messages: DataFrame) -> DataFrame:
    """Per broker partition: smallest and largest offset and messages seen."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def offset_gaps(counts: DataFrame) -> DataFrame:
    """Offsets missing between the first and last one seen per partition."""
    return counts.select(
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
    )


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct (partition, key, payload); NULL equals NULL."""
    return messages.select("partition", "msg_key", "payload").dropDuplicates(["partition", "msg_key", "payload"])


def delivery_digests(messages: DataFrame) -> DataFrame:
    """``partition`` and ``digest`` of each message, equal only for equal keys and payloads.

    Counting redeliveries keeps every one seen, so it keeps 32 bytes in place of the payload.
    """
    both = F.to_json(F.struct("msg_key", "payload"))
    return messages.select("partition", F.unhex(F.sha2(both, 256)).alias("digest")).dropDuplicates(["partition", "digest"])


def events_delivered_once(messages: DataFrame) -> DataFrame:
    """Events usable for statistics, each redelivered message counted once."""
    once = distinct_deliveries(messages.where(F.col("payload").isNotNull()))
    event = fields_event_struct(F.col("_fields"))
    parsed = once.select(split_fields("payload").alias("_fields")).select(*[event[c].alias(c) for c in EVENT_COLUMNS])
    return parsed.where(F.col("timestamp").isNotNull())


def redelivery_report(messages_per_partition: DataFrame, distinct_per_partition: DataFrame) -> DataFrame:
    """Messages, distinct (key, payload) pairs and redeliveries per partition."""
    joined = messages_per_partition.join(distinct_per_partition, "partition", "full")
    return joined.select(
        "partition",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("distinct_messages", F.lit(0)).alias("distinct_messages"),
        (F.coalesce("messages", F.lit(0)) - F.coalesce("distinct_messages", F.lit(0))).alias("redelivered"),
    )


def message_lags(messages: DataFrame) -> DataFrame:
    """Arrival hour and lag (broker second minus event second) per message
    whose first field is a usable timestamp."""
    first = first_field_unquoted(F.col("payload"), 0)
    ts = F.when(is_integer_text(first), first.try_cast("bigint"))
    arrived = epoch_seconds("broker_time")
    return messages.where(F.col("payload").isNotNull()).select(
        bucket_start(arrived, HOUR).alias("broker_hour_start"), (arrived - ts).alias("lag")
    ).where(F.col("lag").isNotNull())


# Relative rank error of the lag quantiles: 1 / accuracy.
LAG_QUANTILE_ACCURACY = 10000


def lag_percentiles(lags: DataFrame) -> DataFrame:
    """Per arrival hour: messages, median and 99th percentile lag (approximate,
    from a mergeable quantile summary) and the exact worst lag."""
    agg = lags.groupBy("broker_hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag", [0.5, 0.99], LAG_QUANTILE_ACCURACY).alias("_q"),
        F.max("lag").alias("max_lag"),
    )
    return agg.select(
        hour_start_label("broker_hour_start").alias("broker_hour"),
        "messages",
        F.col("_q")[0].alias("p50_lag"),
        F.col("_q")[1].alias("p99_lag"),
        "max_lag",
    )


def late_drop_report(
    messages: DataFrame, delay_seconds: int = 600, trigger_seconds: int = 60
) -> DataFrame:
    """Events a watermarked aggregation over event time would drop as too late.

    Micro-batches are modelled as trigger intervals of broker time. The
    watermark in force for a batch is the largest event time seen in all
    earlier batches minus the allowed delay; an event is dropped once its hour
    has ended by then. The running maximum is taken over the small per-interval table,
    so no step orders the messages themselves. One row per UTC hour of event
    time: events, dropped events and their share.
    """
    events = feed_events(messages).select(
        "timestamp", bucket_start(epoch_seconds("broker_time"), trigger_seconds).alias("_batch")
    )
    per_batch = events.groupBy("_batch").agg(F.max("timestamp").alias("_max_ts"))
    # One row per trigger interval: the table grows with time, not with data.
    w = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("_batch", (F.max("_max_ts").over(w) - delay_seconds).alias("_watermark"))
    classified = events.join(marks, "_batch", "left")
    # An event still counts while its hour is open, however old it is.
    dropped = F.coalesce(bucket_start("timestamp", HOUR) + HOUR <= F.col("_watermark"), F.lit(False))
    agg = classified.groupBy(bucket_start("timestamp", HOUR).alias("_h")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(dropped).alias("dropped_late")
    )
    return agg.select(
        hour_start_label("_h").alias("event_hour"),
        "events",
        "dropped_late",
        (F.col("dropped_late") / F.col("events")).alias("dropped_share"),
    )


# DuckDB statements stating what the feed reports return, over a view
# ``event_messages``. ``m`` splits each payload like a landing line.
MESSAGE_FIELDS_SQL = """
m AS (
  SELECT *, len(f) AS nf,
         regexp_replace(f[1], '^"([\\s\\S]*)"$', '\\1') AS f1, regexp_replace(f[2], '^"([\\s\\S]*)"$', '\\1') AS f2,
         regexp_replace(f[3], '^"([\\s\\S]*)"$', '\\1') AS f3, regexp_replace(f[4], '^"([\\s\\S]*)"$', '\\1') AS f4,
         regexp_replace(f[5], '^"([\\s\\S]*)"$', '\\1') AS f5, regexp_replace(f[6], '^"([\\s\\S]*)"$', '\\1') AS f6
  FROM (SELECT *, list_transform(
           string_split(array_to_string(list_transform(string_split(payload, '"'),
             lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(65535)) ELSE p END), '"'), ','),
           lambda x: replace(x, chr(65535), ',')) AS f
        FROM event_messages))"""

PARSE_MESSAGES_SQL = (
    "WITH " + MESSAGE_FIELDS_SQL + """
SELECT "partition", "offset", broker_time,
       CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS "timestamp",
       CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS event_type,
       NULLIF(f3, '') AS banner_id, NULLIF(f4, '') AS placement_id, NULLIF(f5, '') AS page_id, NULLIF(f6, '') AS user_id
FROM m WHERE payload IS NOT NULL
"""
)

STREAM_QUARANTINE_SQL = (
    "WITH " + MESSAGE_FIELDS_SQL + """
SELECT "partition", "offset", payload, reason FROM (
  SELECT *, CASE WHEN payload IS NULL THEN 'null' WHEN payload = '' THEN 'empty' WHEN nf <> 6 THEN 'field_count'
                 WHEN f1 <> '' AND NOT regexp_full_match(f1, '-?[0-9]+') THEN 'timestamp'
                 WHEN f2 <> '' AND NOT regexp_full_match(f2, '-?[0-9]+') THEN 'event_type' END AS reason
  FROM m) WHERE reason IS NOT NULL
"""
)

STREAM_OFFSET_GAPS_SQL = """
SELECT "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset, COUNT(*) AS messages,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing_offsets
FROM event_messages GROUP BY "partition"
"""

STREAM_REDELIVERY_SQL = """
SELECT "partition", COUNT(*) AS messages, COUNT(DISTINCT (msg_key, payload)) AS distinct_messages,
       COUNT(*) - COUNT(DISTINCT (msg_key, payload)) AS redelivered
FROM event_messages GROUP BY "partition"
"""

# The late-drop model with a 10-minute delay and 1-minute trigger intervals.
LATE_DROP_REPORT_SQL = (
    "WITH parsed AS ("
    + PARSE_MESSAGES_SQL
    + """),
ev AS (
  SELECT "timestamp" AS ts, s - (((s % 60) + 60) % 60) AS b
  FROM (SELECT "timestamp", CAST(floor(epoch(broker_time)) AS BIGINT) AS s FROM parsed WHERE "timestamp" IS NOT NULL)),
marks AS (
  SELECT b, MAX(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS wm
  FROM (SELECT b, MAX(ts) AS mx FROM ev GROUP BY b))
SELECT strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:00:00') AS event_hour,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE h + 3600 <= wm) AS dropped_late,
       CAST(COUNT(*) FILTER (WHERE h + 3600 <= wm) AS DOUBLE) / COUNT(*) AS dropped_share
FROM (SELECT ev.ts, ev.ts - (((ev.ts % 3600) + 3600) % 3600) AS h, marks.wm FROM ev JOIN marks USING (b))
GROUP BY h
"""
)
