"""Delivery checks over a listing of the hourly batch folders.

The listing (path, file_name, size_bytes, modified_at) is the source of truth
for what arrived: empty and header-only files produce no event rows, so
deliveries cannot be read off the events. Expected hours per folder are
generated with ``sequence`` and ``explode`` inside each folder's row, not by
joining a calendar to every folder, and missing ones are found with an
anti-join on (folder, hour).
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.batchnames import batch_hour, batch_name_for_hour, folder_of
from adtally.functions.timecols import DAY, HOUR, hour_start_label, utc_date_label

# The hourly job starts 5 seconds after its hour ends and retries 10 times,
# 15 seconds apart: a file landing later than this misses its run.
JOB_START_DELAY_SECONDS = 5
JOB_RETRIES = 10
JOB_RETRY_INTERVAL_SECONDS = 15
RETRY_DEADLINE_SECONDS = JOB_START_DELAY_SECONDS + JOB_RETRIES * JOB_RETRY_INTERVAL_SECONDS



def epoch_of(text: str) -> int:
    """Epoch seconds of an ISO hour or day written in UTC."""
    if len(text) == 10:
        d = date.fromisoformat(text)
        return int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp())
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def classify_files(listing: DataFrame) -> DataFrame:
    """Listing plus folder, batch hour (epoch seconds, NULL when not a valid
    batch name) and validity flag."""
    return listing.select(
        "*",
        folder_of("path").alias("input_folder"),
        batch_hour("file_name").alias("batch_hour"),
    ).withColumn("is_batch", F.col("batch_hour").isNotNull())


def batch_file_catalog(listing: DataFrame) -> DataFrame:
    """Every listed file with its folder, validity, batch hour and emptiness."""
    c = classify_files(listing)
    return c.select(
        "path",
        "input_folder",
        "is_batch",
        hour_start_label("batch_hour").alias("batch_timestamp"),
        (F.col("size_bytes") == 0).alias("is_empty"),
        "modified_at",
    )


def delivered_hours(listing: DataFrame) -> DataFrame:
    """Distinct (folder, hour) pairs holding a valid batch, any size or arrival."""
    c = classify_files(listing).where(F.col("is_batch"))
    return c.select("input_folder", "batch_hour").distinct()


def feed_folders(listing: DataFrame) -> DataFrame:
    """Folders holding at least one valid batch."""
    return classify_files(listing).where(F.col("is_batch")).select("input_folder").distinct()


def missing_batches(listing: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Every (folder, hour) from ``first_hour`` to ``last_hour`` (inclusive,
    ``yyyy-MM-ddTHH:00:00`` UTC) without a valid batch, with the path the
    batch was expected at."""
    lo, hi = epoch_of(first_hour), epoch_of(last_hour)
    expected = feed_folders(listing).select(
        "input_folder",
        F.explode(F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"), F.lit(HOUR).cast("bigint"))).alias(
            "batch_hour"
        ),
    )
    missing = expected.join(delivered_hours(listing), ["input_folder", "batch_hour"], "left_anti")
    return missing.select(
        "input_folder",
        hour_start_label("batch_hour").alias("batch_timestamp"),
        F.concat(F.col("input_folder"), F.lit("/"), batch_name_for_hour("batch_hour")).alias("expected_path"),
    )


def daily_completeness(listing: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per folder and day of the span: delivered batch hours, and a warning
    when the day does not hold all 24."""
    lo, hi = epoch_of(first_day), epoch_of(last_day)
    expected = feed_folders(listing).select(
        "input_folder",
        F.explode(F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"), F.lit(DAY).cast("bigint"))).alias(
            "_day"
        ),
    )
    found = (
        delivered_hours(listing)
        .withColumn("_day", F.col("batch_hour") - F.pmod("batch_hour", F.lit(DAY)))
        .groupBy("input_folder", "_day")
        .agg(F.count(F.lit(1)).alias("batch_files_found"))
    )
    out = expected.join(found, ["input_folder", "_day"], "left").withColumn(
        "batch_files_found", F.coalesce(F.col("batch_files_found"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "input_folder",
        utc_date_label("_day").alias("date"),
        "batch_files_found",
        F.when(F.col("batch_files_found") != 24, "WARNING").otherwise("OK").alias("status"),
        F.concat(F.col("batch_files_found").cast("string"), F.lit("/24 batch files found")).alias("message"),
    )


def late_batch_deliveries(listing: DataFrame) -> DataFrame:
    """Valid batches that landed after the hourly job's last retry."""
    c = classify_files(listing).where(F.col("is_batch"))
    hour_end = F.col("batch_hour") + HOUR
    landed_us = F.unix_micros("modified_at")
    late = c.where(landed_us > (hour_end + RETRY_DEADLINE_SECONDS) * 1_000_000)
    return late.select(
        "path",
        hour_start_label("batch_hour").alias("batch_timestamp"),
        "modified_at",
        F.floor((landed_us - hour_end * 1_000_000) / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def stray_files(listing: DataFrame) -> DataFrame:
    """Listed files that are not valid batches, with what kind they are."""
    c = classify_files(listing).where(~F.col("is_batch"))
    name = F.col("file_name")
    reason = (
        F.when(name.startswith("."), "hidden")
        .when(name.startswith("_"), "marker")
        .when(F.lower(name).endswith(".txt"), "text")
        .otherwise("misnamed")
    )
    return c.select("path", reason.alias("reason"), "size_bytes")


def batches_without_rows(listing: DataFrame, events: DataFrame) -> DataFrame:
    """Valid batches that contributed no event row: empty, header-only or unread."""
    c = classify_files(listing).where(F.col("is_batch"))
    read = events.select(F.col("source_file").alias("path")).distinct()
    return c.join(read, "path", "left_anti").select(
        "path", hour_start_label("batch_hour").alias("batch_timestamp"), "size_bytes"
    )


# DuckDB statements stating what the delivery checks return, over a view
# ``batch_files`` (and ``ad_events``). ``valid`` holds the valid batches with
# their folder and hour in epoch seconds. The span checked is 2024-03-04T00
# to 2024-03-17T23 UTC: epoch seconds 1709510400 to 1710716400 (hours) and
# 1709510400 to 1710633600 (days).
VALID_BATCHES_SQL = """
valid AS (
  SELECT path, file_name, size_bytes, modified_at,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS input_folder,
         epoch(CAST(d AS TIMESTAMP))::BIGINT + CAST(hh AS BIGINT) * 3600 AS batch_hour
  FROM (SELECT *, try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS d, substr(file_name, 12, 2) AS hh
        FROM batch_files
        WHERE regexp_full_match(file_name, '\\d{4}-\\d{2}-\\d{2}_\\d{2}-00-00_sample_data\\.csv'))
  WHERE d IS NOT NULL AND strftime(d, '%Y-%m-%d') = substr(file_name, 1, 10) AND CAST(hh AS INT) <= 23
)"""

BATCH_FILE_CATALOG_SQL = (
    "WITH " + VALID_BATCHES_SQL + """
SELECT b.path, regexp_extract(b.path, '^(.*)/[^/]*$', 1) AS input_folder, v.path IS NOT NULL AS is_batch,
       strftime(make_timestamp(v.batch_hour * 1000000), '%Y-%m-%dT%H:00:00') AS batch_timestamp,
       b.size_bytes = 0 AS is_empty, b.modified_at
FROM batch_files b LEFT JOIN valid v ON b.path = v.path
"""
)

MISSING_BATCHES_SQL = (
    "WITH " + VALID_BATCHES_SQL + """,
folders AS (SELECT DISTINCT input_folder FROM valid),
expected AS (SELECT input_folder, h AS batch_hour FROM folders, range(1709510400, 1710716400 + 1, 3600) t(h))
SELECT e.input_folder, strftime(make_timestamp(e.batch_hour * 1000000), '%Y-%m-%dT%H:00:00') AS batch_timestamp,
       e.input_folder || '/' || strftime(make_timestamp(e.batch_hour * 1000000), '%Y-%m-%d_%H-00-00') || '_sample_data.csv'
         AS expected_path
FROM expected e ANTI JOIN valid v ON e.input_folder = v.input_folder AND e.batch_hour = v.batch_hour
"""
)

DAILY_COMPLETENESS_SQL = (
    "WITH " + VALID_BATCHES_SQL + """,
folders AS (SELECT DISTINCT input_folder FROM valid),
expected AS (SELECT input_folder, d FROM folders, range(1709510400, 1710633600 + 1, 86400) t(d)),
found AS (SELECT input_folder, batch_hour - batch_hour % 86400 AS d, COUNT(DISTINCT batch_hour) AS n
          FROM valid GROUP BY 1, 2)
SELECT e.input_folder, strftime(make_timestamp(e.d * 1000000), '%Y-%m-%d') AS "date",
       COALESCE(n, 0) AS batch_files_found,
       CASE WHEN COALESCE(n, 0) <> 24 THEN 'WARNING' ELSE 'OK' END AS status,
       COALESCE(n, 0) || '/24 batch files found' AS message
FROM expected e LEFT JOIN found f ON e.input_folder = f.input_folder AND e.d = f.d
"""
)

LATE_BATCH_DELIVERIES_SQL = (
    "WITH " + VALID_BATCHES_SQL + """
SELECT path, strftime(make_timestamp(batch_hour * 1000000), '%Y-%m-%dT%H:00:00') AS batch_timestamp, modified_at,
       CAST(floor((epoch_us(modified_at) - (batch_hour + 3600) * 1000000) / 1000000) AS BIGINT) AS delay_seconds
FROM valid WHERE epoch_us(modified_at) > (batch_hour + 3600 + 155) * 1000000
"""
)

STRAY_FILES_SQL = (
    "WITH " + VALID_BATCHES_SQL + """
SELECT b.path,
       CASE WHEN starts_with(b.file_name, '.') THEN 'hidden'
            WHEN starts_with(b.file_name, '_') THEN 'marker'
            WHEN lower(b.file_name) LIKE '%.txt' THEN 'text'
            ELSE 'misnamed' END AS reason,
       b.size_bytes
FROM batch_files b ANTI JOIN valid v ON b.path = v.path
"""
)

BATCHES_WITHOUT_ROWS_SQL = (
    "WITH " + VALID_BATCHES_SQL + """
SELECT path, strftime(make_timestamp(batch_hour * 1000000), '%Y-%m-%dT%H:00:00') AS batch_timestamp, size_bytes
FROM valid WHERE path NOT IN (SELECT source_file FROM ad_events WHERE source_file IS NOT NULL)
"""
)
