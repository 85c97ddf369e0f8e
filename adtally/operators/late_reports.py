"""Daily reports that hourly files landed too late for.

A daily report covers the files delivered when it ran. Files of its day that
land afterwards are missing from its figures until it is rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.timecols import ntz_epoch_seconds
from adtally.operators.delivery import classify_files
from adtally.operators.file_profile import parts_of
from adtally.schema import DAILY, GROUPING_FIELDS, SUCCESS

LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def _time(text: str) -> Column:
    """A log time as TIMESTAMP_NTZ, NULL when unreadable; short, as joins repeat it in their filters."""
    return F.when(F.col(text).rlike(LOG_TIME_PATTERN), F.col(text).try_cast("timestamp_ntz"))


def latest_daily_reports(records: DataFrame, grouping_fields: tuple[str, ...], clock_ahead_seconds: int) -> DataFrame:
    """The last successful daily report per folder, day and grouping field.

    A report covers the day it names or the day before its log time, whichever
    is earlier, since some records name the day of the run. ``reported_at`` is
    the log time with the runner's lead over UTC taken off.
    Records with an unreadable time or without a folder are left out.
    """
    reports = records.where(
        (F.col("batch_type") == DAILY)
        & (F.col("status") == SUCCESS)
        & F.col("input_path").isNotNull()
        & F.col("grouping_id").isin(*grouping_fields)
    ).select(
        F.col("input_path").alias("input_folder"),
        "grouping_id",
        "log_timestamp",
        (_time("log_timestamp") - F.make_dt_interval(secs=F.lit(clock_ahead_seconds))).alias("reported_at"),
        _time("batch_timestamp").alias("_named"),
    )
    day = F.least(F.to_date("_named"), F.date_sub(F.to_date("reported_at"), 1))
    dated = reports.where("reported_at IS NOT NULL AND _named IS NOT NULL").withColumn("date", day.cast("string"))
    return dated.groupBy("input_folder", "date", "grouping_id").agg(
        F.max("log_timestamp").alias("log_timestamp"), F.max("reported_at").alias("reported_at")
    )


def _files_of_reports(listing: DataFrame, reports: DataFrame) -> DataFrame:
    """Hourly files of each report's folder and day; ``late`` if they landed after it."""
    files = classify_files(listing).where("is_batch").withColumn("date", F.substring("file_name", 1, 10))
    return files.join(reports, ["input_folder", "date"]).withColumn(
        "late", F.unix_micros("modified_at") > ntz_epoch_seconds("reported_at") * 1_000_000
    )


def late_daily_reports(
    listing: DataFrame,
    records: DataFrame,
    grouping_fields: tuple[str, ...] = GROUPING_FIELDS,
    clock_ahead_seconds: int = 3600,
) -> DataFrame:
    """Daily reports with hourly files of their day that landed after them, and how many."""
    reports = latest_daily_reports(records, grouping_fields, clock_ahead_seconds)
    late = _files_of_reports(listing, reports).where("late")
    return late.groupBy("input_folder", "date", "grouping_id", "log_timestamp").agg(F.count(F.lit(1)).alias("late_files"))


def daily_report_corrections(
    events: DataFrame, listing: DataFrame, records: DataFrame, key: str = "placement_id", clock_ahead_seconds: int = 3600
) -> DataFrame:
    """Daily figures as reported next to those over all files, where they differ.

    Only events of days with late files are read further than the join. Rows
    are combined per user first, so a day with one busy key spreads over its
    users, and both user counts come from one pass. The number of parts for both
    steps grows with the events, so that a task's memory does not.
    """
    files = _files_of_reports(listing, latest_daily_reports(records, (key,), clock_ahead_seconds))
    changed = files.where("late").select("input_folder", "date").distinct()
    files = files.join(changed, ["input_folder", "date"], "left_semi")
    parts, user = parts_of(events), ["input_folder", "date", key, "user_id"]
    rows = events.repartition(parts, "source_file").join(files.select(F.col("path").alias("source_file"), "input_folder", "date", "late"), "source_file")
    on_time = ~F.col("late")
    per_user = rows.repartition(parts, *user).groupBy(*user).agg(
        F.count_if(on_time).alias("reported"),
        F.count_if(on_time & (F.col("event_type") == 0)).alias("reported_views"),
        F.count_if(F.col("event_type") == 0).alias("actual_views"),
        F.sum(F.when(on_time, F.col("event_type"))).alias("reported_clicks"),
        F.sum("event_type").alias("actual_clicks"),
    )
    figures = per_user.groupBy("input_folder", "date", key).agg(
        F.sum("reported").alias("reported"),
        *[F.sum(c).alias(c) for c in ("reported_views", "actual_views", "reported_clicks", "actual_clicks")],
        F.count_if(F.col("user_id").isNotNull() & (F.col("reported") > 0)).alias("reported_users"),
        F.count("user_id").alias("actual_users"),
    )
    # A key without events at the time of the report was not in it.
    for c in ("reported_views", "reported_users"):
        figures = figures.withColumn(c, F.when(F.col("reported") > 0, F.col(c)))
    pairs = [(f"reported_{c}", f"actual_{c}") for c in ("views", "clicks", "users")]
    same = F.lit(True)
    for reported, actual in pairs:
        same = same & F.col(reported).eqNullSafe(F.col(actual))
    return figures.where(~same).select("input_folder", "date", key, *[c for pair in pairs for c in pair])


# DuckDB statements stating what these return, over ``ad_events``,
# ``batch_files`` and ``run_log``, for a clock one hour ahead of UTC.
_REPORTED_FILES_SQL = """
WITH runs AS (
  SELECT input_path AS input_folder, grouping_id, log_timestamp,
         try_strptime(log_timestamp, '%Y-%m-%dT%H:%M:%S') - INTERVAL 1 HOUR AS done,
         try_strptime(batch_timestamp, '%Y-%m-%dT%H:%M:%S') AS named
  FROM run_log WHERE batch_type = 'daily' AND status = 'SUCCESS' AND input_path IS NOT NULL
    AND grouping_id IN ('placement_id', 'page_id')),
reports AS (
  SELECT input_folder, strftime(least(named, done - INTERVAL 1 DAY), '%Y-%m-%d') AS "date", grouping_id,
         MAX(log_timestamp) AS log_timestamp, MAX(done) AS done
  FROM runs WHERE done IS NOT NULL AND named IS NOT NULL GROUP BY 1, 2, 3),
files AS (
  SELECT r.*, b.path, epoch_us(b.modified_at) > epoch_us(r.done) AS late
  FROM reports r JOIN batch_files b
    ON regexp_extract(b.path, '^(.*)/[^/]*$', 1) = r.input_folder AND substr(b.file_name, 1, 10) = r."date"
   AND regexp_full_match(b.file_name, '\\d{4}-\\d{2}-\\d{2}_([01]\\d|2[0-3])-00-00_sample_data\\.csv'))
"""

LATE_DAILY_REPORTS_SQL = (
    _REPORTED_FILES_SQL
    + """SELECT input_folder, "date", grouping_id, log_timestamp, COUNT(*) AS late_files
FROM files WHERE late GROUP BY ALL
"""
)

DAILY_REPORT_CORRECTIONS_SQL = (
    _REPORTED_FILES_SQL
    + """, figures AS (
  SELECT input_folder, "date", placement_id,
         CASE WHEN bool_or(NOT late) THEN COUNT(*) FILTER (WHERE event_type = 0 AND NOT late) END AS reported_views,
         COUNT(*) FILTER (WHERE event_type = 0) AS actual_views,
         CAST(SUM(event_type) FILTER (WHERE NOT late) AS BIGINT) AS reported_clicks,
         CAST(SUM(event_type) AS BIGINT) AS actual_clicks,
         CASE WHEN bool_or(NOT late) THEN COUNT(DISTINCT user_id) FILTER (WHERE NOT late) END AS reported_users,
         COUNT(DISTINCT user_id) AS actual_users
  FROM files JOIN ad_events ON source_file = path WHERE grouping_id = 'placement_id' GROUP BY 1, 2, 3)
SELECT * FROM figures
WHERE reported_views IS DISTINCT FROM actual_views OR reported_clicks IS DISTINCT FROM actual_clicks
   OR reported_users IS DISTINCT FROM actual_users
"""
)
