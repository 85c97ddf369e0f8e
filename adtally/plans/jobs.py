"""The hourly and daily reporting jobs: check delivery, aggregate, write one
stats CSV per report, and append audit records.

One call runs every report of its kind at once: all hourly files (or all
folder days) are aggregated in one distributed job and written in one
distributed write, instead of one Spark application per file. Each report
still gets its own CSV file and its own audit record. Success is recorded
only after the write has committed; a failed write records an ERROR with the
failure text for every report of the run and re-raises.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.batchnames import folder_of, is_batch_name, last_segment
from adtally.operators import audit, delivery, late_reports
from adtally.operators.stats import clicks, distinct_users, views
from adtally.schema import (
    AUDIT_COLUMNS,
    DAILY,
    ERROR,
    EVENT_COLUMNS,
    GROUPING_FIELDS,
    HOURLY,
    SUCCESS,
    WARNING,
    check_grouping_field,
)
from adtally.sources.sinks import read_audit, write_audit, write_named_csv

HOURLY_STATS_COLUMNS = ["start_time_utc", "end_time_utc", "views", "clicks", "distinct_users"]
DAILY_STATS_COLUMNS = ["date", "n_views", "n_clicks", "distinct_users"]

# Feed names longer than this are shortened in the names of stats files, which
# most file systems limit to 255 bytes.
LONGEST_FEED_NAME = 50


def now_label(clock_ahead_seconds: int = 0) -> str:
    """Current time as an audit log time, by a clock that far ahead of UTC."""
    return (datetime.now(timezone.utc) + timedelta(seconds=clock_ahead_seconds)).strftime("%Y-%m-%dT%H:%M:%S")


# Which day a daily run reports, relative to the day of its run time.
DAY_CHOICES = {"yesterday": -1, "today": 0, "tomorrow": 1}


def day_to_report(run_time: str, choice: str = "yesterday") -> str:
    """The day (yyyy-MM-dd) a daily run at ``run_time`` (UTC, ISO) reports."""
    run_day = datetime.fromisoformat(run_time[:10]).date()
    return (run_day + timedelta(days=DAY_CHOICES[choice])).isoformat()


def hour_in_name(file: Column | str) -> Column:
    """``yyyy-MM-ddTHH`` from the path of a valid hourly batch."""
    name = last_segment(file)
    return F.concat(F.substring(name, 1, 10), F.lit("T"), F.substring(name, 12, 2))


def delivery_root(listing: DataFrame) -> str:
    """The folder that all feeds with hourly batches lie in.

    Relative paths are relative to it already, which gives the empty string.
    """
    folders = delivery.feed_folders(listing).where(F.col("input_folder").rlike("^(/|[A-Za-z][A-Za-z0-9+.-]*:)"))
    first, last = folders.agg(F.min("input_folder"), F.max("input_folder")).first()
    if first is None:
        return ""
    # What the first and the last in order have in common, all have.
    parts = first.split("/")
    common = parts[: next((k for k, (a, b) in enumerate(zip(parts, last.split("/"))) if a != b), None)]
    # A folder that holds batches itself is a feed, not what feeds lie in.
    return "/".join(common[:-1] if common == parts else common)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _stats_path(kind: str, key: str, folder: Column | str, label: Column | str, root: str) -> Column:
    """Where a report's CSV lies: named by its feed and period, in the folder
    that the feed has below ``root``, so that no two feeds share it."""
    folder = F.col(folder) if isinstance(folder, str) else folder

    def below(f: Column) -> Column:
        return F.when(F.startswith(f, F.lit(f"{root}/")), F.substring(f, F.lit(len(root) + 2), F.length(f))).otherwise(f)

    if root:
        folder = _once(folder, below)
    # Hadoop takes a colon in a name for the end of a scheme.
    plain = F.replace(F.replace(folder, F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A"))

    def above(parent: Column) -> Column:
        return F.when(parent != "", F.concat(F.ltrim(parent, F.lit("/")), F.lit("/"))).otherwise(F.lit(""))

    def short(feed: Column) -> Column:
        cut = F.concat(F.substring(feed, 1, LONGEST_FEED_NAME // 2), F.lit("-"), F.md5(feed))
        return F.when(F.length(feed) > LONGEST_FEED_NAME, cut).otherwise(feed)

    place = _once(plain, lambda p: F.concat(_once(folder_of(p), above), _once(last_segment(p), short)))
    return F.concat(F.lit(f"stats/{kind}/{key}/"), place, F.lit("_"), label, F.lit("_stats.csv"))


def hourly_stats_path(key: str, file: str = "source_file", root: str = "") -> Column:
    """Path of an hourly file's statistics below the output folder.

    ``root`` is the folder that the feeds lie in (see ``delivery_root``).
    """
    return _stats_path("hourly", key, folder_of(file), F.concat(hour_in_name(file), F.lit("-00-00")), root)


def _sorted_by_user(events: DataFrame, key: str) -> DataFrame:
    """Events with the user of the row before, ``_previous``, in each file and key's order of users.

    Within an hour nearly every row has a user of its own, so combining rows per
    user first would take a hash table as large as the input. A sort spills to
    disk instead, and moves the rows once, by file.
    """
    rows = events.select("source_file", key, "event_type", "user_id").repartition("source_file")
    users = Window.partitionBy("source_file", key).orderBy("user_id")
    return rows.withColumn("_previous", F.lag("user_id").over(users))


def hourly_report(events: DataFrame, key: str) -> DataFrame:
    """Per hourly file and key, pooled over the file whatever the event times,
    labelled with the hour in the file's name. Files without a valid batch
    name are left out (the stray-file report lists them)."""
    new_user = F.col("user_id").isNotNull() & ~F.col("_previous").eqNullSafe(F.col("user_id"))
    agg = _sorted_by_user(events, key).groupBy("source_file", key).agg(
        views().alias("views"), clicks().alias("clicks"), F.count_if(new_user).alias("distinct_users")
    )
    # The labels are the name's own text, so nothing is computed from it but its validity.
    # Spark tests that on every row, ahead of the grouping, which takes one pattern.
    hour = hour_in_name("source_file")
    return agg.where(is_batch_name(last_segment("source_file"))).select(
        "source_file",
        key,
        F.concat(hour, F.lit(":00:00")).alias("start_time_utc"),
        F.concat(hour, F.lit(":59:59")).alias("end_time_utc"),
        "views",
        "clicks",
        "distinct_users",
    )


def daily_report(events: DataFrame, key: str) -> DataFrame:
    """Per feed folder, day in the file names and key, pooled over the day's
    files; distinct users over the whole day. Files without a valid batch
    name are left out (the stray-file report lists them).

    Per row there is one pattern test and plain substring work: the day is
    the first ten characters of the file name, the folder everything before it.
    """
    name = F.substring_index("source_file", "/", -1)
    df = events.where(is_batch_name(name)).select(
        F.expr("substring(source_file, 1, length(source_file) - length(substring_index(source_file, '/', -1)) - 1)").alias(
            "input_folder"
        ),
        F.substring(name, 1, 10).alias("date"),
        key,
        "event_type",
        "user_id",
    )
    return df.groupBy("input_folder", "date", key).agg(
        views().alias("n_views"), clicks().alias("n_clicks"), distinct_users().alias("distinct_users")
    )


def audit_records(df: DataFrame, status, message, run_time, batch_type, key, batch_ts, input_path) -> DataFrame:
    """One audit record per row; values are constants or columns of ``df``."""
    values = [status, message, run_time, batch_type, key, batch_ts, input_path]
    return df.select(
        *[(v if isinstance(v, Column) else F.lit(v)).cast("string").alias(name) for v, name in zip(values, AUDIT_COLUMNS)]
    )


def log_missing_batches(missing: DataFrame, keys: tuple[str, ...], run_time: str, audit_path: str) -> None:
    """Append a not-found record per missing hourly batch and grouping field."""
    per_key = missing.withColumn("_key", F.explode(F.array(*[F.lit(k) for k in keys])))
    message = F.concat(F.lit("Batch file "), F.col("expected_path"), F.lit(" not found"))
    write_audit(
        audit_records(per_key, ERROR, message, run_time, HOURLY, F.col("_key"), F.col("batch_timestamp"), F.col("expected_path")),
        audit_path,
    )


def log_incomplete_days(days: DataFrame, run_time: str, audit_path: str) -> None:
    """Append a warning per folder and day that does not hold 24 batches."""
    short = days.where(F.col("batch_files_found") != 24)
    message = F.concat(F.col("batch_files_found"), F.lit("/24 batch files found"))
    batch_ts = F.concat(F.col("date"), F.lit("T00:00:00"))
    write_audit(audit_records(short, WARNING, message, run_time, DAILY, None, batch_ts, F.col("input_folder")), audit_path)


def run_hourly_job(
    spark: SparkSession,
    events: DataFrame,
    listing: DataFrame,
    key: str,
    out_root: str,
    audit_path: str,
    run_time: str | None = None,
    runs: DataFrame | None = None,
    check_span: tuple[str, str] | None = None,
    root: str | None = None,
    read_files: DataFrame | None = None,
) -> DataFrame:
    """Run the hourly report for every file in ``runs`` (``source_file``, files
    of the listing; default: every file holding events) and return the statistics.

    Missing hours of ``check_span`` (first and last hour, inclusive) are
    logged as not found first. Each file's stats go to ``hourly_stats_path``
    below ``out_root``, where ``root`` is the folder that the feeds lie in, by
    default the one that the listing shows. A file of ``runs`` without events gets
    a stats file with just the header, and a SUCCESS whatever its size.

    ``read_files`` (``source_file``) names the files that the events were read
    from (see ``tables.files_read``), by default all delivered ones. Another file
    gets an ERROR and stays pending, as it may have landed after the events were read.
    """
    check_grouping_field(key)
    run_time = run_time or now_label()
    if check_span is not None:
        log_missing_batches(delivery.missing_batches(listing, *check_span), (key,), run_time, audit_path)
    delivered = (
        delivery.classify_files(listing)
        .where("is_batch")
        .select(F.col("path").alias("source_file"))
    )
    root = delivery_root(listing) if root is None else root
    if runs is not None:
        delivered = delivered.join(runs, "source_file", "left_semi")
        events = events.join(runs, "source_file", "left_semi")
    label = F.concat(hour_in_name("source_file"), F.lit("-00-00"))
    batch_ts = F.concat(hour_in_name("source_file"), F.lit(":00:00"))
    try:
        report = hourly_report(events, key).checkpoint()
        finished = report.select("source_file").distinct()
        unread = None
        if runs is not None:
            finished = finished.union(delivered).distinct()
            if read_files is not None:
                unread = delivered.join(read_files.union(report.select("source_file")), "source_file", "left_anti")
                finished = finished.join(unread, "source_file", "left_anti")
        named = [df.withColumn("_file", hourly_stats_path(key, root=root)) for df in (report, finished)]
        write_named_csv(named[0], out_root, "_file", [key, *HOURLY_STATS_COLUMNS], names=named[1])
    except Exception:
        message = F.concat(F.lit("Hourly report for "), label, F.lit(": failed with traceback:\n" + traceback.format_exc()))
        write_audit(
            audit_records(delivered, ERROR, message, run_time, HOURLY, key, batch_ts, F.col("source_file")),
            audit_path,
        )
        raise
    outcomes = [(finished, SUCCESS, ": DONE")]
    if unread is not None:
        outcomes.append((unread, ERROR, ": failed, the file was not read"))
    records = [
        audit_records(files, status, F.concat(F.lit("Hourly report for "), label, F.lit(outcome)), run_time, HOURLY, key, batch_ts, F.col("source_file"))
        for files, status, outcome in outcomes
    ]
    write_audit(reduce(DataFrame.unionByName, records), audit_path)
    return report


def run_daily_job(
    spark: SparkSession,
    events: DataFrame,
    listing: DataFrame,
    key: str,
    out_root: str,
    audit_path: str,
    run_time: str | None = None,
    check_span: tuple[str, str] | None = None,
    days: list[str] | None = None,
    runs: DataFrame | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run the daily report for every feed folder and file day with events.

    A folder day of ``check_span`` or of the listing that holds other than 24
    valid hourly batches gets a completeness WARNING, and its report still
    runs. ``days`` (yyyy-MM-dd, e.g. from ``day_to_report``) limits the run
    to those file days, ``runs`` to its folders and days (``input_folder``,
    ``date``). Stats go to ``out_root/stats/daily/<key>/``, in a file named by
    feed and day, below ``root`` as in the hourly job. A day of ``runs`` whose
    files hold no events gets a file with just the header and a SUCCESS as well.
    """
    check_grouping_field(key)
    run_time = run_time or now_label()
    root = delivery_root(listing) if root is None else root
    files = (
        delivery.classify_files(listing)
        .where("is_batch")
        .select(F.col("path").alias("source_file"), "input_folder", "batch_hour", F.substring("file_name", 1, 10).alias("date"))
    )
    if days is not None:
        events = events.where(F.substring(F.substring_index("source_file", "/", -1), 1, 10).isin(*days))
        files = files.where(F.col("date").isin(*days))
    if runs is not None:
        files = files.join(runs, ["input_folder", "date"], "left_semi")
        events = events.join(files, "source_file", "left_semi")
    found = files.groupBy("input_folder", "date").agg(F.count_distinct("batch_hour").alias("batch_files_found"))
    checked = found
    if check_span is not None:
        # Days of the span count whether or not anything was delivered.
        span = delivery.daily_completeness(listing, *check_span).select(*found.columns)
        checked = found.unionByName(span if days is None else span.where(F.col("date").isin(*days))).distinct()
    log_incomplete_days(checked, run_time, audit_path)

    def record(df: DataFrame, status: str, outcome: str) -> DataFrame:
        message = F.concat(F.lit("Daily report for "), F.col("date"), F.lit(outcome))
        batch_ts = F.concat(F.col("date"), F.lit("T00:00:00"))
        return audit_records(df, status, message, run_time, DAILY, key, batch_ts, F.col("input_folder"))

    try:
        report = daily_report(events, key).checkpoint()
        finished = report.select("input_folder", "date").distinct()
        if runs is not None:
            finished = finished.union(found.select("input_folder", "date")).distinct()
        named = [df.withColumn("_file", _stats_path("daily", key, "input_folder", F.col("date"), root)) for df in (report, finished)]
        write_named_csv(named[0], out_root, "_file", [key, *DAILY_STATS_COLUMNS], names=named[1])
    except Exception:
        write_audit(record(found, ERROR, ": failed with traceback:\n" + traceback.format_exc()), audit_path)
        raise
    write_audit(record(finished, SUCCESS, ": DONE"), audit_path)
    return report


def catch_up_hourly(
    spark: SparkSession,
    events: DataFrame,
    listing: DataFrame,
    out_root: str,
    audit_path: str,
    run_time: str | None = None,
    records: DataFrame | None = None,
    read_files: DataFrame | None = None,
) -> DataFrame:
    """Rerun the hourly report for every delivered file and grouping field
    whose last logged outcome is not a success; returns the pairs rerun.

    ``records`` is the log so far, by default what ``audit_path`` holds. The
    pending list is checkpointed before the reruns append to the log it was
    computed from. Files missing in ``read_files``, where that is given, stay pending.
    """
    run_time = run_time or now_label()
    records = read_audit(spark, audit_path) if records is None else records
    pending = audit.hourly_catchup(listing, records).checkpoint()
    for key in GROUPING_FIELDS:
        runs = pending.where(F.col("grouping_id") == key).select(F.col("input_path").alias("source_file"))
        run_hourly_job(spark, events, listing, key, out_root, audit_path, run_time, runs=runs, read_files=read_files)
    return pending


def rerun_late_daily(
    spark: SparkSession,
    events: DataFrame,
    listing: DataFrame,
    out_root: str,
    audit_path: str,
    records: DataFrame | None = None,
    clock_ahead_seconds: int = 3600,
) -> DataFrame:
    """Rerun every daily report that misses hourly files which landed after it
    was logged; returns those reports (see ``late_reports.late_daily_reports``).

    ``records`` is the log so far, by default what ``audit_path`` holds. Log
    times are written by the runner's clock, ``clock_ahead_seconds`` ahead of UTC.
    """
    records = read_audit(spark, audit_path) if records is None else records
    late = late_reports.late_daily_reports(listing, records, clock_ahead_seconds=clock_ahead_seconds).checkpoint()
    for key in GROUPING_FIELDS:
        runs = late.where(F.col("grouping_id") == key).select("input_folder", "date")
        run_daily_job(spark, events, listing, key, out_root, audit_path, now_label(clock_ahead_seconds), runs=runs)
    return late


# DuckDB statements stating what the jobs return, over ``ad_events``.
# ``{key}`` is the grouping field.
HOURLY_JOB_SQL = """
SELECT source_file, {key},
       strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:00:00') AS start_time_utc,
       strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:59:59') AS end_time_utc,
       views, clicks, distinct_users
FROM (SELECT source_file, {key},
             epoch(strptime(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}}_\\d{{2}})-00-00_sample_data\\.csv$', 1),
                            '%Y-%m-%d_%H'))::BIGINT AS h,
             COUNT(*) FILTER (WHERE event_type = 0) AS views,
             CAST(SUM(event_type) AS BIGINT) AS clicks,
             COUNT(DISTINCT user_id) AS distinct_users
      FROM ad_events GROUP BY source_file, {key})
"""

DAILY_JOB_SQL = """
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS input_folder,
       substr(regexp_extract(source_file, '([^/]*)$', 1), 1, 10) AS "date",
       {key},
       COUNT(*) FILTER (WHERE event_type = 0) AS n_views,
       CAST(SUM(event_type) AS BIGINT) AS n_clicks,
       COUNT(DISTINCT user_id) AS distinct_users
FROM ad_events GROUP BY 1, 2, 3
"""
