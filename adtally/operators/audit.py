"""The run audit log as a table: loading, monitoring and cross-checks.

Runs append JSON-lines records (status, message, log_timestamp, batch_type,
grouping_id, batch_timestamp, input_path). These operators read them back as
a typed table and answer operational questions about the reporting jobs.
"Latest record" questions are answered with aggregates over ordered structs
(``max_by`` / ``max(struct)``), which combine map-side, instead of a window
that would sort every record of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.batchnames import batch_hour, folder_of, last_segment
from adtally.functions.timecols import (
    DAY,
    day_start_label,
    file_hour_label,
    hour_start_label,
    ntz_epoch_seconds,
    utc_date_label,
)
from adtally.operators.delivery import (
    VALID_BATCHES_SQL,
    classify_files,
    daily_completeness,
    missing_batches,
)
from adtally.schema import AUDIT_COLUMNS, DAILY, ERROR, GROUPING_FIELDS, HOURLY, SUCCESS, WARNING

# Statuses by precedence when records of one run tie on log time.
FAILURES = ("ERROR", "FAILED")
STATUS_PRECEDENCE = ["FAILED", "ERROR", "WARNING", "INFO", "SUCCESS"]

# Record texts the jobs write.
HOURLY_DONE = "Hourly report for {}: DONE"
DAILY_DONE = "Daily report for {}: DONE"
NOT_FOUND = "Batch file {} not found"

_LOG_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\z"


def parse_log_time(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as TIMESTAMP_NTZ; NULL when not that form or
    not a real time. Built from its parts, so the session zone plays no part."""
    t = F.col(text) if isinstance(text, str) else text
    parts = [F.regexp_extract(t, _LOG_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    ok = t.rlike(_LOG_TIME_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def audit_table(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed audit table: log and batch times parsed, the string ``null``
    grouping field read as NULL, and failures flagged. Columns in ``keep``
    are passed through after the table's own."""
    g = F.col("grouping_id")
    return records.select(
        "status",
        "message",
        parse_log_time("log_timestamp").alias("log_time"),
        "batch_type",
        F.when(g == "null", F.lit(None).cast("string")).otherwise(g).alias("grouping_id"),
        parse_log_time("batch_timestamp").alias("batch_time"),
        "input_path",
        F.coalesce(F.col("status").isin("ERROR", "FAILED"), F.lit(False)).alias("is_failure"),
        *keep,
    )


def _status_rank(status: Column) -> Column:
    rank = F.lit(len(STATUS_PRECEDENCE))
    for i, s in reversed(list(enumerate(STATUS_PRECEDENCE))):
        rank = F.when(status == s, F.lit(i)).otherwise(rank)
    return rank


def latest_batch_status(records: DataFrame) -> DataFrame:
    """Latest outcome per (batch type, grouping field, batch time, input).

    Two combining aggregations: first per run and log time, keeping the
    record that wins a tie by status precedence; then per run, keeping the
    latest log time.
    """
    run = ["batch_type", "grouping_id", "batch_timestamp", "input_path"]
    per_time = records.groupBy(*run, "log_timestamp").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(_status_rank(F.col("status")).alias("r"), F.col("status").alias("s"))).alias("_best"),
    )
    return per_time.groupBy(*run).agg(
        F.max_by(F.col("_best.s"), F.col("log_timestamp")).alias("latest_status"),
        F.max("log_timestamp").alias("latest_log_timestamp"),
        F.sum("_n").cast("bigint").alias("records"),
    ).select(*run, "latest_status", "latest_log_timestamp", "records")


def conflicting_outcomes(records: DataFrame) -> DataFrame:
    """Hourly runs logged as both succeeded and failed, and how they ended."""
    hourly = records.where((F.col("batch_type") == HOURLY) & F.col("input_path").isNotNull())
    success = F.col("status") == SUCCESS
    failure = (F.col("status") == ERROR) & F.col("message").startswith("Hourly report for")
    outcomes = hourly.where(success | failure).withColumn("_fail", failure)
    agg = outcomes.groupBy("input_path", "grouping_id").agg(
        F.count_if(~F.col("_fail")).alias("successes"),
        F.count_if(F.col("_fail")).alias("failures"),
        F.min("batch_timestamp").alias("batch_timestamp"),
        F.max(F.struct("log_timestamp", "_fail")).alias("_last"),
    )
    return agg.where((F.col("successes") > 0) & (F.col("failures") > 0)).select(
        "input_path",
        "grouping_id",
        "batch_timestamp",
        "successes",
        "failures",
        F.when(F.col("_last._fail"), ERROR).otherwise(SUCCESS).alias("final_status"),
    )


def retry_counts(records: DataFrame) -> DataFrame:
    """Per hourly file and grouping field: not-found retries, and whether a
    success was logged after the last of them."""
    hourly = records.where(F.col("batch_type") == HOURLY)
    path = F.regexp_extract(F.col("message"), r"(?s)^Batch file (.*) not found\z", 1)
    not_found = hourly.where(
        (F.col("status") == ERROR) & F.col("message").rlike(r"(?s)^Batch file .* not found\z")
    ).select(path.alias("path"), "grouping_id", "log_timestamp")
    retries = not_found.groupBy("path", "grouping_id").agg(
        F.count(F.lit(1)).alias("not_found_errors"), F.max("log_timestamp").alias("_last_retry")
    )
    successes = (
        hourly.where((F.col("status") == SUCCESS) & F.col("input_path").isNotNull())
        .groupBy(F.col("input_path").alias("path"), F.col("grouping_id").alias("_g"))
        .agg(F.max("log_timestamp").alias("_last_success"))
    )
    joined = retries.join(
        successes,
        (retries["path"] == successes["path"]) & retries["grouping_id"].eqNullSafe(successes["_g"]),
        "left",
    )
    return joined.select(
        retries["path"],
        retries["grouping_id"],
        "not_found_errors",
        F.coalesce(F.col("_last_success") > F.col("_last_retry"), F.lit(False)).alias("succeeded_later"),
    )


def audit_status_summary(records: DataFrame) -> DataFrame:
    """Records per logged day, batch type and status."""
    return records.groupBy(
        F.substring("log_timestamp", 1, 10).alias("log_date"), "batch_type", "status"
    ).agg(F.count(F.lit(1)).alias("records"))


def daily_warning_counts(records: DataFrame) -> DataFrame:
    """File counts reported by daily completeness warnings."""
    pattern = r"^(\d+)/24 batch files found\z"
    w = records.where(
        (F.col("status") == WARNING) & (F.col("batch_type") == DAILY) & F.col("message").rlike(pattern)
    )
    return w.groupBy(
        "input_path",
        "batch_timestamp",
        F.regexp_extract("message", pattern, 1).try_cast("bigint").alias("files_found"),
    ).agg(F.count(F.lit(1)).alias("records"))


def audit_listing_mismatch(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Valid batches no hourly record mentions, and hourly successes for
    files the listing does not hold."""
    valid = classify_files(listing).where(F.col("is_batch")).select("path")
    hourly = records.where(F.col("batch_type") == HOURLY)
    logged = hourly.where(F.col("input_path").isNotNull()).select(F.col("input_path").alias("path")).distinct()
    listed_not_logged = valid.join(logged, "path", "left_anti").withColumn("issue", F.lit("listed_not_logged"))
    succeeded = (
        hourly.where((F.col("status") == SUCCESS) & F.col("input_path").isNotNull())
        .select(F.col("input_path").alias("path"))
        .distinct()
    )
    logged_not_listed = succeeded.join(listing.select("path"), "path", "left_anti").withColumn(
        "issue", F.lit("logged_not_listed")
    )
    return listed_not_logged.unionByName(logged_not_listed)


def _record(status, message, log_ts, batch_type, grouping, batch_ts, input_path) -> list[Column]:
    vals = [status, message, log_ts, batch_type, grouping, batch_ts, input_path]
    return [
        (v if isinstance(v, Column) else F.lit(v)).cast("string").alias(n) for v, n in zip(vals, AUDIT_COLUMNS)
    ]


def run_audit_records(
    events: DataFrame,
    listing: DataFrame,
    run_time: str,
    first_hour: str,
    last_hour: str,
    grouping_fields: tuple[str, ...] = GROUPING_FIELDS,
) -> DataFrame:
    """The audit records a complete hourly and daily run over the delivered
    data would log, for each grouping field.

    Hourly successes per file that has rows, not-found errors per missing
    hour of the span, daily successes per folder and file day with rows, and
    one completeness warning per folder and span day without 24 batches.
    """
    fields = F.explode(F.array(*[F.lit(g) for g in grouping_fields])).alias("_g")
    files = (
        events.select("source_file")
        .distinct()
        .select("source_file", batch_hour(last_segment("source_file")).alias("_h"))
        .where(F.col("_h").isNotNull())
    )
    hourly_ok = files.select("*", fields).select(
        *_record(
            SUCCESS,
            F.format_string(HOURLY_DONE.replace("{}", "%s"), file_hour_label("_h")),
            run_time,
            HOURLY,
            F.col("_g"),
            hour_start_label("_h"),
            F.col("source_file"),
        )
    )
    missing = missing_batches(listing, first_hour, last_hour).select("*", fields)
    not_found = missing.select(
        *_record(
            ERROR,
            F.format_string(NOT_FOUND.replace("{}", "%s"), F.col("expected_path")),
            run_time,
            HOURLY,
            F.col("_g"),
            F.col("batch_timestamp"),
            F.col("expected_path"),
        )
    )
    days = files.select(folder_of("source_file").alias("_folder"), (F.col("_h") - F.pmod("_h", F.lit(DAY))).alias("_d")).distinct()
    daily_ok = days.select("*", fields).select(
        *_record(
            SUCCESS,
            F.format_string(DAILY_DONE.replace("{}", "%s"), utc_date_label("_d")),
            run_time,
            DAILY,
            F.col("_g"),
            day_start_label("_d"),
            F.col("_folder"),
        )
    )
    short = daily_completeness(listing, first_hour[:10], last_hour[:10]).where(F.col("status") == "WARNING")
    warnings = short.select(
        *_record(
            WARNING,
            F.col("message"),
            run_time,
            DAILY,
            F.lit(None),
            F.concat(F.col("date"), F.lit("T00:00:00")),
            F.col("input_folder"),
        )
    )
    return hourly_ok.unionByName(not_found).unionByName(daily_ok).unionByName(warnings)


def hourly_catchup(listing: DataFrame, records: DataFrame, grouping_fields: tuple[str, ...] = GROUPING_FIELDS) -> DataFrame:
    """Valid hourly files and grouping fields whose hourly report has not
    ended in success: no record, or a latest record other than SUCCESS (a
    non-SUCCESS record wins a tie on log time)."""
    valid = classify_files(listing).where(F.col("is_batch")).select(
        F.col("path").alias("input_path"),
        "batch_hour",
        F.explode(F.array(*[F.lit(g) for g in grouping_fields])).alias("grouping_id"),
    )
    latest = (
        records.where((F.col("batch_type") == HOURLY) & F.col("input_path").isNotNull())
        .groupBy("input_path", "grouping_id")
        .agg(F.max(F.struct("log_timestamp", (F.col("status") != SUCCESS).alias("bad"))).alias("_last"))
    )
    joined = valid.join(latest, ["input_path", "grouping_id"], "left")
    pending = joined.where(F.col("_last").isNull() | F.col("_last.bad"))
    return pending.select("input_path", "grouping_id", hour_start_label("batch_hour").alias("batch_timestamp"))


def retention_candidates(
    listing: DataFrame,
    records: DataFrame,
    grouping_fields: tuple[str, ...] = GROUPING_FIELDS,
    clock_ahead_seconds: int = 3600,
) -> DataFrame:
    """Valid hourly files whose day has a successful daily report for every
    grouping field, logged for the file's folder no earlier than the file
    landed (a file that landed after the report was not in it).

    A daily run covers the day before it. Its day comes from the log time,
    since messages and batch timestamps may name the day of the run. The
    runner's clock, which wrote the log, is ``clock_ahead_seconds`` ahead of
    UTC. The last outcome counts: a failure logged after a success cancels it,
    also one logged in the same second. Records without an input folder prove
    nothing and are ignored.
    """
    run_at = ntz_epoch_seconds("_logged") - clock_ahead_seconds
    runs = (
        records.where(
            (F.col("batch_type") == DAILY)
            & F.col("status").isin(SUCCESS, *FAILURES)
            & F.col("input_path").isNotNull()
            & F.col("grouping_id").isin(*grouping_fields)
        )
        .withColumn("_logged", parse_log_time("log_timestamp"))
        .where(F.col("_logged").isNotNull())
        .select(
            F.col("input_path").alias("input_folder"),
            utc_date_label(run_at - DAY).alias("date"),
            "grouping_id",
            F.struct("_logged", (F.col("status") != SUCCESS).alias("failed")).alias("_run"),
        )
    )
    last = runs.groupBy("input_folder", "date", "grouping_id").agg(F.max("_run").alias("_last")).where("NOT _last.failed")
    per_day = last.groupBy("input_folder", "date").agg(
        F.count(F.lit(1)).alias("_fields"), F.min("_last._logged").alias("reports_done_at")
    ).where(F.col("_fields") == len(grouping_fields))
    files = classify_files(listing).where(F.col("is_batch")).withColumn("date", utc_date_label("batch_hour"))
    joined = files.join(per_day, ["input_folder", "date"], "inner")
    covered = F.unix_micros("modified_at") <= (ntz_epoch_seconds("reports_done_at") - clock_ahead_seconds) * 1_000_000
    return joined.where(covered).select(
        "path", "input_folder", "date", hour_start_label("batch_hour").alias("batch_timestamp"), "size_bytes", "reports_done_at"
    )


# DuckDB statements stating what the audit reports return, over ``run_log``
# (and ``batch_files`` for the cross-check).
AUDIT_LOG_TABLE_SQL = """
SELECT status, message,
       CASE WHEN regexp_full_match(log_timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(log_timestamp, '%Y-%m-%dT%H:%M:%S') END AS log_time,
       batch_type,
       CASE WHEN grouping_id = 'null' THEN NULL ELSE grouping_id END AS grouping_id,
       CASE WHEN regexp_full_match(batch_timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(batch_timestamp, '%Y-%m-%dT%H:%M:%S') END AS batch_time,
       input_path,
       COALESCE(status IN ('ERROR', 'FAILED'), false) AS is_failure
FROM run_log
"""

LATEST_BATCH_STATUS_SQL = """
WITH ranked AS (
  SELECT *, CASE status WHEN 'FAILED' THEN 0 WHEN 'ERROR' THEN 1 WHEN 'WARNING' THEN 2
                        WHEN 'INFO' THEN 3 WHEN 'SUCCESS' THEN 4 ELSE 5 END AS r
  FROM run_log),
grp AS (
  SELECT batch_type, grouping_id, batch_timestamp, input_path, COUNT(*) AS records,
         MAX(log_timestamp COLLATE C) AS latest_log_timestamp
  FROM ranked GROUP BY ALL)
SELECT g.batch_type, g.grouping_id, g.batch_timestamp, g.input_path,
       (SELECT status FROM ranked x
        WHERE x.batch_type IS NOT DISTINCT FROM g.batch_type AND x.grouping_id IS NOT DISTINCT FROM g.grouping_id
          AND x.batch_timestamp IS NOT DISTINCT FROM g.batch_timestamp AND x.input_path IS NOT DISTINCT FROM g.input_path
          AND x.log_timestamp = g.latest_log_timestamp
        ORDER BY r, status COLLATE C LIMIT 1) AS latest_status,
       g.latest_log_timestamp, g.records
FROM grp g
"""

CONFLICTING_OUTCOMES_SQL = """
WITH o AS (
  SELECT input_path, grouping_id, batch_timestamp, log_timestamp,
         status = 'ERROR' AS fail
  FROM run_log
  WHERE batch_type = 'hourly' AND input_path IS NOT NULL
    AND (status = 'SUCCESS' OR (status = 'ERROR' AND starts_with(message, 'Hourly report for'))))
SELECT input_path, grouping_id, MIN(batch_timestamp COLLATE C) AS batch_timestamp,
       COUNT(*) FILTER (WHERE NOT fail) AS successes, COUNT(*) FILTER (WHERE fail) AS failures,
       CASE WHEN arg_max(fail, (log_timestamp COLLATE C, fail)) THEN 'ERROR' ELSE 'SUCCESS' END AS final_status
FROM o GROUP BY input_path, grouping_id
HAVING COUNT(*) FILTER (WHERE NOT fail) > 0 AND COUNT(*) FILTER (WHERE fail) > 0
"""

RETRY_COUNTS_SQL = """
WITH nf AS (
  SELECT regexp_extract(message, '^Batch file ([\\s\\S]*) not found$', 1) AS path, grouping_id, log_timestamp
  FROM run_log
  WHERE batch_type = 'hourly' AND status = 'ERROR' AND regexp_full_match(message, 'Batch file [\\s\\S]* not found')),
agg AS (SELECT path, grouping_id, COUNT(*) AS not_found_errors, MAX(log_timestamp COLLATE C) AS last_nf
        FROM nf GROUP BY ALL)
SELECT path, grouping_id, not_found_errors,
       EXISTS (SELECT 1 FROM run_log s WHERE s.status = 'SUCCESS' AND s.batch_type = 'hourly'
               AND s.grouping_id IS NOT DISTINCT FROM agg.grouping_id AND s.input_path = agg.path
               AND s.log_timestamp COLLATE C > agg.last_nf) AS succeeded_later
FROM agg
"""

AUDIT_STATUS_SUMMARY_SQL = """
SELECT substr(log_timestamp, 1, 10) AS log_date, batch_type, status, COUNT(*) AS records
FROM run_log GROUP BY ALL
"""

DAILY_WARNING_COUNTS_SQL = """
SELECT input_path, batch_timestamp,
       TRY_CAST(regexp_extract(message, '^(\\d+)/24 batch files found$', 1) AS BIGINT) AS files_found,
       COUNT(*) AS records
FROM run_log
WHERE status = 'WARNING' AND batch_type = 'daily' AND regexp_full_match(message, '\\d+/24 batch files found')
GROUP BY ALL
"""

AUDIT_LISTING_MISMATCH_SQL = """
WITH valid AS (
  SELECT path FROM (SELECT *, try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS d FROM batch_files
                    WHERE regexp_full_match(file_name, '\\d{4}-\\d{2}-\\d{2}_\\d{2}-00-00_sample_data\\.csv'))
  WHERE d IS NOT NULL AND strftime(d, '%Y-%m-%d') = substr(file_name, 1, 10) AND CAST(substr(file_name, 12, 2) AS INT) <= 23)
SELECT path, 'listed_not_logged' AS issue FROM valid
WHERE path NOT IN (SELECT input_path FROM run_log WHERE batch_type = 'hourly' AND input_path IS NOT NULL)
UNION ALL
SELECT DISTINCT input_path, 'logged_not_listed' FROM run_log
WHERE batch_type = 'hourly' AND status = 'SUCCESS' AND input_path IS NOT NULL
  AND input_path NOT IN (SELECT path FROM batch_files)
"""

HOURLY_CATCHUP_SQL = """
WITH valid AS (
  SELECT path, epoch(d)::BIGINT + CAST(substr(file_name, 12, 2) AS BIGINT) * 3600 AS h
  FROM (SELECT *, try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS d FROM batch_files
        WHERE regexp_full_match(file_name, '\\d{4}-\\d{2}-\\d{2}_\\d{2}-00-00_sample_data\\.csv'))
  WHERE d IS NOT NULL AND strftime(d, '%Y-%m-%d') = substr(file_name, 1, 10) AND CAST(substr(file_name, 12, 2) AS INT) <= 23),
pairs AS (SELECT path, h, g FROM valid, (VALUES ('placement_id'), ('page_id')) t(g)),
recs AS (SELECT input_path, grouping_id, log_timestamp, status FROM run_log
         WHERE batch_type = 'hourly' AND input_path IS NOT NULL),
last AS (SELECT input_path, grouping_id, MAX(log_timestamp COLLATE C) AS lt FROM recs GROUP BY ALL),
bad AS (SELECT DISTINCT r.input_path, r.grouping_id FROM recs r JOIN last l
        ON r.input_path = l.input_path AND r.grouping_id = l.grouping_id AND r.log_timestamp = l.lt
        WHERE r.status <> 'SUCCESS')
SELECT p.path AS input_path, p.g AS grouping_id, strftime(make_timestamp(p.h * 1000000), '%Y-%m-%dT%H:00:00') AS batch_timestamp
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.input_path = p.path AND l.grouping_id = p.g)
   OR EXISTS (SELECT 1 FROM bad b WHERE b.input_path = p.path AND b.grouping_id = p.g)
"""

RUN_AUDIT_RECORDS_SQL = (
    "WITH " + VALID_BATCHES_SQL.strip()
    + """,
files AS (SELECT DISTINCT source_file,
                 epoch(strptime(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2}_\\d{2})-00-00_sample_data\\.csv$', 1),
                                '%Y-%m-%d_%H'))::BIGINT AS h
          FROM ad_events),
g AS (SELECT * FROM (VALUES ('placement_id'), ('page_id')) t(g)),
folders AS (SELECT DISTINCT input_folder FROM valid),
expected AS (SELECT input_folder, h FROM folders, range(1709510400, 1710716400 + 1, 3600) t(h)),
missing AS (SELECT * FROM expected e WHERE NOT EXISTS
            (SELECT 1 FROM valid v WHERE v.input_folder = e.input_folder AND v.batch_hour = e.h)),
days AS (SELECT DISTINCT input_folder, d FROM (SELECT input_folder, batch_hour - batch_hour % 86400 AS d FROM valid)),
span_days AS (SELECT input_folder, d FROM folders, range(1709510400, 1710633600 + 1, 86400) t(d)),
counts AS (SELECT s.input_folder, s.d, COUNT(DISTINCT v.batch_hour) AS n FROM span_days s
           LEFT JOIN valid v ON v.input_folder = s.input_folder AND v.batch_hour - v.batch_hour % 86400 = s.d
           GROUP BY 1, 2)
SELECT 'SUCCESS' AS status,
       'Hourly report for ' || strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H-00-00') || ': DONE' AS message,
       '2024-03-18T00:10:00' AS log_timestamp, 'hourly' AS batch_type, g AS grouping_id,
       strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:00:00') AS batch_timestamp, source_file AS input_path
FROM files, g
UNION ALL
SELECT 'ERROR', 'Batch file ' || input_folder || '/' || strftime(make_timestamp(h * 1000000), '%Y-%m-%d_%H-00-00')
       || '_sample_data.csv not found', '2024-03-18T00:10:00', 'hourly', g,
       strftime(make_timestamp(h * 1000000), '%Y-%m-%dT%H:00:00'),
       input_folder || '/' || strftime(make_timestamp(h * 1000000), '%Y-%m-%d_%H-00-00') || '_sample_data.csv'
FROM missing, g
UNION ALL
SELECT 'SUCCESS', 'Daily report for ' || strftime(make_timestamp(d * 1000000), '%Y-%m-%d') || ': DONE',
       '2024-03-18T00:10:00', 'daily', g, strftime(make_timestamp(d * 1000000), '%Y-%m-%dT00:00:00'), folder
FROM (SELECT DISTINCT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder, h - h % 86400 AS d FROM files), g
UNION ALL
SELECT 'WARNING', n || '/24 batch files found', '2024-03-18T00:10:00', 'daily', NULL,
       strftime(make_timestamp(d * 1000000), '%Y-%m-%dT00:00:00'), input_folder
FROM counts WHERE n <> 24
"""
)

RETENTION_CANDIDATES_SQL = (
    "WITH " + VALID_BATCHES_SQL.strip()
    + """,
runs AS (
  SELECT input_path AS input_folder, grouping_id, status <> 'SUCCESS' AS failed,
         CASE WHEN regexp_full_match(log_timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(log_timestamp, '%Y-%m-%dT%H:%M:%S') END AS logged
  FROM run_log
  WHERE batch_type = 'daily' AND status IN ('SUCCESS', 'ERROR', 'FAILED') AND input_path IS NOT NULL
    AND grouping_id IN ('placement_id', 'page_id')),
last_run AS (
  SELECT input_folder, strftime(logged - INTERVAL 25 HOUR, '%Y-%m-%d') AS "date", grouping_id,
         MAX(logged) AS last_done, arg_max(failed, (logged, failed)) AS failed
  FROM runs WHERE logged IS NOT NULL GROUP BY 1, 2, 3),
per_day AS (
  SELECT input_folder, "date", MIN(last_done) AS reports_done_at
  FROM last_run WHERE NOT failed GROUP BY 1, 2 HAVING COUNT(*) = 2)
SELECT v.path, v.input_folder, p."date",
       strftime(make_timestamp(v.batch_hour * 1000000), '%Y-%m-%dT%H:00:00') AS batch_timestamp,
       v.size_bytes, p.reports_done_at
FROM valid v JOIN per_day p
  ON v.input_folder = p.input_folder AND strftime(make_timestamp(v.batch_hour * 1000000), '%Y-%m-%d') = p."date"
WHERE epoch_us(v.modified_at) <= epoch_us(p.reports_done_at - INTERVAL 1 HOUR)
"""
)
