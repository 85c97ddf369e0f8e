"""Hourly reports on landing files, for those with the expected header only,
and the repair of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.batchnames import last_segment
from adtally.functions.csvline import fields_event_struct
from adtally.operators import landing
from adtally.plans import jobs
from adtally.plans.workspace import run_dir
from adtally.schema import ERROR, EVENT_COLUMNS, HOURLY
from adtally.sources.sinks import write_audit, write_named_lines
from adtally.sources.tables import read_table


def log_refused_files(files: DataFrame, key: str, run_time: str, audit_path: str) -> None:
    """Append an error per refused file, with the header that was found in place of the expected one."""
    refused = files.where("NOT accepted")
    found = F.coalesce(F.concat(F.lit("found "), "header"), F.lit("no first line"))
    message = F.concat(F.lit("Batch file "), "source_file", F.lit(" refused for its header: "), found)
    hour = jobs.hour_in_name("source_file")
    values = [ERROR, message, run_time, HOURLY, key, F.concat(hour, F.lit(":00:00")), F.col("source_file")]
    write_audit(jobs.audit_records(refused, *values), audit_path)


def run_strict_hourly_job(spark: SparkSession, lines: DataFrame, key: str, out_root: str, audit_path: str, run_time: str | None = None) -> DataFrame:
    """Run the hourly report for every landing file (``file_path``, ``line_no``, ``line``) whose header names the columns in their order.

    Columns bind by position, so any other file would put values into the wrong
    columns. Such a file gets an ERROR record and no statistics, and the reports
    on all others go on. Each accepted file gets its stats file, then its SUCCESS.
    """
    run_time = run_time or jobs.now_label()
    files = landing.first_lines(lines).checkpoint()
    log_refused_files(files, key, run_time, audit_path)
    accepted = files.where("accepted").select("source_file")
    listing = accepted.select(F.col("source_file").alias("path"), last_segment("source_file").alias("file_name"))
    return jobs.run_hourly_job(spark, landing.accepted_events(lines, files), listing, key, out_root, audit_path, run_time, runs=accepted)


def repair_refused_files(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Write every file that the strict job refuses anew below ``out_root``, under its own path, and return its events.

    Repaired files have the expected header and column order, so the strict job
    accepts them. Fields are written as they were found, and the delivered files
    stay as they are.
    """
    files = landing.first_lines(lines).checkpoint()
    repaired = landing.repaired_lines(lines, files)
    header = files.where("NOT accepted").select("source_file", F.lit(0).cast("bigint").alias("line_no"), F.lit(",".join(EVENT_COLUMNS)).alias("text"))
    text = repaired.select("source_file", "line_no", F.array_join("fields", ",").alias("text"))
    write_named_lines(header.unionByName(text), out_root, "source_file", "line_no", "text")
    event = fields_event_struct(F.col("fields"))
    return repaired.select("source_file", "line_no", *[event[c].alias(c) for c in EVENT_COLUMNS])


def strict_header_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly placement statistics of the landing files with the expected header; the others are refused and logged."""
    out = run_dir(spark, "strict_hourly_job")
    report = run_strict_hourly_job(spark, read_table(spark, folder, "batch_lines"), "placement_id", out, f"{out}/logs")
    return report.select("source_file", "placement_id", "start_time_utc", "end_time_utc", "views", "clicks", "distinct_users")


def refused_files_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the landing files refused for their header, which are written anew in the expected form."""
    return repair_refused_files(spark, read_table(spark, folder, "batch_lines"), run_dir(spark, "repaired_files"))
