"""Reports over the run log (``run_log``) and the delivery listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import audit, late_reports
from adtally.plans import jobs
from adtally.plans.delivery_reports import REPORTING_SPAN
from adtally.plans.workspace import run_dir
from adtally.schema import AUDIT_TABLE_SCHEMA
from adtally.sources import filesystem
from adtally.sources.sinks import overwrite_partitions, read_audit, write_audit, write_table
from adtally.sources.tables import read_table


def load_audit_table(spark: SparkSession, records: DataFrame, table_path: str) -> DataFrame:
    """Append the records of a log that the typed audit table does not hold
    yet, and return the table.

    The log only grows, so what it holds beyond the table is new. Records are
    counted: one that the log repeats is repeated in the table.
    """
    typed = audit.audit_table(records)
    if filesystem.exists(spark, table_path):
        typed = typed.exceptAll(spark.read.schema(typed.schema).parquet(table_path))
    write_table(typed, table_path, mode="append")
    return spark.read.schema(typed.schema).parquet(table_path)


def load_new_log_files(spark: SparkSession, log_path: str, table_root: str) -> DataFrame:
    """Append the records of JSON-lines log files not loaded before to the
    typed audit table and return the table.

    The table is partitioned by log file and written with dynamic partition
    overwrite, and a ledger names the files loaded: a rerun loads only new
    files, and a rerun after a stop between the two writes reloads those
    files into their own partitions without duplicating a record.
    """
    table, ledger = f"{table_root}/audit", f"{table_root}/loaded_logs"
    records = read_audit(spark, log_path).withColumn("log_file", F.col("_metadata.file_path"))
    if filesystem.exists(spark, ledger):
        records = records.join(spark.read.parquet(ledger), "log_file", "left_anti")
    typed = audit.audit_table(records, keep=("log_file",)).checkpoint()
    overwrite_partitions(typed, table, ["log_file"])
    typed.select("log_file").distinct().write.mode("append").parquet(ledger)
    return spark.read.parquet(table).select(*AUDIT_TABLE_SCHEMA.fieldNames())


def audit_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The run log loaded into a typed, queryable Parquet audit table."""
    return load_audit_table(spark, read_table(spark, folder, "run_log"), run_dir(spark, "audit_table"))


def latest_batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest logged outcome of every batch run."""
    return audit.latest_batch_status(read_table(spark, folder, "run_log"))


def conflicting_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly batches logged as both succeeded and failed."""
    return audit.conflicting_outcomes(read_table(spark, folder, "run_log"))


def retry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Not-found retries per hourly file and grouping field."""
    return audit.retry_counts(read_table(spark, folder, "run_log"))


def audit_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Logged records per day, batch type and status."""
    return audit.audit_status_summary(read_table(spark, folder, "run_log"))


def daily_warning_counts(spark: SparkSession, folder: str) -> DataFrame:
    """File counts reported by daily completeness warnings."""
    return audit.daily_warning_counts(read_table(spark, folder, "run_log"))


def audit_listing_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Listing and run log cross-checked in both directions."""
    return audit.audit_listing_mismatch(read_table(spark, folder, "batch_files"), read_table(spark, folder, "run_log"))


def run_audit_records(spark: SparkSession, folder: str, run_time: str = "2024-03-18T00:10:00") -> DataFrame:
    """Audit records of a complete hourly and daily run, appended as JSON
    lines to a fresh log and read back."""
    records = audit.run_audit_records(
        read_table(spark, folder, "ad_events"), read_table(spark, folder, "batch_files"), run_time, *REPORTING_SPAN
    )
    log_path = run_dir(spark, "audit_log")
    write_audit(records, log_path, mode="append")
    return read_audit(spark, log_path)


def hourly_catchup_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the hourly reports that have not ended in success, and list them."""
    out = run_dir(spark, "hourly_catchup")
    events, listing, log = (read_table(spark, folder, t) for t in ("ad_events", "batch_files", "run_log"))
    return jobs.catch_up_hourly(spark, events, listing, out, f"{out}/logs", records=log)


def daily_job_rerun_after_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the daily reports that hourly files landed too late for, and list them."""
    out = run_dir(spark, "daily_rerun")
    events, listing, log = (read_table(spark, folder, t) for t in ("ad_events", "batch_files", "run_log"))
    return jobs.rerun_late_daily(spark, events, listing, out, f"{out}/logs", records=log)


def daily_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Published daily placement figures that late hourly files change."""
    return late_reports.daily_report_corrections(*(read_table(spark, folder, t) for t in ("ad_events", "batch_files", "run_log")))


def retention_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hourly files covered by successful daily reports for both grouping fields."""
    return audit.retention_candidates(read_table(spark, folder, "batch_files"), read_table(spark, folder, "run_log"))
