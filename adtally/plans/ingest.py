"""Loading landing CSV files into the typed event table, each file once.

Every load writes its rows below a folder of its own, partitioned by the files'
date, so there are as many folders as dates however many files arrive. Last, it
writes the names of its files to the ledger. A load counts from then on: readers
take the rows of finished loads only, and a rerun reads and parses only files that
no finished load names. A stop before that leaves rows that nobody reads, and the
next load brings their files again. Lines that cannot be read as one event go to a
quarantine table next to the event table, written the same way. Loads into one
table run one after the other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adtally.functions.batchnames import is_batch_name, last_segment
from adtally.operators.landing import classify_lines, events_of, faults_of
from adtally.schema import EVENT_SCHEMA
from adtally.sources import filesystem
from adtally.sources.sinks import write_table

EVENT_TABLE_SCHEMA = StructType(
    [StructField("line_no", LongType(), True)]
    + list(EVENT_SCHEMA.fields)
    + [StructField("file_date", StringType(), True), StructField("source_file", StringType(), True)]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
        StructField("reason", StringType(), True),
        StructField("file_date", StringType(), True),
        StructField("file_path", StringType(), True),
    ]
)
LEDGER_SCHEMA = "file_path string, rows bigint, loaded_at timestamp"


def table_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"events": f"{root}/events", "quarantine": f"{root}/quarantine", "ledger": f"{root}/ledger"}


def _finished_loads(spark: SparkSession, root: str, table: str) -> list[str]:
    """Folders of a table that finished loads have written."""
    paths = table_paths(root)
    marks = filesystem.glob_files(spark, f"{paths['ledger']}/load=*/_SUCCESS")
    return [f"{paths[table]}/{mark.rsplit('/', 2)[1]}" for mark in marks]


def _read_loads(spark: SparkSession, root: str, table: str, schema: StructType | str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    folders = _finished_loads(spark, root, table)
    if not folders:
        return empty
    return spark.read.schema(schema).option("basePath", table_paths(root)[table]).parquet(*folders).select(*empty.columns)


def read_events_table(spark: SparkSession, root: str) -> DataFrame:
    return _read_loads(spark, root, "events", EVENT_TABLE_SCHEMA)


def read_quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return _read_loads(spark, root, "quarantine", QUARANTINE_SCHEMA)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    return _read_loads(spark, root, "ledger", LEDGER_SCHEMA)


def ingest_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load landing lines of batch files not yet in the ledger; return the
    files loaded by this call with their row counts."""
    load = f"load={uuid.uuid4().hex}"
    events_path, quarantine_path, ledger_path = [f"{path}/{load}" for path in table_paths(root).values()]
    new_files = lines.select("file_path").where(is_batch_name(last_segment("file_path"))).distinct()
    new_lines = lines
    if _finished_loads(spark, root, "ledger"):
        new_files = new_files.join(loaded_files(spark, root).select("file_path"), "file_path", "left_anti").checkpoint()
        if new_files.isEmpty():
            return spark.createDataFrame([], LEDGER_SCHEMA)
        new_lines = lines.join(new_files, "file_path", "left_semi")
    # Lines are parsed and classified once; events and faults come from it.
    classified = classify_lines(new_lines).checkpoint()
    events = events_of(classified)
    for rows, path in ((events, events_path), (faults_of(classified), quarantine_path)):
        write_table(rows.hint("rebalance", "file_date"), path, partition_by=["file_date"])
    counts = events.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))
    done = new_files.join(counts, "file_path", "left").select(
        "file_path", F.coalesce("rows", F.lit(0)).alias("rows"), F.current_timestamp().alias("loaded_at")
    )
    write_table(done, ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
