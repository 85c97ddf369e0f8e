"""Readers for the event tables, hourly CSV batches and broker feeds.

Tables are Parquet (columnar: Catalyst prunes columns and pushes filters into
the scan). Hourly CSV batches are read with the fixed six-column schema, bound
by position, so an unreadable value becomes NULL while its row stays.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.schema import EVENT_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_event_csv(spark: SparkSession, paths: str | list[str], csv_only: bool = True) -> DataFrame:
    """Hourly CSV batches (a file, a folder tree or a list) as typed events.

    Each file's header is skipped; columns bind by position and are not
    checked against it. Folders are read with their subfolders (one per
    feed). With ``csv_only`` only ``*.csv`` names are read, so notes and
    markers in a delivery folder are not taken for events. The
    ``source_file`` column tells which file a row came from, spelled as in a
    listing of the delivery folder.
    """
    reader = (
        spark.read.schema(EVENT_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
    )
    if csv_only:
        reader = reader.option("pathGlobFilter", "*.csv")
    path = F.col("_metadata.file_path")
    # Spark gives the path as a URI, in which a plus sign stands for itself.
    plain = F.when(F.instr(path, "%") > 0, F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)
    return reader.csv(paths).withColumn("source_file", plain)


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A named Parquet table of a folder read as a file stream.

    The table is one Parquet file or a folder of them. Files that arrive
    later become new micro-batches; the source's own log records which files
    were read.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a plain path for a folder, but a pattern also for a file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def kafka_messages(kafka_df: DataFrame) -> DataFrame:
    """Adapt a Kafka source DataFrame to the broker message columns."""
    return kafka_df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("topic"),
    )


def files_read(events: DataFrame) -> DataFrame:
    """``source_file`` of every file that ``read_event_csv`` found when it was
    called, also of those without a single event."""
    paths = [(unquote(re.sub("^([^:/]+):///", r"\1:/", uri)),) for uri in events.inputFiles()]
    return events.sparkSession.createDataFrame(paths, "source_file string")
