"""Landing CSV files ingested as they arrive, as a file stream.

Each arriving file is read whole (``binaryFile``), split into numbered lines
and parsed exactly as the batch ingest parses landing lines, so the final
table is the same. The Parquet file sink records every committed
micro-batch in its own log and the source records every file it has taken,
both under the checkpoint: after a stop, a restart neither skips nor repeats
a file. Files that are not hourly batch names are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.landing import parse_landing_events
from adtally.plans.ingest import EVENT_TABLE_SCHEMA
from adtally.sources import filesystem
from adtally.streaming.keyed_log import AVAILABLE_NOW

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_file_lines(
    spark: SparkSession, root: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Lines of the CSV files arriving below ``root`` as a stream of
    (file_path relative to ``root``, line_no, line).

    A micro-batch takes at most ``files_per_trigger`` files or about
    ``bytes_per_trigger``, one of the two. Each has a fixed
    cost, so many small files are best bounded by their size.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*_sample_data.csv")
        .option("recursiveFileLookup", True)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    files = reader.load(root)
    prefix = filesystem.path_part(spark, root)
    relative = F.regexp_replace("path", r"^.*?\Q" + prefix + r"/\E", "")
    text = F.decode(F.col("content"), "UTF-8")
    numbered = files.select(relative.alias("file_path"), text.alias("_text")).select(
        "file_path",
        F.posexplode(F.split("_text", "\n", -1)).alias("_pos", "line"),
        F.size(F.split("_text", "\n", -1)).alias("_n"),
    )
    # The newline ending the last line leaves one empty piece after it.
    last_piece = (F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")
    return numbered.where(~last_piece).select("file_path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def start_landing_ingest(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append parsed events of arriving files to ``out_dir/events``,
    partitioned by the file's date."""
    events = parse_landing_events(lines, unique=True)
    return (
        events.writeStream.format("parquet")
        .partitionBy("file_date")
        .option("path", f"{out_dir}/events")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/events")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_streamed_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The event table kept by ``start_landing_ingest``."""
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(f"{out_dir}/events")
