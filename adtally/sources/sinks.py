"""Writers: audit JSON lines, typed tables, per-period CSV stats files and
hourly CSV batches.

Per-period files are written by one distributed write partitioned by the
period, so each period's rows land in one task and one file while all
periods are written in parallel; with dynamic partition overwrite a rerun
replaces exactly the periods it writes and leaves other periods untouched.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.schema import AUDIT_COLUMNS, AUDIT_SCHEMA
from adtally.sources import filesystem


def write_audit(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or overwrite) audit records as JSON lines, all seven keys
    written, NULLs included.

    Each append goes to a subfolder of its own, so jobs logging to the same
    log at the same time never share a commit folder. A run's records are
    few (one per report), so each append adds one file; what computes them
    keeps its own tasks.
    """
    target = f"{path.rstrip('/')}/records-{uuid.uuid4().hex}" if mode == "append" else path
    (
        records.select(*AUDIT_COLUMNS)
        .repartition(1)
        .write.mode(mode)
        .option("ignoreNullFields", False)
        .json(target)
    )


def audit_json(records: DataFrame) -> DataFrame:
    """Each audit record as one JSON text, keys in record order, NULLs written."""
    return records.select(
        F.to_json(F.struct(*AUDIT_COLUMNS), {"ignoreNullFields": "false"}).alias("record")
    )


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Audit JSON lines below ``path`` as a DataFrame with the fixed record schema."""
    return spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", True).json(path)


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Replace exactly the partitions ``df`` holds rows for; others stay.

    Rows are rebalanced by the partition columns: adaptive execution groups
    the rows of a partition into few files, splits a partition that holds a
    large share of all rows over several tasks, and merges small ones. The
    overwrite mode is set on this write only, not on the session.
    """
    w = (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
    )
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)


# A value that never occurs in well-formed text marks NULL on reading our own
# CSV exports back, so that NULL (written as an empty field) and the empty
# string (written as "") stay apart.
_NO_NULL_TEXT = "\uffff"

CSV_WRITE_OPTIONS = {
    "header": True,
    # Keep identifiers' stray spaces: Spark trims them on write by default.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_exported_csv(spark: SparkSession, paths, schema) -> DataFrame:
    """Read CSV files written by ``write_named_csv`` back exactly."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("nullValue", _NO_NULL_TEXT)
        .csv(paths)
    )


def _text_by_name(batch: pa.RecordBatch) -> Iterator[tuple[str | None, bytes]]:
    """Each run of equal names (``name``) in a batch with its lines (``line``) put together.

    Arrow joins the lines, so Python's work grows with the files and not with their rows.
    """
    if batch.num_rows:
        runs = pc.run_end_encode(batch["name"])
        starts = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
        texts = pc.binary_join(pa.ListArray.from_arrays(starts, pc.fill_null(batch["line"], b"")), b"")
        yield from zip(runs.values.to_pylist(), texts)


def _put_in_place(aside: str, path: str) -> None:
    """Give a finished file its name, replacing an earlier file at once.

    A rename between folders holds up all others on the file system, a link
    only those in its folder, so a rename is left for files that exist.
    """
    try:
        os.link(aside, path)
    except OSError:  # The name is taken, or the file system has no links.
        os.replace(aside, path)
    else:
        os.unlink(aside)


def _write_in_tasks(lines: DataFrame, out_root: str, order: list[str], header: str | None = None) -> None:
    """Write the files of ``lines`` (``name``, ``line``) in the tasks that hold
    them, each file aside first and then put into place.

    Tasks create files in folders of their own, since a file system makes changes
    to one folder wait for each other. Where a line is NULL it only asks for its file.
    """
    spark = lines.sparkSession
    base = filesystem.path_part(spark, out_root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders, files = set(), 0
        own = os.path.join(base, f".part-{uuid.uuid4().hex}")
        os.makedirs(own)
        aside = os.path.join(own, "file")
        try:
            for name, found in groupby((run for b in batches for run in _text_by_name(b)), key=lambda run: run[0]):
                if name is None:
                    continue
                path = os.path.join(base, name)
                folder, file = os.path.split(path)
                if folder not in folders:
                    os.makedirs(folder, exist_ok=True)
                    folders.add(folder)
                with open(aside, "wb") as f:
                    if header is not None:
                        f.write(header.encode() + b"\n")
                    f.writelines(text.as_buffer() for _, text in found)
                # A checksum that Hadoop keeps of the replaced file no longer holds; it ignores an empty one.
                checksum = os.path.join(folder, f".{file}.crc")
                if os.path.exists(checksum):
                    open(checksum, "wb").close()
                _put_in_place(aside, path)
                files += 1
        finally:
            shutil.rmtree(own, ignore_errors=True)
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = lines.repartition(n, "name").sortWithinPartitions("name", *order)
    files = placed.select("name", F.concat("line", F.lit("\n")).cast("binary").alias("line"))
    files.mapInArrow(write, "files bigint").write.format("noop").mode("overwrite").save()


def _numbered(names: DataFrame, name_col: str) -> DataFrame:
    """Every name with a number of its own, ``_file_no``, fixed by a checkpoint."""
    return names.select(name_col).distinct().withColumn("_file_no", F.monotonically_increasing_id()).checkpoint()


def _move_into_place(numbered: DataFrame, staging: str, out_root: str) -> None:
    """Rename the one part file staged for each number to its name below ``out_root``."""
    spark = numbered.sparkSession
    # One short row per file, like the renames themselves.
    names = {number: name for name, number in numbered.collect()}
    moves: dict[str, str] = {}
    for part in filesystem.glob_files(spark, f"{staging}/*/_file_no=*/part-*"):
        name = names[int(part.rsplit("/", 2)[1].split("=", 1)[1])]
        if name in moves:
            raise RuntimeError(f"more than one part file written for {name}")
        moves[name] = part
    filesystem.move_files(spark, [(part, f"{out_root.rstrip('/')}/{name}") for name, part in sorted(moves.items())])
    filesystem.remove_tree(spark, staging)


def write_named_csv(df: DataFrame, out_root: str, name_col: str, columns: list[str], names: DataFrame | None = None) -> None:
    """Write one CSV file with a header per value of ``name_col``, at
    ``out_root/<value>``; files of other names are left untouched and a file
    of the same name is replaced. Values that only ``names`` holds, in its
    column ``name_col``, get a file with just the header.

    On a mounted file system the tasks write the files themselves. Elsewhere one
    distributed write stages every file in parallel, under a number, so
    names can be as long as the file system allows; each staged part file is
    then renamed into place. A single file per name means all rows of a name are
    written by one task: fine for statistics (one row per key), and for an
    hourly export it bounds a task by the busiest hour.
    """
    spark = df.sparkSession
    if filesystem.is_mounted(spark, out_root):
        options = {k: str(v).lower() for k, v in CSV_WRITE_OPTIONS.items()}
        lines = df.select(F.col(name_col).alias("name"), F.to_csv(F.struct(*columns), options).alias("line"))
        if names is not None:
            lines = lines.unionByName(names.select(F.col(name_col).alias("name"), F.lit(None).cast("string").alias("line")))
        return _write_in_tasks(lines, out_root, [], header=",".join(columns))
    staging = f"{out_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    written = df.select(name_col)
    numbered = _numbered(written if names is None else written.union(names.select(name_col)), name_col)
    # An explicit partition count keeps adaptive execution from folding all
    # files into a few tasks; each name still lands in exactly one task.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*columns, name_col).join(numbered, name_col).select(*columns, "_file_no")
    w = rows.repartition(n, "_file_no").write.mode("overwrite").partitionBy("_file_no")
    for k, v in CSV_WRITE_OPTIONS.items():
        w = w.option(k, v)
    w.csv(f"{staging}/rows")
    if names is not None:
        empty = numbered.join(written.distinct(), name_col, "left_anti")
        empty.select(F.lit(",".join(columns)).alias("value"), "_file_no").write.partitionBy("_file_no").text(f"{staging}/headers")
    _move_into_place(numbered, staging, out_root)


def write_named_lines(lines: DataFrame, out_root: str, name_col: str, order_col: str, line_col: str) -> None:
    """Write one text file per value of ``name_col``, at ``out_root/<value>``,
    with its ``line_col`` in the order of ``order_col``. Like ``write_named_csv``
    it replaces files of the same names only."""
    if filesystem.is_mounted(lines.sparkSession, out_root):
        named = lines.select(F.col(name_col).alias("name"), F.col(order_col).alias("_order"), F.col(line_col).alias("line"))
        return _write_in_tasks(named, out_root, ["_order"])
    staging = f"{out_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    numbered = _numbered(lines, name_col)
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = lines.select(name_col, order_col, F.col(line_col).alias("value")).join(numbered, name_col)
    ordered = placed.repartition(n, "_file_no").sortWithinPartitions("_file_no", order_col)
    ordered.select("value", "_file_no").write.partitionBy("_file_no").text(f"{staging}/lines")
    _move_into_place(numbered, staging, out_root)
