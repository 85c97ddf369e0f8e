"""File operations on the cluster's file system (HDFS, object stores, local).

Spark writes a folder of part files per output; reports that must carry an
exact file name get it by renaming the single part file of each written
partition. These are metadata operations run on the Spark driver through
Hadoop's FileSystem API, which reaches the same storage as the executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MOVE_THREADS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_part(spark: SparkSession, path: str) -> str:
    """The path component of a location, without scheme or authority."""
    return str(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath()).rstrip("/")


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether a location lies on a mounted (local or network) file system,
    where tasks can write files by their path."""
    fs, _ = _fs(spark, path)
    return str(fs.getUri().getScheme()) == "file"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move each (source, target) pair; a file already at a target is
    replaced by the rename itself (Hadoop's overwriting rename). Moves are
    independent metadata operations and run on a few threads."""
    if not moves:
        return
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    first = jvm.org.apache.hadoop.fs.Path(moves[0][1])
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(first.toUri(), conf)
    fs = first.getFileSystem(conf)
    for parent in sorted({t.rsplit("/", 1)[0] for _, t in moves}):
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(parent))
    overwrite = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE

    def move(pair: tuple[str, str]) -> None:
        fc.rename(jvm.org.apache.hadoop.fs.Path(pair[0]), jvm.org.apache.hadoop.fs.Path(pair[1]), overwrite)

    with ThreadPoolExecutor(max_workers=_MOVE_THREADS) as pool:
        list(pool.map(move, moves))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, in one listing call."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
