"""Small helpers that the corpus operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.plans.workspace import run_dir

#: What separates words: the ASCII white space that ``bytes.split()`` also uses.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def words_of(text: str | None) -> list[bytes]:
    """Maximal runs of anything but ASCII white space, as UTF-8; none for NULL."""
    return text.encode().split() if text else []


def id_remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a stable split of the rows."""
    return F.crc32(F.col(id_column).cast("string")) % divisor


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the shared one and read it back.

    Later steps then read files that every executor reaches, so a lost
    executor costs no recomputation of what came before.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Every row as ``doc`` with a stored key of its own, ``row``: ids can be missing or repeated."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "keyed_rows")


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """Rows of the largest counts ``n``, ``most`` at the most.

    A histogram of the counts, with eight steps to every doubling, tells where to
    cut, so nothing is sorted and no task sends more rows than are kept.
    """
    step = F.floor(8 * F.log2("n"))
    sizes = sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, None
    for at, size in sizes:
        total += size
        if total > most:
            break
        least = at
    return counted.where(step >= least) if least is not None else counted.limit(0)
