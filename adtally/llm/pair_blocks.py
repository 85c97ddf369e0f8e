"""Groups of rows cut into blocks in which every two rows of a group meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, group: str, row: str, most: int) -> DataFrame:
    """``rows`` with ``part``, ``first`` and ``second``: which two parts of its group a block holds.

    A group of up to ``most`` rows is one block. A larger one is cut into parts
    of about that many rows, with a block for each pair of parts and for each
    part alone, so no task gets a whole large group. Two rows of one part meet
    in several blocks; those whose ``first`` equals ``second`` hold each such
    pair once. Large groups are few: at most one for every ``most`` rows.
    """
    large = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts")).where("parts > 1")
    placed = rows.join(large, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64(row), F.col("parts")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("*", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")).drop("parts", "other")
