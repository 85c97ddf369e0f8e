"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for the nodes of ``a``-``b`` edges.

    Every round hangs the larger neighbours of each node, then the smaller ones,
    below the smallest of them, until nothing changes. Each round's edges are
    written to the shared folder. Nodes without an edge to another node, and
    edges with a NULL end, are left out.
    """

    def hang(links: DataFrame, larger: bool) -> DataFrame:
        around = links.select("a", "b") if not larger else links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = around.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        return moved.where("a != b").distinct()

    def state(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a != b AND a IS NOT NULL AND b IS NOT NULL").distinct(), "components")
    before, now = None, state(links)
    while now != before:
        links = stored(hang(hang(links, larger=True), larger=False), "components")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
