"""Moves documents from old shards into new ones of equal size, rewriting as few bytes as possible.

From the bytes in each old shard and the capacities of the new ones, a minimum-cost
flow says how many bytes go from where to where: staying costs nothing, moving costs
their number. Every old shard is a row of blocks, large documents first. What stays is
taken from its front, so cuts fall among the smallest documents and the new shards
come out nearly equal.

Only sums for each pair of shards reach the Spark driver. Positions are sums over
blocks of bounded size, so no shard has to pass through one task.

Defined cases: a NULL text has no bytes but still a row of ``ROW_BYTES``. A NULL old
shard counts as shard 0. Rows with equal or NULL ids are placed one by one. Input
columns called ``shard``, ``slot``, ``size`` or ``text_crc32`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.plans.workspace import run_dir
from adtally.sources.tables import read_table

ROW_BYTES = 8
BLOCK_ROWS = 20_000


def least_moves(old: dict[int, int], capacity: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard such that the fewest change shards.

    Successive shortest paths on the graph of shards; capacities must hold everything.
    """
    flow: dict[tuple[int, int], int] = {}
    left, room = dict(old), dict(capacity)
    while any(left.values()):
        # Cheapest way from an old shard with bytes left to a new one with room.
        cost = {("old", i): 0 for i, n in left.items() if n}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            steps = [(("old", i), ("new", j), int(i != j)) for i in old for j in capacity]
            steps += [(("new", j), ("old", i), -int(i != j)) for (i, j), n in flow.items() if n]
            for a, b, price in steps:
                if a in cost and cost[a] + price < cost.get(b, 1 << 30):
                    cost[b], came[b], changed = cost[a] + price, a, True
        end = min((("new", j) for j, n in room.items() if n), key=lambda v: (cost[v], v))
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        edges = [((a[1], b[1]), 1) if a[0] == "old" else ((b[1], a[1]), -1) for a, b in zip(path, path[1:])]
        n = min([left[path[0][1]], room[end[1]], *(flow[e] for e, way in edges if way < 0)])
        for e, way in edges:
            flow[e] = flow.get(e, 0) + way * n
        left[path[0][1]] -= n
        room[end[1]] -= n
    return {e: n for e, n in flow.items() if n}


def _positions(docs: DataFrame, old_shard: str) -> DataFrame:
    """Add a row's size, checksum, block, and its place in bytes within its old shard."""
    sized = docs.withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES,
            "text_crc32": F.crc32(F.coalesce("text", F.lit(""))),
            "_old": F.coalesce(old_shard, F.lit(0)).cast("int"),
        }
    )
    # Documents of similar size stand together; many of them are spread over several blocks.
    sized = sized.withColumn("_class", F.floor(4 * F.log2("size")).cast("int"))
    many = sized.groupBy("_old", "_class").agg(F.count(F.lit(1)).alias("n"))
    spread = many.agg(F.max("n")).first()[0] or 0
    sized = sized.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(1 + spread // BLOCK_ROWS)).cast("int"))
    blocks = sized.groupBy("_old", "_class", "_part").agg(F.sum("size").alias("bytes"))
    before = Window.partitionBy("_old").orderBy(F.desc("_class"), "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_old", "_class", "_part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_old", "_class", "_part").orderBy("doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_at", F.sum("size").over(within)).join(starts, ["_old", "_class", "_part"])
    return placed.withColumn("_at", F.col("_start") + F.col("_at") - F.col("size") / 2).drop("_start")


def assign_shards(docs: DataFrame, old_shard: str, shards: int) -> DataFrame:
    """Add ``size``, ``text_crc32``, the new ``shard`` and the ``slot`` (gapless from 0) in it."""
    spark = docs.sparkSession
    small = docs.select("doc_id", "text", old_shard)
    sizes = small.groupBy(F.coalesce(old_shard, F.lit(0)).cast("int").alias("s")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("n")
    )
    old = {r["s"]: r["n"] for r in sizes.collect()}
    total = sum(old.values())
    moves = least_moves(old, {j: total * (j + 1) // shards - total * j // shards for j in range(shards)})
    steps = []
    for i in old:
        at = 0
        for j in sorted((j for k, j in moves if k == i), key=lambda j: (j != i, j)):
            steps.append((i, at, at + moves[i, j], j))
            at += moves[i, j]
    plan = F.broadcast(spark.createDataFrame(steps, "_old int, _from long, _to long, shard int"))  # a row for each pair of shards at most

    def moved(df: DataFrame) -> DataFrame:
        inside = (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_to"))
        return _positions(df, old_shard).drop("shard").alias("d").join(plan.alias("p"), (F.col("d._old") == F.col("p._old")) & inside).select("d.*", "shard")

    key = ["shard", "_old", "_class", "_part"]
    counts = moved(small).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("_old", F.desc("_class"), "_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(*key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    # One map per block, so that rows find their number where they already are.
    block = ["_old", "_class", "_part"]
    first = first.groupBy(*block).agg(F.map_from_entries(F.collect_list(F.struct("shard", "_first"))).alias("_first"))
    number = F.row_number().over(Window.partitionBy("_old", "_class", "_part", "shard").orderBy("_at"))
    slotted = moved(docs).drop("slot").withColumn("_number", number).join(first, block)
    return slotted.withColumn("slot", F.element_at("_first", F.col("shard")) + F.col("_number") - 1).drop("_first", "_number", "_class", "_part", "_at", "_old")


def rewrite_shards(assigned: DataFrame, path: str, old_shard: str | None = None) -> DataFrame:
    """Write assigned documents as one folder for each shard and read them back.

    With ``old_shard``, shards that neither lose nor gain a document are left out.
    """
    if old_shard:
        moved = assigned.where(~F.col(old_shard).eqNullSafe(F.col("shard")))
        touched = moved.select(F.explode(F.array(F.coalesce(old_shard, F.lit(0)).cast("int"), "shard")).alias("shard")).distinct()
        assigned = assigned.join(F.broadcast(touched), "shard", "left_semi")  # shard numbers only
    assigned.write.partitionBy("shard").parquet(path)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(path)


def resharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """``documents``, held in one shard for each group of sources, moved into 24 shards of equal size."""
    docs = read_table(spark, folder, "documents").withColumn("old_shard", F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(shards)).cast("int"))
    written = rewrite_shards(assign_shards(docs.select("doc_id", "text", "old_shard"), "old_shard", shards), run_dir(spark, "shards"))
    return written.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )
