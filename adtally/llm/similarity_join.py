"""Documents whose sets of word n-grams overlap, joined by vertical partitioning.

All n-grams stand in one global order, rare ones first, which is cut into
fragments. Two sets that are similar enough must share an n-gram in the first
fragment of their own (their prefix), so only sets that meet there are compared.
For them the overlap is counted fragment by fragment and summed per pair.

Equal sets are compared once. Sets that meet at an n-gram are compared in blocks
of bounded size, and only the links that connect them leave a task, so a large
group of near copies never becomes a table of all its pairs. Where a group fills
several blocks, one set stands in all of them; what this leaves unconnected is
compared across blocks afterwards. The result is exact up to collisions of
64-bit hashes.

Defined cases: a text shorter than one n-gram counts as a single n-gram; a NULL
text, or one without words, has an empty set and is linked with nothing. Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.components import connected_components
from adtally.llm.tables import keyed_rows, most_frequent, stored
from adtally.sources.tables import read_table

#: Most sets compared with each other in one task.
BLOCK = 2048
#: Most sets whose blocks are made one before they are screened.
SCREENED = 256
#: Distinct n-grams of one fragment while overlaps are counted.
FRAGMENT = 4096
REMEMBERED_WORDS = 400_000


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_set(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text in lower-case A-Z."""
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], np.uint64).view(np.int64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(mixed)]
    return np.unique((mixed ^ (mixed >> np.uint64(32))).view(np.int64))


def set_id(ngrams: np.ndarray) -> int | None:
    """Identifies a set: equal sets have equal ids."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(ngrams.tobytes())).view(np.int64)) if len(ngrams) else None


def fragment_sizes(ngrams: np.ndarray) -> bytes:
    """How many n-grams of a set lie in each of 256 fragments of the global order.

    One byte each, or eight where a fragment holds more than a byte can count.
    """
    sizes = np.bincount((ngrams >> 56) + 128, minlength=256)
    return sizes.astype(np.uint8 if sizes.max() < 256 else np.int64).tobytes()


def describe_sets(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Every document's ``n_shingles``, ``set_id`` and fragment sizes; ``ngram`` and ``n`` of those in many.

    Both come from one pass over the texts. Each batch reports the n-grams that
    occur in at least three, and in one in 2,000, of its documents, which
    anything as common overall does somewhere.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            sets = [ngram_set(t, size, known) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets], "set_id": pd.array([set_id(s) for s in sets], "Int64"), "fragments": [fragment_sizes(s) for s in sets]})
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n >= max(3, len(batch) / 2000)
            yield pd.DataFrame({"ngram": found[often], "n": n[often]})

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = ["doc_id", "n_shingles", "set_id", "ngram", "n"]
        for part in describe(batches):
            part = part.reindex(columns=[*numbers, "fragments"]).astype(dict.fromkeys(numbers, "Int64"))
            yield part.assign(fragments=part["fragments"].astype(object).where(part["ngram"].isna(), None))

    both = docs.select("doc_id", "text").mapInPandas(whole, "doc_id long, n_shingles long, set_id long, ngram long, n long, fragments binary")
    both = stored(both, "ngram_sets")
    return both.where("ngram IS NULL").drop("ngram", "n"), both.where("ngram IS NOT NULL").groupBy("ngram").agg(F.sum("n").alias("n"))


def most_common(counted: DataFrame, most: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """The most common n-grams, sorted, and how often they occur; they go last in the global order.

    Any order gives the same links, so leaving some out costs time only.
    """
    rows = most_frequent(counted, most).select("ngram", "n").toArrow()
    ngrams, n = rows["ngram"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(ngrams)
    return ngrams[order].astype(np.int64), n[order].astype(np.int64)


def prefix_entries(docs: DataFrame, counted: DataFrame, size: int, percent: int) -> DataFrame:
    """``ngram``, ``size`` and ``set_id`` for the first fragment of every set."""
    common = docs.sparkSession.sparkContext.broadcast(most_common(counted))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, (often, counts) = WordHashes(), common.value
        for batch in batches:
            ngrams, ids, sizes, done = [], [], [], set()
            for text in batch["text"]:
                own = ngram_set(text, size, known)
                name = set_id(own)
                if name is None or name in done:
                    continue
                done.add(name)
                held = len(own)
                length = held - (percent * held + 99) // 100 + 1
                if len(often):
                    at = np.minimum(np.searchsorted(often, own), len(often) - 1)
                    own = own[np.lexsort((own, np.where(often[at] == own, counts[at], 0)))]
                ngrams.append(own[:length])
                ids.append(np.full(length, name, np.int64))
                sizes.append(np.full(length, held, np.int32))
            if ids:
                yield pd.DataFrame({"ngram": np.concatenate(ngrams), "size": np.concatenate(sizes), "set_id": np.concatenate(ids)})

    return docs.select("text").mapInPandas(prefixes, "ngram long, size int, set_id long")


def meeting_blocks(entries: DataFrame, percent: int, most: int) -> DataFrame:
    """Blocks of at most ``most`` sets that share a prefix n-gram: ``members``, and ``wide_ngram`` where one n-gram fills several blocks.

    At each n-gram the sets stand by size. Where the next is too large to be
    similar to the one before it, nothing on either side can be linked across.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngram, members, first, wide, largest = None, [], None, False, 0
        found: list[tuple] = []

        def close(more: bool) -> None:
            nonlocal members, wide
            wide = wide or more
            if len(members) > 1:
                found.append((ngram if wide else None, members))
            members = [first] if more else []

        for batch in batches:
            keys, sizes, ids = (batch[c].to_numpy() for c in ("ngram", "size", "set_id"))
            apart = (keys[1:] != keys[:-1]) | (percent * sizes[1:].astype(np.int64) > 100 * sizes[:-1].astype(np.int64))
            starts = np.flatnonzero(np.r_[True, apart])
            for begin, end in zip(starts, np.r_[starts[1:], len(keys)]):
                if keys[begin] != ngram or percent * int(sizes[begin]) > 100 * largest:
                    close(more=False)
                    ngram, first, wide = keys[begin], ids[begin], False
                largest = int(sizes[end - 1])
                for one in ids[begin:end].tolist():
                    if not members or members[-1] != one:
                        members.append(one)
                    if len(members) == most:
                        close(more=True)
            if found:
                yield pd.DataFrame(found, columns=["wide_ngram", "members"]).astype({"wide_ngram": "Int64"})
                found.clear()
        close(more=False)
        if found:
            yield pd.DataFrame(found, columns=["wide_ngram", "members"]).astype({"wide_ngram": "Int64"})

    ordered = entries.repartition("ngram").sortWithinPartitions("ngram", "size", "set_id")
    return ordered.mapInPandas(blocks, "wide_ngram long, members array<long>")


def merged_blocks(blocks: DataFrame, most: int) -> DataFrame:
    """Blocks (``block``, ``set_id``) with those that have sets in common made one where all fit.

    So most sets are sent to one task only, however many n-grams they share.
    """
    first = blocks.groupBy("block").agg(F.min("set_id").alias("a"))
    joined = connected_components(blocks.join(first, "block").select("a", F.col("set_id").alias("b")))
    fitting = joined.join(joined.groupBy("root").count().where(F.col("count") <= most), "root")
    placed = blocks.join(fitting.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    return stored(placed.select(F.coalesce("root", "block").alias("block"), "set_id").distinct(), "blocks")


def reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first one that links lead to."""
    np.fill_diagonal(linked, True)
    root, before = np.arange(len(linked)), None
    while before is None or (root != before).any():
        before, root = root, np.where(linked, root[None, :], len(linked)).min(axis=1)
    return root


def screened_blocks(blocks: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Blocks split into sets that can still be linked, judged by the sizes of their fragments.

    Two sets share at most the smaller size of each fragment. This bound needs
    256 bytes for most sets, so most of what only met by a common passage is
    ruled out before any whole set is sent.
    """

    def screen(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        ids, n = batch["set_id"].to_numpy(), batch["n_shingles"].to_numpy()
        held = np.stack([np.frombuffer(one, np.uint8 if len(one) == 256 else np.int64) for one in batch["fragments"]])
        most = np.array([np.minimum(one, held).sum(axis=1, dtype=np.int64) for one in held])
        root = reachable(100 * most >= percent * (n[:, None] + n[None, :] - most))
        kept = np.bincount(root, minlength=len(root))[root] > 1
        return pd.DataFrame({"block": (31 * ids[root] + key[0])[kept], "set_id": ids[kept]})

    sizes = described.join(blocks.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "n_shingles", "fragments").dropDuplicates(["set_id"])
    return stored(blocks.join(sizes, "set_id").groupBy("block").applyInPandas(screen, "block long, set_id long"), "screened_blocks")


def links_in_block(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every set of a block with all it can reach in it."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    place = np.cumsum(shared) - 1
    held = shared[column]
    owner, column = owner[held], place[column[held]]
    by_fragment = np.argsort(column, kind="stable")
    owner, column = owner[by_fragment], column[by_fragment]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(shared.sum()), FRAGMENT):
        low, high = np.searchsorted(column, [begin, begin + FRAGMENT])
        present = np.zeros((len(sets), min(FRAGMENT, int(column[high - 1]) + 1 - begin)), np.float32)
        present[owner[low:high], column[low:high] - begin] = 1
        overlap += present @ present.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    return [(int(ids[k]), int(ids[r])) for k, r in enumerate(reachable(linked)) if k != r]


def find_links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` between the sets of each block (``block``, ``set_id``)."""

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_in_block(batch["set_id"].to_numpy(), list(batch["ngrams"]), percent), columns=["a", "b"], dtype="int64")

    return blocks.join(sets, "set_id").groupBy("block").applyInPandas(compare, "a long, b long")


def across_blocks(wide: DataFrame, roots: DataFrame, most: int) -> DataFrame:
    """Blocks that compare what is still unconnected at an n-gram with all that meets there."""
    placed = wide.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = stored(placed.select("ngram", "set_id", F.coalesce("root", "set_id").alias("root")), "wide_ngrams")
    parts = placed.groupBy("ngram", "root").agg(F.count(F.lit(1)).alias("n"))
    sizes = parts.groupBy("ngram").agg(F.max_by("root", "n").alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
    half = most // 2
    sizes = sizes.where("n > most").select("ngram", "main", F.ceil(F.col("n") / half).cast("int").alias("of_all"), F.ceil((F.col("n") - F.col("most")) / half).cast("int").alias("of_rest"))
    placed = placed.join(sizes, "ngram")
    part = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rest = placed.where("root != main").select("ngram", "set_id", part("of_rest").alias("i"), every("of_all").alias("j"))
    all_sets = placed.select("ngram", "set_id", part("of_all").alias("j"), every("of_rest").alias("i")).select("ngram", "set_id", "i", "j")
    return rest.union(all_sets).select(F.xxhash64("ngram", "i", "j").alias("block"), "set_id").distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of every document.

    Two documents link when their n-gram sets share at least ``percent`` of
    all n-grams that either holds. At most ``block`` sets are compared in one
    task at a time.
    """
    described, counted = describe_sets(docs, size)
    counted = stored(counted, "common_ngrams")
    met = stored(meeting_blocks(prefix_entries(docs, counted, size, percent), percent, block), "meeting_blocks")
    wide = met.where("wide_ngram IS NOT NULL").select(F.col("wide_ngram").alias("ngram"), F.explode("members").alias("set_id")).distinct()
    blocks = met.select(F.xxhash64("members").alias("block"), "members").dropDuplicates(["block"])
    blocks = stored(blocks.select("block", F.explode("members").alias("set_id")), "blocks")
    blocks = screened_blocks(merged_blocks(blocks, SCREENED), described, percent)
    blocks = merged_blocks(blocks, block)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for begin in range(0, len(batch), 500):
                sets = [ngram_set(t, size, known) for t in batch["text"][begin : begin + 500]]
                yield pd.DataFrame({"set_id": [set_id(s) for s in sets], "ngrams": sets})

    # One document stands for all with the same set.
    chosen = described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    compared = chosen.join(blocks.select("set_id").union(wide.select("set_id")).distinct(), "set_id", "left_semi").select("doc_id")
    sets = docs.select("doc_id", "text").join(compared, "doc_id", "left_semi").mapInPandas(compute, "set_id long, ngrams array<long>")
    sets = stored(sets, "compared_sets")

    links = stored(find_links(blocks, sets, percent), "links")
    if not wide.isEmpty():
        more = find_links(across_blocks(wide, connected_components(links), block), sets, percent)
        links = links.union(stored(more, "links"))
    roots = connected_components(links)
    of_set = chosen.join(roots.withColumnRenamed("node", "set_id"), "set_id").select("set_id", "root", "doc_id")
    least = of_set.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = of_set.join(least, "root").select("set_id", "component_id")
    # Sets without links keep the least id of their copies.
    named = chosen.join(linked, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return described.drop("fragments").join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; any id counts before none."""
    rows = keyed_rows(docs)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def ngram_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` linked by sharing 85% of their four-word sequences."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), size=4, percent=85)
