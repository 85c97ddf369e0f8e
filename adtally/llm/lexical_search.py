"""Ranks all documents for every item of a query set by the words they share.

Documents are taken in blocks. Each block is a grid of terms (rows) and
documents (columns), held as a K2-treap: a quadtree whose empty cells take no
space and whose other cells hold the largest impact below them. All rows of an
item descend together. Their maxima, weighted and added up, bound the score of
a range of documents, the most promising ranges are opened first, and ranges
that can't reach the item's best documents so far are never opened.

A term is a run of letters, digits and characters beyond ASCII, in lower-case
A-Z. It weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and its impact on a
document is ``1e9 * tf / (1000 * tf + 12 * m)``, where ``m`` is 75 plus 25 times
the document's length over the mean one; both divisions round down.

Defined cases: a NULL text and one without terms count as no document and are
never found. Documents without an id count in the statistics but can't be named
in a ranking. Rows with equal ids are ranked each on their own, and so are items.
An item without terms, or whose terms occur nowhere, has no ranking. Other
columns are ignored. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.similarity_join import WordHashes
from adtally.llm.tables import stored
from adtally.sources.tables import read_table

#: ASCII letters and digits stay, in lower case; everything else in ASCII separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Most distinct terms of the query set that are sent to every task; beyond it all terms of the documents are kept.
MOST_TERMS = 1_000_000
#: Most terms of items, repeats left out, that are searched for at once.
TERMS_AT_ONCE = 1_000_000
#: Most term-document pairs in one grid.
GRID_ENTRIES = 4_000_000
#: Document ranges opened at a time.
OPENED = 256
#: How many cells stand before a given one of a group of four, by the bits of those that exist.
BITS_BEFORE = np.array([bin(bits).count("1") for bits in range(16)])


def term_counts(text: str | None, known: WordHashes) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of terms in a text, the sorted hashes of the distinct ones, and how often each occurs."""
    terms = (text or "").encode().translate(TERM_BYTES).split()
    hashes = np.fromiter(map(known.__getitem__, terms), np.uint64, len(terms)).view(np.int64)
    return len(terms), *np.unique(hashes, return_counts=True)


def count_terms(texts: DataFrame, id_column: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``n`` terms of every text, and its distinct ``terms`` with their ``counts``, as far as they are wanted."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, only = WordHashes(), shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, terms, counts = term_counts(text, known)
                if only is not None and len(terms):
                    held = np.isin(terms, only, assume_unique=True) if len(only) else np.zeros(len(terms), bool)
                    terms, counts = terms[held], counts[held]
                rows.append((n, terms, counts))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(id=batch[id_column].astype("Int64"))

    found = texts.select(id_column, "text").mapInPandas(count, "id long, n long, terms array<long>, counts array<long>")
    return found.withColumnRenamed("id", id_column)


def spread_bits(numbers: np.ndarray) -> np.ndarray:
    """Numbers below 2^32 with a zero between any two of their bits."""
    numbers = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        numbers = (numbers | (numbers << np.uint64(shift))) & np.uint64(mask)
    return numbers


class ImpactTreap:
    """A grid of impacts as a compressed quadtree of their maxima.

    Cell 0 stands for all empty ones. Of any other cell, ``best`` is the largest
    impact in it, ``quarters`` says by bits which of its quarters hold anything,
    and these stand one after the other from ``first``.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        place = (spread_bits(rows) << np.uint64(1)) | spread_bits(columns)
        order = np.argsort(place)
        place, best = place[order], impacts[order]
        levels = [(best, np.zeros(len(best), np.int64), np.zeros(len(best), np.int64))]
        begin = 1
        for _ in range(self.height if len(place) else 0):
            quarter, place = place & np.uint64(3), place >> np.uint64(2)
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            held = np.bitwise_or.reduceat(np.int64(1) << quarter.astype(np.int64), starts)
            place, best = place[starts], np.maximum.reduceat(best, starts)
            levels.append((best, held, starts + begin))
            begin += len(levels[-2][0])
        self.top = begin if len(place) else 0
        self.best, self.quarters, self.first = (np.concatenate([[0], *parts]) for parts in zip(*levels))

    def search(self, rows: np.ndarray, weights: np.ndarray, floor: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores that can be among the best ``most`` of at least ``floor``; equal scores are all kept."""
        found = np.zeros((2, 0), np.int64)
        # Rows beyond the grid hold nothing.
        inside = rows >> self.height == 0
        rows, weights = rows[inside], weights[inside]
        columns, level = np.zeros(1, np.int64), np.full(1, self.height)
        cells = np.full((1, len(rows)), self.top)
        bounds = self.best[cells] @ weights
        while len(bounds):
            done = (level == 0) & (bounds >= floor)
            if done.any():
                found = np.concatenate([found, [columns[done], bounds[done]]], axis=1)
                if found.shape[1] >= most:
                    floor = max(floor, int(np.partition(found[1], -most)[-most]))
                    found = found[:, found[1] >= floor]
            open_ = (level > 0) & (bounds >= floor)
            columns, level, cells, bounds = columns[open_], level[open_], cells[open_], bounds[open_]
            if not len(bounds):
                break
            if len(bounds) > OPENED:
                order = np.argpartition(bounds, -OPENED)
                now, later = order[-OPENED:], order[:-OPENED]
            else:
                now, later = slice(None), slice(0, 0)
            below = level[now] - 1
            lower = ((rows[None, :] >> below[:, None]) & 1) * 2
            held, first = self.quarters[cells[now]], self.first[cells[now]]
            opened = []
            for half in (0, 1):
                bit = np.int64(1) << (lower + half)
                inner = np.where(held & bit, first + BITS_BEFORE[held & (bit - 1)], 0)
                opened.append((2 * columns[now] + half, below, inner, self.best[inner] @ weights))
            parts = zip((columns[later], level[later], cells[later], bounds[later]), *opened)
            columns, level, cells, bounds = (np.concatenate(part) for part in parts)
        return found[0], found[1]


def impacts_of(counts: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Impact of terms that occur ``counts`` times in documents of ``length`` terms."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * (75 + 25 * length * n_docs // n_terms))


def search_documents(counted: DataFrame, items: pd.DataFrame, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The best documents of each task for every item: ``item`` (its place), ``doc_id`` and ``score``."""
    vocabulary = np.unique(np.concatenate([np.asarray(t, np.int64) for t in items["terms"]]))
    # Terms of like weight stand together, so that cells of rare terms are small or empty.
    weight = np.zeros(len(vocabulary), np.int64)
    for terms, weights in zip(items["terms"], items["weights"]):
        weight[np.searchsorted(vocabulary, terms)] = weights
    row_of = np.argsort(np.argsort(weight, kind="stable"))
    wanted = [
        (row_of[np.searchsorted(vocabulary, terms)], np.asarray(weights, np.int64) * np.asarray(repeats, np.int64))
        for terms, weights, repeats in zip(items["terms"], items["weights"], items["repeats"])
    ]
    shared = counted.sparkSession.sparkContext.broadcast((vocabulary, row_of, wanted))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_terms, row, asked = shared.value
        best = [np.zeros((2, 0), np.int64) for _ in asked]
        for batch in batches:
            # Documents of like length stand together: their impacts are alike.
            batch = batch.sort_values(["n", "doc_id"])
            grids = np.cumsum(batch["terms"].str.len().to_numpy()) // GRID_ENTRIES
            for _, part in batch.groupby(grids):
                sizes = part["terms"].str.len().to_numpy()
                terms, counts = np.concatenate(part["terms"].to_numpy()), np.concatenate(part["counts"].to_numpy())
                column = np.repeat(np.arange(len(part)), sizes)
                at = np.minimum(np.searchsorted(known_terms, terms), len(known_terms) - 1)
                held = known_terms[at] == terms
                impacts = impacts_of(counts[held], part["n"].to_numpy()[column[held]], n_docs, n_terms)
                treap, ids = ImpactTreap(row[at[held]], column[held], impacts), part["doc_id"].to_numpy()
                for k, (rows, weights) in enumerate(asked):
                    floor = int(best[k][1][-1]) if best[k].shape[1] == most else 1
                    columns, scores = treap.search(rows, weights, max(floor, 1), most)
                    if len(columns):
                        both = np.concatenate([best[k], [ids[columns], scores]], axis=1)
                        best[k] = both[:, np.lexsort((both[0], -both[1]))[:most]]
        places = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
        found = np.concatenate([np.zeros((2, 0), np.int64), *best], axis=1)
        yield pd.DataFrame({"item": places, "doc_id": found[0], "score": found[1]})

    findable = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    return findable.mapInPandas(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``most`` best documents (``doc_id``, ``text``) of every item (``item_id``, ``text``)."""
    spark = docs.sparkSession
    asked = stored(count_terms(items, "item_id").where("n > 0").withColumn("item", F.monotonically_increasing_id()), "query_terms")
    distinct = asked.select(F.explode("terms").alias("term")).distinct()
    few = distinct.count() <= MOST_TERMS
    wanted = np.sort(distinct.toArrow()["term"].to_numpy()) if few else None
    counted = stored(count_terms(docs, "doc_id", wanted), "document_terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    terms = asked.select("item", "item_id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("item", "item_id", "t.terms", "t.counts")
    terms = terms.join(held_by.withColumnRenamed("term", "terms"), "terms").withColumn("weight", weight)
    order = F.sort_array(F.collect_list(F.struct("terms", "weight", "counts")))
    weighted = terms.groupBy("item", "item_id").agg(order.alias("t"))
    weighted = stored(weighted.select("item", "item_id", F.col("t.terms").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.counts").alias("repeats")), "weighted_items")
    parts = -(-(weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE)
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for part in range(parts):
        rows = weighted.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow().to_pandas()
        if len(rows):
            found = stored(search_documents(counted, rows, n_docs, n_terms, most), "found_documents")
            best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most)
            names = spark.createDataFrame([(k, None if pd.isna(i) else int(i)) for k, i in enumerate(rows["item_id"])], "item long, item_id long")
            ranked = ranked.union(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return ranked


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents of ``documents`` that fit each item of ``benchmark`` best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
