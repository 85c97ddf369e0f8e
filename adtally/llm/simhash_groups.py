"""Near copies found by fingerprints that differ in few bits.

A text's fingerprint has a bit set where more than half of its word sequences'
hashes have it. Fingerprints within the radius agree in at least one of a few
pieces of their bits, so only those with a piece in common are compared, in
blocks. There the fingerprints lie bit by bit: one plane per bit, 64 of them to
a machine word. Adding plane after plane with carry-save counters gives 64
distances at a time, and words in which every distance is beyond the radius are
left as soon as that shows.

Equal fingerprints are compared once, and of a block only the links that connect
it leave its task. The groups are exact, whatever their size.

Defined cases: a text shorter than one sequence counts as one sequence. A NULL
text, or one without words, has the fingerprint zero and is linked like any
other. A row without an id belongs to a group but never names it. Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.components import connected_components
from adtally.llm.pair_blocks import pair_blocks
from adtally.llm.tables import stored, words_of
from adtally.sources.tables import read_table

HASH_SEED = 42
#: Fingerprints that a block holds on average, and those that one task compares at most with each other.
USUAL_BLOCK, MOST_IN_BLOCK = 2048, 16384
#: Machine words of distances counted at a time.
CELLS = 32768
#: Sequences whose bits are added up at a time.
HASHES = 65536


def fingerprint(text: str | None, size: int) -> int:
    """Bits that more than half of the hashes of the text's word sequences have; they count as often as they occur."""
    words = [w.lower() for w in words_of(text)]
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    runs = zip(*(words[k:] for k in range(size))) if len(words) >= size else [words]
    hashes = np.fromiter((digest(join(run), HASH_SEED) for run in runs), np.uint64, max(len(words) - size + 1, 1))
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), HASHES):
        some = hashes[begin : begin + HASHES]
        ones += np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number, of every row."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, size) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": bits})

    return docs.select("doc_id", "text").mapInPandas(describe, "doc_id long, bits long")


def piece_masks(n: int, radius: int) -> list[int]:
    """Sets of bits such that fingerprints within the radius agree in all bits of at least one.

    64 bits cut into ``radius`` + k pieces leave k of them untouched by ``radius``
    differences. More pieces make larger sets, which tell more fingerprints apart.
    """
    pieces = radius + 1
    while n >> (64 * (pieces - radius) // pieces) > USUAL_BLOCK and pieces < 32:
        pieces += 1
    edges = [64 * k // pieces for k in range(pieces + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, pieces - radius)]


class BitPlanes:
    """Fingerprints stored by bit: plane p holds bit p of all, 64 fingerprints to a machine word."""

    def __init__(self, fingerprints: np.ndarray):
        self.n = len(fingerprints)
        self.width = -(-self.n // 64)
        bits = np.zeros((64 * self.width, 64), np.uint8)
        bits[: self.n] = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
        # Every bit of a fingerprint as a whole machine word, to compare it with 64 others.
        self.spread = (np.uint64(0) - bits[: self.n].astype(np.uint64)).T.copy()
        self.unused = np.packbits(np.arange(64 * self.width) >= self.n, bitorder="little").view("<u8")

    def within(self, one: np.ndarray, word: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs within the radius among the fingerprints ``one`` and those in the machine words ``word``."""
        beyond = self.unused[word]
        # Counters start so high that the first count beyond the radius carries out of the top.
        size = (radius + 1).bit_length()
        begin = (1 << size) - 1 - radius
        counters = [np.full(len(one), 0xFFFFFFFFFFFFFFFF if begin >> k & 1 else 0, np.uint64) for k in range(size)]
        for p in range(0, 64, 2):
            a = self.planes[p][word] ^ self.spread[p][one]
            b = self.planes[p + 1][word] ^ self.spread[p + 1][one]
            either = a ^ b
            carry = (a & b) | (counters[0] & either)
            counters[0] = counters[0] ^ either
            for k in range(1, size):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            beyond = beyond | carry
            if p % 8 == 6 and p >= 14:
                left = beyond != 0xFFFFFFFFFFFFFFFF
                if not left.all():
                    one, word, beyond = one[left], word[left], beyond[left]
                    counters = [c[left] for c in counters]
                if not len(one):
                    break
        lanes = np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cell, lane = np.nonzero(lanes)
        return one[cell], 64 * word[cell] + lane


def links_within(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """For every fingerprint, one that stands for all it is connected with; links lead from each to the next."""
    planes, root = BitPlanes(fingerprints), np.arange(len(fingerprints))
    step = max(1, CELLS // planes.width)
    for begin in range(0, planes.n, step):
        some = np.arange(begin, min(begin + step, planes.n))
        words = np.arange(begin // 64, planes.width)
        a, b = planes.within(np.repeat(some, len(words)), np.tile(words, len(some)), radius)
        while True:
            apart = root[a] != root[b]
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            root[np.maximum(root[a], root[b])] = np.minimum(root[a], root[b])
            while (root[root] != root).any():
                root = root[root]
    return root


def find_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct fingerprints (``bits``) within the radius of each other."""
    n = fingerprints.count()
    masks = piece_masks(n, radius)
    blocks = -(-n // USUAL_BLOCK)
    # Python's integers as signed 64-bit ones.
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.pmod(F.xxhash64(F.col("bits").bitwiseAND(F.lit(m))), F.lit(blocks)) + F.lit(k * blocks) for k, m in enumerate(signed)]
    placed = pair_blocks(fingerprints.select("bits", F.explode(F.array(*keys)).alias("group")), "group", "bits", MOST_IN_BLOCK)

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        bits = batch["bits"].to_numpy()
        root = links_within(bits.view(np.uint64), radius)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": bits[linked], "b": bits[root[linked]]})

    return placed.select("group", "first", "second", "bits").groupBy("group", "first", "second").applyInPandas(compare, "a long, b long")


def fingerprint_groups(docs: DataFrame, size: int = 5, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Fingerprints that differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links lead to.
    """
    described = stored(add_fingerprints(docs, size), "fingerprints")
    distinct = stored(described.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    roots = connected_components(stored(find_links(distinct.select("bits"), radius), "fingerprint_links"))
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("bits", "component_id")
    return described.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose fingerprints of four-word sequences differ in at most four bits."""
    return fingerprint_groups(read_table(spark, folder, "documents"), size=4, radius=4)
