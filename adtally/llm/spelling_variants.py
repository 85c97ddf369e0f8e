"""Words that differ by one letter, each with the common word it is probably a slip of.

Two words are near if one inserted, deleted or replaced code point turns one
into the other. Then what they have in common at the start and at the end adds
up to the longer word's length less one, so they share its first half or its
last. Words that share a half are sorted side by side and compared in tiles:
dense matrices of code points, padded to one width, give the common start and
end of all pairs of two tiles at once.

A word's form is the most frequent of its near words, if that is at least ten
times as frequent as the word itself; its root is where the forms lead.

Defined cases: a NULL or empty text has no words. A missing document id counts as
an empty text where slips are made. Repeated rows count each time, like any
other text. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.pair_blocks import pair_blocks
from adtally.llm.tables import stored
from adtally.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One run of letters in so many loses a letter, so that slips occur at a known rate.
SLIP_RATE = 31
#: Rows of one tile.
TILE = 128
#: Most words sharing a half that one task compares with each other.
BLOCK = 8192


def with_slips(run: Column, doc_id: Column, rate: int = SLIP_RATE) -> Column:
    """A run of letters, without one of them where the run's checksum in its document is a multiple of ``rate``."""
    mark = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = F.pmod(mark, F.length(run)).cast("int")
    shorter = F.concat(run.substr(F.lit(1), at), run.substr(at + 2, F.length(run)))
    return F.when(mark % rate == 0, shorter).otherwise(run)


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` of every word of at least ``shortest`` letters that occurs ``least`` times."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), 1)
    runs = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", UPPER, LOWER).alias("run"))
    words = runs.select(with_slips(F.col("run"), F.col("doc_id")).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def halves(words: DataFrame) -> DataFrame:
    """Every word's halves, once for pairs whose longer word has its own length and once for those with one letter more.

    ``longer`` is that length, ``at_end`` tells the last half from the first.
    """
    length = F.length("word")
    sizes = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
    start = F.floor(F.col("longer") / 2).cast("int")
    first = F.struct(F.lit(False).alias("at_end"), F.col("word").substr(F.lit(1), start).alias("half"))
    last = F.struct(F.lit(True).alias("at_end"), F.expr("right(word, longer - floor(longer / 2))").alias("half"))
    both = sizes.withColumn("h", F.explode(F.array(first, last))).select("word", "n", "longer", "h.at_end", "h.half")
    return both.withColumn("group", F.xxhash64("longer", "at_end", "half"))


def padded(words: list[str], width: int, at_end: bool) -> np.ndarray:
    """Code points of words as rows of one width, against the left or the right edge."""
    text = "".join(w.rjust(width, "\0") if at_end else w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def common_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` with every row of ``b``, how many columns agree before the first that doesn't."""
    agree, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for column in range(a.shape[1]):
        agree &= a[:, column, None] == b[None, :, column]
        if not agree.any():
            break
        length += agree
    return length


class Tile:
    """Some sorted rows, with their words as matrices."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows
        self.words = rows["word"].tolist()
        self.sizes = rows["word"].str.len().to_numpy()
        self.block, self.part, self.longer, self.at_end, self.parts_alike = (rows[c].to_numpy() for c in ("block", "part", "longer", "at_end", "alone"))

    def near(self, other: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Rows of both tiles that are near words of one block, each pair in one block only."""
        width = int(max(self.sizes.max(), other.sizes.max()))
        longer = np.maximum(self.sizes[:, None], other.sizes[None, :])
        start = common_length(padded(self.words, width, False), padded(other.words, width, False))
        end = common_length(padded(self.words, width, True)[:, ::-1], padded(other.words, width, True)[:, ::-1])
        # Padding agrees with padding, so equal words would count beyond their length.
        start, end = np.minimum(start, longer), np.minimum(end, longer)
        near = (start + end >= longer - 1) & (start < longer) & (self.block[:, None] == other.block[None, :]) & (longer == self.longer[:, None])
        near &= ~self.at_end[:, None] | (start < longer // 2)
        near &= self.parts_alike[:, None] | (self.part[:, None] != other.part[None, :])
        if other is self:
            near = np.triu(near, 1)
        return np.nonzero(near)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for all near words, in both directions."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_tiles: list[Tile] = []
        for batch in batches:
            for begin in range(0, len(batch), TILE):
                tile = Tile(batch[begin : begin + TILE])
                # A block can go on over many tiles; those that ended before this tile are done.
                open_tiles = [t for t in open_tiles if t.block[-1] == tile.block[0]] + [tile]
                for earlier in open_tiles:
                    a, b = earlier.near(tile)
                    if len(a):
                        left, right = earlier.rows.iloc[a], tile.rows.iloc[b]
                        yield pd.DataFrame({"word": left["word"].to_numpy(), "n": left["n"].to_numpy(), "other": right["word"].to_numpy(), "other_n": right["n"].to_numpy()})

    placed = pair_blocks(halves(words), "group", "word", block)
    placed = placed.select("word", "n", "longer", "at_end", "part", F.expr("first = second").alias("alone"), F.xxhash64("group", "first", "second").alias("block"))
    ordered = placed.repartition("block").sortWithinPartitions("block", "word")
    pairs = stored(ordered.mapInPandas(compare, "word string, n long, other string, other_n long"), "near_words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def roots_of(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for the words that have a form, by doubling the steps taken at a time."""
    ahead = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if ahead.where("moved").isEmpty():
            return ahead.drop("moved")


def variant_groups(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of all words of ``docs`` (``doc_id``, ``text``).

    A form must be at least ``times`` as frequent as its word.
    """
    words = stored(word_counts(docs, shortest, least), "word_counts")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    around = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(around, "word", "left").withColumn("is_slip", -F.col("best.less") >= times * F.col("n"))
    found = stored(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("is_slip"), F.col("best.other")).alias("form"),
            F.when(F.col("is_slip"), -F.col("best.less")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = roots_of(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of ``documents``, grouped with the words they are slips of."""
    return variant_groups(read_table(spark, folder, "documents"))
