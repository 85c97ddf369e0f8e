"""Toxicity scores from two Kneser-Ney models: one of toxic text, one of ordinary text.

Both models tell how likely a word is after the word before it. Each takes a
discount off its own counts of word pairs and gives what that frees to the next,
less specific level:

1. pairs of words in the texts of the class,
2. pairs that both classes hold, by their counts in all texts,
3. words by how many different words they follow in the class (continuation counts),
4. words by how many different words they follow in both classes.

Levels 2 and 4 are the same for both models, so an expression too rare to belong
to one class is about as likely under either. Toxic text is scarcer, so its counts
carry a smaller discount: ordinary counts lose as much as leaves both classes the
same share to give away. A pair counts once for each text that holds it.

A document's ``evidence`` is the difference of both log-likelihoods per word. Its
``strong`` evidence adds up only what single words contribute beyond ``MARGIN``:
many common words of one language or subject otherwise outweigh the few that matter.
A logistic curve over both, fitted on labelled rows that the models have not
counted, gives the probability.

Defined cases: a NULL or empty text has evidence 0 over 0 words and gets the
score of the curve there. Rows without an id are scored too, but never learned
from. Labels other than 0 and 1 are ignored; of repeated label rows one counts.
Without labels of both classes every score is 0. ``drop_toxic`` returns the
input's own columns, whatever their names. Words and texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.tables import id_remainder, most_frequent, stored
from adtally.sources.tables import read_table

NOT_LETTERS = r"[^\p{L}\p{M}]+"
#: Stands before the first and after the last word of a text.
BOUNDARY = 1
#: Taken off each toxic count of pairs and of continuations; the ordinary discounts follow from these.
PAIR_DISCOUNT = 4.0
WORD_DISCOUNT = 2.0
SHARED_DISCOUNT = 0.75
MARGIN = 2.0
#: Words and pairs whose evidence every task holds; that of all others is joined.
COMMON = 200_000
#: Bits of the filter that spares most unknown pairs the join.
FILTER_BITS = 26
#: Characters of text that a task turns into words at a time.
SLICE = 4 << 20
THRESHOLD = 0.3


@dataclass
class ClassModels:
    """What each word, and each pair beyond its words, adds to the evidence.

    ``grams`` is a stored table of all (``gram``, ``full``, ``strong``). ``common``
    repeats the most frequent ones, sorted by ``gram``. Bit ``gram`` modulo the
    length of ``known`` is set for every gram of the table, so a gram without it adds 0.
    """

    grams: DataFrame
    common: tuple[np.ndarray, np.ndarray, np.ndarray]
    known: np.ndarray


def pair_grams(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit number for two; ``PAIR_GRAM`` is the same in SQL."""
    return ((before << np.uint64(21)) | (before >> np.uint64(43))) ^ word


PAIR_GRAM = "(shiftleft(before, 21) | shiftrightunsigned(before, 43)) ^ word"


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word before and word of all pairs, boundaries included; none for a text without words."""
    split = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_LETTERS)
    coded = pc.list_flatten(split).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False)
    hashes[distinct == ""] = 0
    words = hashes[coded.indices.to_numpy()]
    row = pc.list_parent_indices(split).to_numpy()[words != 0]
    words = words[words != 0]
    lengths = np.bincount(row, minlength=len(texts))
    line = np.full(len(words) + len(texts) + 1, BOUNDARY, np.uint64)
    line[np.arange(len(words)) + row + 1] = words
    rows = np.repeat(np.arange(len(texts)), lengths + 1)
    some = lengths[rows] > 0
    return rows[some], line[:-1][some], line[1:][some]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a column ``text`` into parts of about ``SLICE`` bytes, so long texts don't add up."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def count_pairs(labelled: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts each word (``word``) follows another (``before``)."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, before, word = word_pairs(part["text"])
                in_text = pair_grams(before, word) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                once = np.unique(in_text, return_index=True)[1]
                toxic = part["toxic"].to_numpy(zero_copy_only=False)[row[once]].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before[once].view(np.int64)), pa.array(word[once].view(np.int64)), pa.array(toxic)], ["before", "word", "toxic"]
                )

    return (
        labelled.select("text", "toxic")
        .mapInArrow(pairs, "before long, word long, toxic long")
        .groupBy("before", "word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    )


@dataclass
class Discounts:
    toxic_total: float
    ordinary_total: float
    toxic: float
    ordinary: float
    given_away: float

    def kept(self) -> tuple[Column, Column]:
        """What is left of both counts."""
        return F.greatest(F.col("toxic") - self.toxic, F.lit(0.0)), F.greatest(F.col("ordinary") - self.ordinary, F.lit(0.0))


def balanced_discounts(counts: DataFrame, discount: float) -> Discounts:
    """The ordinary discount at which both classes give away the same share.

    Counts above 10,000 are taken as one value, so the table that reaches the
    Spark driver has at most that many rows for either class.
    """
    top = 10_000
    sizes = {}
    for kind in ("toxic", "ordinary"):
        rows = counts.groupBy(F.least(F.col(kind), F.lit(top)).alias("n")).agg(F.count(F.lit(1)).alias("k"), F.sum(kind).alias("s"))
        sizes[kind] = rows.toPandas().to_numpy(float).reshape(-1, 3)
    totals = {kind: max(v[:, 2].sum(), 1.0) for kind, v in sizes.items()}
    share = {kind: (lambda d, v=v, t=totals[kind]: float((np.minimum(v[:, 0], d) * v[:, 1]).sum() / t)) for kind, v in sizes.items()}
    given = max(share["toxic"](discount), 0.001)
    low, high = 0.0, float(top)
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if share["ordinary"](middle) < given else (low, middle)
    return Discounts(totals["toxic"], totals["ordinary"], discount, low, given)


def _shared_count() -> Column:
    """What is left of a pair's count in all texts, if both classes hold it."""
    return F.when((F.col("toxic") > 0) & (F.col("ordinary") > 0), F.col("toxic") + F.col("ordinary") - SHARED_DISCOUNT).otherwise(0.0)


def word_model(pairs: DataFrame, of_pairs: Discounts) -> DataFrame:
    """Every counted word with its likelihoods by continuation counts, and with what it gives away as the word before."""
    follows = pairs.groupBy("word").agg(
        F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("ordinary") > 0).alias("ordinary"), F.count(F.lit(1)).alias("every")
    )
    follows = stored(follows, "continuations")
    own = balanced_discounts(follows, WORD_DISCOUNT)
    n_words, n_pairs = follows.agg(F.count(F.lit(1)), F.coalesce(F.sum("every"), F.lit(0))).first()
    toxic, ordinary = own.kept()
    # Half a count for every word, and for all unknown ones together.
    shared = own.given_away * (F.col("every") + 0.5) / (n_pairs + 0.5 * (n_words + 1))
    follows = follows.select("word", (toxic / own.toxic_total + shared).alias("w_toxic"), (ordinary / own.ordinary_total + shared).alias("w_ordinary"))

    toxic, ordinary = of_pairs.kept()
    before = pairs.groupBy(F.col("before").alias("word")).agg(
        F.sum("toxic").alias("n_toxic"),
        F.sum("ordinary").alias("n_ordinary"),
        # One more count for the shared pairs steadies words that one class hardly has.
        (F.sum(F.col("toxic") - toxic) + 1).alias("free_toxic"),
        (F.sum(F.col("ordinary") - ordinary) + 1).alias("free_ordinary"),
        (1 - F.sum(_shared_count()) / F.sum(F.col("toxic") + F.col("ordinary"))).alias("free_shared"),
    )
    # Boundaries see to it that every word both follows and precedes something.
    return follows.join(before, "word")


def pair_likelihoods(pairs: DataFrame, words: DataFrame, of_pairs: Discounts) -> DataFrame:
    """Likelihood of ``word`` after ``before`` in either class, ``p_toxic`` and ``p_ordinary``.

    Left out are pairs that one class alone holds, and too rarely to keep a count of its
    own: to both models they are like pairs that no text holds.
    """
    toxic, ordinary = of_pairs.kept()
    told = pairs.where((toxic > 0) | (ordinary > 0) | (_shared_count() > 0))
    found = told.join(words.select("word", "w_toxic", "w_ordinary"), "word")
    found = found.join(words.drop("w_toxic", "w_ordinary").withColumnRenamed("word", "before"), "before")
    of_both = _shared_count() / (F.col("n_toxic") + F.col("n_ordinary"))
    return found.withColumns(
        {
            f"p_{kind}": (kept + F.col(f"free_{kind}") * (of_both + F.col("free_shared") * F.col(f"w_{kind}"))) / (F.col(f"n_{kind}") + 1)
            for kind, kept in (("toxic", toxic), ("ordinary", ordinary))
        }
    )


def _beyond_margin(ratio: Column) -> Column:
    return F.signum(ratio) * F.greatest(F.abs(ratio) - MARGIN, F.lit(0.0))


def learn_models(docs: DataFrame, labels: DataFrame, common: int = COMMON) -> ClassModels:
    """Count every labelled text of the two learning quarters (remainders 0 and 1) into the models."""
    known = _usable(labels).where(id_remainder("doc_id", 4) < 2)
    texts = docs.where(id_remainder("doc_id", 4) < 2).select("doc_id", "text")
    # Labels grow with the documents, so both sides are shuffled at any size.
    pairs = stored(count_pairs(texts.join(known.hint("merge"), "doc_id")), "pair_counts")
    of_pairs = balanced_discounts(pairs, PAIR_DISCOUNT)
    words = stored(word_model(pairs, of_pairs), "class_words")

    # A pair that no labelled text holds is as likely as its words make it: what the
    # word before gives away, times the word's own likelihood. Only others need a row.
    given = F.log(F.col("free_toxic") / (F.col("n_toxic") + 1)) - F.log(F.col("free_ordinary") / (F.col("n_ordinary") + 1))
    own = F.log(F.col("w_toxic") / F.col("w_ordinary"))
    ratio = F.log(F.col("p_toxic") / F.col("p_ordinary")) - given
    grams = words.select(
        F.col("word").alias("gram"), (given + own).alias("full"), _beyond_margin(own).alias("strong"), (F.col("n_toxic") + F.col("n_ordinary")).alias("n")
    ).union(
        pair_likelihoods(pairs, words, of_pairs).select(
            F.expr(PAIR_GRAM), ratio - own, _beyond_margin(ratio) - _beyond_margin(own), F.col("toxic") + F.col("ordinary")
        )
    )
    grams = stored(grams.where("abs(full) > 1e-9 OR abs(strong) > 1e-9"), "gram_evidence")
    most = most_frequent(grams, common).select("gram", "full", "strong").toArrow()
    gram = most["gram"].to_numpy().view(np.uint64)
    order = np.argsort(gram)
    return ClassModels(
        grams.select("gram", "full", "strong"), (gram[order], most["full"].to_numpy()[order], most["strong"].to_numpy()[order]), _filter_of(grams)
    )


def _filter_of(grams: DataFrame) -> np.ndarray:
    """Bits of all grams, as bytes; its size is fixed, whatever the number of grams."""
    last = (1 << FILTER_BITS) - 1
    bits = grams.groupBy(F.expr(f"shiftright(gram & {last}L, 6)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(gram & 63L AS int)))").alias("bits")).toArrow()
    found = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    found[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return found.astype("<i8").view(np.uint8)


def measure_texts(docs: DataFrame, models: ClassModels) -> DataFrame:
    """``evidence`` and ``strong`` evidence per word and the word count (``n_words``) of each distinct text, by its hash ``text_id``.

    Common words and pairs are added up where the text is read; of the others, those
    that pass the filter are joined with the table of the models.
    """
    held = docs.sparkSession.sparkContext.broadcast((models.common, models.known))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common, full, strong), known = held.value
        last = np.uint64((1 << FILTER_BITS) - 1)
        for batch in batches:
            for part in slices(batch):
                row, before, word = word_pairs(part["text"])
                texts, n = part.num_rows, np.bincount(row, minlength=part.num_rows)
                row, gram = np.concatenate([row, row]), np.concatenate([word, pair_grams(before, word)])
                at = gram & last
                maybe = (known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                row, gram = row[maybe], gram[maybe]
                place = np.minimum(np.searchsorted(common, gram), max(len(common) - 1, 0))
                here = common[place] == gram if len(common) else np.zeros(len(gram), bool)
                sums = [np.bincount(row[here], v[place[here]], minlength=texts) for v in (full, strong)]
                ids, others = part["text_id"].to_numpy(), gram[~here].view(np.int64)
                none = np.zeros(len(others))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids, ids[row[~here]]])),
                        pa.concat_arrays([pa.nulls(texts, pa.int64()), pa.array(others)]),
                        *(pa.array(np.concatenate([s, none])) for s in sums),
                        pa.array(np.concatenate([n, none.astype(np.int64)])),
                    ],
                    ["text_id", "gram", "full", "strong", "n"],
                )

    parts = docs.select(F.xxhash64("text").alias("text_id"), "text").mapInArrow(add_up, "text_id long, gram long, full double, strong double, n long")
    parts = stored(parts, "text_grams")
    held.destroy()
    others = parts.where("gram IS NOT NULL").select("text_id", "gram").join(models.grams, "gram")
    every = parts.where("gram IS NULL").drop("gram").union(others.select("text_id", "full", "strong", F.lit(0).cast("long")))
    # Copies of a text add to all sums alike, so the mean is that of one.
    mean = lambda total: F.sum(total) / F.greatest(F.sum("n"), F.lit(1))
    words = F.greatest(F.max("n") - 1, F.lit(0).cast("long"))
    return stored(every.groupBy("text_id").agg(mean("full").alias("evidence"), mean("strong").alias("strong"), words.alias("n_words")), "text_evidence")


def _curve_terms(evidence, strong, length):
    """Inputs of the logistic curve: a long text needs less evidence per word than a short one."""
    return [evidence, strong, strong * length, length]


def fit_curve(measured: DataFrame) -> list[float]:
    """Logistic curve from evidence and length to the label, over all given rows.

    Rows are first counted in cells of evidence and length, so what reaches the
    Spark driver has a fixed bound.
    """
    within = lambda name, most, digits: F.round(F.greatest(F.lit(-most), F.least(F.lit(most), name)), digits).alias(name)
    cells = (
        measured.groupBy(within("evidence", 2.0, 1), within("strong", 2.0, 3), F.round(F.log1p("n_words"), 0).alias("length"))
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .toPandas()
    )
    hits = cells["toxic"].to_numpy(float)
    n = cells["n"].to_numpy(float)
    if not 0 < hits.sum() < n.sum():
        return []
    x = np.column_stack([*_curve_terms(*(cells[c].to_numpy(float) for c in ("evidence", "strong", "length"))), np.ones(len(n))])
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x = x / scale
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (hits - n * p) - 0.01 * weights
        weights += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return [float(v) for v in weights / scale]


def score_column(curve: list[float]) -> Column:
    """The curve's probability for a measured text; 0 where nothing could be learned."""
    if not curve:
        return F.lit(0.0)
    terms = [*_curve_terms(F.col("evidence"), F.col("strong"), F.log1p("n_words")), F.lit(1.0)]
    return 1 / (1 + F.exp(-sum((t * w for t, w in zip(terms, curve)), F.lit(0.0))))


def _usable(labels: DataFrame) -> DataFrame:
    return labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])


def measure_toxicity(docs: DataFrame, labels: DataFrame, common: int = COMMON) -> tuple[DataFrame, DataFrame, list[float]]:
    """Evidence of every document and of every distinct text, with the curve fitted on the last quarter."""
    texts = measure_texts(docs, learn_models(docs, labels, common))
    measured = docs.select("doc_id", F.xxhash64("text").alias("text_id")).join(texts, "text_id").drop("text_id")
    unseen = measured.where(id_remainder("doc_id", 4) == 3).join(_usable(labels), "doc_id")
    return measured, texts, fit_curve(unseen)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, common: int = COMMON) -> DataFrame:
    """The documents whose score stays below the threshold, with their own columns."""
    _, texts, curve = measure_toxicity(docs, labels, common)
    toxic = texts.where(score_column(curve) >= threshold).select("text_id")
    marked = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("text_id"))
    return marked.join(toxic, "text_id", "left_anti").select("doc.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``documents``, as ``labels.toxic`` marks it."""
    measured, _, curve = measure_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    held_out = F.coalesce(id_remainder("doc_id", 4), F.lit(0)) == 2
    scored = measured.select("doc_id", held_out.alias("held_out"), score_column(curve).alias("score"), "evidence", "strong", "n_words")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence", "strong", "n_words")
