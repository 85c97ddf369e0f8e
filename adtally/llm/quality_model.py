"""Quality scores by attention over a document's passages.

Every run of ``PASSAGE`` words is described by a few figures (signs, capitals, digits,
word lengths, repetition) and encoded by a small layer. Gated attention learns from
labels of whole documents which passages matter; their weighted mean is what the last
layer judges. So one bad stretch can decide over a long document, though no passage has
a label of its own.

The network is fitted on at most ``max_labelled`` labelled documents, chosen by the hash
of their id; every document is scored over its whole text.

Defined cases: a NULL, empty or word-less text is one passage without words. Labels other
than 0 and 1 are ignored; of repeated label rows one counts. Without labels of both
classes every score is the share of label 1, or 0 without labels. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adtally.llm.tables import id_remainder, words_of
from adtally.sources.tables import read_table

PASSAGE = 100
HIDDEN = 12
THRESHOLD = 0.3
FIGURES = 13
#: Passages scored at once.
GROUP = 20_000

#: Kind of each byte: 0 other, 1 small letter or part of a non-ASCII one, 2 capital, 3 digit, 4 sentence sign, 5 bracket or rule, 6 other sign.
BYTE_KINDS = bytes(
    1 if 97 <= b <= 122 or b >= 128 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 if b in b".,;:?'\"-" else 5 if b in b"|<>{}[]()/\\_=" else 6 if b in b"!#$%&*+@^`~" else 0
    for b in range(256)
)


def describe_passages(text: str | None) -> np.ndarray:
    """One row of figures for each passage of a text."""
    words = words_of(text)
    rows = []
    for begin in range(0, max(len(words), 1), PASSAGE):
        part = words[begin : begin + PASSAGE]
        joined = b"".join(part)
        kinds = np.bincount(np.frombuffer(joined.translate(BYTE_KINDS), np.uint8), minlength=7) / max(len(joined), 1)
        n = max(len(part), 1)
        pairs = len(set(zip(part, part[1:])))
        rows.append(
            (*kinds[1:], len(joined) / n / 10, len(set(part)) / n, pairs / n, len(part) / PASSAGE, max(map(len, part), default=0) / 50, min(len(words), 2000) / 2000, len(words) < 50)
        )
    return np.array(rows, np.float32)


@dataclass
class AttentionModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    share: float

    def score(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for documents whose passages begin at ``starts``."""
        if not self.weights:
            return np.full(len(starts), self.share)
        return _forward(self.weights, np.clip((passages - self.centre) / self.scale, -8, 8), starts)["p"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(np.r_[starts, len(x)])
    h = np.tanh(x @ w["encode"] + w["encode0"])
    t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = (t * g) @ w["attend"]
    a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
    a /= np.repeat(np.add.reduceat(a, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ w["judge"] + w["judge0"], -30, 30)))
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "sizes": sizes}


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    f = _forward(w, x, starts)
    h, t, g, a = f["h"], f["t"], f["g"], f["a"]
    miss = (f["p"] - y) / len(y)
    from_mean = np.repeat(miss, f["sizes"])[:, None] * w["judge"]
    weight = (h * from_mean).sum(axis=1)
    e = a * (weight - np.repeat(np.add.reduceat(a * weight, starts), f["sizes"]))
    gated = e[:, None] * w["attend"]
    look, gate = gated * g * (1 - t * t), gated * t * g * (1 - g)
    inner = (a[:, None] * from_mean + look @ w["look"].T + gate @ w["gate"].T) * (1 - h * h)
    return {
        "encode": x.T @ inner, "encode0": inner.sum(axis=0), "look": h.T @ look, "gate": h.T @ gate,
        "attend": (t * g).T @ e, "judge": f["z"].T @ miss, "judge0": miss.sum(),
    }


def fit_model(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400) -> AttentionModel:
    """Fit the network to labelled documents by Adam, from a fixed start."""
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        return AttentionModel(np.zeros(FIGURES), np.ones(FIGURES), {}, share)
    x = np.concatenate(bags)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.clip((x - centre) / scale, -8, 8).astype(np.float32)
    starts = np.cumsum([0, *map(len, bags[:-1])])
    chance = np.random.default_rng(0)
    shapes = {"encode": (FIGURES, HIDDEN), "encode0": (HIDDEN,), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "judge": (HIDDEN,), "judge0": ()}
    w = {k: chance.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        for k, d in _gradient(w, x, starts, labels).items():
            first[k] = 0.9 * first[k] + 0.1 * d
            second[k] = 0.99 * second[k] + 0.01 * d * d
            w[k] = (w[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return AttentionModel(centre, scale, w, share)


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000) -> AttentionModel:
    """Fit on labelled documents outside the held-out fifth."""

    @pandas_udf("array<float>")
    def passages(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: describe_passages(t).ravel())

    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(id_remainder("doc_id", 5) != 0)
    chosen = known.select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # The bound on the sample is also the bound on what is broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", passages("text").alias("x")).toPandas()
    rows = rows.sort_values("doc_id")
    return fit_model([np.reshape(x, (-1, FIGURES)) for x in rows["x"]], rows["quality"].to_numpy(float))


def score_column(spark: SparkSession, text: Column, model: AttentionModel) -> Column:
    """Probability that a text has quality 1."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores, bags, n = [], [], 0
            for one in texts:
                bags.append(describe_passages(one))
                n += len(bags[-1])
                if n >= GROUP:
                    scores.append(shared.value.score(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])))
                    bags, n = [], 0
            if bags:
                scores.append(shared.value.score(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return score(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in ``documents``, as ``labels.quality`` marks it."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", (F.coalesce(id_remainder("doc_id", 5), F.lit(1)) == 0).alias("held_out"), score_column(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
