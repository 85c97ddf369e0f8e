"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Each rule is a figure that grows as a text gets worse, such as its share of
symbols. A strictness level sets the cutoffs of all rules together, at the same
quantile of good documents in one half of the labelled rows. The other half tests
the levels in order, from the mildest on: a level is certified while an exact
binomial test rejects that it would lose more than ``risk`` of the good documents.
Testing in a fixed order needs no correction within a stratum, and the error
probability is shared among the strata (Bonferroni), so that with the given
confidence no stratum exceeds its risk. Of the certified levels, the one that
separates good from bad best is used.

Defined cases: a NULL text has no words and fails the fixed rules, like any text
that is too short or repeats itself too much. Strata are languages; NULL is one of
its own. A stratum with too few labelled rows to certify anything rejects nothing
beyond the fixed rules. Rows without an id are judged but not learned from.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adtally.llm.tables import WHITE_SPACE, id_remainder, stored, words_of
from adtally.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
LEVELS = [0.0005, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05]
#: What each rule measures, in SQL over the figures of a text.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def text_figures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts that the rules use."""

    @pandas_udf("n_words long, n_repeat_words long, n_dup_lines long")
    def repeats(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            rows.append((len(words), repeated_words(words), repeated_lines(text or "")))
        return pd.DataFrame(rows, columns=["n_words", "n_repeat_words", "n_dup_lines"])

    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lower = "".join(chr(c) for c in range(65, 91))
    return docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("stratum"),
        repeats("text").alias("r"),
        without(WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(text) - without(lower)).alias("n_capitals"),
        (F.length(text) - without("!")).alias("n_exclamations"),
    ).select("*", "r.*").drop("r")


def certify_levels(known: DataFrame, risk: float, confidence: float) -> DataFrame:
    """``stratum`` and its ``cutoffs`` (one for each rule) where a level could be certified.

    ``known`` has a stratum, the rules, ``good`` (0 or 1) and ``fitting``, which
    half a row belongs to. What reaches the Spark driver is one row for each
    stratum and level.
    """
    spark = known.sparkSession
    good = known.where("fitting AND good = 1")
    share = [1 - level for level in LEVELS]
    cutoffs = good.groupBy("stratum").agg(*(F.percentile_approx(r, share, 100_000).alias(f"cut_{r}") for r in RULES))
    tried = known.join(cutoffs, "stratum").select(
        "stratum", "good", "fitting", F.posexplode(F.arrays_zip(*(F.col(f"cut_{r}").alias(r) for r in RULES))).alias("level", "cut"), *RULES
    )
    rejected = F.greatest(*((F.col(r) > F.col(f"cut.{r}")).cast("int") for r in RULES))
    is_good = F.col("good") == 1
    counts = tried.groupBy("stratum", "level").agg(
        F.first(F.array(*(F.col(f"cut.{r}") for r in RULES))).alias("cutoffs"),
        F.count_if(~F.col("fitting") & is_good).alias("tested"),
        F.coalesce(F.sum(F.when(~F.col("fitting") & is_good, rejected)), F.lit(0)).alias("lost"),
        (F.avg(F.when(~is_good, rejected)) - F.avg(F.when(is_good, rejected))).alias("gain"),
    ).orderBy("stratum", "level").collect()
    strata = {r["stratum"] for r in counts}
    beta = spark._jvm.org.apache.commons.math3.special.Beta
    chosen: dict[str, tuple[float, list[float]]] = {}
    stopped = set()
    for r in counts:
        # Probability of losing so few or fewer if the risk were exceeded.
        chance = beta.regularizedBeta(1 - risk, float(r["tested"] - r["lost"]), float(r["lost"] + 1)) if r["lost"] < r["tested"] else 1.0
        if chance > (1 - confidence) / len(strata):
            stopped.add(r["stratum"])
        if r["stratum"] not in stopped and (r["gain"] or 0.0) > chosen.get(r["stratum"], (0.0,))[0]:
            chosen[r["stratum"]] = (r["gain"], [float(c) for c in r["cutoffs"]])
    return spark.createDataFrame([(s, c) for s, (_, c) in chosen.items()], "stratum string, cutoffs array<double>")


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Figures of every document, whether it fails the fixed rules, and whether it is kept."""
    figures = stored(text_figures(docs), "text_figures").withColumns({r: F.expr(sql) for r, sql in RULES.items()})
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    figures = figures.withColumn("base_failed", base_failed)
    marks = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").alias("good")).dropDuplicates(["doc_id"])
    known = figures.where(~F.col("base_failed")).join(marks, "doc_id").withColumn("fitting", id_remainder("doc_id", 2) == 0)
    judged = figures.join(certify_levels(known, risk, confidence), "stratum", "left")
    beyond = F.greatest(*((F.col(r) > F.col("cutoffs")[k]).cast("int") for k, r in enumerate(RULES)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce(beyond, F.lit(0)) == 0))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document in ``documents``."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
