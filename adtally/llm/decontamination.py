"""Finds training documents that contain items of a benchmark.

The benchmark becomes a BM25 inverted index. Every passage of every document (two
neighbouring runs of words, so passages overlap by half) is a query against it,
and each item whose score reaches a share of what the item would score on itself
is retrieved. Block-max WAND finds exactly these: bounds on blocks of entries rule
out most passages for a whole batch at once, and the rest walk the posting lists,
skipping blocks that cannot reach the threshold. A retrieved item counts as leaked
if enough word sequences of both its question and its answer occur near the
passage.

The index is held in memory by every task, so it is built for at most
``max_items`` items at a time; a larger benchmark is searched part by part, with
the word statistics of all items.

Defined cases: items and documents with NULL, empty or word-less text match
nothing. An item without an answer is judged by its question alone. Repeated items
match with each of their ids. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.tables import keyed_rows
from adtally.sources.tables import read_table

RUN = 50
K1, B = 1.2, 0.75
POSTINGS_BLOCK = 8
#: Neighbouring entries that share one bound while a batch is searched.
ENTRIES_BLOCK = 2
PUNCTUATION = string.punctuation + "«»„“”‘’…–—¿¡"
SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n+")
REMEMBERED_WORDS = 400_000
#: Cells of runs times entry blocks that a batch's bounds may fill.
BOUND_CELLS = 1_000_000


def plain_word(word: str) -> str:
    return word.lower().strip(PUNCTUATION)


def plain_words(text: str | None) -> list[str]:
    return [w for w in map(plain_word, (text or "").split()) if w]


def question_and_answer(text: str | None) -> tuple[str, str]:
    """The last sentence of an item is its answer; an item of one sentence has none."""
    parts = [p for p in SENTENCE_END.split((text or "").strip()) if p]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (" ".join(parts), "")


def sequences(words: list[str]) -> set[tuple[str, ...]]:
    """Three-word sequences, or the whole where there are fewer words."""
    return set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} if words else set()


def overlap(part: list[str], near: list[str]) -> float:
    """Share of a part's word sequences that occur among the words near a passage."""
    wanted = sequences(part)
    if not wanted:
        return 1.0
    size = len(next(iter(wanted)))
    return len(wanted & set(zip(*(near[k:] for k in range(size))))) / len(wanted)


def even_runs(words: list[str]) -> list[list[str]]:
    """Runs of nearly equal length, none longer than ``RUN``; a short rest would match far too much."""
    n = -(-len(words) // RUN)
    return [words[len(words) * k // n : len(words) * (k + 1) // n] for k in range(n)]


@dataclass
class EntryStatistics:
    """How many entries all items have, how many words these hold, and how many hold each word."""

    entries: int = 0
    words: int = 0
    holds: Counter = field(default_factory=Counter)

    def add(self, items: list[tuple[int, str, str]]) -> None:
        for _, question, answer in items:
            for run in even_runs(plain_words(question) + plain_words(answer)):
                self.entries += 1
                self.words += len(run)
                self.holds.update(set(run))


class BenchmarkIndex:
    """Inverted index whose entries are runs of an item's words; scores are shares of an entry's own score.

    ``known`` are the statistics of all items, where ``items`` are a part of them.
    """

    def __init__(self, items: list[tuple[int, str, str]], threshold: float, known: EntryStatistics | None = None):
        self.threshold = threshold
        if known is None:
            known = EntryStatistics()
            known.add(items)
        self.items = [(i, plain_words(q), plain_words(a)) for i, q, a in items]
        entries = [(k, run) for k, (_, q, a) in enumerate(self.items) for run in even_runs(q + a)]
        self.entry_item = [k for k, _ in entries]
        holds, mean = known.holds, known.words / max(known.entries, 1)
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for e, (_, words) in enumerate(entries):
            worth = {
                t: math.log(1 + (known.entries - holds[t] + 0.5) / (holds[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
                for t, n in Counter(words).items()
            }
            own = sum(worth.values())
            for t, v in worth.items():
                postings[t].append((e, v / own))
        self.terms = {t: k for k, t in enumerate(postings)}
        self.entries = [np.array([e for e, _ in p]) for p in postings.values()]
        self.scores = [np.array([v for _, v in p]) for p in postings.values()]
        self.most = np.array([v.max() for v in self.scores] or [0.0])
        self.block_most = [np.maximum.reduceat(v, np.arange(0, len(v), POSTINGS_BLOCK)) for v in self.scores]
        self._bounds(len(entries))
        self.entries = [e.tolist() for e in self.entries]
        self.scores = [v.tolist() for v in self.scores]
        self.block_most = [v.tolist() for v in self.block_most]

    def _bounds(self, n_entries: int) -> None:
        """For each term, its best score in every block of entries; terms in over a tenth of them get one bound for all."""
        self.n_blocks = n_entries // ENTRIES_BLOCK + 1
        self.common = np.array([len(e) > max(8, n_entries / 10) for e in self.entries] or [False])
        common_part = np.zeros(n_entries + 1)
        starts, blocks, best = [0], [], []
        for e, v, common in zip(self.entries, self.scores, self.common):
            if common:
                common_part[e] += v
            else:
                at = np.flatnonzero(np.r_[True, np.diff(e // ENTRIES_BLOCK) > 0])
                blocks.append(e[at] // ENTRIES_BLOCK)
                best.append(np.maximum.reduceat(v, at))
            starts.append(starts[-1] + (0 if common else len(at)))
        self.most_common = common_part.max()
        self.starts = np.array(starts)
        self.blocks = np.concatenate(blocks or [np.zeros(0, int)])
        self.best = np.concatenate(best or [np.zeros(0)])

    def promising(self, terms: np.ndarray, run: np.ndarray, n_runs: int, follows: np.ndarray) -> np.ndarray:
        """Runs that, with the run after them, may hold an entry above the threshold.

        ``terms`` are the indexed words of a batch, ``run`` says in which run
        each stands, ``follows`` whether a run continues the one before it.
        """
        terms, run = np.divmod(np.unique(terms * n_runs + run), n_runs)
        common = self.common[terms]
        plain = np.bincount(run[common], self.most[terms[common]], n_runs).astype(float)  # integers where it is empty
        terms, run = terms[~common], run[~common]
        n = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        bound = np.bincount(np.repeat(run, n) * self.n_blocks + self.blocks[at], self.best[at], n_runs * self.n_blocks)
        bound = bound.astype(float).reshape(n_runs, self.n_blocks)
        bound[:-1] += bound[1:] * follows[1:, None]
        plain[:-1] += plain[1:] * follows[1:]
        return np.flatnonzero(bound.max(axis=1) + np.minimum(plain, self.most_common) >= self.threshold - 1e-9)

    def search(self, terms: set[int]) -> list[tuple[int, float]]:
        """Every entry whose score reaches the threshold, by block-max WAND."""
        found, end = [], len(self.entry_item)
        lists = [[self.entries[t][0], t, 0] for t in terms]  # next entry, term, position

        def skip_to(cursor: list[int], entry: int) -> None:
            own = self.entries[cursor[1]]
            cursor[2] = bisect_left(own, entry, cursor[2])
            cursor[0] = own[cursor[2]] if cursor[2] < len(own) else end

        while lists:
            lists.sort()
            bound, pivot = 0.0, None
            for k, (entry, t, _) in enumerate(lists):
                bound += self.most[t]
                if entry < end and bound >= self.threshold - 1e-9:
                    pivot = k
                    break
            if pivot is None:
                break
            target = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == target:
                pivot += 1
            bound, beyond = 0.0, end if pivot + 1 == len(lists) else lists[pivot + 1][0]
            for _, t, at in lists[: pivot + 1]:
                own = self.entries[t]
                at = bisect_left(own, target, at)
                if at < len(own):
                    block = at // POSTINGS_BLOCK
                    bound += self.block_most[t][block]
                    last = (block + 1) * POSTINGS_BLOCK
                    beyond = min(beyond, own[last] if last < len(own) else end)
            if bound < self.threshold - 1e-9:
                for cursor in lists[: pivot + 1]:
                    skip_to(cursor, max(beyond, target + 1))
            elif lists[0][0] == target:
                score = sum(self.scores[t][at] for entry, t, at in lists if entry == target)
                if score >= self.threshold - 1e-9:
                    found.append((target, score))
                for cursor in lists[: pivot + 1]:
                    skip_to(cursor, target + 1)
            else:
                for cursor in lists[:pivot]:
                    if cursor[0] < target:
                        skip_to(cursor, target)
            lists = [c for c in lists if c[0] < end]
        return found


def leaks_in_texts(index: BenchmarkIndex, texts: list[str | None], known: dict[str, int], least: float) -> list[tuple]:
    """(text number, item id, score, question overlap, answer overlap) of every leak in a batch of texts."""
    written = [(t or "").split() for t in texts]
    sizes = np.array([len(w) for w in written])
    runs = -(-sizes // RUN)
    first = np.r_[0, np.cumsum(runs)]
    terms = np.fromiter((known[w] for words in written for w in words), np.int64, sizes.sum())
    run = np.repeat(first[:-1] - 0, sizes) + (np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // RUN
    follows = np.ones(first[-1])
    follows[first[:-1][runs > 0]] = 0
    held = terms >= 0
    if not held.any():
        return []
    best: dict[tuple[int, int], tuple] = {}
    for r in index.promising(terms[held], run[held], int(first[-1]), follows):
        text = int(np.searchsorted(first, r, side="right")) - 1
        begin = (int(r) - int(first[text])) * RUN
        words = written[text]
        for entry, score in index.search({known[w] for w in words[begin : begin + 2 * RUN]} - {-1}):
            item, question, answer = index.items[index.entry_item[entry]]
            if score <= best.get((text, item), (0.0,))[0]:
                continue
            around = len(question) + len(answer)
            near = [w for w in map(plain_word, words[max(0, begin - around) : begin + 2 * RUN + around]) if w]
            shares = overlap(question, near), overlap(answer, near)
            if min(shares) >= least:
                best[text, item] = (score, *shares)
    return [(*k, *v) for k, v in best.items()]


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, least_overlap: float = 0.6, max_items: int = 20_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` of every leaked item.

    ``items`` has ``item_id``, ``question`` and ``answer``. ``threshold`` is the
    share of an item's own BM25 score that a passage must reach, and
    ``least_overlap`` the share of word sequences to be found of both parts.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    parts = -(-items.count() // max_items)
    results = spark.createDataFrame([], schema)

    def items_of(part: int) -> list[tuple[int, str, str]]:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "question", "answer")
        return [tuple(r) for r in rows.collect()]

    # Scores depend on all items, so that they are the same in any number of parts.
    known = EntryStatistics()
    for part in range(parts):
        known.add(items_of(part))
    for part in range(parts):
        shared = spark.sparkContext.broadcast(BenchmarkIndex(items_of(part), threshold, known))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value

            class Known(dict):
                def __missing__(self, word: str) -> int:
                    if len(self) >= REMEMBERED_WORDS:
                        self.clear()
                    value = self[word] = index.terms.get(plain_word(word), -1)
                    return value

            known = Known()
            for batch in batches:
                ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
                cells = np.cumsum([(len(t or "") // (2 * RUN) + 1) * index.n_blocks for t in texts]) // BOUND_CELLS
                for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(cells)) + 1):
                    found = leaks_in_texts(index, [texts[k] for k in group], known, least_overlap)
                    if found:
                        yield pd.DataFrame([(ids[group[k]], *rest) for k, *rest in found], columns=[f.split()[0] for f in schema.split(", ")])

        results = results.union(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(search, schema))
    return results


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items with their text cut into ``question`` and ``answer``."""
    cut = F.udf(question_and_answer, "question string, answer string")
    return benchmark.where("item_id IS NOT NULL").select("item_id", cut("text").alias("t")).select("item_id", "t.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no item of the benchmark."""
    rows = keyed_rows(docs)
    leaked = find_leaks(rows.select(F.col("row").alias("doc_id"), "doc.text"), split_items(benchmark))
    return rows.join(leaked.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` that a document of ``documents`` contains."""
    return find_leaks(read_table(spark, folder, "documents"), split_items(read_table(spark, folder, "benchmark")))
