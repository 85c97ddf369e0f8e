"""Finds credentials in texts: by fixed patterns, and by formats learned from what those find.

Assigned passwords and tokens, access keys and long hexadecimal strings are matched
by pattern. Their values are the labelled examples from which one probabilistic
automaton for each kind is inferred: the examples' prefix tree, in which states are
merged as long as their continuations are statistically alike. A further automaton
is inferred in the same way from ordinary words, which are too short for credentials,
so no credential format becomes ordinary by being common. Every other long run of
credential characters, and what remains of a run around a pattern match, is then
scored by how much likelier a credential format makes it than the ordinary one, and
reported as kind ``format`` above a margin.

Defined cases: a NULL text is searched like an empty one. Where a kind has fewer
than ``LEAST_EXAMPLES`` examples, or there are no ordinary words, no format is learned
from it and the patterns alone decide. Spans are code points, end exclusive. Extra
columns pass through ``mask_secrets`` and are ignored otherwise.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adtally.llm.tables import stored
from adtally.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
#: Access keys and hexadecimal strings of the wanted length always lie within such a run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
LONG = 16
#: Ordinary words: shorter than any credential, long enough to tell how words are built.
SHORT_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{7,11}(?![A-Za-z0-9+/_.=-])")
WORDS_OF_A_TEXT = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_EXAMPLES = 20
#: Mean log-ratio per character above which a run has a credential's format.
MARGIN = 0.7
END = ""

Span = tuple[str, int, int, str]


def scan(text: str | None) -> tuple[list[Span], list[Span]]:
    """Credentials found by pattern, and what remains of long runs outside them (kind, start, end, value)."""
    text = text or ""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    runs = [m.span() for m in LONG_RUN.finditer(text)]
    for run in runs:
        found += [(kind, *m.span(), m[0]) for kind, p in (("access", ACCESS), ("hex", HEX)) for m in p.finditer(text, *run)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    others, k, covered = [], 0, 0
    for at, end in runs:
        at = max(at, covered)
        while k < len(found) and found[k][1] < end:
            if found[k][1] - at >= LONG:
                others.append(("format", at, found[k][1], text[at : found[k][1]]))
            at = covered = max(at, found[k][2])
            k += 1
        if end - at >= LONG:
            others.append(("format", at, end, text[at:end]))
    return found, others


def ordinary_words(text: str | None) -> list[str]:
    """A few of a text's ordinary words, chosen by their hash."""
    return heapq.nsmallest(WORDS_OF_A_TEXT, set(SHORT_RUN.findall(text or "")), key=lambda w: (zlib.crc32(w.encode()), w))


def letter_kind(c: str) -> str:
    """The alphabet of the automata: digits, letters that are hexadecimal digits or not, in either case, and signs."""
    if c.isdigit():
        return "0"
    if c.isalpha():
        return ("a" if c <= "f" else "g") if c.islower() else ("A" if c <= "F" else "G")
    return c


@dataclass
class Automaton:
    """Counts of passages between states; ``END`` counts strings that end in a state."""

    counts: list[Counter] = field(default_factory=lambda: [Counter()])
    follow: list[dict[str, int]] = field(default_factory=lambda: [{}])

    def log_likelihood(self, text: str) -> float:
        """A tenth of the probability is left for what the examples lack; such a character changes no state."""
        state, total = 0, 0.0
        for kind in [*map(letter_kind, text), END]:
            n = self.counts[state]
            total += math.log(0.9 * n[kind] / n.total() + 0.1 / 8)
            state = self.follow[state].get(kind, state)
        return total


def _alike(tree: Automaton, a: int, b: int, bound: float) -> bool:
    """Whether two states, and all that follows both, differ by no more than chance (Hoeffding's bound)."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        n, m = tree.counts[a].total(), tree.counts[b].total()
        if n and m:
            most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            kinds = tree.counts[a].keys() | tree.counts[b].keys()
            if any(abs(tree.counts[a][k] / n - tree.counts[b][k] / m) > most for k in kinds):
                return False
            waiting += [(tree.follow[a][k], tree.follow[b][k]) for k in tree.follow[a].keys() & tree.follow[b].keys() if tree.follow[a][k] != a]
    return True


def _merge(tree: Automaton, into: int, state: int) -> None:
    """Fold a subtree into a state."""
    waiting = [(into, state)]
    while waiting:
        into, state = waiting.pop()
        tree.counts[into].update(tree.counts[state])
        for kind, child in tree.follow[state].items():
            if kind in tree.follow[into]:
                waiting.append((tree.follow[into][kind], child))
            else:
                tree.follow[into][kind] = child


def infer_automaton(examples: list[str], confidence: float = 0.05) -> Automaton:
    """Merge compatible states of the examples' prefix tree, from the root outwards."""
    tree = Automaton()
    for example in examples:
        state = 0
        for kind in map(letter_kind, example):
            tree.counts[state][kind] += 1
            if kind not in tree.follow[state]:
                tree.follow[state][kind] = len(tree.counts)
                tree.counts.append(Counter())
                tree.follow.append({})
            state = tree.follow[state][kind]
        tree.counts[state][END] += 1
    bound = math.sqrt(0.5 * math.log(2 / confidence))
    kept = [0]
    while edge := next(((s, k) for s in kept for k in sorted(tree.follow[s]) if tree.follow[s][k] not in kept), None):
        child = tree.follow[edge[0]][edge[1]]
        same = next((k for k in kept if _alike(tree, k, child, bound)), None)
        if same is None:
            kept.append(child)
        else:
            tree.follow[edge[0]][edge[1]] = same
            _merge(tree, same, child)
    number = {state: k for k, state in enumerate(kept)}
    return Automaton([tree.counts[s] for s in kept], [{k: number[c] for k, c in tree.follow[s].items()} for s in kept])


@dataclass
class Formats:
    credentials: list[Automaton]
    ordinary: Automaton | None

    def matches(self, run: str) -> bool:
        if not self.credentials or self.ordinary is None:
            return False
        best = max(a.log_likelihood(run) for a in self.credentials)
        return best - self.ordinary.log_likelihood(run) > MARGIN * len(run)


def learn_formats(scanned: DataFrame, examples: int = 2000, longest: int = 200) -> Formats:
    """Automata of the scanned values: at most ``examples`` distinct ones of each kind, of up to ``longest`` characters.

    Which ones is decided by their hash, so it does not depend on their order.
    """
    values = scanned.select(F.explode("found").alias("s")).select("s.kind", "s.value")
    values = values.union(scanned.select(F.lit("ordinary"), F.explode("words")))
    values = values.where(F.length("value") <= longest).distinct()
    chosen = {
        kind: [r["value"] for r in values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()]
        for kind in (*KINDS[:3], "ordinary")
    }
    learned = {k: infer_automaton(v) for k, v in chosen.items() if len(v) >= LEAST_EXAMPLES}
    return Formats([a for k, a in learned.items() if k != "ordinary"], learned.get("ordinary"))


SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` with what the patterns ``found``, the ``others`` to be judged by format, and some ordinary ``words``."""

    @pandas_udf(f"found {SPANS}, others {SPANS}, words array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end", "value"), s)) for s in spans]
        results = [scan(t) for t in texts]
        return pd.DataFrame({"found": [as_rows(f) for f, _ in results], "others": [as_rows(o) for _, o in results], "words": [ordinary_words(t) for t in texts]})

    return stored(docs.select("doc_id", search("text").alias("s")).select("doc_id", "s.*"), "secret_scan")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, spans ``found`` by pattern, and ``learned`` spans that only their format gives away."""
    scanned = scan_documents(docs)
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(scanned))

    @pandas_udf("array<boolean>")
    def judge(values: pd.Series) -> pd.Series:
        return pd.Series([[formats.value.matches(v) for v in row] for row in values])

    marked = F.arrays_zip(F.col("others").alias("span"), judge(F.transform("others", lambda s: s["value"])).alias("secret"))
    learned = F.transform(F.filter(marked, lambda m: m["secret"]), lambda m: m["span"])
    return scanned.select("doc_id", "found", learned.alias("learned"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced; ``n_chars`` follows where there is one."""
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(scan_documents(docs)))

    @pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            found, others = scan(text)
            spans = sorted((s[1], s[2]) for s in [*found, *(o for o in others if formats.value.matches(o[3]))])
            parts, at = [], 0
            for start, end in spans:
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if spans else text

        return texts.map(clean)

    masked = docs.withColumn("text", replace("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every text in ``documents``: counts by kind, a digest of the pattern matches, and all spans."""
    rank = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))
    every = F.array_sort(F.transform(F.concat("found", "learned"), rank))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(_listed(F.col("found")), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
        F.size("learned").cast("long").alias("n_format"),
    )
