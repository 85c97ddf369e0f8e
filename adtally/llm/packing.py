"""Packs tokenised documents into sequences of fixed length, best fit first.

Documents are placed from the longest to the shortest, each where it leaves the
least room. How many pieces there are of each length decides the whole plan, so
only those counts (one for each length) reach the Spark driver. A segment tree
over remaining capacities finds the tightest open sequences in logarithmic time,
and equal pieces are placed in equal sequences together. The plan then goes back
to the executors, which look up the place of every piece by its number among the
pieces of its length.

Only documents longer than a sequence are cut, into full pieces with the rest in
front.

Defined cases: a NULL or empty text is one piece that holds only the closing id 0.
Text that spells a special token becomes that token. Rows with equal or NULL ids
are packed one by one. Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.tables import stored
from adtally.sources.tables import read_table

CLOSING_ID = 0
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: A space within white space can belong to a longer token; elsewhere a space always starts one.
INNER_SPACE = re.compile(r" (?!\S)(?<=\s )")
REMEMBERED_WORDS = 600_000


def read_vocabulary(folder: str) -> dict[bytes, int]:
    """Token ids of the byte-level vocabulary ``byte_bpe_50k`` in a folder of tokenizer files."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TextTokens(dict):
    """Token ids of texts as 32-bit integers; those of words after a space are remembered."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=SPECIAL)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def encode(self, text: str) -> bytes:
        if "<|" in text:
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def remember(self, texts: Iterable[str | None]) -> None:
        """Encode the new words of many texts in one go, which is faster than one by one."""
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        new = set()
        for text in texts:
            new.update((text or "").split(" "))
        words = [w for w in new.difference(self) if w and not w[0].isspace() and "<|" not in w]
        if words:
            ids = self.encoding.encode_to_numpy(" " + " ".join(words), disallowed_special=())
            ends = np.cumsum([len(w.encode()) + 1 for w in words])
            cuts = (4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1)).tolist()
            coded = ids.astype("<u4").tobytes()
            self.update(zip(words, map(coded.__getitem__, map(slice, [0, *cuts], cuts))))

    def __missing__(self, word: str) -> bytes:
        value = self[word] = self.encode(" " + word)
        return value

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text and the closing id."""
        if not text:
            ids = b""
        elif INNER_SPACE.search(text):
            ids = self.encode(text)
        else:
            first, *words = text.split(" ")
            ids = self.encode(first) + b"".join(map(self.__getitem__, words))
        return ids + CLOSING_ID.to_bytes(4, "little")


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces."""
    rest = n_tokens % size if n_tokens > size else n_tokens
    pieces = [(0, rest)] if rest else []
    return pieces + [(start, size) for start in range(rest, n_tokens, size)]


def token_pieces(docs: DataFrame, vocabulary: dict[bytes, int], size: int, keep_ids: bool = False) -> DataFrame:
    """The pieces of every document, numbered by length within each task (``task``, ``nth``), if wanted with their token ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, task, seen = TextTokens(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for number, (doc, text) in enumerate(zip(batch["doc_id"].astype("Int64"), batch["text"])):
                if number % 1000 == 0:
                    tokens.remember(batch["text"][number : number + 1000])
                ids = tokens.of(text)
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((doc, piece, start, length, zlib.crc32(own), task, seen[length], *[np.frombuffer(own, "<i4")] * keep_ids))
                    seen[length] += 1
            columns = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * keep_ids]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInPandas(pieces, schema)


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.size = size
        self.leaves = 1 << size.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # first sequence and how many

    def _mark(self, room: int) -> None:
        at = room + self.leaves
        self.filled[at] = bool(self.runs[room])
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]

    def add(self, room: int, first: int, n: int) -> None:
        if n and room:
            self.runs[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """Smallest remaining capacity of at least ``length``."""
        at = length + self.leaves
        if self.filled[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.filled[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.filled[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def plan_sequences(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where best fit decreasing puts the pieces of each length.

    A row covers the pieces numbered from ``nth`` on: ``per`` of them go into
    each sequence from ``sequence`` on, the first at ``offset``.
    """
    is_open, opened, rows = OpenSequences(size), 0, []
    for length in sorted(counts, reverse=True):
        nth, left = 0, counts[length]
        while left:
            room = is_open.tightest(length)
            if room is None:
                room, first, n = size, opened, -(-left // (size // length))
                opened += n
            else:
                first, n = is_open.take(room)
            per = room // length
            full, rest = divmod(min(left, n * per), per)
            rows.append((length, nth, first, per, size - room))
            is_open.add(room - per * length, first, full)
            if rest:
                is_open.add(room - rest * length, first + full, 1)
            is_open.add(room, first + full + (rest > 0), n - full - (rest > 0))
            nth += full * per + rest
            left -= full * per + rest
    return pd.DataFrame(rows, columns=["length", "nth", "sequence", "per", "offset"], dtype="int64")


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; token ``ids`` stay where there are any."""
    ids = [c for c in pieces.columns if c == "ids"]
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # One short row per task goes to all tasks, so the pieces and their token ids stay where they are.
    by_length = F.map_from_entries(F.collect_list(F.struct("length", "earlier")))
    earlier = earlier.groupBy("task").agg(by_length.alias("earlier"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, size))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = plan.value.sort_values(["length", "nth"])
        length, nth, sequence, per, offset = (steps[c].to_numpy() for c in ("length", "nth", "sequence", "per", "offset"))
        most = int(max(counts.values(), default=0)) + 1
        for batch in batches:
            number = batch["nth"].to_numpy()
            at = np.searchsorted(length * most + nth, batch["length"].to_numpy() * most + number, side="right") - 1
            within = number - nth[at]
            batch["sequence_id"] = sequence[at] + within // per[at]
            batch["offset"] = offset[at] + within % per[at] * length[at]
            yield batch.drop(columns="nth").astype({"doc_id": "Int64"})

    numbered = pieces.join(F.broadcast(earlier), "task").select(
        "doc_id", "piece", "start", "length", "ids_crc32", *ids, (F.col("nth") + F.col("earlier")[F.col("length")]).alias("nth")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInPandas(place, schema + "".join(f", {c} array<int>" for c in ids))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``size`` tokens.

    With ``keep_ids`` each piece carries its token ``ids``, so a trainer can put
    the sequences together from the result alone.
    """
    vocabulary = read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return place_pieces(stored(token_pieces(docs, vocabulary, size, keep_ids), "token_pieces"), size)


def token_sequences(docs: DataFrame, packed: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids``. Document ids must be unique."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"]))

    def ids_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TextTokens(shared.value)
        for batch in batches:
            ids = (np.frombuffer(tokens.of(t), "<u4")[s : s + n].astype("int32") for t, s, n in zip(batch["text"], batch["start"], batch["length"]))
            yield pd.DataFrame({"sequence_id": batch["sequence_id"], "offset": batch["offset"], "ids": list(ids)})

    placed = packed.join(docs.select("doc_id", "text"), "doc_id").select("text", "start", "length", "sequence_id", "offset")
    parts = placed.mapInPandas(ids_of, "sequence_id long, offset long, ids array<int>")
    inner = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(inner, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
