"""Counts the word pieces of texts without building them.

Each word, with the space before it, is split greedily into the longest pieces of a
vocabulary. The vocabulary is a trie whose nodes have failure links: where no piece
goes on with the next byte, the link says where matching continues, and how many
pieces are complete by then is known in advance. So a word takes time linear in its
length, and no piece is ever cut out.

Defined cases: a NULL or empty text has no words and no tokens. Bytes that the
vocabulary lacks count as one piece each. Rows with equal or NULL ids are counted
one by one; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from adtally.llm.packing import read_vocabulary
from adtally.llm.tables import words_of
from adtally.sources.tables import read_table

REMEMBERED_WORDS = 600_000


class PieceAutomaton:
    """Trie of a vocabulary with failure links and the number of pieces complete at each."""

    def __init__(self, vocabulary: Iterable[bytes]):
        pieces = {p for p in vocabulary if p} | {bytes([b]) for b in range(256)}
        self.next: dict[int, int] = {}  # node * 256 + byte
        self.link, self.complete = [0], [0]
        is_piece, edges = [False], []
        for piece in sorted(pieces, key=len):
            node = 0
            for byte in piece:
                child = self.next.get(node * 256 + byte)
                if child is None:
                    child = self.next[node * 256 + byte] = len(is_piece)
                    is_piece.append(False)
                    self.link.append(0)
                    self.complete.append(0)
                    edges.append((node, byte, child))
                node = child
            is_piece[node] = True
        depth = [0] * len(is_piece)
        for parent, _, child in edges:
            depth[child] = depth[parent] + 1
        for parent, byte, child in sorted(edges, key=lambda e: depth[e[2]]):
            if is_piece[child]:
                self.complete[child] = 1
                continue
            done, at = self.complete[parent], self.link[parent]
            while at * 256 + byte not in self.next:
                done += self.complete[at]
                at = self.link[at]
            self.complete[child], self.link[child] = done, self.next[at * 256 + byte]

    def count(self, word: bytes) -> int:
        """How many longest pieces a word splits into."""
        node = n = 0
        for byte in word:
            while (child := self.next.get(node * 256 + byte)) is None:
                n += self.complete[node]
                node = self.link[node]
            node = child
        while node:
            n += self.complete[node]
            node = self.link[node]
        return n


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document."""
    vocabulary = read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(vocabulary))

    class Counted(dict):
        def __missing__(self, word: bytes) -> int:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            value = self[word] = automaton.value.count(b" " + word)
            return value

    @pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Counted()
        for texts in batches:
            words = map(words_of, texts)
            yield pd.DataFrame(((len(w), sum(map(known.__getitem__, w))) for w in words), columns=["n_words", "n_tokens"])

    return docs.select("doc_id", count("text").alias("n")).select("doc_id", "n.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document in ``documents``."""
    return count_tokens(read_table(spark, folder, "documents"))
