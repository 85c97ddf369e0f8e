"""All stages of the corpus pipeline on a small corpus made up for the test, with
toxic, repeated, leaking, secret-bearing, empty and missing texts."""

from __future__ import annotations

import os
import random
import zlib

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_corpus_operations import TOKENIZERS, invented


def test_pipeline_from_documents_to_tokens(spark, workdir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    rng = random.Random(9)
    insults = ["vilescum", "filthrag", "dreckhund", "mudswine"]  # made-up words that mark toxic texts
    texts, toxic = [], []
    for k in range(400):
        words = invented(rng, 120).split()
        if k % 4 == 0:
            words[::6] = [rng.choice(insults) for _ in words[::6]]
        texts.append(" ".join(words))
        toxic.append(int(k % 4 == 0))
    item = invented(rng, 40)
    leak = len(texts)
    texts += [invented(rng, 50) + " " + item + " " + invented(rng, 50), texts[1], texts[1] + " end", None, "", "", invented(rng, 60) + " password=made0up0value0for0tests " + invented(rng, 60)]
    docs = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame([*docs, docs[2]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(k, 1, t) for k, t in enumerate(toxic)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, workdir).collect()
    kept = {r.doc_id for r in pieces}
    assert len(pieces) == len({(r.doc_id, r.piece) for r in pieces})
    assert leak not in kept and {leak + 1, leak + 2}.isdisjoint(kept)
    caught = {k for k, t in enumerate(toxic) if t} - kept
    assert len(caught) >= 90
    assert len({k for k, t in enumerate(toxic) if not t} & kept) >= 290
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    sequences: dict[int, list] = {}
    for r in pieces:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        text = tokenizer.decode(r.ids[:-1]) if r.ids[-1] == 0 else None
        if r.doc_id == leak + 6:
            assert "made0up0value" not in text
        elif text is not None and r.start == 0:
            assert text == (texts[r.doc_id] or "")
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 2048
