"""The corpus operations on small documents made up for the tests, among them
NULL and empty texts, repeated rows, extra columns and empty tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from adtally.llm import (
    decontamination,
    packing,
    perspectives,
    quality_model,
    quality_rules,
    resharding,
    secret_scan,
    similarity_join,
    token_counts,
    toxicity,
)
from adtally.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"
LABELS = "doc_id long, quality int, toxic int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def invented(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    found = [invented(rng, rng.randint(60, 300)) for _ in range(60)]
    near = found[0].split()
    for k in range(12):  # near copies of the first text
        copy = list(near)
        copy[10 * k % len(near)] = "changed"
        found.append(" ".join(copy))
    return [*found, found[1], found[1], None, "", " \n\t ", "one two", "one two", "x" * 5000, "Ünïcode  text\n\n with   spaces <|endoftext|> "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, "s", len(t or ""), "own", "own") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_components(spark):
    pairs = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (5, 5), (None, 1)] + [(k, k + 1) for k in range(100, 140)]
    got = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {**dict.fromkeys([1, 2, 3, 7, 8, 9], 1), 20: 20, 21: 20, **dict.fromkeys(range(100, 141), 100)}


@pytest.mark.parametrize("block", [2048, 4])
def test_ngram_groups_match_all_pairs(docs, texts, nothing, block):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append(set(zip(w, w[1:], w[2:], w[3:])) if len(w) > 3 else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = [new if r == old else r for r in root]
    got = similarity_join.near_duplicate_groups(docs, 4, 85, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), root[k]) for k, s in enumerate(sets)}
    assert similarity_join.near_duplicate_groups(nothing).count() == 0


def test_very_long_near_copies_are_linked(spark):
    words = [f"w{k}" for k in range(80_000)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:40_000], "changed", *words[40_001:]])), (3, " ".join(words[::-1]))]
    for percent in (80, 85):
        got = similarity_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, percent).collect()
        assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3}


def test_one_of_each_group_stays(docs):
    kept = similarity_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0 in ids and 1 in ids and not ids & {72, 73} and {74, 75, 76} <= ids


def test_rows_with_repeated_or_missing_ids(spark):
    rng = random.Random(9)
    a, b, c, d = (invented(rng, 100) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, similarity_join.keep_one_of_each(docs).collect()), key=str)
    assert kept == sorted([(1, a), (None, b), (2, c), (3, d), (None, None)], key=str)
    benchmark = spark.createDataFrame([(1, b), (2, c)], "item_id long, text string")
    clean = sorted(map(tuple, decontamination.drop_contaminated(docs, benchmark).collect()), key=str)
    assert clean == sorted([(1, a), (1, a), (3, d), (None, None)], key=str)


def test_wand_finds_what_full_scoring_finds():
    rng = random.Random(1)
    items = [(k, invented(rng, rng.randint(2, 90)), "") for k in range(40)]
    for threshold in (0.2, 0.6):
        index = decontamination.BenchmarkIndex(items, threshold)
        for _ in range(100):
            terms = {t for t in range(len(index.terms)) if rng.random() < 0.3}
            scores = Counter()
            for t in terms:
                for entry, score in zip(index.entries[t], index.scores[t]):
                    scores[entry] += score
            assert sorted(e for e, _ in index.search(terms)) == sorted(e for e, v in scores.items() if v >= threshold - 1e-9)


def test_leaks(spark, nothing):
    rng = random.Random(3)
    question, answer = invented(rng, 30) + ".", invented(rng, 6) + "."
    benchmark = [(1, f"{question} {answer}"), (2, f"{question} {answer}"), (3, None), (4, ""), (5, invented(rng, 40))]
    around = invented(rng, 400)
    rows = [(1, f"{around} {question.upper()} {answer} {around}"), (2, f"{around} {question} {around}"), (3, None), (4, ""), (5, around)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = decontamination.split_items(spark.createDataFrame(benchmark, "item_id long, text string"))
    found = lambda **k: sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items, **k).collect())
    # The second document has the question without its answer.
    assert found() == found(max_items=2) == [(1, 1), (1, 2)]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(nothing, items).count() == 0


def test_leaks_do_not_depend_on_the_parts_of_the_index(spark):
    rng = random.Random(8)
    words = invented(rng, 150).split()
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(60)]
    items = decontamination.split_items(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    # Copies of the items with every twelfth word changed.
    copies = [(k, " ".join(w if (k + n) % 12 else "changed" for n, w in enumerate(t.split()))) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    found = [
        {(r.doc_id, r.item_id, round(r.score, 9)) for r in decontamination.find_leaks(docs, items, least_overlap=0.5, max_items=n).collect()}
        for n in (20_000, 15)
    ]
    assert found[0] == found[1] and len(found[0]) > 30


def test_secrets(spark, nothing):
    # Credentials made up for the test.
    rng = random.Random(5)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    rows = [(k, f'é token = "{h}" and incomprehensibilities{k % 3} here') for k, h in enumerate(hexes)]
    rows += [(100, "PassWord:short"), (101, "x AKIA" + "Q7" * 8 + " api-key=abcdefghijkl APIKEY= abcdefghijkl"), (102, None), (103, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secret_scan.find_secrets(docs).collect()}
    assert got[0] == [("assign", 2, 51), ("hex", 11, 51)]
    assert got[100] == got[102] == got[103] == []
    assert got[101] == [("access", 2, 22), ("assign", 44, 64)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[0] == 'é [SECRET]" and incomprehensibilities0 here' and masked[102] is None and masked[103] == ""
    assert secret_scan.find_secrets(nothing).count() == 0


def test_common_format_and_rest_of_a_pair_are_found(spark):
    # Credentials made up for the test.
    rng = random.Random(5)
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    rows = [(k, f"{invented(rng, 20)} misunderstanding{'s' * (k % 9)} {key('0123456789abcdef', 40)} {key('0123456789ABCDEF', 32)}") for k in range(300)]
    rows.append((300, f"x AKIA{key('0123456789ABCDEF', 16)}/{key('0123456789ABCDEF', 32)} x"))
    rows.append((301, f"misunderstandingtoken = {key('0123456789abcdef', 40)}"))
    texts = {k: " ".join([t, *("".join(rng.choice("abcdeilmnorstu") for _ in range(9)) for _ in range(8))]) for k, t in rows}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.learned] for r in secret_scan.find_secrets(docs).collect()}
    assert sum(got[k] == [texts[k].split()[22]] for k in range(300)) >= 285
    assert len(got[300]) == 1 and len(got[300][0]) == 33 and got[301] == []


def test_inferred_format_generalises():
    # Credentials made up for the test.
    rng = random.Random(5)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(300)]
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(16, 22))) for _ in range(300)]
    formats = secret_scan.Formats([secret_scan.infer_automaton(hexes[:200])], secret_scan.infer_automaton(words[:200]))
    assert sum(map(formats.matches, hexes[200:])) >= 95 and sum(map(formats.matches, words[200:])) <= 2


def test_packing_round_trip(docs, texts, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}
    packed = packing.pack_documents(docs, TOKENIZERS, size=256).cache()
    sequences = {r.sequence_id: r.ids for r in packing.token_sequences(docs, packed, TOKENIZERS).collect()}
    back: dict[int, list[int]] = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        own = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert r.start == len(back.get(r.doc_id, [])) and r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        back.setdefault(r.doc_id, []).extend(own)
    assert back == ids
    assert max(map(len, sequences.values())) <= 256 and sum(map(len, sequences.values())) == sum(map(len, ids.values()))
    assert packing.pack_documents(nothing, TOKENIZERS).count() == 0


def test_token_ids_stay_in_place_while_packing(spark, docs):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = packing.pack_documents(docs, TOKENIZERS, keep_ids=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_plan_is_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(100):
        size = rng.choice([10, 50, 64])
        lengths = [rng.randint(1, size) for _ in range(rng.randint(1, 80))]
        room: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [k for k, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits, key=room.__getitem__)] -= length
            else:
                room.append(size - length)
        counts, plan = Counter(lengths), packing.plan_sequences(Counter(lengths), size)
        used = set()
        for length, steps in plan.groupby("length"):
            ends = [*steps["nth"][1:], counts[length]]
            used |= {s.sequence + k // s.per for s, end in zip(steps.itertuples(), ends) for k in range(end - s.nth)}
        assert len(used) == len(room)


def test_token_counts_match_greedy_splitting(docs, texts, nothing):
    vocabulary = packing.read_vocabulary(TOKENIZERS)

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in vocabulary) :]
            n += 1
        return n

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, TOKENIZERS).collect()}
    words = {k: (t or "").encode().split() for k, t in enumerate(texts)}
    assert got == {k: (len(w), sum(greedy(b" " + one) for one in w)) for k, w in words.items()}
    assert token_counts.count_tokens(nothing, TOKENIZERS).count() == 0


def _labelled(spark, bad_words: list[str], n: int = 600):
    rng = random.Random(11)
    common = [invented(rng, 1) for _ in range(300)]
    rows, labels = [], []
    for k in range(n):
        words, bad = [rng.choice(common) for _ in range(rng.randint(60, 200))], k % 4 == 0
        if bad:
            words += [rng.choice(bad_words) for _ in range(8)]
        rng.shuffle(words)
        rows.append((k, " ".join(words), "en", "s", 0, "own", "own"))
        labels.append((k, int(not bad), int(bad)))
    return spark.createDataFrame([*rows, (n, None, None, None, None, None, None), (n + 1, "", "en", "s", 0, "", "")], DOCS), spark.createDataFrame(labels, LABELS)


def test_toxicity(spark, nothing):
    docs, labels = _labelled(spark, ["rotten", "vile", "foul"])
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {600, 601} <= ids
    assert sum((k in ids) == (k % 4 != 0) for k in range(600)) >= 590
    assert toxicity.drop_toxic(nothing, labels.limit(0)).count() == 0
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def _discounts(counts: list[Counter], discount: float) -> tuple[list[float], float]:
    """Discounts of ordinary and toxic counts that free the same share, and that share."""
    share = lambda c, d: sum(min(n, d) for n in c.values()) / c.total()
    given = share(counts[1], discount)
    low, high = 0.0, 10_000.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if share(counts[0], middle) < given else (low, middle)
    return [low, discount], given


def _log_likelihoods(rows: list[tuple[str, int]]):
    """Both class models over plain dictionaries: log-likelihood of ``word`` after ``before`` in class 0 or 1."""
    counts = [Counter(), Counter()]
    for text, toxic in rows:
        line = ["", *text.split(), ""]
        counts[toxic].update(set(zip(line, line[1:])))
    both = counts[0] + counts[1]
    taken, _ = _discounts(counts, toxicity.PAIR_DISCOUNT)
    follows = [Counter(w for _, w in c) for c in counts]
    taken_once, given = _discounts(follows, toxicity.WORD_DISCOUNT)
    every = Counter(w for _, w in both)

    def likelihood(toxic: int, before: str, word: str) -> float:
        own, shared = follows[toxic], (every[word] + 0.5) / (every.total() + 0.5 * (len(every) + 1))
        single = max(own[word] - taken_once[toxic], 0) / own.total() + given * shared
        after = {w: n for (v, w), n in both.items() if v == before}
        if not after:
            return np.log(single)
        in_both = {w: n - 0.75 for w, n in after.items() if counts[0][before, w] and counts[1][before, w]}
        shared_pair = (in_both.get(word, 0) + (sum(after.values()) - sum(in_both.values())) * single) / sum(after.values())
        seen = [n for (v, _), n in counts[toxic].items() if v == before]
        freed = sum(min(n, taken[toxic]) for n in seen) + 1
        return np.log((max(counts[toxic][before, word] - taken[toxic], 0) + freed * shared_pair) / (sum(seen) + 1))

    return likelihood, every


def test_toxicity_evidence_is_the_difference_of_both_log_likelihoods(spark):
    docs, labels = _labelled(spark, ["rotten", "vile", "foul"], n=80)
    texts = {r.doc_id: r.text for r in docs.collect()}
    likelihood, words = _log_likelihoods([(texts[k], int(k % 4 == 0)) for k in range(80) if zlib.crc32(str(k).encode()) % 4 < 2])
    for toxic in (0, 1):  # likelihoods of all words, an unknown one included, add up to 1
        assert sum(np.exp(likelihood(toxic, "vile", w)) for w in [*words, "unknown"]) == pytest.approx(1)
    for common in (1, 200_000):
        measured, _, _ = toxicity.measure_toxicity(docs, labels, common)
        got = {r.doc_id: r for r in measured.collect()}
        assert len(got) == 82 and got[80].evidence == got[81].evidence == got[81].n_words == 0
        for k in range(80):
            line = ["", *texts[k].split(), ""]
            ratios = [likelihood(1, v, w) - likelihood(0, v, w) for v, w in zip(line, line[1:])]
            assert got[k].evidence == pytest.approx(sum(ratios) / len(ratios), abs=1e-9) and got[k].n_words == len(line) - 2


def test_toxic_phrase_of_ordinary_words(spark):
    rng = random.Random(5)
    common = [invented(rng, 1) for _ in range(40)]
    phrase, rows, labels = ["go", "back", "home"], [], []
    for k in range(1200):  # all texts hold the three words, toxic ones in a row
        words = [rng.choice(common) for _ in range(60)]
        for _ in range(4):
            at = rng.randrange(len(words))
            if k % 4 == 0:
                words[at:at] = phrase
            else:
                for word in phrase:
                    words.insert(rng.randrange(len(words)), word)
        rows.append((k, " ".join(words), None, None, None, None, None))
        labels.append((k, 1, int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, spark.createDataFrame(labels, LABELS)).select("doc_id").collect()}
    held_out = [k for k in range(1200) if zlib.crc32(str(k).encode()) % 4 == 2]
    assert sum((k in kept) == (k % 4 != 0) for k in held_out) >= 0.95 * len(held_out)


def test_quality_model(spark):
    docs, labels = _labelled(spark, ["###", "$$$$", "|||"])
    model = quality_model.learn_quality(docs, labels)
    scored = docs.select("doc_id", quality_model.score_column(spark, docs["text"], model).alias("p")).collect()
    held_out = [r for r in scored if r.doc_id < 600 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum((r.p >= 0.5) == (r.doc_id % 4 != 0) for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.p <= 1 for r in scored)


def test_quality_rules(spark, nothing):
    docs, labels = _labelled(spark, ["###", "$$$$", "|||"], n=4000)
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    good = [got[k].kept for k in range(4000) if k % 4]
    bad = [got[k].kept for k in range(4000) if k % 4 == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.05 * len(bad)
    assert got[4000].base_failed and not got[4000].kept and got[4000].n_words == 0
    assert quality_rules.judge_quality(nothing, labels).count() == 0


def test_repeats():
    assert quality_rules.repeated_words(b"a b c x a b c a b c".split()) == 9
    assert quality_rules.repeated_words(b"a a a a".split()) == 4
    assert quality_rules.repeated_lines("a\n\n \na\r\na\nb\na") == 2


def test_resharding(docs, texts, nothing, workdir):
    old = docs.withColumn("old", (docs["doc_id"] % 3).cast("int"))
    assigned = resharding.assign_shards(old, "old", 5).cache()
    rows = assigned.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 8 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) < 2 * max(r["size"] for r in rows)
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    written = resharding.rewrite_shards(assigned, f"{workdir}/shards", "old")
    assert sorted(written.select("doc_id", "shard", "text").collect(), key=str) == sorted(assigned.select("doc_id", "shard", "text").collect(), key=str)
    assert resharding.assign_shards(nothing.withColumn("old", nothing["doc_id"].cast("int")), "old", 5).count() == 0


def test_least_moves():
    moves = resharding.least_moves({0: 10, 1: 2, 2: 3}, {0: 5, 1: 5, 2: 5})
    assert sum(n for (i, j), n in moves.items() if i != j) == 5 and sum(moves.values()) == 15


def _rendered(turns: set[tuple], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """One point of view, message by message."""
    dialogue, spans = "", []
    for _, role, text in sorted(turns, key=lambda t: (t[0] is None, t[0] or 0, t[1], t[2])):
        heading = "assistant" if role == speaker else "system" if role == "system" else f"user name={role}"
        dialogue += f"<|im_start|>{heading}\n"
        if role == speaker:
            spans.append((len(dialogue), len(dialogue) + len(text)))
        dialogue += f"{text}<|im_end|>\n"
    return dialogue, spans


def test_perspectives(spark):
    # Chats made up for the test: repeated, unnumbered, missing and far apart turns.
    rng = random.Random(3)
    said = [(1, 0, "system", "Be kind."), (1, 1000, "ann", "Hi"), (1, 2000, "bob", "Hello"), (1, 2000, "bob", "Hello"), (1, 3000, "ann", None)]
    said += [(2, None, None, "alone"), (3, 0, "system", "x"), (None, 1, "ann", "lost"), (None, None, "bo", "𝒳 lost")]
    said += [(4, rng.choice([None, *range(150)]), rng.choice(["system", "ann", "bob", "zoë", None]), invented(rng, 3)) for _ in range(400)]
    schema = "conv_id long, turn long, role string, text string, speaker string"
    got = {(r.conv_id, r.speaker): r for r in perspectives.render_perspectives(spark.createDataFrame([(*s, "extra") for s in said], schema)).collect()}
    whole: dict = {}
    for conv, turn, role, text in said:
        whole.setdefault(conv, set()).add((turn, role or "unknown", text or ""))
    assert got.keys() == {(conv, role) for conv, turns in whole.items() for _, role, _ in turns if role != "system"}
    for (conv, speaker), r in got.items():
        assert (r.dialogue, [tuple(s) for s in r.trained]) == _rendered(whole[conv], speaker)
    assert perspectives.render_perspectives(spark.createDataFrame([], schema)).count() == 0
