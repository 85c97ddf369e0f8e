"""Ranked search, spelling variants and fingerprint groups against brute force,
on small texts made up for the tests: NULL and empty ones, repeated rows, ties,
very long texts, rows without an id, extra columns and empty tables."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from adtally.llm import lexical_search, simhash_groups, spelling_variants
from adtally.llm.pair_blocks import pair_blocks

# The columns beyond the first two bear names that the operations use themselves.
DOCS = "doc_id long, text string, n long, terms string, word string, bits string, part int, group string"
ITEMS = "item_id long, text string, item string, rank string"
LOWER = {c: c + 32 for c in range(65, 91)}


def table(spark, texts, ids=None):
    rows = [(k if ids is None else ids[k], t, 0, "own", "own", "own", 0, "own") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeéz") for _ in range(rng.randint(1, 6))) for _ in range(150)]
    found = [" ".join(rng.choice(words[: rng.choice((20, 150))]) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    odd = [None, "", " \n", "?!", "Ab-aB ab", found[3], found[3], found[4].upper(), "word " * 30_000 + words[0]]
    return found + odd


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranked_by_hand(texts, items, most):
    counts = [Counter(terms_of(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, counts)), sum(map(Counter.total, counts))
    df = Counter(t for c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for k, c in enumerate(counts):
            m = 75 + 25 * c.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in c}
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if t in c)
            if score > 0:
                scores.append((-score, k))
        found |= {(item, rank + 1, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:most])}
    return found


@pytest.mark.parametrize("limits", [{}, {"GRID_ENTRIES": 300, "OPENED": 3, "TERMS_AT_ONCE": 40, "MOST_TERMS": 0}])
def test_ranking_matches_all_scores(spark, texts, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    items = [(k, texts[k]) for k in (1, 5, 9, 153, 157)] + [(70, None), (71, ""), (72, "nowhere"), (73, texts[5] + " " + texts[5]), (74, "word")]
    asked = spark.createDataFrame([(k, t, "own", "own") for k, t in items], ITEMS)
    got = lexical_search.rank_documents(table(spark, texts), asked, most=7).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert {tuple(r) for r in got} == ranked_by_hand(texts, items, 7)


def test_ranking_without_ids_or_rows(spark, texts):
    asked = spark.createDataFrame([(5, "alpha beta"), (5, "alpha beta"), (None, "beta")], "item_id long, text string")
    docs = table(spark, ["alpha", "beta alpha", "alpha beta gamma", "delta", "delta"], [1, 2, None, 2, 4])
    got = [tuple(r)[:3] for r in lexical_search.rank_documents(docs, asked).collect()]
    assert Counter(got) == Counter({(5, 1, 2): 2, (5, 2, 1): 2, (None, 1, 2): 1})
    assert lexical_search.rank_documents(table(spark, []), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_treap_finds_every_impact():
    rng = np.random.default_rng(3)
    cells = np.unique(rng.integers(0, 40 * 900, 3000))
    rows, columns, impacts = cells % 40, cells // 40, rng.integers(1, 50, len(cells))
    treap = lexical_search.ImpactTreap(rows, columns, impacts)
    grid = np.zeros((40, 900), np.int64)
    grid[rows, columns] = impacts
    wanted, weights = np.array([0, 3, 17, 39]), np.array([5, 1, 0, 9])
    found, scores = treap.search(wanted, weights, 1, 2000)
    totals = weights @ grid[wanted]
    assert dict(zip(found.tolist(), scores.tolist())) == {k: v for k, v in enumerate(totals.tolist()) if v > 0}


def words_by_hand(texts, ids):
    found = Counter()
    for doc_id, text in zip(ids, texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if mark % 31 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            found[run] += 1
    return {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}


def near(a, b):
    """One inserted, deleted or replaced code point apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("block, tile", [(8192, 128), (6, 3)])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, block, tile):
    monkeypatch.setattr(spelling_variants, "TILE", tile)
    monkeypatch.setattr(spelling_variants, "near_words", lambda words, near_words=spelling_variants.near_words: near_words(words, block))
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcÉé") for _ in range(rng.randint(6, 9))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    texts = [" ".join(rng.choice(stems[: rng.choice((3, 43))]) for _ in range(300)) + ".Mixed×Run3Mixed×Run" for _ in range(40)]
    texts += [None, "", "short words only", "x" * 20_000 + " " + "x" * 20_000, texts[0], texts[0]]
    ids = [*range(len(texts) - 1), None]
    n = words_by_hand(texts, ids)
    around = {w: [o for o in n if near(w, o)] for w in n}
    best = {w: min(o, key=lambda x: (-n[x], x)) for w, o in around.items() if o}
    form = {w: b for w, b in best.items() if n[b] >= 10 * n[w]}
    assert form and max(map(len, around.values())) > 2

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling_variants.variant_groups(table(spark, texts, ids)).collect()
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n[w], len(around[w]), n.get(form.get(w))) for w in n}
    assert len(got) == len(n)


def test_roots_follow_long_chains(spark):
    chain = spark.createDataFrame([(str(k), str(k + 1)) for k in range(13)], "word string, form string")
    assert {tuple(r) for r in spelling_variants.roots_of(chain).collect()} == {(str(k), "13") for k in range(13)}
    assert spelling_variants.variant_groups(table(spark, [])).count() == 0


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [words[k : k + 4] for k in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_all_pairs(spark, texts):
    near_copies = [re.sub(r"^\S+", f"changed{k}", texts[2] + " " + texts[7]) for k in range(15)]
    texts = [*texts, *near_copies]
    ids = [*range(len(texts) - 1, 0, -1), None]
    prints = [fingerprint_by_hand(t) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                old, new = sorted((root[a], root[b]), reverse=True)
                root = [new if r == old else r for r in root]
    least = defaultdict(lambda: math.inf)
    for r, doc_id in zip(root, ids):
        least[r] = min(least[r], math.inf if doc_id is None else doc_id)
    docs = table(spark, texts, ids)
    got = simhash_groups.fingerprint_groups(docs, 4, 4).collect()
    assert Counter(map(tuple, got)) == Counter((i, f"{p:016x}", least[r]) for i, p, r in zip(ids, prints, root))
    assert simhash_groups.fingerprint_groups(table(spark, []), 4, 4).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_find_all_within_radius(radius):
    rng = random.Random(radius)
    some = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    some += [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9))) for x in some for _ in range(3)]
    planes = simhash_groups.BitPlanes(np.array(some, np.uint64))
    one, word = np.divmod(np.arange(len(some) * planes.width), planes.width)
    a, b = planes.within(one, word, radius)
    expected = {(i, j) for i, x in enumerate(some) for j, y in enumerate(some) if (x ^ y).bit_count() <= radius}
    assert set(zip(a.tolist(), b.tolist())) == expected


@pytest.mark.parametrize("n", [1, 10**6, 10**9, 10**11])
def test_masks_leave_one_set_of_bits_alike(n):
    rng = random.Random(1)
    masks = simhash_groups.piece_masks(n, 4)
    for _ in range(300):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not changed & m for m in masks)


def test_rows_of_a_large_group_meet_in_blocks(spark):
    rows = spark.createDataFrame([("large", k) for k in range(50)] + [("small", k) for k in range(3)], "g string, id int")
    blocks = defaultdict(list)
    for r in pair_blocks(rows, "g", "id", 10).collect():
        blocks[r.g, r["first"], r["second"]].append((r.id, r.part))
    met = Counter()
    for (g, first, second), held in blocks.items():
        assert len(held) < 40
        met.update((g, a, b) for a, p in held for b, q in held if a < b and (first == second or p != q))
    assert met == Counter([("large", a, b) for b in range(50) for a in range(b)] + [("small", a, b) for b in range(3) for a in range(b)])
