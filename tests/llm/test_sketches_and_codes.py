"""Sketch groups, hard negatives and vector codes against plain brute force."""

import hashlib
import math
import random

import numpy as np
import pytest

from jobscope.llm import hard_negatives, sketch_groups, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, score string, shard string"


def shingles(text, words):
    found = (text or "").translate({c: chr(c + 32) for c in range(65, 91)}).replace("\v", " ").replace("\f", " ")
    found = [w for w in found.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    size = min(words, len(found))
    return {tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set()


def brute_components(docs, words):
    sets = [shingles(t, words) for _, t in docs]
    label = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            same = len(sets[a] & sets[b])
            if sets[a] and docs[a][0] is not None and docs[b][0] is not None and 100 * same >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), own in zip(docs, label):
        least[own] = min(x for x in (least.get(own), doc_id) if x is not None) if doc_id is not None else least.get(own)
    return sorted(((i, len(s), None if i is None else least[own]) for (i, _), s, own in zip(docs, sets, label)), key=str)


def made_up_copies(seed):
    """Texts in groups of near copies, many of them close to the border, all of which share a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(5))
    passage = [word() for _ in range(25)]
    docs = []
    for _ in range(25):
        first = [word() for _ in range(rng.choice([1, 3, 12, 60, 400]))] + passage * (rng.random() < 0.6)
        for _ in range(rng.choice([1, 2, 12])):
            own = [word() if rng.random() < rng.choice([0, 0.04, 0.07]) else w for w in first]
            docs.append(" ".join(own))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("small", [False, True])
def test_similar_documents_match_brute_force(spark, monkeypatch, small):
    if small:
        # So that lists and groups are cut into blocks.
        monkeypatch.setattr(sketch_groups, "LIST_ROWS", 7)
        monkeypatch.setattr(sketch_groups, "GROUP_SHINGLES", 900)
    texts = made_up_copies(3)
    docs = [(3 * k % 1009, t) for k, t in enumerate(texts)] + [
        (2000, None), (2001, ""), (2002, " \t\n"), (2003, "Solo"), (2004, "solo\u000b"), (None, texts[0]), (2005, "a\x1fb c"), (2006, "A\x1fB  C"),
        (2007, "é É"), (2008, "é é"), (2009, texts[1]), (2009, texts[1]), (2010, "x y " * 30_000)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, label string").repartition(5)
    found = sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in sketch_groups.similar_documents(table, 2).collect()), key=str)
    assert found == brute_components(docs, 2)


def test_no_documents_have_no_groups(spark):
    assert sketch_groups.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def made_up_vectors(seed, rows, length=24):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, length))
    found = [(k * 5 % 2003, (centres[k % 6] * 0.5 + rng.standard_normal(length) * 0.4).astype(np.float32).tolist(), int(k % 4), "x", "y") for k in range(rows)]
    return found + [(3001, None, 1, "", ""), (3002, [1.0, None] * 12, 1, "", ""), (3003, [math.inf] * 24, 1, "", ""), (3004, [math.nan] * 24, 1, "", ""),
                    (None, found[0][1], 1, "", ""), (3010, [0.0] * 24, 2, "", ""), (3020, found[3][1], 3, "", ""), (3030, found[3][1], 0, "", "")]


def valid(rows):
    return [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def test_hard_negatives_match_brute_force(spark):
    rows = [*made_up_vectors(1, 500), (3040, [0.5] * 24, None, "", ""), (3050, [0.5] * 3, 1, "", ""), (3060, [0.25] * 3, 2, "", ""), (3070, [0.5] * 3, 1, "", "")]
    table = spark.createDataFrame([*rows, rows[0]], VECTORS)
    whole = {r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in valid(rows) if r[2] is not None}
    expected = []
    for anchor in (i for i in whole if i % 10 == 0):
        label, own = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in whole.items() if i != anchor and len(v) == len(own))
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scores if other != label and 80 * -top <= 100 * -s <= 100 * -top][:5]
            expected += [(anchor, positive, rank, i, -top, s) for rank, (i, s) in enumerate(near, 1)]
    found = hard_negatives.mine_hard_negatives(table, table["vec_id"] % 10 == 0, shard_rows=90, block_rows=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0), table["vec_id"] % 10 == 0).count() == 0


def test_anchors_dealt_to_every_shard_are_not_broadcast(spark):
    table = spark.createDataFrame(made_up_vectors(2, 300), VECTORS)
    found = hard_negatives.mine_hard_negatives(table, table["vec_id"] % 10 == 0, shard_rows=60, block_rows=20)
    assert found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_bounds_hold_every_score():
    vectors = np.random.default_rng(2).integers(-300, 300, (400, 100)).astype(np.int32)
    shard = hard_negatives.Shard.of(np.arange(400), np.zeros(400, int), vectors)
    for anchor in vectors[:50]:
        low, high = shard.bounds(anchor)
        scores = vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        # Without the code the bounds would be as wide as both lengths allow.
        assert (high - low).mean() < 1.4 * (shard.norms * np.linalg.norm(anchor)).mean()


def brute_codes(rows, parts, entries, rounds):
    rows = sorted((r[0], [math.floor(1024 * x) for x in r[1]], r[2]) for r in valid(rows))
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in rows[:entries]] for p in range(parts)]
    nearest = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            of = {}
            for _, v, _ in rows:
                of.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(of[k]) for c in zip(*of[k])] if k in of else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [(i, label, [nearest(cut(v, p), book) for p, book in enumerate(books)]) for i, v, label in rows]
    total = {}
    for _, label, own in found:
        total[label] = total.get(label, 0) + sum(e for e, _ in own)
    return sorted((i, "".join(f"{k:02x}" for _, k in own), sum(e for e, _ in own), total[label], digest) for i, label, own in found)


@pytest.mark.parametrize("count", [0, 300])
def test_vector_codes_match_brute_force(spark, count):
    rows = [*made_up_vectors(4, count or 4), (3040, [0.5] * 24, None, "", ""), (3041, [-0.5] * 24, None, "", "")]
    table = spark.createDataFrame([*rows, (9999, [1.0] * 3, 1, "", "")], VECTORS).repartition(3)
    found = vector_codes.compress_vectors(table, entries=40)
    assert sorted(map(tuple, found.collect())) == brute_codes(rows, 4, 40, 4)


def test_no_vectors_have_no_codes(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_only_shared_values_are_listed_and_the_rarest_first(spark):
    rows = [(1, 4, [1, 2, 3, 4]), (2, 4, [2, 3, 4, 5]), (3, 4, [3, 4, 6, 7]), (4, 2, [8, 9])]
    sets = spark.createDataFrame(rows, "v long, n long, sketch array<long>")
    assert {r["v"]: r["listed"] for r in sketch_groups.with_listed(sets, 0.5).collect()} == {1: [2, 3], 2: [2, 3], 3: [3]}
