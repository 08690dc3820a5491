"""Near-duplicates, repeated passages and benchmark items against plain brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobscope.llm import decontaminate, line_dedup, simhash
from jobscope.llm.simhash import fingerprint_links, links_within


def components(prints, bound):
    label = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if bin(prints[a] ^ prints[b]).count("1") <= bound and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def made_up_prints(seed, centres, near):
    rng = random.Random(seed)
    found = {0}
    for _ in range(centres):
        at = rng.getrandbits(64)
        for _ in range(near):
            found.add(at)
            at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    return sorted(found)


def test_links_connect_what_brute_force_connects(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 16)
    for seed, centres, near in ((1, 150, 2), (2, 3, 120), (3, 300, 1)):
        prints = made_up_prints(seed, centres, near)
        a, b = links_within(np.array(prints, np.uint64), 2)
        label = np.arange(len(prints))
        label[a] = b
        assert label.tolist() == components(prints, 2)


@pytest.mark.parametrize(("centres", "near"), [(60, 8), (2, 150)])
def test_shards_lose_no_link(spark, centres, near):
    prints = made_up_prints(4, centres, near)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p, k) for k, p in enumerate(signed)], "fingerprint long, id long")
    links = fingerprint_links(rows, 2, shard_rows=40).collect()
    label = list(range(len(prints)))
    for _ in range(len(prints)):
        before = list(label)
        for x in links:
            label[x["src"]] = label[x["dst"]] = min(label[x["src"]], label[x["dst"]])
        if label == before:
            break
    assert label == components(prints, 2)


def test_a_dense_shard_is_spread_over_pairs_of_blocks(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 970, 1).otherwise(2).alias("shard"), F.col("id").alias("fingerprint"), "id")
    groups = {}
    for r in simhash.in_block_pairs(rows, 100).collect():
        groups.setdefault((r["shard"], r["first"], r["second"]), set()).add(r["id"])
    assert groups.pop((2, 0, 0)) == set(range(970, 1000))
    assert max(len(g) for g in groups.values()) < 150
    met = {(a, b) for g in groups.values() for a in g for b in g}
    assert len(met) == 970 * 970


def test_near_duplicate_groups_of_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(70_000))
    rows = [(5, "One two  three four"), (3, "one TWO\tthree four"), (8, None), (9, ""), (2, "solo"), (None, "solo"), (7, long), (7, long), (1, "É é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {(5, 3), (3, 3), (8, 8), (9, 8), (2, 2), (None, None), (7, 7), (1, 1)}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert simhash.simhash("", 3) == 0 and simhash.simhash("a b", 3) == simhash.simhash("A  b", 3)


def brute_repeats(docs, least):
    """Lines to remove per row: every run of at least ``least`` words that starts at an earlier line too."""
    lines = []
    for k, (_, text) in enumerate(docs):
        lines += [(k, n, x.strip()) for n, x in enumerate((text or "").split("\n")) if x.strip()] + [(k, None, None)]
    gone = set()
    for p in range(len(lines)):
        for o in range(p):
            run = []
            while lines[o + len(run)][2] is not None and lines[o + len(run)][2] == lines[p + len(run)][2]:
                run.append(lines[p + len(run)])
            if sum(len(x.split()) for _, _, x in run) >= least:
                gone |= {(k, n) for k, n, _ in run}
    return ["\n".join(x for n, x in enumerate(text.split("\n")) if (k, n) not in gone) if text is not None else None
            for k, (_, text) in enumerate(docs)]


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    line = lambda: rng.choice(["a", "b b", "c c c", "d d d d", "", " ", "e e"])
    docs = [(k, "\n".join(line() for _ in range(rng.randrange(30)))) for k in range(30)] + [(40, None), (41, ""), (42, "c c c\n" * 50)]
    table = spark.createDataFrame([(i, t, "x", 3) for i, t in docs], "doc_id long, text string, line string, removed_lines int")
    for least in (1, 6, 17):
        found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(table, least).collect()}
        assert [found[i]["text"] for i, _ in docs] == brute_repeats(docs, least)
        assert {r["line"] for r in found.values()} == {"x"}


def test_repeated_rows_and_missing_ids(spark):
    passage = "one two three four five"
    rows = [(None, passage), (1, passage + "\nnew"), (1, passage + "\nnew"), (2, "new")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 5)
    assert sorted((str(r["doc_id"]), r["text"], r["removed_lines"]) for r in found.collect()) == [
        ("1", "new", 1), ("1", "new", 1), ("2", "new", 0), ("None", passage, 0)]
    assert line_dedup.drop_repeated_lines(found.limit(0), 5).count() == 0


def test_benchmark_items_match_exact_containment(spark):
    rng = random.Random(6)
    word = lambda: rng.choice("alpha beta gamma delta rho tau phi chi psi été".split())
    items = [(k, " ".join(word() for _ in range(rng.randrange(3, 40)))) for k in range(25)] + [(50, None), (51, ""), (1, "one two three four five six")]
    docs = []
    for k in range(120):
        words = [word() for _ in range(rng.randrange(0, 300))]
        own = (items[k % 25][1] or "").split()
        if own and k % 3:
            own[rng.randrange(len(own))] = "changed" if k % 3 == 2 else "Gamma,"
        docs.append((k, " ".join(words + [w.upper() for w in own] + words[:9])))
    docs += [(200, None), (201, ""), (0, docs[0][1])]
    words_of = lambda t: re.sub(r"[\W_]+", " ", (t or "").lower()).split()
    shingles = lambda t, n: set(zip(*(words_of(t)[k:] for k in range(n)), strict=False))
    expected = sorted((d, i) for d, t in docs for i, own, n in ((i, shingles(x, n), n) for i, x in items for n in [min(5, len(words_of(x)))] if n)
                      if len(own & shingles(t, n)) >= 0.8 * len(own) - 1e-9)
    tables = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_benchmark_items(*tables).collect()) == expected
    kept = {r["doc_id"] for r in decontaminate.drop_contaminated(*tables).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in expected}
    in_blocks = tables[0].select("doc_id", decontaminate.items_in(tables[0]["text"], tables[1], block_chars=500).alias("found"))
    assert sorted((r["doc_id"], x["item_id"]) for r in in_blocks.collect() for x in r["found"]) == expected
    assert decontaminate.find_benchmark_items(tables[0], tables[1].limit(0)).count() == 0
