"""Near-duplicate documents by SimHash, found with vantage-point trees.

Distinct fingerprints are dealt to shards by a tree: every node holds a
vantage fingerprint and a distance, nearer fingerprints go inside, the others
outside. Two fingerprints within the bound differ by at most the bound in their
distance to the vantage point (triangle inequality). So it is enough that
those inside which lie that close to the border also visit the outer shards.
Within a shard the same split prunes the search down to small sets, which are
compared exactly. A shard reports links that connect its groups, not all pairs.
A shard too dense for the tree to part is searched by pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import in_small_batches
from jobscope.operators.graph import connected_components

HASH_SEED = 42
LEAF = 512
SHINGLES_AT_ONCE = 1 << 16
CANDIDATE_VANTAGES = 8


def simhash(text: str | None, words: int) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it set.

    Words are runs without ASCII white space, A-Z lower-cased. A text shorter
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    ones, total = np.zeros(64, np.int64), len(found) - size + 1
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = found[at:min(at + SHINGLES_AT_ONCE, total) + size - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED)
                           for s in zip(*(part[k:] for k in range(size)), strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((simhash(t.as_py(), words) for t in texts), pa.int64(), size=len(texts))

    return F.arrow_udf(hashed, "long")(text)


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def split(prints: np.ndarray, bound: int) -> tuple[np.uint64, int] | None:
    """The vantage point and distance that part the fingerprints with fewest visitors across the border.

    Either side gets at least an eighth of them; None if no candidate does that.
    """
    best, least = None, 0.5 * len(prints)
    for vantage in prints[:: max(1, len(prints) // CANDIDATE_VANTAGES)][:CANDIDATE_VANTAGES]:
        inside = np.cumsum(np.bincount(_distance(prints, vantage), minlength=65))
        visitors = inside - np.concatenate([np.zeros(bound, int), inside[:-bound]]) if bound else np.zeros(65, int)
        visitors = np.where((inside >= len(prints) / 8) & (inside <= len(prints) * 7 / 8), visitors, len(prints))
        at = int(visitors.argmin())
        if visitors[at] < least:
            best, least = (vantage, at), visitors[at]
    return best


def build_tree(sample: np.ndarray, bound: int, leaf: int) -> tuple | None:
    """Nested (vantage, distance, inner tree, outer tree); None is a shard."""
    cut = split(sample, bound) if len(sample) > leaf else None
    if cut is None:
        return None
    near = _distance(sample, cut[0]) <= cut[1]
    return (*cut, build_tree(sample[near], bound, leaf), build_tree(sample[~near], bound, leaf))


def shards_of(prints: np.ndarray, tree: tuple | None, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shard) of every shard that a fingerprint belongs to or visits."""
    rows, shards = [], []

    def down(at: np.ndarray, node: tuple | None, name: int) -> None:
        if node is None:
            rows.append(at)
            shards.append(np.full(len(at), name))
            return
        vantage, border, inner, outer = node
        far = _distance(prints[at], vantage).astype(int)
        down(at[far <= border], inner, 2 * name)
        down(at[far > border - bound], outer, 2 * name + 1)

    down(np.arange(len(prints)), tree, 1)
    return np.concatenate(rows), np.concatenate(shards)


def _groups(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For the numbers below ``size`` the least number that the links (a, b) connect each with."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def links_within(prints: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the fingerprints connected by steps of at most ``bound`` bits."""
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def search(at: np.ndarray) -> None:
        cut = split(prints[at], bound) if len(at) > LEAF else None
        if cut is not None:
            far = _distance(prints[at], cut[0]).astype(int)
            search(at[far <= cut[1]])
            search(at[far > cut[1] - bound])
            return
        for first in range(0, len(at), LEAF):
            for second in range(first, len(at), LEAF):
                rows, others = at[first:first + LEAF], at[second:second + LEAF]
                a, b = np.nonzero(_distance(prints[rows][:, None], prints[others][None]) <= bound)
                if second > first or len(a) > len(rows):
                    label = _groups(a, len(rows) + b, len(rows) + len(others))
                    both = np.concatenate([rows, others])
                    moved = label != np.arange(len(label))
                    found.append((both[moved], both[label[moved]]))

    search(np.arange(len(prints)))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    label = _groups(*(np.concatenate(x) for x in zip(*found, strict=True)), len(prints))
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return moved, label[moved]


def in_block_pairs(dealt: DataFrame, shard_rows: int) -> DataFrame:
    """``dealt`` with the columns first and second: the pair of blocks in which a row of its shard is searched.

    A shard of at most ``shard_rows`` rows is one group. A larger one, whose
    fingerprints lie too close together for the tree to part them, is cut into
    blocks of half that size, and every two blocks meet in a group of their own.
    """
    blocks = F.ceil(2 * F.count("*") / shard_rows).cast("int")
    large = dealt.groupBy("shard").agg(blocks.alias("blocks")).filter(F.col("blocks") > 2)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    pair = lambda a, b: F.struct(F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))
    pairs = F.when(F.col("blocks").isNull(), F.array(pair(F.lit(0), F.lit(0)))).otherwise(F.transform(others, lambda other: pair(own, other)))
    # There are at most as many shards as sampled fingerprints.
    return dealt.join(F.broadcast(large), "shard", "left").select("shard", "fingerprint", "id", F.inline(pairs))


def fingerprint_links(prints: DataFrame, bound: int, shard_rows: int = 20_000, sample_rows: int = 1 << 18) -> DataFrame:
    """Links (src, dst) between ids whose distinct fingerprints are within ``bound`` bits, directly or by steps.

    ``prints`` has one row (fingerprint, id) per distinct fingerprint. The
    tree is built from at most ``sample_rows`` of them, which shapes the shards
    but not the result. No task gets many more than ``shard_rows`` fingerprints.
    """
    rows = prints.count()
    sample = [r[0] for r in prints.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint")
              .limit(min(sample_rows, 1 + rows // 4)).collect()]
    tree = build_tree(np.array(sample, np.int64).view(np.uint64), bound, max(16, len(sample) * shard_rows // max(1, rows)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shard = shards_of(batch["fingerprint"].to_numpy().view(np.uint64), tree, bound)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), batch["fingerprint"].take(pa.array(at)),
                                              batch["id"].take(pa.array(at))], ["shard", "fingerprint", "id"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids = group["id"].to_numpy()
        a, b = links_within(group["fingerprint"].to_numpy().view(np.uint64), bound)
        return pd.DataFrame({"src": ids[a], "dst": ids[b]})

    dealt = prints.select("fingerprint", "id").mapInArrow(deal, "shard long, fingerprint long, id long")
    return in_block_pairs(dealt, shard_rows).groupBy("shard", "first", "second").applyInPandas(link, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint, component_id, the least doc_id that links lead to, and a hash of the text.

    Fingerprints within ``max_bits`` bits are linked. Texts without words
    share fingerprint 0. A row without doc_id links nothing and has a NULL
    component_id. Rows that repeat a doc_id are all returned. Other columns
    of ``docs`` play no part. An empty table gives an empty result.
    """
    prints = in_small_batches(docs).select("doc_id", fingerprint_of(F.col("text"), words).alias("fingerprint"), F.xxhash64("text").alias("text_hash")).checkpoint()
    firsts = (prints.filter(F.col("doc_id").isNotNull())
              .groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint())
    links = fingerprint_links(firsts, max_bits).distinct().checkpoint()
    linked = links.select(F.col("src").alias("v")).union(links.select("dst")).distinct()
    labels = connected_components(linked, links)
    classes = (firsts.join(labels, firsts["id"] == labels["v"], "left")
               .select("fingerprint", F.coalesce("label", "id").alias("component_id")))
    return (prints.join(classes, "fingerprint", "left")
            .select("doc_id", "fingerprint",
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), "text_hash"))
