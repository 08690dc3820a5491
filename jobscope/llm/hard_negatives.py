"""Hard negatives for contrastive training: near rows of another label, never nearer than the positive.

Every vector is rotated at random and kept as one sign bit per component, with
its length and its alignment, the part of it that points along its code. For an
anchor, counting bits estimates the product with the code's direction; what
the code leaves open is bounded by the lengths of both rests (Cauchy-Schwarz).
So each row gets an interval that surely holds its score. Only rows whose
interval reaches what is looked for are scored, in whole numbers.

Rows are packed into shards and anchors into small blocks. Each block visits
every shard, and a shard reports only the few best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.text import in_small_batches
from jobscope.llm.vector_codes import scaled, whole

SEED = 5
#: Bits to which an anchor's rotated components are rounded for counting.
PLANES = 8
SHARD = "shard int, length int, vec_ids binary, labels binary, vectors binary, codes binary, norms binary, aligned binary"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@cache
def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((length, length)))[0]


def pack_bits(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit numbers."""
    padded = np.zeros((len(signs), -(-signs.shape[1] // 64) * 64), bool)
    padded[:, :signs.shape[1]] = signs
    return np.packbits(padded, axis=1).view(np.uint64)


class Shard:
    """Vectors (one row of whole numbers each) with their codes, lengths and alignments."""

    def __init__(self, vec_ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 codes: np.ndarray, norms: np.ndarray, aligned: np.ndarray):
        self.vec_ids, self.labels, self.vectors, self.codes, self.norms, self.aligned = vec_ids, labels, vectors, codes, norms, aligned
        self.rests = np.sqrt(np.maximum(0, norms ** 2 - aligned ** 2))

    @staticmethod
    def of(vec_ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Shard:
        turned = vectors @ rotation(vectors.shape[1])
        norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        return Shard(vec_ids, labels, vectors, pack_bits(turned > 0), norms, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]))

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each row can have with the anchor."""
        length = len(anchor)
        turned = anchor @ rotation(length)
        step = max(np.abs(turned).max(), 1e-9) / (2 ** (PLANES - 1) - 1)
        levels = np.rint(turned / step).astype(int) + 2 ** (PLANES - 1)
        planes = pack_bits((levels >> np.arange(PLANES)[:, None]) & 1 > 0)
        count = lambda bits: np.bitwise_count(self.codes & bits).sum(axis=1, dtype=np.int64)
        weighed = sum((count(plane) << k for k, plane in enumerate(planes)), np.zeros(len(self.codes), np.int64))
        ones = count(np.uint64(0xFFFFFFFFFFFFFFFF))
        # The sum of the levels with the signs of the code, less the shift that made them positive.
        signed = 2 * weighed - levels.sum() - 2 ** (PLANES - 1) * (2 * ones - length)
        along = signed * step / np.sqrt(length)
        rounding = step * np.sqrt(length) / 2
        norm = np.sqrt(float((anchor.astype(float) ** 2).sum()))
        rest = np.sqrt(np.maximum(0, norm ** 2 - np.maximum(0, np.abs(along) - rounding) ** 2))
        reach = self.aligned * rounding + rest * self.rests + 1e-9 * norm * self.norms + 1e-6
        return self.aligned * along - reach, self.aligned * along + reach

    def best(self, anchor: np.ndarray, may: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], k: int,
             least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """The k best rows among those that ``may`` marks, with scores from ``least`` to ``most``; ties to the smaller vec_id."""
        low, high = bounds
        sure = low[may & (low >= least) & (high <= most)]
        floor = max(least, np.partition(sure, -k)[-k]) if len(sure) >= k else least
        rows = np.flatnonzero(may & (high >= floor) & (low <= most))
        scores = self.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)
        within = (scores >= least) & (scores <= most)
        rows, scores = rows[within], scores[within]
        order = np.lexsort((self.vec_ids[rows], -scores))[:k]
        return rows[order], scores[order]


def pack_shards(rows: DataFrame, shard_rows: int) -> DataFrame:
    """One row per shard of about ``shard_rows`` vectors, with codes, lengths and alignments."""
    def pack(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        values = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(group), -1).astype(np.int32)
        shard = Shard.of(group["vec_id"].to_numpy(), group["label"].to_numpy(), values)
        columns = [shard.vec_ids, shard.labels, shard.vectors, shard.codes, shard.norms, shard.aligned]
        return pa.table([group["shard"][:1], group["length"][:1], *[pa.array([c.tobytes()]) for c in columns]],
                        names=[c.split()[0] for c in SHARD.split(", ")])

    shards = max(1, -(-rows.count() // shard_rows))
    return (rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "length": F.size("vector")})
            .groupBy("shard", "length").applyInArrow(pack, SHARD))


def _searched(anchors: DataFrame, shards: DataFrame, k: int, block_rows: int, share: tuple[int, int] | None) -> DataFrame:
    """What every shard offers to every anchor: its best rows of the same label or, with ``share``, of others per positive.

    ``anchors`` has vec_id, label, vector and positives, an array of (vec_id, score).
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind: np.frombuffer(row[name], kind)
                ids = read("vec_ids", np.int64)
                shard = Shard(ids, read("labels", np.int64), read("vectors", np.int32).reshape(len(ids), -1),
                              read("codes", np.uint64).reshape(len(ids), -1), read("norms", float), read("aligned", float))
                found: list[tuple] = []
                for own in row["anchors"]:
                    anchor = np.array(own["vector"])
                    if len(anchor) != row["length"]:
                        continue
                    bounds, same = shard.bounds(anchor), shard.labels == own["label"]
                    if share is None:
                        near = shard.best(anchor, same & (ids != own["vec_id"]), bounds, k)
                        found += [(own["vec_id"], None, None, ids[r], s) for r, s in zip(*near, strict=True)]
                        continue
                    for positive in own["positives"]:
                        top = positive["score"]
                        # The least whole score of the required share, rounded up.
                        near = shard.best(anchor, ~same, bounds, k, -(-share[0] * top // share[1]), top)
                        found += [(own["vec_id"], positive["vec_id"], top, ids[r], s) for r, s in zip(*near, strict=True)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                                     [c.split()[0] for c in FOUND.split(", ")])

    count = shards.agg(F.max("shard")).first()[0]
    blocks = -(-anchors.count() // block_rows)
    dealt = (anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).alias("_block"))
             .agg(F.collect_list(F.struct("vec_id", "label", "vector", "positives")).alias("anchors"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(count or 0)))))
    # Blocks are small before they are dealt to every shard. Judged by that size, they would all be gathered and broadcast.
    return dealt.join(shards.hint("merge"), "shard").drop("_block", "shard").mapInArrow(search, FOUND)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                        share: tuple[int, int] = (80, 100), shard_rows: int = 8192, block_rows: int = 256) -> DataFrame:
    """For each anchor and positive the best rows of other labels: rank from 1, ids and scores.

    ``vectors`` has vec_id, embedding and an integer label; ``is_anchor`` marks the anchors among its rows. A score is
    the product of two vectors in whole numbers, floor(``scale`` * x). An anchor's positives are its best other rows of
    the same label. A negative scores at most as high as the positive and at least the ``share`` of it, given as a
    fraction; so a positive with a score below zero has none. Ties go to the smaller vec_id.

    Rows without vec_id or label and vectors that are NULL, empty or hold NULL or non-finite components take no part;
    vectors of different lengths never meet. Of rows that repeat a vec_id the one with the least label and vector
    counts. Other columns play no part; an empty table gives an empty result.
    """
    rows = (in_small_batches(vectors)
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole(F.col("embedding")) & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("asked"),
                    F.struct(F.col("label").cast("long").alias("label"), scaled(F.col("embedding"), scale).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("asked").alias("asked"))
            .select("vec_id", "asked", "row.label", "row.vector").checkpoint())
    shards = pack_shards(rows.drop("asked"), shard_rows).checkpoint()
    nothing = F.array().cast("array<struct<vec_id: long, score: long>>")
    anchors = rows.filter("asked").select("vec_id", "label", "vector", nothing.alias("positives"))
    first = lambda found, group, k: (found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")))
                                     .filter(F.col("rank") <= k))
    nearest = first(_searched(anchors, shards, positives, block_rows, None), ["anchor_id"], positives)
    own = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    paired = anchors.drop("positives").join(own, "vec_id").checkpoint()
    return (first(_searched(paired, shards, negatives, block_rows, share), ["anchor_id", "positive_id"], negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
