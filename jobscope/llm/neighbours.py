"""Nearest vectors by collision-counting hashing.

Unit vectors are projected on random lines; each line keeps them as a sorted
array. A query opens a window around its own place on every line and counts in
how many windows each vector falls. Vectors that reach the threshold are
compared exactly. The windows widen step by step, which stands for hashing anew
with larger buckets, until the k nearest found lie within the radius that the
windows stand for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 32
FIRST_RADIUS = 0.15
GROWTH = 1.5
#: Share of the windows that a vector must fall into. One at the radius itself falls into 68% of them on average.
COLLISIONS = 0.5
SEED = 11
#: How far rounding can move a cosine computed in single precision.
ROUNDING = 1e-5


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine with the query, row by row, so that equal vectors get equal values."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return (vectors * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at unit length, in single precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))).astype(np.float32)


class CollisionIndex:
    """Sorted projections of a set of vectors (one row each, double precision)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.units = ids, vectors, directions(vectors)
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1], LINES)).astype(np.float32)
        places = (self.units @ self.lines).T
        self.order = np.argsort(places, axis=1, kind="stable").astype(np.int32)
        self.places = np.take_along_axis(places, self.order, axis=1)

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query the ids and cosines of the k nearest found, ties to the smaller id.

        The row whose id is the query's in ``own`` is no candidate.
        """
        units = directions(queries)
        centres = (units @ self.lines).T
        edges = lambda reach, side: np.stack([np.searchsorted(p, c + reach, side) for p, c in zip(self.places, centres, strict=True)], axis=1)
        centre = edges(0, "left")
        windows: list[tuple[np.ndarray, np.ndarray]] = []
        found = []
        for n, (query, unit, skip) in enumerate(zip(queries, units, own, strict=True)):
            counts, closed = np.zeros(len(self.ids), np.uint8), self.ids == skip
            rows, scores = np.zeros(0, int), np.zeros(0, np.float32)
            others = len(closed) - int(closed.sum())
            low = high = centre[n]
            radius, level = FIRST_RADIUS, 0
            while True:
                if level == len(windows):
                    windows.append((edges(-radius, "left"), edges(radius, "right")))
                lows, highs = (side[n] for side in windows[level])
                for order, a, b, c, d in zip(self.order, lows, low, high, highs, strict=True):
                    counts[order[a:b]] += 1
                    counts[order[c:d]] += 1
                low, high = lows, highs
                new = np.flatnonzero((counts >= COLLISIONS * LINES) & ~closed)
                closed[new] = True
                rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.units[new] @ unit])
                least = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
                if len(rows) == others or 2 - 2 * least <= radius * radius:
                    break
                radius, level = radius * GROWTH, level + 1
            rows = rows[scores >= least - ROUNDING]
            exact = cosines(self.vectors[rows], query)
            best = np.lexsort((self.ids[rows], -exact))[:k]
            found.append((self.ids[rows[best]], exact[best]))
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, all components finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 16_384,
                    block_rows: int = 4096) -> DataFrame:
    """The k nearest other vectors of every query by cosine: query_id, rank from 1, vec_id and score.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the queries among
    its rows. Rows without vec_id and vectors that are NULL, zero or hold NULL
    or non-finite components take no part; vectors of another length than the
    query's are no candidates. Of equal vectors only the k + 1 with the
    smallest ids can be among the nearest, so only those are searched. Every
    shard of the vectors is searched for every block of the queries. Rows that
    repeat a vec_id count as one. An empty table gives an empty result.
    """
    rows = (vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                    is_query.alias("is_query")))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    searched = (rows.drop("is_query").dropDuplicates(["vec_id"])
                .withColumn("_n", F.row_number().over(copies)).filter(F.col("_n") <= k + 1).drop("_n"))
    queries = rows.filter("is_query").drop("is_query").dropDuplicates(["vec_id"])
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = (searched.select("vec_id", "embedding", F.lit(False).alias("is_query"), place(shards).alias("shard"), every(blocks).alias("block"))
             .unionByName(queries.select("vec_id", "embedding", F.lit(True).alias("is_query"), place(blocks).alias("block"), every(shards).alias("shard")))
             .withColumn("length", F.size("embedding")))

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asked = group["is_query"].to_numpy()
        ids = group["vec_id"].to_numpy()
        values = pa.concat_arrays(group["embedding"].chunks).flatten().to_numpy() if len(group) else np.zeros(0)
        values = values.reshape(len(group), -1)
        found: list[tuple] = []
        if not asked.all():
            index = CollisionIndex(ids[~asked], values[~asked])
            for own, near in zip(ids[asked], index.nearest(values[asked], ids[asked], k), strict=True):
                found += [(own, i, s) for i, s in zip(*near, strict=True)]
        query_id, vec_id, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = dealt.groupBy("shard", "block", "length").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
