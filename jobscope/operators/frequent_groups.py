"""Groups of items that many sets hold together.

The sets are turned into one bit per set and frequent item, in blocks. A round
extends every frequent group by one item: it counts, block by block, the sets that
hold a group and two more items which are each frequent with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets in a block of bits.
BLOCK = 1 << 17
#: Groups that are extended at once in a task, and up to how many groups every task is told of all of them.
GROUPS = 4096
TOLD = 1 << 20


def _bit_blocks(sets: DataFrame, items: list[str]) -> DataFrame:
    """``bits``: for a block of sets, a row of bits for each of ``items``, padded to whole 64-bit words."""
    def block(parts: list[np.ndarray]) -> pa.RecordBatch:
        bits = np.concatenate(parts, axis=1)
        return pa.RecordBatch.from_pydict({"bits": [np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).tobytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, rows = pa.array(items, pa.string()), [], 0
        for batch in batches:
            at = pc.index_in(batch["items"].flatten(), value_set=known).fill_null(-1).to_numpy()
            owner = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["items"]).to_numpy())
            held = np.zeros((len(items), len(batch)), bool)
            held[at[at >= 0], owner[at >= 0]] = True
            parts.append(np.packbits(held, axis=1))
            rows += len(batch)
            if rows >= BLOCK:
                yield block(parts)
                parts, rows = [], 0
        if parts:
            yield block(parts)

    return sets.select("items").coalesce(1 + sets.count() // BLOCK).mapInArrow(pack, "bits binary")


def frequent_groups(sets: DataFrame, least: float) -> DataFrame:
    """Every group of ``items`` that at least ``least`` rows of ``sets`` hold, in binary order, and their ``count``.

    ``sets`` has ``items``, an array of different strings, and is read three times, so it is best
    persisted. The items that are frequent by themselves are told to every task.
    """
    alone = (sets.select(F.explode("items").alias("item")).groupBy("item").count().filter(F.col("count") >= least)
             .select(F.array().cast("array<string>").alias("group"), "item", "count").checkpoint())
    items = sorted(r["item"] for r in alone.select("item").toLocalIterator())
    place = {item: k for k, item in enumerate(items)}
    blocks = _bit_blocks(sets, items).checkpoint()

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, families in zip(batch["bits"], batch["families"], strict=True):
                held = np.frombuffer(bits.as_buffer(), np.uint64).reshape(len(items), -1)
                groups, others, counts = [], [], []
                for family in families.as_py():
                    both = held[[place[i] for i in family["more"]]]
                    for i in family["group"]:
                        both &= held[place[i]]
                    for k, item in enumerate(family["more"][:-1]):
                        groups += [[*family["group"], item]] * (len(both) - k - 1)
                        others += family["more"][k + 1:]
                        counts += np.bitwise_count(both[k] & both[k + 1:]).sum(axis=1, dtype=np.int64).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(groups, pa.list_(pa.string())), pa.array(others, pa.string()),
                                                  pa.array(counts, pa.int64())], ["group", "item", "count"])

    found = last = alone
    while True:
        families = (last.groupBy("group").agg(F.array_sort(F.collect_list("item")).alias("more")).filter(F.size("more") > 1).checkpoint())
        many = families.count()
        if not many:
            return found.select(F.concat("group", F.array("item")).alias("items"), "count")
        dealt = (families.groupBy(F.pmod(F.xxhash64("group"), F.lit(1 + many // GROUPS)).alias("_part"))
                 .agg(F.collect_list(F.struct("group", "more")).alias("families")).drop("_part"))
        last = (blocks.crossJoin(F.broadcast(dealt) if many <= TOLD else dealt).mapInArrow(extend, "group array<string>, item string, count long")
                .groupBy("group", "item").agg(F.sum("count").alias("count")).filter(F.col("count") >= least).checkpoint())
        found = found.union(last)
