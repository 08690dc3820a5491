"""Near-duplicate documents by bottom-k sketches.

All shingles are hashed with one function. A document keeps the k smallest of its
hashes, which are a random sample of its set. Inverted lists of retained values
bring together documents that may be alike. Within a list the overlap of two
sketches estimates the similarity: the k smallest values of both together are a
sample of the union, and their share in both sketches is that of the
intersection. Documents linked by estimates form candidate groups, in which the
full sets are compared.

Two sketches that overlap enough share one of their first values in any common
order, so only the first ones have lists. The order goes from the rarest value to the
most frequent: what most documents say brings documents together only if they say little else.

Documents with equal sets are one from the start. Lists and groups that are too
large for a task are cut into blocks, and every pair of blocks is a task of its
own. A task reports links that connect what belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import byte_blocks, in_small_batches, span_hashes, text_slices, word_spans
from jobscope.operators.graph import connected_components

#: Values in a sketch.
KEPT = 48
#: Standard errors by which an estimate may fall short.
SLACK = 4.5
#: Sketches and shingles that a task compares at once.
LIST_ROWS = 4096
GROUP_SHINGLES = 1 << 20
#: Up to so many documents in candidate groups, of five numbers each, every task is told of them; beyond, texts are shuffled to them.
TOLD = 1 << 20
LINKS = "src long, dst long"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer
    words is one shingle; one without words, or NULL, has none.
    """
    for part in text_slices(texts):
        for data, bounds in byte_blocks(part):
            data = np.where((data >= 65) & (data <= 90), data | 32, data)
            space = (data == 32) | ((data >= 9) & (data <= 13))
            starts, ends, at = word_spans(np.where(space, np.uint8(32), np.uint8(33)), bounds)
            hashes = mixed(span_hashes(data, starts, ends))
            for first, last in zip(at, at[1:], strict=False):
                size = min(words, last - first)
                found = np.zeros(max(0, last - first - size + 1) if size else 0, np.uint64)
                for k in range(size):
                    found = mixed(found * _ODD + hashes[first + k:first + k + len(found)])
                yield np.unique(found)


def grouped(owner: np.ndarray, values: np.ndarray, rows: int,
            similar: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """A label for each row: the least row that it is linked with, directly or by steps.

    Row ``owner[i]`` holds ``values[i]``; owners ascend. ``similar`` gets a row, others that share
    values with it, and how many they share, and says which of them are linked with it.
    Each group is followed from its first row; rows already in a group aren't compared again.
    """
    order = np.argsort(values, kind="stable")
    keys, holders = values[order], owner[order]
    repeated = np.concatenate([[False], keys[1:] == keys[:-1]])
    shared = repeated | np.append(repeated[1:], False)
    keys, holders = keys[shared], holders[shared]
    mine = np.zeros(len(values), bool)
    mine[order[shared]] = True
    edges, own = np.searchsorted(owner[mine], np.arange(rows + 1)), values[mine]
    label, free = np.arange(rows), np.diff(edges) > 0
    left = before = int(free.sum())
    for seed in np.flatnonzero(free).tolist():
        if not free[seed]:
            continue
        free[seed] = False
        left -= 1
        queue = [seed]
        while queue and left:
            row = queue.pop()
            if 2 * left < before:
                still = free[holders]
                keys, holders, before = keys[still], holders[still], left
            held = own[edges[row]:edges[row + 1]]
            first, last = np.searchsorted(keys, held), np.searchsorted(keys, held, "right")
            sizes = last - first
            found = holders[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
            others, common = np.unique(found[free[found]], return_counts=True)
            if len(others):
                linked = others[similar(row, others, common)]
                label[linked], free[linked] = seed, False
                left -= len(linked)
                queue += linked.tolist()
    return label


def _links(ids: np.ndarray, label: np.ndarray) -> pa.Table:
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"src": pa.array(ids[moved], pa.int64()), "dst": pa.array(ids[label[moved]], pa.int64())})


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, a hash of its text, the number of shingles, a digest of the set, and its sketch in ascending order."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for own in shingle_sets(batch["text"], words):
                sizes.append(len(own))
                digests.append(b"".join(mixed(own + np.uint64(k)).sum(dtype=np.uint64).tobytes() for k in (1, 2)))
                sketches.append(own[:KEPT].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["copy"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "copy", "n", "digest", "sketch"])

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text")
            .mapInArrow(sketch, "doc_id long, copy long, n long, digest binary, sketch array<long>"))


def least_estimate(union: np.ndarray, share: float) -> np.ndarray:
    """What two sketches with a union of that size surely reach if the sets share ``share`` of it."""
    # Sampling without replacement: an estimate from a whole union has no error.
    error = np.sqrt(share * (1 - share) / KEPT * np.maximum(0, union - KEPT) / np.maximum(1, union - 1))
    return share - SLACK * error - 1e-9


def with_listed(sets: DataFrame, share: float) -> DataFrame:
    """The ``sets`` that may be like others, with the values under which each is listed, and its sketch in short.

    Values that no other sketch holds come first in the order, and need no list; the others follow from the rarest on.
    """
    entries = sets.select("v", F.explode("sketch").alias("value"))
    counts = entries.groupBy("value").count().filter(F.col("count") > 1)
    common = (entries.join(counts, "value").groupBy("v")
              .agg(F.array_sort(F.collect_list(F.struct("count", "value")))["value"].alias("common")))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n"].to_numpy()
            overlap = np.ceil(least_estimate(sizes / share, share) * np.minimum(sizes, KEPT)).astype(int)
            last = pc.list_value_length(batch["common"]).to_numpy() - np.maximum(1, overlap) + 1
            first = [values[:max(0, k)] for values, k in zip(_arrays(batch["common"]), last.tolist(), strict=True)]
            short = [(own.view(np.uint64) >> np.uint64(32)).astype("<u4").tobytes() for own in _arrays(batch["sketch"])]
            yield pa.RecordBatch.from_arrays([batch["v"], batch["n"], pa.array(first, pa.list_(pa.int64())), pa.array(short, pa.binary())],
                                             ["v", "n", "listed", "sketch"])

    return (sets.join(common, "v").select("v", "n", "sketch", "common")
            .mapInArrow(listed, "v long, n long, listed array<long>, sketch binary").filter(F.size("listed") > 0))


def _arrays(lists: pa.Array) -> list[np.ndarray]:
    """The lists of an Arrow column as arrays of numbers."""
    return np.split(lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())[:-1])


def union_estimates(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The share of the smallest values of both sketches together that both hold, for one sketch and several others."""
    found = []
    for other in others:
        both = np.sort(np.concatenate([one, other]))
        twice = both[1:] == both[:-1]
        # The place of each value among the distinct ones.
        place = np.arange(1, len(both)) - np.cumsum(twice) + twice
        union = min(KEPT, len(both) - int(twice.sum()))
        found.append((twice & (place <= union)).sum() / union)
    return np.array(found)


def _dealt(rows: DataFrame, group: str, parts: str, tasks: int) -> DataFrame:
    """Rows with a ``task`` for every pair of parts of their group that they belong to; a small group is one part."""
    part = F.pmod(F.xxhash64("v"), F.col(parts))
    pair = F.struct(F.least("_part", "_other"), F.greatest("_part", "_other"))
    return (rows.withColumn("_part", part).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)))
            .withColumn("key", F.xxhash64(group, pair)).withColumn("task", F.pmod("key", F.lit(tasks))).drop("_part", "_other", parts))


def _salted(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number per entry that keeps values of different groups apart."""
    return np.repeat(mixed(keys.view(np.uint64)), sizes)


def candidate_links(sets: DataFrame, share: float) -> DataFrame:
    """Links between sets whose sketches suggest a similarity of ``share`` or more, directly or by steps."""
    sets = with_listed(sets, share).checkpoint()
    lists = sets.select("v", "n", F.explode("listed").alias("value"))
    # Most lists hold two sets, which are unlike if one is much larger.
    several = (lists.groupBy("value").agg(F.count("*").alias("count"), F.min("n").alias("least"), F.max("n").alias("most"))
               .filter((F.col("count") > 2) | ((F.col("count") == 2) & (F.col("least") >= (share - 1e-9) * F.col("most"))))
               .select("value", F.ceil(F.col("count") / LIST_ROWS).alias("_parts")))
    rows = lists.drop("n").join(several, "value").checkpoint()
    tasks = 1 + rows.count() // LIST_ROWS

    def compare(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        ids, sizes = task["v"].to_numpy(), task["n"].to_numpy()
        sketches = [np.frombuffer(s.as_buffer(), "<u4") for s in task["sketch"].combine_chunks()]
        lengths = np.fromiter(map(len, sketches), np.int64, len(sketches))
        values = np.concatenate(sketches).astype(np.uint64) + _salted(task["key"].to_numpy(), lengths)

        def similar(row: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
            least = least_estimate((sizes[row] + sizes[others]) / (1 + share), share)
            fits = ((np.minimum(sizes[row], sizes[others]) >= share * np.maximum(sizes[row], sizes[others]) - 1e-9)
                    & (common >= least * np.minimum(KEPT, np.maximum(sizes[row], sizes[others]))))
            at = np.flatnonzero(fits)
            fits[at] = union_estimates(sketches[row], [sketches[k] for k in others[at]]) >= least[at]
            return fits

        return _links(ids, grouped(np.repeat(np.arange(len(ids)), lengths), values, len(ids), similar))

    dealt = _dealt(rows, "value", "_parts", tasks).join(sets.drop("listed"), "v")
    return dealt.groupBy("task").applyInArrow(compare, LINKS)


def verified_links(docs: DataFrame, groups: DataFrame, words: int, share: tuple[int, int]) -> DataFrame:
    """Links between documents of a candidate group whose full sets share enough, directly or by steps.

    ``groups`` has v, doc_id, copy, n and label, the candidate group.
    """
    sizes = groups.groupBy("label").agg(F.sum("n").alias("n"))
    tasks = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // GROUP_SHINGLES
    parts = sizes.select("label", F.ceil(F.col("n") / GROUP_SHINGLES).alias("_parts"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text")
    wanted = groups.join(parts, "label").drop("n")
    rows = texts.join(F.broadcast(wanted) if groups.count() <= TOLD else wanted, ["doc_id", "copy"]).select("v", "label", "_parts", "text")

    def compare(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        ids, sets = task["v"].to_numpy(), [s for part in task["text"].chunks for s in shingle_sets(part, words)]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        values = np.concatenate(sets) + _salted(task["key"].to_numpy(), sizes)
        similar = lambda row, others, common: share[1] * common >= share[0] * (sizes[row] + sizes[others] - common)
        return _links(ids, grouped(np.repeat(np.arange(len(ids)), sizes), values, len(ids), similar))

    return _dealt(rows, "label", "_parts", tasks).select("v", "key", "task", "text").groupBy("task").applyInArrow(compare, LINKS)


def similar_documents(docs: DataFrame, words: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, and component_id, the least doc_id that links lead to.

    Two documents are linked if their intersection is at least the ``share`` (a fraction) of their union, counted in
    distinct shingles of ``words`` words. A text with fewer words is one shingle. NULL texts and those without words
    have none and are linked with nothing. A row without doc_id links nothing and has no component_id.
    Repeated rows are all returned, and so are texts that share a doc_id, each with its own links. Other columns
    play no part; an empty table gives an empty result.
    """
    prints = sketch_documents(docs, words).checkpoint()
    sets = (prints.filter((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy("digest")
            .agg(F.min(F.struct("doc_id", "copy")).alias("_first"), *[F.first(c).alias(c) for c in ("n", "sketch")])
            .select(F.monotonically_increasing_id().alias("v"), "digest", "_first.*", "n", "sketch").checkpoint())

    def components(links: DataFrame) -> DataFrame:
        links = links.filter("src != dst").distinct().checkpoint()
        return connected_components(links.select(F.col("src").alias("v")).union(links.select("dst")).distinct(), links)

    groups = sets.select("v", "doc_id", "copy", "n").join(components(candidate_links(sets, share[0] / share[1])), "v").checkpoint()
    linked = sets.select("v", "doc_id", "digest").join(components(verified_links(docs, groups, words, share)), "v", "left")
    least = linked.filter("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    classes = linked.join(least, "label", "left").select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (prints.join(classes, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).alias("component_id")))
