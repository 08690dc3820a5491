"""Benchmark items inside documents, found by a MinHash containment search.

A document is far longer than an item, so their similarity says little; what
counts is how much of the item the document contains. Items are partitioned by
their number of shingles. All items of a partition keep equally many of their
smallest shingle hashes (a bottom-k MinHash sketch), just so many that a
document with the required share of an item must hold at least one of them.
Documents are looked through whole for hashes of the sketches, and every
candidate is then verified by its exact shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import byte_blocks, in_small_batches, span_hashes, text_slices, word_spans

SHINGLE = 5
FILTER_BITS = 22
FOUND = "array<struct<item_id: long, containment: double>>"


def normalise(texts: pa.Array) -> pa.Array:
    """Lower-case words with one space between them; everything but letters, marks and digits separates words."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.string()).fill_null("")), r"[^\pL\pM\pN]+", " "), " ")


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, words: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words within a text, and the text that each is from."""
    starts, ends, at = word_spans(data, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
    within = np.flatnonzero(text[words - 1:] == text[:len(text) - words + 1]) if len(text) >= words else np.zeros(0, int)
    hashes = span_hashes(data, starts[within], ends[within + words - 1])
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9), text[within]


def sketch_size(shingles: int, share: float) -> int:
    """How many hashes any ``shingles`` - sized item needs so that a text with ``share`` of it has one of them."""
    return shingles - math.ceil(share * shingles - 1e-9) + 1


@dataclass
class ItemSketches:
    ids: list[int]
    shingles: list[list[str]]
    values: np.ndarray  # sorted sketch hashes
    owners: np.ndarray  # the item of each
    present: np.ndarray  # a bit filter of the values
    lengths: list[int]  # in words, of the shingles that occur
    share: float

    @staticmethod
    def of(items: list[tuple[int, str]], share: float) -> ItemSketches:
        """An item with fewer than five words is one shingle; one without words is left out."""
        texts = normalise(pa.array([t for _, t in items], pa.string()))
        ids, shingles, values, owners, lengths = [], [], [], [], set()
        for (item_id, _), text in zip(items, texts.to_pylist(), strict=True):
            words = text.split()
            length = min(SHINGLE, len(words))
            if not length:
                continue
            own = sorted({" ".join(words[k:k + length]) for k in range(len(words) - length + 1)})
            lengths.add(length)
            hashes = np.unique(np.concatenate([shingle_hashes(*b, length)[0] for b in byte_blocks(pa.array([text]))]))
            partition = (1 << len(own).bit_length()) - 1
            kept = hashes[:sketch_size(partition, share)]
            values.append(kept)
            owners.append(np.full(len(kept), len(ids)))
            ids.append(item_id)
            shingles.append(own)
        values, owners = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((values, np.uint64), (owners, np.int64)))
        order = np.argsort(values, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[values >> np.uint64(64 - FILTER_BITS)] = True
        return ItemSketches(ids, shingles, values[order], owners[order], present, sorted(lengths), share)

    def candidates(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs that share a sketch hash."""
        hashes, text = (np.concatenate(x) for x in zip(*(shingle_hashes(data, bounds, n) for n in self.lengths or [SHINGLE]), strict=True))
        maybe = np.flatnonzero(self.present[hashes >> np.uint64(64 - FILTER_BITS)])
        hashes, text = hashes[maybe], text[maybe]
        first, last = np.searchsorted(self.values, hashes), np.searchsorted(self.values, hashes, "right")
        sizes = last - first
        at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return np.unique(np.stack([np.repeat(text, sizes), self.owners[at]], axis=1), axis=0)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Per text the items of which it contains the required share of shingles."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        first = 0
        for data, bounds in (b for part in text_slices(texts) for b in byte_blocks(normalise(part))):
            for k, item in self.candidates(data, bounds).tolist():
                text = f" {data[bounds[k]:bounds[k + 1]].tobytes().decode()} "
                own = self.shingles[item]
                held = sum(f" {s} " in text for s in own) / len(own)
                if held >= self.share - 1e-9:
                    found[first + k].append({"item_id": self.ids[item], "containment": held})
            first += len(bounds) - 1
        return found


def _found_by(sketches: Broadcast, text: Column) -> Column:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(sketches.value.search(texts), pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return F.arrow_udf(search, FOUND)(text)


def items_in(text: Column, items: DataFrame, share: float = 0.8, block_chars: int = 8_000_000) -> Column:
    """The benchmark items (item_id, containment) that a text contains to at least ``share``, in order of item_id.

    ``items`` has item_id and text. Their sketches go to every worker in blocks
    of about ``block_chars`` characters; more items make more blocks, and each
    searches all texts. NULL texts contain nothing and are found nowhere.
    """
    items = in_small_batches(items).select("item_id", "text").filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    found = []
    for block in range(blocks):
        of_block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sketches = items.sparkSession.sparkContext.broadcast(ItemSketches.of([tuple(r) for r in of_block.collect()], share))
        found.append(_found_by(sketches, text))
    return F.array_sort(F.concat(*found)) if found else F.array().cast(FOUND)


def find_benchmark_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """One row (doc_id, item_id, containment) per document and benchmark item that it contains.

    Repeated rows of ``docs`` are all reported; an item_id with several texts
    is reported once per text found. Other columns play no part. Empty tables
    give an empty result.
    """
    return (docs.select("doc_id", F.explode(items_in(F.col("text"), items, share)).alias("_item"))
            .select("doc_id", "_item.item_id", "_item.containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` without those that contain a benchmark item; all columns stay as they are."""
    return docs.filter(F.size(items_in(F.col("text"), items, share)) == 0)
