"""Vectorised n-gram features of Arrow text columns, and bounded samples of labelled texts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
#: Parts of each label from which a sample is drawn side by side.
PARTS = 256
_MIX = np.uint32(2654435761)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def in_small_batches(docs: DataFrame, size: int = BATCH_BYTES) -> DataFrame:
    """``docs``, whose session from now on passes at most ``size`` bytes at once to Python (or one row, if longer)."""
    docs.sparkSession.conf.set(BATCH_SETTING, str(size))
    return docs


def release_memory() -> None:
    """Give freed memory back to the system, since a worker process goes on to the tasks of later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(texts: pa.Array, size: int = 2 * BLOCK_BYTES) -> Iterator[pa.Array]:
    """Parts of an array of about ``size`` bytes each, so that work on one needs little memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right")))
        yield texts.slice(first, last - first)
        first = last
    release_memory()


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts in blocks of about ``size`` bytes: the UTF-8 bytes and the bounds of each text in them.

    NULL counts as an empty text. A text longer than ``size`` is a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def byte_grams(data: np.ndarray, bounds: np.ndarray, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Per n-gram size up to 4 the hashed bucket of the bytes that start at each position.

    Bucket 0 marks positions whose n-gram would reach into the next text.
    """
    code = np.zeros(len(data), np.uint32)
    for n in range(1, max(sizes) + 1):
        code[:len(data) - n + 1] += data[n - 1:].astype(np.uint32) << np.uint32(8 * (n - 1))
        if n in sizes:
            bucket = ((code + np.uint32(n)) * _MIX) >> np.uint32(32 - bits)
            for k in range(1, n):
                bucket[np.maximum(bounds[1:] - k, bounds[:-1])[bounds[1:] > bounds[:-1]]] = 0
            yield bucket


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes above the space character, and each text's bounds among them."""
    solid, border = data > 32, np.zeros(len(data) + 1, bool)
    border[bounds] = True
    starts = np.flatnonzero(solid & (border[:-1] | ~np.roll(solid, 1)))
    ends = np.flatnonzero(solid & (border[1:] | ~np.roll(solid, -1))) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of byte spans, all from one running sum over the data.

    Equal bytes hash alike wherever they stand.
    """
    powers = np.full(len(data) + 1, _BASE)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * np.cumprod(powers)[:-1], out=sums[1:])
    powers[1:] = _UNBASE
    return (sums[ends] - sums[starts]) * np.cumprod(powers)[starts]


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values of each text; zero for an empty one."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int,
                    text: str = "text", key: str = "doc_id") -> list[tuple[str, object]]:
    """Texts with their labels, at most ``rows`` in all and equally many of each label.

    ``labels`` has the key and the label of every row that may be learnt from.
    Rows are taken in the order of a hash of the key, so the sample does not
    depend on how the data are partitioned. The keys are picked before any
    text is read. Texts over ``max_chars`` characters are left out.
    """
    labels = labels.select(key, label).filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    kinds = labels.groupBy(label).count().orderBy(F.desc("count"), label).limit(rows).count()
    if kinds == 0:
        return []
    of_each, place = max(1, rows // kinds), F.xxhash64(key)
    # The first rows of a label are among the first of its parts, so a common label is sorted in many tasks.
    for group in ((label, F.pmod(place, F.lit(PARTS))), (label,)):
        order = Window.partitionBy(*group).orderBy(place, key)
        labels = labels.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= of_each)
    picked = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).limit(rows)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).filter(F.length("_text") <= max_chars)
    found = texts.join(F.broadcast(picked), "_key").select("_key", "_text", "_label").limit(2 * rows).collect()
    return [(r["_text"], r["_label"]) for r in sorted(found, key=lambda r: (r["_key"], r["_text"], str(r["_label"])))]
