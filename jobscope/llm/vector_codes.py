"""Short codes for vectors, learnt and assigned in whole numbers.

A vector is cut into parts; the code of a part is the number of the nearest
entry in that part's codebook. Components are scaled to integers, so every
machine finds the same codes. Within a block of vectors each dimension has a
dictionary of its distinct integers. The squared differences of those few to all
entries are tabulated once, and the distance of a part is a sum of table rows
looked up by dictionary code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import in_small_batches

#: Scaled components beyond this count as this, so that sums of squares fit 64 bits.
LIMIT = 1 << 28
#: Vectors whose distances to all entries are held at once.
ROWS_AT_ONCE = 1024
BLOCK = "vec_ids array<long>, labels array<long>, words array<array<long>>, codes binary"

Codebooks = list  # per part an array of integers: entries by positions


def whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, in double precision."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))))


def encode_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors as dictionary codes: per dimension its distinct integers and the code of each row."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
                words, codes = zip(*(np.unique(column, return_inverse=True) for column in values.T), strict=True)
                yield pa.RecordBatch.from_pydict({
                    "vec_ids": [batch["vec_id"]], "labels": [batch["label"]], "words": [list(words)],
                    "codes": [np.stack(codes).astype("<u4").tobytes()]},
                    pa.schema([("vec_ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                               ("words", pa.list_(pa.list_(pa.int64()))), ("codes", pa.binary())]))

    return in_small_batches(vectors).select("vec_id", "label", "vector").mapInArrow(encode, BLOCK)


def nearest_entries(words: list[np.ndarray], codes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the nearest entry of a part's codebook, ties to the lower number, and its squared distance.

    ``words`` and ``codes`` hold the dictionaries and codes of the part's dimensions.
    """
    tables = [(own[:, None] - entries) ** 2 for own, entries in zip(words, book.T, strict=True)]
    nearest, errors = [], []
    for first in range(0, codes.shape[1], ROWS_AT_ONCE):
        rows = codes[:, first:first + ROWS_AT_ONCE]
        distance = np.zeros((rows.shape[1], len(book)), np.int64)
        for table, code in zip(tables, rows, strict=True):
            distance += table[code]
        nearest.append(distance.argmin(axis=1))
        errors.append(distance.min(axis=1))
    return np.concatenate(nearest), np.concatenate(errors)


def _parts_of(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Every block of a batch with (dictionaries, codes, codebook) of each part."""
    for row in range(batch.num_rows):
        words = [np.array(w.values) for w in batch["words"][row].values]
        codes = np.frombuffer(batch["codes"][row].as_buffer(), "<u4").reshape(len(words), -1)
        edges = np.cumsum([0] + [book.shape[1] for book in books])
        yield batch.slice(row, 1), [(words[a:b], codes[a:b], book) for a, b, book in zip(edges, edges[1:], books, strict=False)]


def refine(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay.

    Every task adds up its own parts, so that what is exchanged and what
    reaches the driver is one row per entry.
    """
    width = max(book.shape[1] for book in books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), width), np.int64) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        for batch in batches:
            for _, parts in _parts_of(batch, books):
                for part, (words, codes, book) in enumerate(parts):
                    entry, _ = nearest_entries(words, codes, book)
                    order = np.argsort(entry, kind="stable")
                    used, starts = np.unique(entry[order], return_index=True)
                    for at, (own, code) in enumerate(zip(words, codes, strict=True)):
                        sums[part][used, at] += np.add.reduceat(own[code][order], starts)
                    counts[part] += np.bincount(entry, minlength=len(book))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(books)), list(map(len, books)))), pa.array(np.concatenate([np.arange(len(b)) for b in books])),
             pa.array(np.concatenate(counts)), pa.array(list(np.concatenate(sums)), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    found = (blocks.mapInArrow(add_up, "part long, entry long, n long, sums array<long>").filter("n > 0").groupBy("part", "entry")
             .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width)]).alias("sums")))
    books = [book.copy() for book in books]
    for part, entry, n, sums in found.collect():
        books[part][entry] = [total // n for total in sums[:books[part].shape[1]]]
    return books


def assign(blocks: DataFrame, books: Codebooks) -> DataFrame:
    """vec_id, label, code (two hex digits per part) and error, the squared distances summed over the parts."""
    def codes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, parts in _parts_of(batch, books):
                entries, errors = zip(*(nearest_entries(*part) for part in parts), strict=True)
                digits = np.stack(entries, axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [block["vec_ids"].flatten(), block["labels"].flatten(), pa.array([row.tobytes().hex() for row in digits], pa.string()),
                     pa.array(np.sum(errors, axis=0))], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(codes_of, "vec_id long, label long, code string, error long")


def codebook_digest(books: Codebooks) -> str:
    """SHA-256 of all components in order of part, entry and position, in decimal with commas between."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Per vector its code, its error, the error of all vectors of its label, and a digest of the codebooks.

    ``vectors`` has vec_id, embedding and an integer label. The codebooks begin
    with the vectors of the ``entries`` (256 at most) smallest vec_ids, or all if
    there are fewer, and are refined ``rounds`` times over all vectors.

    Vectors that are NULL or hold NULL or non-finite components take no part, nor do rows without
    vec_id and vectors of another length than the first one's. If the length isn't a multiple of ``parts``, the
    first parts are longer by one. Rows that repeat a vec_id all count, in order of their vectors. NULL labels
    form one group. Other columns play no part; an empty table gives an empty result.
    """
    rows = (vectors.filter(F.col("vec_id").isNotNull() & whole(F.col("embedding")) & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    scaled(F.col("embedding"), scale).alias("vector")))
    first = rows.orderBy("vec_id", "vector").select("vector").limit(1).collect()
    length = len(first[0]["vector"]) if first else 0
    rows = rows.filter(F.size("vector") == length)
    start = np.array([r["vector"] for r in rows.orderBy("vec_id", "vector").select("vector").limit(entries).collect()], np.int64)
    books = np.array_split(start.reshape(len(start), length), parts, axis=1) if first else [np.zeros((1, 1), np.int64)]
    blocks = encode_blocks(rows).checkpoint()
    for _ in range(rounds if first else 0):
        books = refine(blocks, books)
    found = assign(blocks, books).checkpoint()
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (found.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
