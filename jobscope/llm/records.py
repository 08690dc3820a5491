"""Files of length-delimited binary records, with an index for reads in any order.

A record is framed as in the TFRecord format: its length (8 bytes), a checksum
of the length, the data and a checksum of the data. Numbers are little-endian;
checksums are CRC-32C, rotated and offset so that data that holds checksums
keeps safe. One record holds the token ids of one document, 2 bytes each where
the vocabulary fits and else 4. Next to the files lies a Parquet table with each
record's file, position and length, so a reader can fetch records in shuffled
order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.llm.text import in_small_batches
from jobscope.llm.tokens import encoder_of

POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
SPAN = 64
BYTES_AT_ONCE = 1 << 20
RECORDS_AT_ONCE = 1000
INDEX = "doc_id long, file string, position long, size long, width int, n_tokens long, part long, first long"


@cache
def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """CRC of every byte at each place of a span, and of every byte of a CRC moved on by 1, 2, 4, ... spans."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    step = lambda crc: table[crc & 255] ^ (crc >> 8)
    places = [table]
    for _ in range(SPAN - 1):
        places.append(step(places[-1]))
    moved = np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(SPAN):
        moved = step(moved)
    shifts = [moved]
    for _ in range(40):
        shifts.append(_shift(shifts[-1], shifts[-1]))
    return np.stack(places[::-1]), shifts


def _shift(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    return by[0][crc & 255] ^ by[1][crc >> 8 & 255] ^ by[2][crc >> 16 & 255] ^ by[3][crc >> 24]


def crc32c(parts: list[bytes]) -> np.ndarray:
    """CRC-32C (Castagnoli) of every part.

    Parts of similar length are computed side by side: first each span of
    bytes by itself, then neighbouring spans are joined until one is left.
    """
    places, shifts = _tables()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    joins = np.ceil(np.log2(np.maximum(1, -(-sizes // SPAN)))).astype(int)
    result = np.zeros(len(parts), np.uint32)
    for rounds in np.unique(joins):
        members, width = np.flatnonzero(joins == rounds), SPAN << rounds
        for rows in np.array_split(members, max(1, len(members) * width // BYTES_AT_ONCE)):
            data = np.zeros((len(rows), width), np.uint8)
            for line, k in zip(data, rows, strict=True):
                own = line[width - len(parts[k]):]
                own[:] = np.frombuffer(parts[k], np.uint8)
                own[:4] ^= 255
            crc = np.bitwise_xor.reduce(places[np.arange(SPAN), data.reshape(-1, SPAN)], axis=1).reshape(len(rows), -1)
            for by in shifts[:rounds]:
                crc = _shift(crc[:, ::2], by) ^ crc[:, 1::2]
            result[rows] = crc[:, 0]
    # What is left of the initial value where a part is shorter than it.
    return ~(result ^ np.where(sizes < 4, 0xFFFFFFFF >> 8 * np.minimum(sizes, 4), 0).astype(np.uint32))


def masked(crc: np.ndarray) -> list[bytes]:
    return [x.tobytes() for x in ((crc >> 15 | crc << 17) + np.uint32(MASK_DELTA)).astype("<u4")]


def frame(parts: list[bytes]) -> list[bytes]:
    """Each part as a record."""
    lengths = [len(p).to_bytes(8, "little") for p in parts]
    return [b"".join(x) for x in zip(lengths, masked(crc32c(lengths)), parts, masked(crc32c(parts)), strict=True)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The data of framed records; an error if a frame or its data are damaged."""
    parts = [r[12:-4] for r in records]
    if frame(parts) != records:
        raise ValueError("damaged record")
    return parts


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenise documents into record files under ``path``, in ascending doc_id order, and return their index.

    ``path`` is a new folder that all executors can write to (a URI that
    pyarrow knows). Each document is one record: its ids and ``end_id``. A
    NULL text is empty; rows without doc_id come first; repeated rows are
    written as often as they occur; other columns play no part. A task writes
    under a name of its own and renames the file at its end, so one that is run
    again replaces a file with an equal one.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(tokenizer), np.array([end_id], np.uint32)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        store, folder = FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name, own = f"part-{part:06d}.records", f"{folder}/_{uuid.uuid4().hex}"
        position = first = 0
        with store.open_output_stream(own) as out:
            for batch in batches:
                sequences = [np.concatenate([ids, end]).astype(f"<u{width}") for ids in encoder.encode(batch["text"])]
                rows = []
                for doc_id, ids, record in zip(batch["doc_id"].to_pylist(), sequences, frame([s.tobytes() for s in sequences]), strict=True):
                    out.write(record)
                    rows.append((doc_id, name, position, len(record), width, len(ids), part, first))
                    position, first = position + len(record), first + len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                     schema=_schema([f.split() for f in INDEX.split(", ")]))
        if position:
            store.move(own, f"{folder}/{name}")
        else:
            store.delete_file(own)

    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def _schema(columns: list[list[str]]) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in columns])


def read_token_records(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """The documents of the record files: doc_id, start, n_tokens and ids (little-endian 32-bit numbers).

    ``start`` counts the ids of all documents before it. ``index`` may be a
    part of the index, in any order; records are then read in that order.
    """
    index = spark.read.parquet(f"{path}/index") if index is None else index
    # One row per file.
    parts = (spark.read.parquet(f"{path}/index").groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
             .withColumn("_before", F.sum("_tokens").over(Window.orderBy("part")) - F.col("_tokens")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)
        for batch in batches:
            for at in range(0, len(batch), RECORDS_AT_ONCE):
                rows, framed = batch.slice(at, RECORDS_AT_ONCE).to_pylist(), []
                for name, of_file in groupby(rows, lambda r: r["file"]):
                    with store.open_input_file(f"{folder}/{name}") as file:
                        for r in of_file:
                            file.seek(r["position"])
                            framed.append(file.read(r["size"]))
                found = [(r["doc_id"], r["start"], len(data) // r["width"], np.frombuffer(data, f"<u{r['width']}").astype("<u4").tobytes())
                         for r, data in zip(rows, unframe(framed), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], schema=_schema(
                    [["doc_id", "long"], ["start", "long"], ["n_tokens", "long"], ["ids", "binary"]]))

    placed = index.join(F.broadcast(parts.select("part", "_before")), "part").withColumn("start", F.col("first") + F.col("_before"))
    return (placed.select("doc_id", "file", "position", "size", "width", "start")
            .mapInArrow(fetch, "doc_id long, start long, n_tokens long, ids binary"))
