"""Packing of tokenised documents into training sequences of a fixed length.

A document longer than a sequence fills whole sequences first. Its rest is put
into one of the partly filled windows, or a new one, whichever keeps the sum of
the squared counts of windows per fill level least (the sum-of-squares rule).
That keeps all levels in use, so that most rests soon find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from jobscope.llm.text import in_small_batches, release_memory
from jobscope.llm.tokens import encoder_of

#: Finished windows that are returned at once, and bytes of text that are read at once: both lie in memory beside the open windows.
WINDOWS_OUT = 250
BATCH_BYTES = 1 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple  # doc_id, start, ids, doc_tokens


class Packer:
    """Windows by fill level; ``full`` holds finished windows as lists of pieces."""

    def __init__(self, size: int, max_open: int):
        self.size, self.max_open = size, max_open
        self.counts = np.zeros(size + 1, np.int64)
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.full: list[list[Piece]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            self.full.append([(doc_id, at, ids[at:at + self.size], len(ids))])
        if whole < len(ids):
            self._place((doc_id, whole, ids[whole:].copy(), len(ids)))

    def _place(self, piece: Piece) -> None:
        length = len(piece[2])
        # Growth of the sum of squares if the piece goes on a window of each level from 0, a new one.
        after = 2 * self.counts[length:] + 1
        after[-1] = 0
        leave = 1 - 2 * self.counts[:self.size + 1 - length]
        leave[0] = 0
        growth = after + leave
        growth[1:][self.counts[1:self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        level = int(len(growth) - 1 - growth[::-1].argmin())
        window = self.levels[level].pop() if level else []
        window.append(piece)
        self._keep(window, level, level + length)
        if self.counts.sum() > self.max_open:
            self.close(keep_last=True)

    def _keep(self, window: list[Piece], before: int, fill: int) -> None:
        if before:
            self.counts[before] -= 1
        if fill == self.size:
            self.full.append(window)
        else:
            self.levels[fill].append(window)
            self.counts[fill] += 1

    def close(self, keep_last: bool = False) -> None:
        """Finish the open windows: cut the emptiest up to fill the others, so that at most one stays short."""
        open_windows = [(level, w) for level, ws in enumerate(self.levels) for w in ws]
        self.counts[:] = 0
        self.levels = [[] for _ in range(self.size + 1)]
        first, last = 0, len(open_windows) - 1
        while first < last:
            (low, donor), (high, window) = open_windows[first], open_windows[last]
            doc_id, start, ids, total = donor.pop()
            cut = max(0, len(ids) - (self.size - high))
            window.append((doc_id, start + cut, ids[cut:], total))
            if cut:
                donor.append((doc_id, start, ids[:cut], total))
            moved = len(ids) - cut
            open_windows[first], open_windows[last] = (low - moved, donor), (high + moved, window)
            if high + moved == self.size:
                self.full.append(window)
                last -= 1
            if low == moved:
                first += 1
        if first == last and open_windows[first][1]:
            fill, window = open_windows[first]
            if keep_last:
                self._keep(window, 0, fill)
            else:
                self.full.append(window)


def _rows(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for k, window in enumerate(windows):
        offset = 0
        for doc_id, start, ids, total in window:
            for column, value in zip(columns, (doc_id, start, len(ids), ids.tobytes(), total, first_id + k, offset), strict=True):
                column.append(value)
            offset += len(ids)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                      ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, max_open: int = 4096) -> DataFrame:
    """One row per piece: which ids of a document lie where in which sequence of up to ``size`` ids.

    ``tokenizer`` is the path of a file of the tokenizers library on every
    machine. Each document gets ``end_id`` after its ids; a NULL text is
    empty, so it packs as that one id. ``ids`` holds the piece's ids as
    little-endian 32-bit numbers, ``start`` its place in the document,
    ``offset`` its place in the sequence. Every partition packs its own
    documents; only its last sequence may be short. Rows without doc_id and
    repeated rows are packed like others; other columns play no part.

    ``max_open`` bounds the memory of a task: so many windows of ``size`` ids may be partly
    filled. If rests never fit together and there are more, the emptiest are cut up to
    fill the others, which loses and pads nothing but cuts more documents. Prose of mixed
    lengths keeps about as many windows open as a sequence has ids, so its packing
    doesn't depend on the bound.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_of(tokenizer), Packer(size, max_open)
        next_id = TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                packer.add(doc_id, np.concatenate([ids, end]))
                if len(packer.full) >= WINDOWS_OUT:
                    yield _rows(packer.full, next_id)
                    next_id += len(packer.full)
                    packer.full = []
        packer.close()
        yield _rows(packer.full, next_id)
        del packer
        release_memory()

    return in_small_batches(docs, BATCH_BYTES).select("doc_id", "text").mapInArrow(pack, PIECES)
