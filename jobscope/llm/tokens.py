"""Token ids of whole texts, each distinct word encoded once per worker.

A byte-pair tokenizer never merges across a space, so a text's ids are those of
its space-separated pieces. Most pieces recur. They are encoded by the
tokenizers library when first seen and looked up from then on.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobscope.llm.text import release_memory, span_hashes

BLOCK_BYTES = 8 << 20
#: Starts a piece that follows the one before it without a space.
GLUE = "\0"
PROBES = ["The", "hello", "Überraschung", "naïve", "язык", "zażółć"]
MARK_PROBES = [".", ",", ".,", "%%%", "-", "!!", "(", ").", ".\n", "$$$\n"]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
#: A letter, ASCII marks that may end a sentence or a word, at most one line break, and a letter or space. Apostrophes may belong to a word.
MARKS = r"(\pL)([!-&(-/]+\n?)([\pL ])"


def _strings(pieces: pa.Array) -> list[str]:
    """Pieces without ``GLUE`` as Python strings, which takes a fraction of the time if they are cut from one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces), GLUE)[0].as_py().split(GLUE)


def _hashes(pieces: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return span_hashes(data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0])


class PieceEncoder:
    """Encodes Arrow string arrays with the tokenizer in a file of the tokenizers library.

    ``memory`` bounds the bytes of remembered pieces; beyond it they are forgotten.
    """

    def __init__(self, path: str, memory: int = 64 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.memory = Tokenizer.from_file(path), memory
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        #: Whether a space before a word is part of the word's tokens or dropped.
        self.keeps_space = ids("a b") != ids("a") + ids("b")
        self.ignores_case = ids("THE Word") == ids("the word")
        #: Whether the byte-pair model alone gives the tokens of a word of letters, which saves most of the time.
        self.bare_words = all(self._word(w) == ids(w) for p in PROBES for w in (p, " " + p))
        #: Whether marks after a letter always begin a token, and so does a letter after them.
        self.cuts_marks = all(ids(f"word{m}{n}") == ids("word") + ids(m) + ids(n) for m in MARK_PROBES for n in ("A", "b" if "\n" in m else " b"))
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids, self.bounds = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int32)
        #: Hashes of the pieces in ascending order, and the place of each piece.
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _word(self, piece: str) -> list[int] | None:
        """Ids of letters with or without a space before them; None for any other piece."""
        if self.tokenizer.normalizer:
            piece = piece.lower() if piece.isascii() else self.tokenizer.normalizer.normalize_str(piece)
        if not self.keeps_space:
            piece = piece.lstrip(" ")
        if not piece[piece[:1] == " ":].isalpha():
            return None
        letters = piece.replace(" ", BYTE_LETTERS[32]) if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.tokenizer.model.tokenize(letters)]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._word(t) if self.bare_words else None for t in texts]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, encoded in zip(others, self.tokenizer.encode_batch_fast([texts[k] for k in others], add_special_tokens=False), strict=True):
            found[k] = encoded.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Places of the pieces among the remembered ones, after adding the new ones."""
        if sum(a.nbytes for a in (self.pieces, self.ids, self.bounds, self.hashes, self.places)) > self.memory:
            self._forget()
        hashes, at, known = _hashes(pieces), np.zeros(len(pieces), np.int32), np.zeros(len(pieces), bool)
        if len(self.pieces):
            near = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            at = self.places[near]
            known = pc.equal(self.pieces.take(pa.array(at)), pieces).to_numpy(zero_copy_only=False)
        new = np.flatnonzero(~known)
        if len(new):
            added, first = pieces.take(pa.array(new)), len(self.pieces)
            ids, sizes = self._encode(_strings(added))
            self.pieces = pa.concat_arrays([self.pieces, added])
            self.ids = np.concatenate([self.ids, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int32)])
            at[new] = np.arange(first, first + len(new))
            order = np.argsort(hashes[new])
            where = np.searchsorted(self.hashes, hashes[new][order])
            self.hashes, self.places = np.insert(self.hashes, where, hashes[new][order]), np.insert(self.places, where, at[new][order])
        return at

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text as 32-bit numbers; NULL counts as an empty text."""
        texts = texts.cast(pa.string()).fill_null("")
        whole = pc.match_substring(texts, GLUE)
        if self.keeps_space:
            # Runs of spaces have tokens of their own, so these texts are encoded whole.
            whole = pc.or_(whole, pc.or_(pc.match_substring(texts, "  "), pc.ends_with(texts, " ")))
        found: list = [None] * len(texts)
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[k] = self._encode([texts[int(k)].as_py()])[0]
        easy = np.flatnonzero(~whole.to_numpy(zero_copy_only=False))
        lengths = np.cumsum(pc.binary_length(texts.take(pa.array(easy))).to_numpy(zero_copy_only=False))
        for part in np.split(easy, np.flatnonzero(np.diff(lengths // BLOCK_BYTES)) + 1):
            if len(part):
                for k, ids in zip(part, self._encode_pieces(texts.take(pa.array(part))), strict=True):
                    found[k] = ids
        release_memory()
        return found

    def _encode_pieces(self, texts: pa.Array) -> list[np.ndarray]:
        if self.ignores_case:
            texts = pc.ascii_lower(texts)
        if self.cuts_marks:
            texts = pc.replace_substring_regex(texts, MARKS, rf"\1 {GLUE}\2 {GLUE}\3")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words, at = coded.dictionary, coded.indices.to_numpy().copy()
        starts = split.offsets.to_numpy() - split.offsets[0].as_py()
        if self.keeps_space:
            firsts, place = np.unique(at[starts[:-1]], return_inverse=True)
            at[starts[:-1]] = len(words) + place
            words = pa.concat_arrays([pc.binary_join_element_wise(" ", words, ""), words.take(pa.array(firsts))])
            words = pc.replace_substring(words, " " + GLUE, "")
        at = self._look_up(pc.replace_substring(words, GLUE, ""))[at]
        sizes = np.diff(self.bounds)[at]
        ends = np.cumsum(sizes, dtype=np.int32)
        ids = self.ids[np.repeat(self.bounds[at] - (ends - sizes), sizes) + np.arange(ends[-1], dtype=np.int32)]
        return np.split(ids, np.concatenate([[0], ends])[starts[1:-1]])


@cache
def encoder_of(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept from one task to the next."""
    return PieceEncoder(path)
