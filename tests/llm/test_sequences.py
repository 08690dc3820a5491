"""Token ids, records and packing: exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from jobscope.llm import packing, records
from jobscope.llm.tokens import PieceEncoder

TEXTS = ["", None, " ", "a  b", " x", "It's. Don't, x.\n\ny", "\0 a", "É. ü, İstanbul. K, ", "x\n  y", "a ,b . c", "word., next. Word",
         "1. a², b ½.", "ΣΑΣ. ΣΑΣ", "<|endoftext|> a. b", "long " * 30_000, "tab\t x   y"]


def file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k if k != 3 else None, t, "x") for k, t in enumerate(TEXTS + TEXTS[5:7])], "doc_id long, text string, start string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    encoder = PieceEncoder(file(name), memory=2000)
    for _ in range(2):
        for text, ids in zip(TEXTS, encoder.encode(pa.array(TEXTS)), strict=True):
            assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_are_remembered_without_marks():
    """Sentence ends and marks do not make new pieces of known words; the ids stay those of the whole text."""
    encoder = PieceEncoder(file("byte_bpe_50k.json"))
    texts = ["One two.\nOne two%%% one-two, (one) two", "two.One don't.\n\nOne two.\" one"]
    assert [i.tolist() for i in encoder.encode(pa.array(texts[:1]))] == [encoder.tokenizer.encode(texts[0]).ids]
    assert " two" in encoder.pieces.to_pylist() and not {" two.\nOne", " two%%%"} & set(encoder.pieces.to_pylist())
    assert [i.tolist() for i in encoder.encode(pa.array(texts))] == [encoder.tokenizer.encode(t).ids for t in texts]


def slow_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_and_frames():
    parts = [bytes(range(n % 256)) * (1 + n // 256) for n in (0, 1, 2, 3, 4, 5, 63, 64, 65, 200, 3000)]
    assert records.crc32c([b"123456789"]).tolist() == [0xE3069283]
    assert records.crc32c(parts).tolist() == [slow_crc32c(p) for p in parts]
    framed = records.frame(parts)
    assert records.unframe(framed) == parts
    framed[5] = framed[5][:-6] + b"!" + framed[5][-5:]
    with pytest.raises(ValueError):
        records.unframe(framed)


def test_records_come_back_in_order_of_doc_id(spark, docs, tmp_path):
    path, name = f"file://{tmp_path}/records", file("word_bpe_49k.json")
    index = records.write_token_records(docs, path, name, end_id=1)
    found = sorted(records.read_token_records(spark, path).collect(), key=lambda r: r["start"])
    encode = lambda t: PieceEncoder(name).tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in rows]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == [encode(r["text"]) for r in rows]
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()
    some = records.read_token_records(spark, path, index.filter("doc_id in (9, 2)").orderBy(index["doc_id"].desc())).collect()
    assert {r["doc_id"]: r["ids"] for r in some} == {r["doc_id"]: r["ids"] for r in found if r["doc_id"] in (9, 2)}
    assert records.write_token_records(docs.limit(0), f"file://{tmp_path}/none", name, end_id=1).count() == 0


def test_packing_loses_nothing_and_pads_one_sequence_per_partition(docs):
    name = file("byte_bpe_50k.json")
    rows = packing.pack_documents(docs.coalesce(1), name, end_id=0, size=64).collect()
    tokens = PieceEncoder(name).tokenizer
    whole = sorted(tuple(tokens.encode(r["text"] or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    assert sum(r["length"] for r in rows) == sum(map(len, whole))
    sequences = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1].tolist()
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 1
    long = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == 14)
    assert zlib.crc32(b"".join(i for _, i in long)) == zlib.crc32(np.array(tokens.encode(TEXTS[14]).ids + [0], "<u4").tobytes())


def test_packer_stays_small_when_rests_never_fit():
    packer = packing.Packer(100, max_open=20)
    for k in range(500):
        packer.add(k, np.full(60, k, np.uint32))
    assert packer.counts.sum() <= 20
    packer.close()
    assert sum(len(p[2]) for w in packer.full for p in w) == 30_000
    assert sorted(sum(len(p[2]) for p in w) for w in packer.full) == [100] * 300


def test_empty_table_packs_nothing(docs):
    assert packing.pack_documents(docs.limit(0), file("byte_bpe_50k.json"), end_id=0).count() == 0
