"""Removal of passages that repeat earlier ones, line by line.

The corpus is a sequence of line IDs (hashes of the lines; blank lines don't
count). A suffix array over it is built by prefix doubling: suffixes ranked by
their first 2^k lines give, in pairs, the ranks by 2^(k+1) lines. Suffixes that
agree in their first n lines are an interval of the array with a longest common
prefix of n or more, and the rank of their first 2^k lines together with that
of their last 2^k of n lines names the interval. Every interval as long as the
shortest repeat that counts keeps its first place in the corpus; the others are
later copies. A longer repeated run is the union of such places, so all of its
lines go. As no place needs more lines than the least number of words, the
doubling ends after a few rounds whatever the size of the corpus, and lines that
occur once take no part in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import in_small_batches, release_memory

LINE = "doc long, copy long, line long, rank long, ahead int, back int"
PLACE = ["doc", "copy", "line"]
#: Stands for a NULL doc_id.
NO_ID = -(1 << 63)


def _runs(words: np.ndarray, least: int) -> np.ndarray:
    """From every line the number of lines that hold ``least`` words; 0 if too few follow."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + least)
    return np.where(ends < len(total), ends - np.arange(len(words)), 0)


def line_sequence(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line that isn't blank: place, ID, and how many lines from or up to it hold ``min_words`` words."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, copy, text in zip(*(batch[c].to_pylist() for c in ("doc", "copy", "text")), strict=True):
                own = [x for x in (text or "").split("\n") if x and not x.isspace()]
                if own:
                    ids = np.fromiter((xxhash.xxh64_intdigest(x.strip()) for x in own), np.uint64, len(own)).view(np.int64)
                    words = np.fromiter((len(x.split()) for x in own), np.int64, len(own))
                    parts.append((np.full(len(own), doc), np.full(len(own), copy), np.arange(len(own)), ids,
                                  _runs(words, min_words).astype(np.int32), _runs(words[::-1], min_words)[::-1].astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)],
                                                 ["doc", "copy", "line", "rank", "ahead", "back"])
            del parts
            release_memory()

    return in_small_batches(docs).select(*_keys(), "text").mapInArrow(lines, LINE)


def _keys():
    return F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("copy")


def _later(places: DataFrame, name: list[str]) -> DataFrame:
    """The places whose name occurs at an earlier place too."""
    firsts = places.groupBy(name).agg(F.min(F.struct(PLACE)).alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    return places.join(firsts, name).filter(F.struct(PLACE) > F.col("_first")).select(*PLACE, "lines")


def repeated_runs(lines: DataFrame) -> DataFrame:
    """Places (doc, copy, line, lines) of runs that occur earlier in the corpus; they may overlap.

    ``lines`` is the result of :func:`line_sequence`.
    """
    common = lines.groupBy("rank").count().filter("count > 1").select("rank")
    ranked = lines.join(common, "rank").distinct().checkpoint()
    # Each run that is just long enough, once from its first and once from its last line.
    runs = (ranked.filter("ahead > 0").select(*PLACE, F.col("ahead").alias("lines"))
            .union(ranked.filter("back > 0").select("doc", "copy", F.expr("line - back + 1"), "back")).distinct().checkpoint())
    longest = runs.agg(F.max("lines")).first()[0] or 0
    found, size = None, 1
    while size <= longest:
        now = runs.filter((F.col("lines") >= size) & (F.col("lines") < 2 * size))
        ranks = ranked.select(*PLACE, "rank")
        named = now.join(ranks, PLACE).withColumn("_last", F.col("line") + F.col("lines") - size)
        if size > 1:
            named = named.join(ranks.select("doc", "copy", F.col("line").alias("_last"), F.col("rank").alias("_end")),
                               ["doc", "copy", "_last"])
        later = _later(named, ["lines", "rank"] + ["_end"] * (size > 1))
        found = later if found is None else found.union(later)
        size *= 2
        if size <= longest:
            following = ranks.select("doc", "copy", (F.col("line") - size // 2).alias("line"), F.col("rank").alias("_next"))
            pairs = ranks.join(following, PLACE).checkpoint()
            order = (pairs.groupBy("rank", "_next").count().filter("count > 1").orderBy("rank", "_next")
                     .select("rank", "_next", F.monotonically_increasing_id().alias("_rank")).checkpoint())
            ranked = pairs.join(order, ["rank", "_next"]).select(*PLACE, F.col("_rank").alias("rank")).checkpoint()
    return runs.limit(0) if found is None else found


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the lines of later copies of passages, and the number of lines gone in ``removed_lines``.

    A passage is a run of whole lines with at least ``min_words`` words that
    occurs before, in order of doc_id and line, white space at the ends of
    lines aside. Its first occurrence stays, and so do blank lines. A text all of
    whose lines are copies becomes empty; NULL stays NULL. Rows without doc_id
    come first. Rows equal in doc_id and text count as one document and get the
    same result. A column removed_lines of ``docs`` is replaced; others stay.
    """
    copies = (repeated_runs(line_sequence(docs, min_words)).groupBy("doc", "copy")
              .agg(F.collect_set(F.struct("line", "lines")).alias("_runs")))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            kept, gone = [], []
            for text, own in zip(texts, runs, strict=True):
                text, own = text.as_py(), own.as_py()
                gone.append(0)
                if own:
                    lines = text.split("\n")
                    full = [k for k, x in enumerate(lines) if x and not x.isspace()]
                    change = np.zeros(len(full) + 1, int)
                    np.add.at(change, [r["line"] for r in own], 1)
                    np.add.at(change, [r["line"] + r["lines"] for r in own], -1)
                    out = {k for k, n in zip(full, np.cumsum(change), strict=False) if n}
                    text = "\n".join(x for k, x in enumerate(lines) if k not in out)
                    gone[-1] = len(out)
                kept.append(text)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(gone, pa.int64())], ["text", "removed"])

    # The row travels as one column, so that no name in it can clash with those of the join.
    found = (docs.select(*_keys(), F.struct("*").alias("row")).join(copies, ["doc", "copy"], "left")
             .withColumn("cut", F.arrow_udf(cut, "struct<text: string, removed: long>")("row.text", "_runs")))
    return (found.select(F.col("row").withField("text", F.col("cut.text")).withField("removed_lines", F.col("cut.removed")).alias("row"))
            .select("row.*"))
