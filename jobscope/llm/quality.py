"""Text quality from supervised subword embeddings.

Words, word pairs and character n-grams are hashed into buckets with a learnt
vector each. A text is the mean of its vectors, and a softmax layer turns that
into the probability of good quality. Both are trained by plain stochastic
gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import byte_blocks, byte_grams, in_small_batches, labelled_sample, span_hashes, sums_by_text, word_spans

BUCKET_BITS = 17
CHAR_SIZES = (3, 4)
DIMENSIONS = 8


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of a block's words, word pairs and character n-grams, each with the texts' bounds."""
    starts, ends, word_bounds = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    # The difference names a pair of neighbours and is the same for every word that repeats itself.
    pairs = words.copy()
    pairs[:-1] -= words[1:]
    for hashes in (words, pairs):
        yield ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BUCKET_BITS)
               ).astype(np.int32), word_bounds
    for grams in byte_grams(data, bounds, CHAR_SIZES, BUCKET_BITS):
        yield grams, bounds


@dataclass
class QualityModel:
    """``margin`` holds each bucket's vector times the difference of the two output rows.

    The mean and the output layer are linear, so a text's logit is the mean
    of these numbers plus the bias.
    """

    margin: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        found = []
        for data, bounds in byte_blocks(texts):
            total, count = 0.0, 0
            for buckets, at in features(data, bounds):
                total = total + sums_by_text(self.margin[buckets], at)
                count = count + np.diff(at)
            found.append(total / np.maximum(1, count))
        logits = np.concatenate(found) + self.bias if found else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def learn_quality(sample: list[tuple[str, int]], epochs: int = 4, rate: float = 20.0, seed: int = 7) -> QualityModel:
    """Train vectors and softmax layer on (text, 0 or 1) pairs; the rate falls linearly to zero."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    rows = []
    for text, label in sample:
        found = [b for data, bounds in byte_blocks(pa.array([text], pa.string())) for b, _ in features(data, bounds)]
        buckets, counts = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
        if len(buckets):
            rows.append((buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32), int(label)))
    steps, done = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            buckets, share, label = rows[k]
            hidden = share @ vectors[buckets]
            odds = hidden @ output + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[label] -= 1
            step = rate * (1 - done / steps)
            back = output @ error
            output -= min(step, 1.0) * np.outer(hidden, error)
            bias -= 0.01 * error
            vectors[buckets] -= step * share[:, None] * back
            done += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality; NULL counts as an empty text."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts), pa.float64())

    return F.arrow_udf(score, "double")(text)


def train_quality_model(docs: DataFrame, labelled: DataFrame, sample_rows: int = 4000,
                        max_chars: int = 20_000) -> QualityModel:
    """Learn from at most ``sample_rows`` texts of up to ``max_chars`` characters, as many of either quality.

    ``labelled`` holds the doc_id and quality (0 or 1) of the rows that may be
    learnt from. Without any, every text scores 0.5.
    """
    rows = labelled.filter(F.col("quality").isin(0, 1))
    return learn_quality(labelled_sample(docs, rows, "quality", sample_rows, max_chars))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with columns score and predicted (1 from ``threshold`` on).

    Columns of ``docs`` with those names are replaced. Every row is returned,
    repeated ones too; an empty table gives an empty result.
    """
    return (in_small_batches(docs).withColumn("score", quality_of(F.col("text"), model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
