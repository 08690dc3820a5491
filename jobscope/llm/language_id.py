"""Language identification with error-correcting output codes.

Every language gets a codeword, a row of a Hadamard matrix, so that any two
codewords differ in half of their bits. One binary n-gram classifier per bit
tells texts of the languages with that bit from the others. A text's language
is the codeword with the least weighted loss against the classifiers' margins;
reliable bits weigh more, so that some wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import byte_blocks, byte_grams, in_small_batches, labelled_sample, sums_by_text, text_slices

UNKNOWN = "und"
GRAM_SIZES = (1, 2, 3, 4)
BUCKET_BITS = 16
RESULT = "struct<language string, score double, ambiguous boolean>"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits
    scale: np.ndarray  # what brings a bit's margins to about -1 and 1
    trust: np.ndarray  # weight of a bit's loss

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean log-odds of each text's n-grams, for every bit."""
        found = []
        for data, bounds in (b for part in text_slices(texts) for b in byte_blocks(pc.utf8_lower(part))):
            total = sum(sums_by_text(self.weights[g], bounds) for g in byte_grams(data, bounds, GRAM_SIZES, BUCKET_BITS))
            found.append(total / np.maximum(1, np.diff(bounds))[:, None])
        return np.concatenate(found) if found else np.zeros((0, self.codes.shape[1]))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """The probability of every language, from the loss of its codeword."""
        agree = (margins * self.scale)[:, None, :] * self.codes[None]
        loss = (self.trust * np.logaddexp(0, -4 * agree)).sum(axis=2)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(count: int) -> np.ndarray:
    """``count`` rows of a Hadamard matrix without its constant column."""
    matrix = np.ones((1, 1))
    while len(matrix) < max(count, 4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return np.hstack([matrix, np.roll(matrix, 1, axis=0)])[:count, 1:] if count == 1 else matrix[:count, 1:]


def learn_languages(sample: list[tuple[str, str]]) -> LanguageModel:
    """Classifiers for all languages of the sampled (text, language) pairs."""
    languages = sorted({lang for _, lang in sample})
    codes = codewords(len(languages))
    # Columns that give all languages the same bit separate nothing.
    codes = codes[:, np.abs(codes.sum(axis=0)) < len(languages)] if len(languages) > 1 else codes
    counts = np.ones((len(languages), 1 << BUCKET_BITS))
    for k, lang in enumerate(languages):
        for data, bounds in byte_blocks(pc.utf8_lower(pa.array([t for t, x in sample if x == lang], pa.string()))):
            for grams in byte_grams(data, bounds, GRAM_SIZES, BUCKET_BITS):
                counts[k] += np.bincount(grams, minlength=1 << BUCKET_BITS)
    share = counts / counts.sum(axis=1, keepdims=True)
    ones = codes > 0
    mean = lambda side: (side.T @ share) / np.maximum(1, side.sum(axis=0))[:, None]
    weights = (np.log(mean(ones) + 1e-9) - np.log(mean(~ones) + 1e-9)).T.astype(np.float32)
    weights[0] = 0
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape[1]), np.ones(codes.shape[1]))
    margins = model.margins(pa.array([t for t, _ in sample], pa.string()))
    truth = codes[[languages.index(x) for _, x in sample]]
    model.scale = 1 / np.maximum(1e-6, np.abs(margins).mean(axis=0))
    model.trust = np.clip(2 * (np.sign(margins) == truth).mean(axis=0) - 1, 0.05, 1)
    return model


def language_of(text: Column, model: LanguageModel, min_score: float = 0.6) -> Column:
    """Struct of the text's language, its probability and whether the decision is ambiguous.

    NULL and texts without a letter are ``und`` with score 0 and not ambiguous.
    A language whose probability stays under ``min_score`` is returned but
    flagged: another codeword is about as near.
    """
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.fill_null("")
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            odds = model.decode(model.margins(texts))
            best = odds.argmax(axis=1) if len(odds) else np.zeros(0, int)
            score = np.where(letters, odds[np.arange(len(odds)), best], 0.0)
            names = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(letters & (score < min_score))],
                ["language", "score", "ambiguous"])

    return F.arrow_udf(predict, RESULT)(text)


def train_language_model(docs: DataFrame, labelled: DataFrame, sample_rows: int = 2000,
                         max_chars: int = 20_000) -> LanguageModel:
    """Learn from at most ``sample_rows`` texts of up to ``max_chars`` characters.

    ``labelled`` holds the doc_id and lang of the rows that may be learnt
    from; as many texts are taken of each language. Without any, every text
    gets ``und``.
    """
    sample = labelled_sample(in_small_batches(docs), labelled, "lang", sample_rows, max_chars)
    return learn_languages(sample or [("", UNKNOWN)])


def identify_languages(docs: DataFrame, model: LanguageModel, min_score: float = 0.6) -> DataFrame:
    """``docs`` with columns language, score and ambiguous (see :func:`language_of`).

    Columns of ``docs`` with those names are replaced. Every row is returned,
    repeated ones too; an empty table gives an empty result.
    """
    found = in_small_batches(docs).select(F.struct("*").alias("row"), language_of(F.col("text"), model, min_score).alias("found"))
    row = F.col("row")
    for name in ("language", "score", "ambiguous"):
        row = row.withField(name, F.col(f"found.{name}"))
    return found.select(row.alias("row")).select("row.*")
