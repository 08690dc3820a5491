"""From raw documents to packed training sequences.

Stages, in order: language identification, removal of repeated passages,
near-duplicate removal, benchmark decontamination and packing. Each stage is
written as Parquet before the next one reads it, so a lost executor costs no
earlier stage.

No stage needs doc_id to be there or to be unique, and columns of other names pass
through all but the last. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import decontaminate, language_id, line_dedup, packing, simhash
from jobscope.llm.queries import read, tokenizer_file
from jobscope.session import run_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the known languages; NULL texts, texts without letters and undecided ones go.

    Repeated rows stay. If no row has a language, none is known and all go.
    """
    model = language_id.train_language_model(docs, docs)
    found = docs.select(F.struct("*").alias("row"), language_id.language_of(F.col("text"), model).alias("found"))
    return found.filter((F.col("found.language") != language_id.UNKNOWN) & ~F.col("found.ambiguous")).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of passages; those of which nothing else remains go.

    Rows equal in doc_id and text lose the same lines. Their n_chars follows; a column removed_lines is lost.
    """
    left = line_dedup.drop_repeated_lines(docs)
    return (left.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).drop("removed_lines")
            .withColumn("n_chars", F.length("text").cast("long")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of every group of near-duplicates; rows without doc_id stay.

    Texts that share a doc_id are told apart. Of rows equal in doc_id and text one stays.
    """
    groups = simhash.near_duplicate_groups(docs, words=3, max_bits=2)
    first = (groups.filter(F.col("doc_id").isNotNull()).groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    kept = rows.join(first, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return kept.union(rows.filter(F.col("doc_id").isNull())).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; NULL texts and repeated rows stay."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024; a NULL text counts as empty, repeated rows are packed each."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeats),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs, folder = read(spark, sf_dir, "documents"), run_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
