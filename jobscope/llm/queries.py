"""The corpus operators applied to the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (decontaminate, hard_negatives, html_text, language_id, line_dedup, neighbours, packing, quality, records, simhash,
                          sketch_groups, vector_codes)
from jobscope.plans.inputs import table_file
from jobscope.session import run_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, name))


def key_fold(folds: int):
    """Fold of a document: the CRC-32 of its doc_id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds; the fourth is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train_language_model(docs, docs.filter(key_fold(4) != 2))
    return (language_id.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (key_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"),
                    "score", "ambiguous"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four of five folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").filter(key_fold(5) != 0)
    model = quality.train_quality_model(docs, labels)
    return (quality.score_quality(docs, model)
            .select("doc_id", (key_fold(5) == 0).alias("held_out"), "score", "predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    found = simhash.near_duplicate_groups(read(spark, data_dir, "documents"), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_pages(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written as binary records and read back: place, count and checksum."""
    path = run_path(spark, "token-records")
    records.write_token_records(read(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return (records.read_token_records(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain at least 80% of the 5-word shingles of a benchmark item."""
    return decontaminate.find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of passages of 50 words or more."""
    return line_dedup.drop_repeated_lines(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose vec_id is divisible by 50."""
    return neighbours.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their 2-word shingles, and which document of each group is kept."""
    found = sketch_groups.similar_documents(read(spark, data_dir, "documents"), words=2, share=(80, 100))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def hard_negative_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every vector whose vec_id is divisible by 100, with every seventh label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes: the nearest entries of codebooks with 256 entries each."""
    return vector_codes.compress_vectors(read(spark, data_dir, "embeddings"))
