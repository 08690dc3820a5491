"""The tables of a dataset folder, read with their fixed schemas."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from jobscope.schemas import REQUESTS_SCHEMA
from jobscope.sources.feed import replay_feed_table
from jobscope.sources.tables import read_postings, read_skills, read_store, read_table


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_postings(spark, table_file(data_dir, "job_postings"))


def skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_skills(spark, table_file(data_dir, "job_skills"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_feed_table(spark, table_file(data_dir, "feed_messages"))


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_store(spark, table_file(data_dir, "posting_store"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_file(data_dir, "location_requests"), schema=REQUESTS_SCHEMA)


def dataset_id(data_dir: str) -> str:
    """A short stable name for a dataset folder, so its published tables do not mix with another's."""
    name = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(name.encode()).hexdigest()[:12]
