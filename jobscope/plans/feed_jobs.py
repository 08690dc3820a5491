"""Batch jobs over the feed table, the postings store and the batch-plus-live view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import feed as feed_ops
from jobscope.operators import geo, recommend, skills, store as store_ops
from jobscope.plans import inputs
from jobscope.session import run_path
from jobscope.sources.feed import write_feed


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed records as typed posting updates keyed by the payload job_link."""
    return feed_ops.parse_feed(inputs.feed(spark, data_dir))


def posting_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell per non-null field of every accepted feed record."""
    return feed_ops.posting_cells(inputs.feed(spark, data_dir))


def latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job link of the feed alone, the latest non-null value of every field."""
    return feed_ops.latest_postings(inputs.feed(spark, data_dir))


def replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed from its earliest offsets, one row per distinct record."""
    return feed_ops.replay_feed(inputs.feed(spark, data_dir))


def feed_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records whose message key is missing or differs from the payload job_link."""
    return feed_ops.feed_key_mismatch(inputs.feed(spark, data_dir))


def posting_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting the periods in which the live feed reported it open or closed."""
    return feed_ops.posting_status_periods(inputs.feed(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level field the feed sends: how often non-null, null or empty, and when first seen."""
    return feed_ops.feed_schema_drift(inputs.feed(spark, data_dir))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed partition: deliveries, records, redeliveries, offset range, accepted and rejected."""
    return feed_ops.feed_delivery_audit(inputs.feed(spark, data_dir))


def daily_live_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: accepted updates, postings updated and postings first seen in the feed."""
    return feed_ops.daily_live_activity(inputs.feed(spark, data_dir))


def publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages from the postings, written as record files; returns the messages written."""
    path = run_path(spark, inputs.dataset_id(data_dir), "published_feed")
    write_feed(feed_ops.publish_feed(inputs.postings(spark, data_dir)), path)
    return spark.read.parquet(path).select("key", "value")


def upsert_posting_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store merged with the replayed feed, written to a new version beside the old one."""
    merged = store_ops.upsert_posting_store(inputs.store(spark, data_dir), inputs.feed(spark, data_dir))
    path = run_path(spark, inputs.dataset_id(data_dir), "posting_store")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    # The live store is written once and read by both branches of the overlay.
    return store_ops.current_postings(inputs.postings(spark, data_dir), upsert_posting_store(spark, data_dir))


def current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch postings overlaid per field by the live store after the feed, plus live-only postings."""
    return _current(spark, data_dir)


def live_location_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location heat map over batch plus live postings."""
    return geo.location_stats(_current(spark, data_dir))


def live_country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country features over batch plus live postings; live flags 'true' count as open."""
    return geo.country_stats(_current(spark, data_dir), open_values=("t", "true"))


def live_top_skills_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five skills per level, levels taken from batch plus live postings."""
    counts = skills.mention_counts(_current(spark, data_dir), inputs.skills(spark, data_dir), "job_level")
    return skills.with_table_id(skills.top_skills(counts, "job_level"))


def live_posting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting the feed touched: known to batch or store, fields set, updates."""
    return store_ops.live_posting_changes(inputs.feed(spark, data_dir), inputs.postings(spark, data_dir),
                                          inputs.store(spark, data_dir))



def recommend_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top open postings per (search country, job level) over batch plus live postings."""
    return recommend.recommend_postings(_current(spark, data_dir), inputs.skills(spark, data_dir))
