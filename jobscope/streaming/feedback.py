"""Capture of seekers' likes and skips of shown postings, as a stream.

Each event is identified by ``event_id`` and counts once however often it is
delivered (state store de-duplication, as for the feed). Valid events are
appended per micro-batch; invalid ones go to a rejects folder with a reason.
Each batch also appends its per-posting counts of likes and skips, so a batch
writes work proportional to its own events; the running totals are the sum of
these deltas, aggregated when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from jobscope.sources.fs import latest_batch_dir
from jobscope.sources.tables import write_batch_once
from jobscope.streaming.live_views import Part, contributions

FEEDBACK_SCHEMA = StructType([
    StructField("event_id", LongType(), True),
    StructField("user_id", LongType(), True),
    StructField("job_link", StringType(), True),
    StructField("action", StringType(), True),
    StructField("shown_at", TimestampType(), True),
    StructField("ts", TimestampType(), True),
])

ACTIONS = ["like", "skip"]

def posting_feedback_part() -> Part:
    """Events, likes and skips per posting, as sums that a batch of new events corrects."""
    return Part(["job_link"], F.lit(True), {
        "n": F.lit(1),
        "likes": F.when(F.col("action") == "like", F.lit(1)).otherwise(F.lit(0)),
        "skips": F.when(F.col("action") == "skip", F.lit(1)).otherwise(F.lit(0)),
    })


def feedback_reason() -> F.Column:
    """Why an event cannot be used, or NULL."""
    return (F.when(F.col("event_id").isNull(), F.lit("missing_event_id"))
            .when(F.col("user_id").isNull(), F.lit("missing_user"))
            .when(F.col("job_link").isNull() | (F.col("job_link") == ""), F.lit("missing_job_link"))
            .when(F.col("action").isNull() | ~F.col("action").isin(ACTIONS), F.lit("unknown_action")))


def read_feedback(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Feedback events as a stream: a Kafka topic of JSON values, or a folder of event files."""
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", source).options(**(options or {})).load())
        return raw.select(F.from_json(F.col("value").cast("string"), FEEDBACK_SCHEMA).alias("e")).select("e.*")
    reader = spark.readStream.schema(FEEDBACK_SCHEMA).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def write_feedback_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append one micro-batch's events and per-posting counts to that batch's folders, once."""
    spark = batch.sparkSession
    classified = batch.withColumn("reason", feedback_reason()).persist()
    try:
        write_batch_once(classified.filter(F.col("reason").isNotNull()), f"{root}/rejects/batch_id={batch_id}")
        valid = classified.filter(F.col("reason").isNull()).drop("reason")
        write_batch_once(valid, f"{root}/events/batch_id={batch_id}")
        delta = contributions(spark.read.parquet(f"{root}/events/batch_id={batch_id}"), posting_feedback_part())
        write_batch_once(delta, f"{root}/counts/batch_id={batch_id}")
    finally:
        classified.unpersist()


def start_feedback_capture(events: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start capturing a stream of feedback events into ``root``."""
    return (events.dropDuplicates(["event_id"]).writeStream
            .foreachBatch(lambda df, batch_id: write_feedback_batch(df, batch_id, root))
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def posting_feedback(spark: SparkSession, root: str) -> DataFrame | None:
    """Likes, skips and like rate per posting: the per-batch counts summed, combined map-side."""
    if latest_batch_dir(spark, f"{root}/counts") is None:
        return None
    totals = (spark.read.parquet(f"{root}/counts").groupBy("job_link")
              .agg(F.sum("n").alias("n"), F.sum("likes").alias("likes"), F.sum("skips").alias("skips")))
    return totals.select("job_link", "likes", "skips", (F.col("likes") / F.col("n")).alias("like_rate"))
