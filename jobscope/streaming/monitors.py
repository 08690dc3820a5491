"""Running counts over the feed stream: volume per hour and rejects per reason.

Both are streaming aggregations over the de-duplicated records. Their state is
one row per hour or per reason, so the whole result is re-emitted in complete
mode after every micro-batch and published into that batch's own folder, once.
Nothing is dropped for lateness: a late record still counts in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobscope.functions.feed_json import with_reason
from jobscope.operators.feed import RECORD_KEY
from jobscope.sources.fs import latest_batch_dir
from jobscope.sources.tables import write_batch_once


def _records(feed: DataFrame, dedupe: bool) -> DataFrame:
    # A Kafka source delivers each offset once per checkpointed query; a folder
    # of record files may repeat records, which the state store then drops.
    return feed.dropDuplicates(RECORD_KEY) if dedupe else feed


def volume_by_hour_stream(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Streaming counts of distinct records, accepted and rejected, per UTC hour of record time."""
    classified = with_reason(_records(feed, dedupe)).select(
        F.window("timestamp", "1 hour").start.alias("window_start"),
        F.col("reason").isNull().alias("ok"))
    return classified.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("ok").alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"))


def rejects_by_reason_stream(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Streaming counts of distinct rejected records per reason."""
    reasons = with_reason(_records(feed, dedupe)).select("reason")
    return reasons.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))


def publish_running(agg: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation in complete mode, publishing each batch's full result to ``out_dir/batch_id=N``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{out_dir}/batch_id={batch_id}")

    return (agg.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def latest_published(spark, out_dir: str) -> DataFrame | None:
    """The result published by the last completed micro-batch, or None before the first."""
    last = latest_batch_dir(spark, out_dir)
    return spark.read.parquet(last) if last else None
