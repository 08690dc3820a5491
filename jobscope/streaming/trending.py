"""The postings that most seekers liked over the last days, kept current while feedback streams in.

A like counts in the window of its own day and of the days after it. For every
day, seeker and posting the latest judgement of that day is enough to
know the latest of any window. Each micro-batch adds those of its own events; the ranking reads
them for the days that the batch touches and takes the other days from the one before.
Late events count in all their windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobscope.operators.feed import utc_day
from jobscope.operators.seekers import LIKE, SKIP
from jobscope.sources.fs import latest_batch_dir
from jobscope.sources.tables import write_batch_once

DAY = ["day", "user_id", "job_link"]


def daily_judgements(events: DataFrame) -> DataFrame:
    """Per UTC day, seeker and posting the latest like or skip, by (ts, event_id). Redelivered events change nothing."""
    return (events.filter(F.col("action").isin(LIKE, SKIP)).groupBy(utc_day("ts").alias("day"), "user_id", "job_link")
            .agg(F.max(F.struct("ts", "event_id", "action")).alias("last")))


def trending_on(days: DataFrame, judgements: DataFrame, window_days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` postings that most seekers like in the window that ends on each of the ``days``."""
    ends = F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
    latest = (judgements.select("user_id", "job_link", "last", ends.alias("day")).join(days, "day", "left_semi")
              .groupBy(*DAY).agg(F.max("last")["action"].alias("action")))
    likes = latest.filter(F.col("action") == LIKE).groupBy("day", "job_link").agg(F.count("*").alias("likes"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("likes"), "job_link"))
    return likes.withColumn("rank", place).filter(F.col("rank") <= k).select("day", "rank", "job_link", "likes")


def refresh_trending(batch: DataFrame, batch_id: int, root: str, window_days: int = 7, k: int = 10) -> None:
    """Add a micro-batch's judgements and write the ranking after it; run again, it writes the same."""
    spark = batch.sparkSession
    write_batch_once(daily_judgements(batch), f"{root}/judgements/batch_id={batch_id}")
    # Folders of later batches can't exist yet, so all judgements are those up to this batch.
    every = spark.read.parquet(f"{root}/judgements")
    own = spark.read.parquet(f"{root}/judgements/batch_id={batch_id}").select("day").distinct()
    days = own.select(F.explode(F.sequence("day", F.date_add("day", window_days - 1))).alias("day")).distinct()
    ranking = trending_on(days, every, window_days, k)
    earlier = latest_trending(spark, root, before=batch_id)
    if earlier is not None:
        ranking = ranking.union(earlier.join(days, "day", "left_anti"))
    write_batch_once(ranking, f"{root}/ranking/batch_id={batch_id}")


def latest_trending(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The ranking after the last completed batch, or after the one before ``before``."""
    path = latest_batch_dir(spark, f"{root}/ranking") if before is None else f"{root}/ranking/batch_id={before - 1}" if before else None
    return spark.read.parquet(path).select("day", "rank", "job_link", "likes") if path else None


def start_trending(events: DataFrame, root: str, trigger: dict | None = None, window_days: int = 7, k: int = 10) -> StreamingQuery:
    """Keep the ranking under ``root`` current from a stream of feedback events."""
    return (events.writeStream.foreachBatch(lambda batch, batch_id: refresh_trending(batch, batch_id, root, window_days, k))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or {"processingTime": "30 seconds"})).start())
