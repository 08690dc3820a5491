"""Likes and skips joined to the posting as it stood when the seeker saw it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.feed import accepted, classified_records, utc_day
from jobscope.operators.seekers import judgements

SHOWN = ["job_title", "company", "job_location", "search_country", "job_level", "job_type"]


def judged_postings_as_shown(events: DataFrame, feed: DataFrame, store: DataFrame, postings: DataFrame) -> DataFrame:
    """One row per judgement with the posting's fields at the time it was shown.

    A field has the value of the latest feed record, by (offset, partition, topic), among those
    with a timestamp up to then; else the store's from before the feed; else the
    greatest of the batch postings. Later records change nothing.

    Records and judgements of a link are sorted by time day by day. What earlier days left is
    added from one row per link and day, so a busy link is spread over its days.
    """
    judged = (judgements(events).withColumn("seen_at", F.least("shown_at", "ts"))
              .select("event_id", "user_id", "job_link", "action", "seen_at"))
    order = [F.col(c) for c in ("offset", "partition", "topic")]
    told = accepted(classified_records(feed)).select(
        "job_link", F.col("timestamp").alias("_time"),
        *[F.when(F.col("fields")[c].isNotNull(), F.struct(*order, F.col("fields")[c].alias("value"))).alias(c) for c in SHOWN])
    told = told.join(judged.select("job_link").distinct(), "job_link", "left_semi").withColumn("_day", utc_day("_time"))
    asked = judged.select("job_link", F.col("seen_at").alias("_time"), utc_day("seen_at").alias("_day"), F.struct("*").alias("event"))
    both = told.unionByName(asked, allowMissingColumns=True)
    # Of equal times the judgement comes last.
    so_far = Window.partitionBy("job_link", "_day").orderBy("_time", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    today = both.withColumns({c: F.max(c).over(so_far) for c in SHOWN}).filter(F.col("event").isNotNull())
    days = both.groupBy("job_link", "_day").agg(*[F.max(c).alias(c) for c in SHOWN])
    earlier = Window.partitionBy("job_link").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    left = days.select("job_link", "_day", *[F.max(c).over(earlier).alias(f"_earlier_{c}") for c in SHOWN])
    batch = postings.groupBy("job_link").agg(*[F.max(c).alias(f"_batch_{c}") for c in SHOWN])
    stored = store.select("job_link", *[F.col(c).alias(f"_store_{c}") for c in SHOWN])
    found = today.join(left, ["job_link", "_day"]).join(stored, "job_link", "left").join(batch, "job_link", "left")
    return found.select("event.*", *[F.coalesce(F.greatest(c, f"_earlier_{c}")["value"], f"_store_{c}", f"_batch_{c}").alias(c) for c in SHOWN])
