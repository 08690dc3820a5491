"""Postings to recommend to job seekers of a market segment.

A segment is a (search country, job level) pair, the two facts a seeker gives
when searching. Each skill gets a demand weight in the segment: the share of
the segment's postings that list it. An open posting scores the sum of the
weights of its cleaned skills, so postings asking for what the segment's
market asks for rank first; fresher postings (latest processing date after
live updates) break ties, then the link. Every step is a join or an
aggregation keyed by segment, skill or job_link, and the ranking is a top-k
per segment, so no step pairs postings with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import is_open, leading_date
from jobscope.operators.skills import normalized_mentions
from jobscope.operators.topk import top_k_per_group

SEGMENT = ["search_country", "job_level"]


def segment_skill_demand(postings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per segment and cleaned skill: postings listing it and its share of the segment's postings."""
    links = postings.filter(F.col("search_country").isNotNull() & F.col("job_level").isNotNull()) \
        .select(*SEGMENT, "job_link").distinct()
    sizes = links.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("segment_postings"))
    listed = links.join(mentions, "job_link").groupBy(*SEGMENT, "skill").agg(F.count(F.lit(1)).alias("postings"))
    return listed.join(sizes, SEGMENT).select(
        *SEGMENT, "skill", "postings", (F.col("postings") / F.col("segment_postings")).alias("weight"))


def recommend_postings(postings: DataFrame, skills: DataFrame, k: int = 10,
                       open_values: tuple[str, ...] = ("t", "true"), feedback: DataFrame | None = None,
                       feedback_weight: float = 0.5) -> DataFrame:
    """The ``k`` best open postings per segment with their score and matched skills.

    ``feedback`` (job_link, likes, skips), such as the captured like/skip
    counts, scales a posting's score by ``1 + feedback_weight * (likes - skips)
    / (likes + skips + 1)``: liked postings move up, skipped ones down, and a
    posting without feedback keeps its score.
    """
    mentions = normalized_mentions(skills)
    demand = segment_skill_demand(postings, mentions)
    candidates = (postings.filter(F.col("search_country").isNotNull() & F.col("job_level").isNotNull()
                                  & is_open("is_being_worked", open_values))
                  .groupBy(*SEGMENT, "job_link")
                  .agg(F.max("job_title").alias("job_title"), F.max("company").alias("company"),
                       F.max(leading_date("last_processed_time")).alias("last_processed_date")))
    ranked = (candidates.join(mentions, "job_link").join(demand, [*SEGMENT, "skill"])
              .groupBy(*SEGMENT, "job_link", "job_title", "company", "last_processed_date")
              .agg(F.sum("weight").alias("score"), F.count(F.lit(1)).alias("matched_skills")))
    if feedback is not None:
        votes = feedback.select("job_link", "likes", "skips")
        net = (F.col("likes") - F.col("skips")) / (F.col("likes") + F.col("skips") + F.lit(1))
        ranked = (ranked.join(votes, "job_link", "left")
                  .withColumn("score", F.col("score") * (F.lit(1.0) + F.lit(feedback_weight) * F.coalesce(net, F.lit(0.0))))
                  .drop("likes", "skips"))
    order = [F.desc("score"), F.desc_nulls_last("last_processed_date"), F.asc("job_link")]
    top = top_k_per_group(ranked, SEGMENT, order, k)
    return top.select(*SEGMENT, "job_link", "job_title", "company", "score", "matched_skills",
                      "last_processed_date")
