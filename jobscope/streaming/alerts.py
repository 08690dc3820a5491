"""Alerts to seekers when the live feed reports an open posting that fits them, at most one per posting.

A posting is alerted from the first micro-batch that announces it. Which seekers
fit depends on tables that don't stream, so a posting announced before has nothing new to say:
it is left out by its link, and no alert needs to be compared with earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobscope.functions import is_open
from jobscope.operators.feed import accepted, classify
from jobscope.operators.seekers import MARKET, asked_by_seekers
from jobscope.operators.similar_sets import most_similar
from jobscope.operators.skills import skill_sets
from jobscope.sources.fs import child_dirs
from jobscope.sources.tables import write_batch_once


def announced_links(records: DataFrame) -> DataFrame:
    """The links that accepted records report as open."""
    links = accepted(classify(records)).select("job_link", F.col("fields")["is_being_worked"].alias("_status"))
    return links.filter(is_open("_status", ("t", "true"))).select("job_link").distinct()


def alerts_for(links: DataFrame, profiles: DataFrame, judged: DataFrame, postings: DataFrame, skills: DataFrame,
               min_score: float = 0.2) -> DataFrame:
    """(user_id, job_link, score) of the seekers whose market and skills fit the links and who never judged them.

    The score is the number of skills in both sets divided by the number in either.
    """
    markets = (postings.join(links, "job_link", "left_semi").filter(F.col("search_country").isNotNull() & F.col("job_level").isNotNull())
               .select(*MARKET, "job_link").distinct())
    offered = (markets.join(skill_sets(skills.join(links, "job_link", "left_semi")).filter(F.size("skills") > 0), "job_link")
               .select(F.struct(*MARKET).alias("group"), "job_link", "skills"))
    return most_similar(asked_by_seekers(profiles, judged), offered, min_score).withColumnRenamed("id", "user_id")


def start_job_alerts(feed: DataFrame, root: str, profiles: DataFrame, judged: DataFrame, postings: DataFrame, skills: DataFrame,
                     trigger: dict | None = None, min_score: float = 0.2) -> StreamingQuery:
    """Write alerts to ``root``/alerts, one folder per micro-batch of the feed; a batch run again writes nothing twice."""
    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        links = announced_links(batch)
        earlier = [f"{root}/announced/{n}" for n in child_dirs(spark, f"{root}/announced") if int(n.split("=")[1]) < batch_id]
        if earlier:
            links = links.join(spark.read.parquet(*earlier), "job_link", "left_anti")
        write_batch_once(links, f"{root}/announced/batch_id={batch_id}")
        own = spark.read.parquet(f"{root}/announced/batch_id={batch_id}")
        write_batch_once(alerts_for(own, profiles, judged, postings, skills, min_score), f"{root}/alerts/batch_id={batch_id}")

    return (feed.writeStream.foreachBatch(alert).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
