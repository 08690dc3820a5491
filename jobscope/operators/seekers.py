"""Job seekers: what they liked, which postings fit their profile and which skills they lack.

A market is a (search country, job level) pair; a seeker looks at the postings
of their own market. Skills are compared trimmed of spaces and in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import is_open
from jobscope.operators.similar_sets import most_similar
from jobscope.operators.skills import skill_sets

MARKET = ["search_country", "job_level"]
LIKE, SKIP = "like", "skip"
#: Likes of one seeker that a task pairs with the others.
LIKES_AT_ONCE = 1000
#: How many of a seeker's rarest skills lead to the postings that bound their best scores.
RAREST = 3


def judgements(events: DataFrame) -> DataFrame:
    """The events that are a like or a skip, each delivered event once."""
    return events.filter(F.col("action").isin(LIKE, SKIP)).dropDuplicates(["event_id"])


def liked_postings(events: DataFrame) -> DataFrame:
    """(user_id, job_link) of every posting whose latest judgement by the seeker is a like."""
    latest = (events.filter(F.col("action").isin(LIKE, SKIP)).groupBy("user_id", "job_link")
              .agg(F.max(F.struct("ts", "event_id", "action"))["action"].alias("action")))
    return latest.filter(F.col("action") == LIKE).select("user_id", "job_link")


def _ranked(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col("rank") <= k)


def also_liked(events: DataFrame, k: int = 5) -> DataFrame:
    """Per posting the ``k`` others that most of the seekers who like it like too.

    Seekers who like a single posting link nothing and are left out before the
    join. The join gives one row per seeker and pair of their likes. The likes of a very
    active seeker are dealt to parts, each of which meets all of them in a task of its
    own, where the pairs are counted before they are exchanged.
    """
    likes = liked_postings(events)
    several = (likes.groupBy("user_id").count().filter("count > 1")
               .select("user_id", F.ceil(F.col("count") / LIKES_AT_ONCE).alias("_parts")))
    likes = likes.join(several, "user_id")
    others = likes.select("user_id", F.col("job_link").alias("other_job_link"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    likes = likes.withColumn("_part", F.pmod(F.xxhash64("job_link"), F.col("_parts")))
    shared = (likes.join(others, ["user_id", "_part"]).filter(F.col("job_link") != F.col("other_job_link"))
              .groupBy("job_link", "other_job_link").agg(F.count("*").alias("shared_likes")))
    return (_ranked(shared, "job_link", [F.desc("shared_likes"), F.asc("other_job_link")], k)
            .select("job_link", "rank", "other_job_link", "shared_likes"))


def profile_skills(profiles: DataFrame) -> DataFrame:
    """``profiles`` with their cleaned skill set in ``skills``; empty for a NULL list."""
    cleaned = F.transform("skills", lambda s: F.lower(F.btrim(s, F.lit(" "))))
    kept = F.array_distinct(F.filter(cleaned, lambda s: s.isNotNull() & (s != "")))
    return profiles.select("user_id", *MARKET, F.coalesce(kept, F.array().cast("array<string>")).alias("skills")).distinct()


def _market_links(postings: DataFrame, open_values: tuple[str, ...]) -> DataFrame:
    return (postings.filter(F.col("search_country").isNotNull() & F.col("job_level").isNotNull()
                            & is_open("is_being_worked", open_values))
            .select(*MARKET, "job_link").distinct())


def fitting_postings(seekers: DataFrame, listed: DataFrame, first: int | None = None) -> DataFrame:
    """Pairs of a seeker and a posting of their market whose skill sets may reach the similarity ``least`` of the seeker.

    ``seekers`` and ``listed`` have their skills in the same order, rarest first. Sets that are
    similar enough share one of the seeker's first skills, and after the first one that they
    share, both must have enough left. So common skills, which come last, bring few pairs
    together. ``first`` looks only for postings that list one of so many first skills.
    """
    size = F.size("skills")
    tried = size - F.ceil(size * F.col("least") - 1e-9).cast("int") + 1
    if first is not None:
        tried = F.least(tried, F.lit(first))
    wanted = seekers.select("user_id", *MARKET, "least", size.alias("_known"),
                            F.posexplode(F.slice("skills", F.lit(1), tried)).alias("_at", "skill"))
    offered = listed.select("job_link", *MARKET, size.alias("_listed"), F.posexplode("skills").alias("_place", "skill"))
    left = F.least(F.col("_known") - F.col("_at"), F.col("_listed") - F.col("_place"))
    needed = (F.col("_known") + F.col("_listed")) * F.col("least") / (1 + F.col("least"))
    return (wanted.join(offered, [*MARKET, "skill"]).filter(left >= needed - 1e-9)
            .select("user_id", *MARKET, "job_link").distinct())


def with_least_score(seekers: DataFrame, listed: DataFrame, judged: DataFrame, k: int) -> DataFrame:
    """``seekers`` with ``least``, a score that ``k`` postings they haven't judged reach; 0 if fewer are found.

    It is the ``k``-th best among the postings that list one of the seeker's rarest skills.
    """
    unbound = seekers.withColumn("least", F.lit(0.0))
    best = _best_fits(fitting_postings(unbound, listed, RAREST), seekers, listed, judged, k)
    least = best.filter(F.col("rank") == k).select("user_id", F.col("score").alias("_score"))
    return seekers.join(least, "user_id", "left").withColumn("least", F.coalesce("_score", F.lit(0.0))).drop("_score")


def _best_fits(pairs: DataFrame, seekers: DataFrame, listed: DataFrame, judged: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each seeker's ``pairs`` by score, without postings they judged."""
    full = (pairs.join(judged, ["user_id", "job_link"], "left_anti")
            .join(seekers.select("user_id", *MARKET, F.col("skills").alias("_known")), ["user_id", *MARKET])
            .join(listed.select("job_link", *MARKET, F.col("skills").alias("_listed")), ["job_link", *MARKET]))
    both = F.size(F.array_intersect("_known", "_listed"))
    scored = full.select("user_id", "job_link", (both / (F.size("_known") + F.size("_listed") - both)).alias("score"))
    return _ranked(scored, "user_id", [F.desc("score"), F.asc("job_link")], k)


def asked_by_seekers(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Seekers with a market and skills as sets to compare, ``without`` the postings that they ever judged."""
    judged = (events.filter(F.col("action").isin(LIKE, SKIP)).groupBy("user_id").agg(F.collect_set("job_link").alias("without")))
    return (profile_skills(profiles).filter(F.col("search_country").isNotNull() & F.col("job_level").isNotNull() & (F.size("skills") > 0))
            .join(judged, "user_id", "left")
            .select(F.struct(*MARKET).alias("group"), F.col("user_id").alias("id"), "skills",
                    F.coalesce("without", F.array().cast("array<string>")).alias("without")))


def personal_recommendations(profiles: DataFrame, events: DataFrame, postings: DataFrame, skills: DataFrame,
                             k: int = 10) -> DataFrame:
    """Per seeker the ``k`` open postings of their market whose skills fit the profile best.

    The score is the number of skills in both sets divided by the number in
    either. Postings that the seeker ever liked or skipped are left out.
    """
    listed = (_market_links(postings, ("t", "true")).join(skill_sets(skills).filter(F.size("skills") > 0), "job_link")
              .select(F.struct(*MARKET).alias("group"), "job_link", "skills").checkpoint())
    found = most_similar(asked_by_seekers(profiles, events), listed, 0.0, k).withColumnRenamed("id", "user_id")
    return _ranked(found, "user_id", [F.desc("score"), F.asc("job_link")], k).select("user_id", "rank", "job_link", "score")


def skill_gaps(profiles: DataFrame, postings: DataFrame, skills: DataFrame, k: int = 5) -> DataFrame:
    """Per seeker the ``k`` skills that most open postings of their market list and the profile lacks.

    The skills of a market are ranked once. A seeker with n skills finds the
    missing ones among the first n + k ranks, so only those are joined.
    """
    links = _market_links(postings, ("t",))
    sizes = links.groupBy(*MARKET).agg(F.count("*").alias("_links"))
    demand = (links.join(skill_sets(skills), "job_link").select(*MARKET, F.explode("skills").alias("skill")).groupBy(*MARKET, "skill")
              .agg(F.count("*").alias("postings"))
              .withColumn("_place", F.row_number().over(Window.partitionBy(*MARKET).orderBy(F.desc("postings"), "skill"))))
    places = profile_skills(profiles).withColumn("_place", F.explode(F.sequence(F.lit(1), F.size("skills") + k)))
    missing = (places.join(demand, [*MARKET, "_place"]).filter(~F.array_contains("skills", F.col("skill")))
               .join(sizes, MARKET))
    return (_ranked(missing, "user_id", [F.asc("_place")], k)
            .select("user_id", "rank", "skill", "postings", (F.col("postings") / F.col("_links")).alias("share")))


# DuckDB statements of the same results.
ALSO_LIKED_SQL = """
WITH latest AS (
    SELECT user_id, job_link, arg_max(action, (ts, event_id)) AS action
    FROM feedback_events WHERE action IN ('like', 'skip') GROUP BY ALL),
likes AS (SELECT user_id, job_link FROM latest WHERE action = 'like'),
shared AS (
    SELECT a.job_link, b.job_link AS other_job_link, count(*) AS shared_likes
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.job_link <> b.job_link GROUP BY ALL)
SELECT job_link, CAST(row_number() OVER (PARTITION BY job_link ORDER BY shared_likes DESC, other_job_link) AS INT) AS rank,
       other_job_link, shared_likes
FROM shared QUALIFY rank <= 5
"""

SKILL_GAPS_SQL = """
WITH links AS (
    SELECT DISTINCT search_country, job_level, job_link FROM job_postings
    WHERE is_being_worked = 't' AND search_country IS NOT NULL AND job_level IS NOT NULL),
sizes AS (SELECT search_country, job_level, count(*) AS links FROM links GROUP BY ALL),
mentions AS (
    SELECT DISTINCT job_link, lower(trim(skill, ' ')) AS skill
    FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS skill FROM job_skills)
    WHERE trim(skill, ' ') <> ''),
demand AS (SELECT search_country, job_level, skill, count(*) AS postings FROM links JOIN mentions USING (job_link) GROUP BY ALL),
known AS (SELECT DISTINCT user_id, lower(trim(skill, ' ')) AS skill FROM (SELECT user_id, unnest(skills) AS skill FROM user_profiles)
          WHERE skill IS NOT NULL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY postings DESC, skill) AS INT) AS rank,
       skill, postings, postings / links AS share
FROM (SELECT DISTINCT user_id, search_country, job_level FROM user_profiles)
JOIN demand USING (search_country, job_level) JOIN sizes USING (search_country, job_level)
ANTI JOIN known USING (user_id, skill)
QUALIFY rank <= 5
"""
