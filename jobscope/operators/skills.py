"""What the jobs ask for: skill mentions, per-level counts, rankings, shares and co-occurrence.

Mentions are the verbatim comma-separated pieces of a skills list. Counting
skills per posting attribute reduces postings per job_link, joins them to the
lists and explodes a list after the join, so the shuffle carries one row per
list rather than one per mention; the count per (attribute, skill) is then
combined map-side before its own shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import split_skills
from jobscope.operators.topk import top_k, top_k_per_group


def explode_skills(skills: DataFrame, normalize: bool = False) -> DataFrame:
    """One (job_link, skill) row per comma-separated piece, exactly as written.

    A NULL list gives no row, '' gives one empty skill, and a trailing comma an
    empty last skill. With ``normalize=True`` the pieces are cleaned instead
    (see :func:`normalized_mentions`).
    """
    if normalize:
        return normalized_mentions(skills)
    return (skills.filter(F.col("job_skills").isNotNull())
            .select("job_link", F.explode(split_skills("job_skills")).alias("skill")))


def skill_sets(skills: DataFrame) -> DataFrame:
    """Per link its set of cleaned ``skills``: pieces trimmed of spaces, lower-cased, blanks dropped; empty if none is left.

    Links without any list have no row. The lists are brought together as they were written and split
    afterwards, so a link takes one row in the shuffle and in a task's memory instead of one per skill.
    """
    written = (skills.filter(F.col("job_skills").isNotNull())
               .groupBy("job_link").agg(F.array_join(F.collect_set("job_skills"), ",").alias("_written")))
    cleaned = F.transform(split_skills("_written"), lambda s: F.lower(F.btrim(s, F.lit(" "))))
    return written.select("job_link", F.array_distinct(F.filter(cleaned, lambda s: s != "")).alias("skills"))


def normalized_mentions(skills: DataFrame) -> DataFrame:
    """Cleaned mentions: trimmed of spaces, lower-cased, blanks dropped, one row per (job_link, skill)."""
    return skill_sets(skills).select("job_link", F.explode("skills").alias("skill"))


def posting_skills(postings: DataFrame, skills: DataFrame,
                   columns=("job_link", "job_level", "company", "search_country", "job_type")) -> DataFrame:
    """Every postings row paired with every verbatim mention of the same job_link."""
    lists = skills.filter(F.col("job_skills").isNotNull()).select(
        F.col("job_link").alias("_link"), "job_skills")
    return (postings.select(*columns)
            .join(lists, F.col("job_link") == F.col("_link"), "inner")
            .select(*columns, F.explode(split_skills("job_skills")).alias("skill")))


def weighted_mentions(postings: DataFrame, skills: DataFrame, by: str) -> DataFrame:
    """(``by``, skill, weight): mentions paired with postings rows, repeated postings folded into the weight.

    Postings are first reduced to (job_link, value, rows), combined map-side,
    so a link repeated on a large share of the postings joins each of its
    skill lists once per distinct value instead of once per copy: the join
    output grows with the lists, not with their product with the copies. The
    lists themselves are shuffled once, for the join, and a partition skewed
    by a hot link is split by adaptive execution. The weight of a row is the
    number of (postings row, mention) pairs it stands for.
    """
    left = (postings.filter(F.col(by).isNotNull()).groupBy("job_link", by)
            .agg(F.count(F.lit(1)).alias("weight")))
    lists = skills.filter(F.col("job_skills").isNotNull()).select("job_link", "job_skills")
    return (left.join(lists, "job_link")
            .select(by, F.explode(split_skills("job_skills")).alias("skill"), "weight"))


def mention_counts(postings: DataFrame, skills: DataFrame, by: str) -> DataFrame:
    """Mentions per (``by``, skill) over postings rows where ``by`` is present.

    Repeated postings rows and repeated skills rows each multiply, as in a
    plain inner join on job_link.
    """
    return (weighted_mentions(postings, skills, by)
            .groupBy(by, "skill").agg(F.sum("weight").alias("skill_count")))


def skill_counts_from_mentions(postings: DataFrame, mentions: DataFrame, by: str = "job_level") -> DataFrame:
    """Mentions per (``by``, skill) from an already exploded mentions table; postings reduced per link first."""
    left = (postings.filter(F.col(by).isNotNull()).groupBy("job_link", by)
            .agg(F.count(F.lit(1)).alias("_rows")))
    return (left.join(mentions.select("job_link", "skill"), "job_link")
            .groupBy(by, "skill").agg(F.sum("_rows").alias("skill_count")))


def skill_counts(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Skill mentions per (job_level, skill) with ``table_id``: the full count table."""
    return with_table_id(mention_counts(postings, skills, "job_level"))


def top_skills_by_level(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most mentioned skills of every job level from a count table."""
    return top_skills(counts, "job_level", k)


def with_table_id(counts: DataFrame) -> DataFrame:
    """Add ``table_id`` = level, '_' and skill, in the published column order."""
    return counts.select(F.concat("job_level", F.lit("_"), "skill").alias("table_id"),
                         "job_level", "skill", "skill_count")


def top_skills(counts: DataFrame, by: str, k: int = 5) -> DataFrame:
    """Per value of ``by``, the ``k`` most mentioned skills, ties by skill in binary order."""
    return top_k_per_group(counts, [by], [F.desc("skill_count"), F.asc("skill")], k)


def top_skills_for_level(postings: DataFrame, skills: DataFrame, level: str = "Entry level",
                         k: int = 5) -> DataFrame:
    """The ``k`` most mentioned skills of one level, matched exactly; the filter reaches the scan."""
    counts = mention_counts(postings.filter(F.col("job_level") == level), skills, "job_level")
    return top_k(counts.select("skill", "skill_count"), [F.desc("skill_count"), F.asc("skill")], k)


def skill_share(counts: DataFrame, by: str = "job_level") -> DataFrame:
    """Each skill's share of all mentions of its group.

    Group totals are a second small aggregation over the counts, joined back
    on the group key, instead of a window that would gather a whole level in one task.
    """
    totals = counts.groupBy(by).agg(F.sum("skill_count").alias("level_mentions"))
    return (counts.join(totals, by)
            .select(by, "skill", "skill_count", "level_mentions",
                    (F.col("skill_count") / F.col("level_mentions")).alias("share")))


def skill_cooccurrence(skills: DataFrame) -> DataFrame:
    """Postings per unordered pair of cleaned skills listed together, with skill_a < skill_b.

    The pairs are the output itself: a posting with k distinct skills contributes k(k-1)/2 of them. They are
    made from the posting's own set, without a join, and counted before they are exchanged.
    """
    first = (skill_sets(skills).select(F.array_sort("skills").alias("_all"))
             .select("_all", F.posexplode("_all").alias("_at", "skill_a")))
    later = F.slice("_all", F.col("_at") + 2, F.size("_all"))
    return (first.select("skill_a", F.explode(later).alias("skill_b"))
            .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("posting_count")))


_MENTIONS = r"""mentions AS (
  SELECT job_link, unnest(string_split(job_skills, ',')) AS skill FROM job_skills WHERE job_skills IS NOT NULL
)"""

SKILL_LEVEL_COUNTS_SQL = "WITH " + _MENTIONS + r"""
SELECT job_level || '_' || skill AS table_id, job_level, skill, CAST(count(*) AS BIGINT) AS skill_count
FROM job_postings p JOIN mentions m ON p.job_link = m.job_link
WHERE p.job_level IS NOT NULL GROUP BY job_level, skill
"""

TOP_SKILLS_BY_LEVEL_SQL = "WITH " + _MENTIONS + r""", c AS (
  SELECT job_level, skill, CAST(count(*) AS BIGINT) AS skill_count
  FROM job_postings p JOIN mentions m ON p.job_link = m.job_link
  WHERE p.job_level IS NOT NULL GROUP BY job_level, skill)
SELECT job_level || '_' || skill AS table_id, job_level, skill, skill_count FROM (
  SELECT *, row_number() OVER (PARTITION BY job_level ORDER BY skill_count DESC, skill) AS rn FROM c)
WHERE rn <= 5
"""

SKILL_SHARE_BY_LEVEL_SQL = "WITH " + _MENTIONS + r""", c AS (
  SELECT job_level, skill, CAST(count(*) AS BIGINT) AS skill_count
  FROM job_postings p JOIN mentions m ON p.job_link = m.job_link
  WHERE p.job_level IS NOT NULL GROUP BY job_level, skill)
SELECT job_level, skill, skill_count,
       CAST(sum(skill_count) OVER (PARTITION BY job_level) AS BIGINT) AS level_mentions,
       skill_count / sum(skill_count) OVER (PARTITION BY job_level) AS share
FROM c
"""

MATERIALIZE_SKILL_MENTIONS_SQL = "WITH " + _MENTIONS + " SELECT job_link, skill FROM mentions"

POSTING_SKILLS_SQL = "WITH " + _MENTIONS + r"""
SELECT p.job_link, p.job_level, p.company, p.search_country, p.job_type, m.skill
FROM job_postings p JOIN mentions m ON p.job_link = m.job_link
"""

TOP_SKILLS_FOR_LEVEL_SQL = "WITH " + _MENTIONS + r"""
SELECT skill, CAST(count(*) AS BIGINT) AS skill_count
FROM job_postings p JOIN mentions m ON p.job_link = m.job_link
WHERE p.job_level = 'Entry level' GROUP BY skill ORDER BY skill_count DESC, skill LIMIT 5
"""

SKILLS_BY_COUNTRY_SQL = "WITH " + _MENTIONS + r""", c AS (
  SELECT search_country, skill, CAST(count(*) AS BIGINT) AS skill_count
  FROM job_postings p JOIN mentions m ON p.job_link = m.job_link
  WHERE p.search_country IS NOT NULL GROUP BY 1, 2)
SELECT search_country, skill, skill_count FROM (
  SELECT *, row_number() OVER (PARTITION BY search_country ORDER BY skill_count DESC, skill) AS rn FROM c)
WHERE rn <= 5
"""

COMPANY_TOP_SKILLS_SQL = SKILLS_BY_COUNTRY_SQL.replace("search_country", "company")

SKILL_MENTIONS_NORMALIZED_SQL = r"""
SELECT DISTINCT job_link, skill FROM (
  SELECT job_link, lower(trim(piece, ' ')) AS skill FROM (
    SELECT job_link, unnest(string_split(job_skills, ',')) AS piece
    FROM job_skills WHERE job_skills IS NOT NULL)) WHERE skill <> ''
"""

SKILL_COOCCURRENCE_SQL = "WITH s AS (" + SKILL_MENTIONS_NORMALIZED_SQL + r""")
SELECT a.skill AS skill_a, b.skill AS skill_b, CAST(count(*) AS BIGINT) AS posting_count
FROM s a JOIN s b ON a.job_link = b.job_link AND a.skill < b.skill GROUP BY 1, 2
"""
