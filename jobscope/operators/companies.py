"""Who is hiring: postings per level and company, rankings, mixes and name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import fold_name, has_location, is_open
from jobscope.operators.topk import top_k, top_k_per_group


def company_counts(postings: DataFrame) -> DataFrame:
    """Postings per (job_level, company), both present and compared exactly; no limit."""
    return (
        postings.filter(F.col("job_level").isNotNull() & F.col("company").isNotNull())
        .groupBy("job_level", "company")
        .agg(F.count(F.lit(1)).alias("total_job_postings"))
    )


def top_companies_by_level(counts: DataFrame, k: int = 5) -> DataFrame:
    """Within each level, the ``k`` companies with most postings, ties by name."""
    return top_k_per_group(counts, ["job_level"], [F.desc("total_job_postings"), F.asc("company")], k)


def top_companies(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest (level, company) counts overall, ties by level then company."""
    return top_k(counts, [F.desc("total_job_postings"), F.asc("job_level"), F.asc("company")], k)


def company_level_mix(counts: DataFrame) -> DataFrame:
    """Each (company, level) count beside the company's total and the level's share of it.

    The window partitions the already aggregated counts by company, so its size
    is the number of levels per company, not the number of postings.
    """
    total = F.sum("total_job_postings").over(Window.partitionBy("company"))
    return counts.select(
        "company", "job_level", "total_job_postings",
        total.alias("company_total"),
    ).withColumn("level_share", F.col("total_job_postings") / F.col("company_total"))


def company_name_variants(postings: DataFrame) -> DataFrame:
    """Folded company names written in two or more ways, with the spellings and their rows."""
    spellings = (
        postings.filter(F.col("company").isNotNull())
        .groupBy("company").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded_name", fold_name("company"))
        .filter(F.col("folded_name") != "")
    )
    return (
        spellings.groupBy("folded_name")
        .agg(F.array_sort(F.collect_list("company")).alias("spellings"), F.sum("n").alias("job_count"))
        .filter(F.size("spellings") >= 2)
    )


def company_location_spread(postings: DataFrame) -> DataFrame:
    """Per company: postings, open postings, distinct real locations and distinct search countries."""
    return (
        postings.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.count_if(is_open()).alias("open_count"),
            F.count_distinct(F.when(has_location("job_location"), F.col("job_location"))).alias("distinct_locations"),
            F.count_distinct("search_country").alias("distinct_countries"),
        )
    )


def level_type_matrix(postings: DataFrame) -> DataFrame:
    """Postings and open postings for every (job_level, job_type) as written; NULL is a value."""
    return postings.groupBy("job_level", "job_type").agg(
        F.count(F.lit(1)).alias("job_count"), F.count_if(is_open()).alias("open_count"))


COMPANY_LEVEL_COUNTS_SQL = r"""
SELECT job_level, company, CAST(count(*) AS BIGINT) AS total_job_postings
FROM job_postings WHERE job_level IS NOT NULL AND company IS NOT NULL GROUP BY 1, 2
"""

TOP_COMPANIES_BY_LEVEL_SQL = r"""
SELECT job_level, company, total_job_postings FROM (
  SELECT *, row_number() OVER (PARTITION BY job_level ORDER BY total_job_postings DESC, company) AS rn
  FROM (SELECT job_level, company, CAST(count(*) AS BIGINT) AS total_job_postings
        FROM job_postings WHERE job_level IS NOT NULL AND company IS NOT NULL GROUP BY 1, 2))
WHERE rn <= 5
"""

TOP_COMPANIES_SQL = r"""
SELECT job_level, company, CAST(count(*) AS BIGINT) AS total_job_postings
FROM job_postings WHERE job_level IS NOT NULL AND company IS NOT NULL GROUP BY 1, 2
ORDER BY total_job_postings DESC, job_level, company LIMIT 5
"""

COMPANY_LEVEL_MIX_SQL = r"""
SELECT company, job_level, total_job_postings,
       CAST(sum(total_job_postings) OVER (PARTITION BY company) AS BIGINT) AS company_total,
       total_job_postings / sum(total_job_postings) OVER (PARTITION BY company) AS level_share
FROM (SELECT company, job_level, CAST(count(*) AS BIGINT) AS total_job_postings
      FROM job_postings WHERE job_level IS NOT NULL AND company IS NOT NULL GROUP BY 1, 2)
"""

COMPANY_NAME_VARIANTS_SQL = r"""
WITH f AS (SELECT company, regexp_replace(trim(lower(company), ' '), ' +', ' ', 'g') AS folded_name
           FROM job_postings WHERE company IS NOT NULL)
SELECT folded_name, list_sort(list(DISTINCT company)) AS spellings, CAST(count(*) AS BIGINT) AS job_count
FROM f WHERE folded_name <> '' GROUP BY folded_name HAVING count(DISTINCT company) >= 2
"""

COMPANY_LOCATION_SPREAD_SQL = r"""
SELECT company, CAST(count(*) AS BIGINT) AS job_count,
       CAST(count(*) FILTER (WHERE is_being_worked = 't') AS BIGINT) AS open_count,
       CAST(count(DISTINCT CASE WHEN trim(job_location, ' ') <> '' THEN job_location END) AS BIGINT)
         AS distinct_locations,
       CAST(count(DISTINCT search_country) AS BIGINT) AS distinct_countries
FROM job_postings WHERE company IS NOT NULL GROUP BY company
"""

LEVEL_TYPE_MATRIX_SQL = r"""
SELECT job_level, job_type, CAST(count(*) AS BIGINT) AS job_count,
       CAST(count(*) FILTER (WHERE is_being_worked = 't') AS BIGINT) AS open_count
FROM job_postings GROUP BY 1, 2
"""
