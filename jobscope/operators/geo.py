"""Where the jobs are: per-posting features and the location, country and city summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import avg_as_float, duration_days, has_location, is_open, is_remote, leading_date


def posting_features(postings: DataFrame) -> DataFrame:
    """Per posting row: parsed dates, signed duration and the flags every summary uses."""
    return postings.select(
        "job_link",
        leading_date("first_seen").alias("first_seen_date"),
        leading_date("last_processed_time").alias("last_processed_date"),
        duration_days().alias("duration_days"),
        is_open().alias("is_open"),
        is_remote().alias("is_remote"),
        has_location().alias("has_location"),
    )


def location_stats(postings: DataFrame) -> DataFrame:
    """Location heat map: one row per untrimmed location that is not blank.

    ``top_job_type`` is the greatest job type in binary order and
    ``most_common_job_type`` the most frequent one (ties to the smallest); both
    fall back to 'UNKNOWN'. Every aggregate is computed with partial
    aggregation before the shuffle on location, so a location holding a large
    share of rows is combined map-side.
    """
    return (
        postings.filter(has_location("job_location"))
        .groupBy(F.col("job_location").alias("location_key"))
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            avg_as_float(duration_days()).alias("avg_duration_days"),
            F.count_if(is_remote()).alias("remote_job_count"),
            F.count_distinct("company").alias("unique_companies"),
            F.coalesce(F.max("job_type"), F.lit("UNKNOWN")).alias("top_job_type"),
            F.coalesce(F.mode("job_type", deterministic=True), F.lit("UNKNOWN")).alias("most_common_job_type"),
        )
    )


def _open_total_duration(postings: DataFrame, key: str, open_values=("t",)) -> DataFrame:
    return (
        postings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_if(is_open("is_being_worked", open_values)).alias("open_count"),
            F.count(F.lit(1)).alias("total_count"),
            avg_as_float(duration_days()).alias("avg_duration_days"),
        )
    )


def country_stats(postings: DataFrame, open_values=("t",)) -> DataFrame:
    """Per search country: open postings, all postings and mean duration."""
    return _open_total_duration(postings, "search_country", open_values)


def city_stats(postings: DataFrame, open_values=("t",)) -> DataFrame:
    """Per search city, cities sharing a name across countries merged."""
    return _open_total_duration(postings, "search_city", open_values)


def remote_share_by_country(postings: DataFrame) -> DataFrame:
    """Per search country: all postings, remote postings and the remote share."""
    return (
        postings.filter(F.col("search_country").isNotNull())
        .groupBy("search_country")
        .agg(F.count(F.lit(1)).alias("total_count"), F.count_if(is_remote()).alias("remote_count"))
        .withColumn("remote_share", F.col("remote_count") / F.col("total_count"))
    )


def city_country_conflicts(postings: DataFrame) -> DataFrame:
    """Search cities seen under two or more search countries, which city features merge.

    Rows are first reduced to (city, country) counts, so the list of countries
    per city is bounded by the number of countries, not by the rows.
    """
    pairs = (
        postings.filter(F.col("search_city").isNotNull() & F.col("search_country").isNotNull())
        .groupBy("search_city", "search_country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("search_city")
        .agg(
            F.count(F.lit(1)).alias("country_count"),
            F.sum("n").alias("job_count"),
            F.array_sort(F.collect_list("search_country")).alias("countries"),
        )
        .filter(F.col("country_count") >= 2)
    )


LOCATION_HEAT_MAP_SQL = r"""
WITH p AS (
  SELECT *, datediff('day',
      try_cast(regexp_extract(first_seen, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE),
      try_cast(regexp_extract(last_processed_time, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE)) AS dur
  FROM job_postings
  WHERE job_location IS NOT NULL AND trim(job_location, ' ') <> ''
), types AS (
  SELECT job_location, job_type, count(*) AS n FROM p WHERE job_type IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT job_location, job_type,
         row_number() OVER (PARTITION BY job_location ORDER BY n DESC, job_type ASC) AS rn
  FROM types
)
SELECT p.job_location AS location_key,
       CAST(count(*) AS BIGINT) AS job_count,
       CAST(avg(dur) AS FLOAT) AS avg_duration_days,
       CAST(sum(CASE WHEN coalesce(lower(p.job_location) LIKE '%remote%', false)
                       OR coalesce(lower(p.job_type) LIKE '%remote%', false) THEN 1 ELSE 0 END) AS BIGINT)
         AS remote_job_count,
       CAST(count(DISTINCT company) AS BIGINT) AS unique_companies,
       coalesce(max(p.job_type), 'UNKNOWN') AS top_job_type,
       coalesce(any_value(r.job_type), 'UNKNOWN') AS most_common_job_type
FROM p LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.job_location = p.job_location
GROUP BY p.job_location
"""

COUNTRY_FEATURES_SQL = r"""
SELECT search_country,
       CAST(count(*) FILTER (WHERE is_being_worked = 't') AS BIGINT) AS open_count,
       CAST(count(*) AS BIGINT) AS total_count,
       CAST(avg(datediff('day',
           try_cast(regexp_extract(first_seen, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE),
           try_cast(regexp_extract(last_processed_time, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE))) AS FLOAT)
         AS avg_duration_days
FROM job_postings WHERE search_country IS NOT NULL GROUP BY search_country
"""

CITY_FEATURES_SQL = COUNTRY_FEATURES_SQL.replace("search_country", "search_city")

REMOTE_SHARE_BY_COUNTRY_SQL = r"""
SELECT search_country, CAST(count(*) AS BIGINT) AS total_count,
       CAST(count(*) FILTER (WHERE coalesce(lower(job_location) LIKE '%remote%', false)
                                OR coalesce(lower(job_type) LIKE '%remote%', false)) AS BIGINT) AS remote_count,
       CAST(count(*) FILTER (WHERE coalesce(lower(job_location) LIKE '%remote%', false)
                                OR coalesce(lower(job_type) LIKE '%remote%', false)) AS DOUBLE) / count(*)
         AS remote_share
FROM job_postings WHERE search_country IS NOT NULL GROUP BY search_country
"""

CITY_COUNTRY_CONFLICTS_SQL = r"""
SELECT search_city, CAST(count(DISTINCT search_country) AS BIGINT) AS country_count,
       CAST(count(*) AS BIGINT) AS job_count,
       list_sort(list(DISTINCT search_country)) AS countries
FROM job_postings WHERE search_city IS NOT NULL AND search_country IS NOT NULL
GROUP BY search_city HAVING count(DISTINCT search_country) >= 2
"""

POSTING_FEATURES_SQL = r"""
SELECT job_link,
  try_cast(regexp_extract(first_seen, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) AS first_seen_date,
  try_cast(regexp_extract(last_processed_time, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) AS last_processed_date,
  CAST(datediff('day',
     try_cast(regexp_extract(first_seen, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE),
     try_cast(regexp_extract(last_processed_time, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE)) AS INTEGER)
    AS duration_days,
  coalesce(is_being_worked = 't', false) AS is_open,
  coalesce(lower(job_location) LIKE '%remote%', false) OR coalesce(lower(job_type) LIKE '%remote%', false)
    AS is_remote,
  coalesce(trim(job_location, ' ') <> '', false) AS has_location
FROM job_postings
"""
