"""Data quality of the exports: validation, duplicates and links missing on one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import leading_date
from jobscope.schemas import POSTING_COLUMNS

# Issue codes of a raw postings row, in ascending order.
ISSUE_CODES = ["first_seen_invalid", "last_processed_invalid", "negative_duration", "status_unknown"]


def with_issues(postings: DataFrame) -> DataFrame:
    """All 14 columns plus ``issues``: the sorted codes of what is wrong with the row."""
    first = leading_date("first_seen")
    last = leading_date("last_processed_time")
    checks = {
        "first_seen_invalid": F.col("first_seen").isNotNull() & first.isNull(),
        "last_processed_invalid": F.col("last_processed_time").isNotNull() & last.isNull(),
        "negative_duration": F.coalesce(last < first, F.lit(False)),
        "status_unknown": F.col("is_being_worked").isNotNull() & ~F.col("is_being_worked").isin("t", "f"),
    }
    issues = F.filter(F.array(*[F.when(checks[c], F.lit(c)) for c in ISSUE_CODES]), lambda x: x.isNotNull())
    return postings.select(*POSTING_COLUMNS, issues.alias("issues"))


def dedupe_postings(postings: DataFrame) -> DataFrame:
    """One row per job_link: a copy with the latest processing date (NULL lowest), plus ``copies``.

    ``max_by`` over a struct of the whole row is a plain aggregation, so the
    copies of a link are combined map-side before the shuffle on job_link.
    """
    row = F.struct(*POSTING_COLUMNS[1:])
    ranked = postings.select(
        "job_link", row.alias("row"),
        F.coalesce(F.unix_date(leading_date("last_processed_time")), F.lit(-(2 ** 31))).alias("rank"))
    return (ranked.groupBy("job_link")
            .agg(F.max_by("row", "rank").alias("row"), F.count(F.lit(1)).alias("copies"))
            .select("job_link", *[F.col("row")[c].alias(c) for c in POSTING_COLUMNS[1:]], "copies"))


def duplicate_job_links(postings: DataFrame) -> DataFrame:
    """Links on more than one row, with the row count and the number of distinct full rows.

    Repeated links are found by themselves first, so only their rows travel in
    full. Identical rows are then combined, so each link's second aggregation
    sees one row per version.
    """
    repeated = postings.groupBy("job_link").count().filter("count > 1").select("job_link")
    versions = postings.join(repeated, "job_link", "left_semi").groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("job_link")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
            .filter(F.col("row_count") > 1))


def postings_without_skills(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Posted links with no skills row at all (a NULL or empty list still counts as a row)."""
    counts = postings.groupBy("job_link").agg(F.count(F.lit(1)).alias("posting_rows"))
    return counts.join(skills.select("job_link").distinct(), "job_link", "left_anti")


def orphan_skill_lists(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Skills links matching no posting, with their row count."""
    counts = skills.groupBy("job_link").agg(F.count(F.lit(1)).alias("skill_rows"))
    return counts.join(postings.select("job_link").distinct(), "job_link", "left_anti")


_DATE = r"try_cast(regexp_extract({c}, '^ *(\d{{4}}-\d{{1,2}}-\d{{1,2}})', 1) AS DATE)"

VALIDATE_POSTINGS_SQL = (
    "SELECT job_link, issues FROM (SELECT job_link, list_filter([" 
    "CASE WHEN first_seen IS NOT NULL AND " + _DATE.format(c="first_seen") + " IS NULL THEN 'first_seen_invalid' END, "
    "CASE WHEN last_processed_time IS NOT NULL AND " + _DATE.format(c="last_processed_time")
    + " IS NULL THEN 'last_processed_invalid' END, "
    "CASE WHEN " + _DATE.format(c="last_processed_time") + " < " + _DATE.format(c="first_seen")
    + " THEN 'negative_duration' END, "
    "CASE WHEN is_being_worked IS NOT NULL AND is_being_worked NOT IN ('t', 'f') THEN 'status_unknown' END"
    "], lambda x: x IS NOT NULL) AS issues FROM job_postings) WHERE len(issues) > 0"
)

DUPLICATE_JOB_LINKS_SQL = r"""
SELECT job_link, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (last_processed_time, got_summary, got_ner, is_being_worked, job_title, company,
                            job_location, first_seen, search_city, search_country, search_position, job_level,
                            job_type)) AS BIGINT) AS distinct_versions
FROM job_postings GROUP BY job_link HAVING count(*) > 1
"""

POSTINGS_WITHOUT_SKILLS_SQL = r"""
SELECT job_link, CAST(count(*) AS BIGINT) AS posting_rows FROM job_postings
WHERE job_link NOT IN (SELECT job_link FROM job_skills) GROUP BY job_link
"""

ORPHAN_SKILL_LISTS_SQL = r"""
SELECT job_link, CAST(count(*) AS BIGINT) AS skill_rows FROM job_skills
WHERE job_link NOT IN (SELECT job_link FROM job_postings) GROUP BY job_link
"""
