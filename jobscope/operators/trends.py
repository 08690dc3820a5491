"""When the jobs appear: monthly durations per year, the monthly series and durations per level."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import avg_as_float, duration_days, has_location, is_open, leading_date
from jobscope.operators.skills import normalized_mentions

MONTH_COLUMNS = [f"avg_duration_{calendar.month_abbr[m].lower()}" for m in range(1, 13)]


def monthly_duration(postings: DataFrame) -> DataFrame:
    """Per year first seen, the mean duration of postings first seen in each month.

    A fixed pivot written as twelve conditional means keeps it one aggregation
    with one shuffle. Rows whose first_seen is present but not a valid date
    form the NULL-year row, whose month columns are all NULL.
    """
    first = leading_date("first_seen")
    dur = duration_days()
    base = postings.filter(F.col("first_seen").isNotNull()).select(
        F.year(first).alias("year"), F.month(first).alias("month"), dur.alias("dur"))
    return base.groupBy("year").agg(
        *[avg_as_float(F.when(F.col("month") == m, F.col("dur"))).alias(name)
          for m, name in zip(range(1, 13), MONTH_COLUMNS)]
    )


def monthly_posting_counts(postings: DataFrame) -> DataFrame:
    """New postings per (year, month) first seen, open count and mean duration."""
    first = leading_date("first_seen")
    return (
        postings.select(first.alias("d"), is_open().alias("open"), duration_days().alias("dur"))
        .filter(F.col("d").isNotNull())
        .groupBy(F.year("d").alias("year"), F.month("d").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("posting_count"),
            F.count_if("open").alias("open_count"),
            avg_as_float("dur").alias("avg_duration_days"),
        )
    )


def duration_by_level(postings: DataFrame) -> DataFrame:
    """Per job level: rows, rows with a duration, and mean, minimum and maximum duration."""
    return (
        postings.filter(F.col("job_level").isNotNull())
        .select("job_level", duration_days().alias("dur"))
        .groupBy("job_level")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.count("dur").alias("dated_count"),
            avg_as_float("dur").alias("avg_duration_days"),
            F.min("dur").alias("min_duration_days"),
            F.max("dur").alias("max_duration_days"),
        )
    )


_DATE = r"try_cast(regexp_extract({c}, '^ *(\d{{4}}-\d{{1,2}}-\d{{1,2}})', 1) AS DATE)"
_FS = _DATE.format(c="first_seen")
_LP = _DATE.format(c="last_processed_time")

YEAR_FEATURES_SQL = (
    "WITH p AS (SELECT CAST(year(" + _FS + ") AS INTEGER) AS year, month(" + _FS + ") AS month, "
    "datediff('day', " + _FS + ", " + _LP + ") AS dur FROM job_postings WHERE first_seen IS NOT NULL) "
    "SELECT year, "
    + ", ".join(f"CAST(avg(CASE WHEN month = {m} THEN dur END) AS FLOAT) AS {name}"
                for m, name in zip(range(1, 13), MONTH_COLUMNS))
    + " FROM p GROUP BY year"
)

MONTHLY_POSTING_COUNTS_SQL = (
    "WITH p AS (SELECT " + _FS + " AS d, is_being_worked, datediff('day', " + _FS + ", " + _LP + ") AS dur "
    "FROM job_postings) "
    "SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    "CAST(count(*) AS BIGINT) AS posting_count, "
    "CAST(count(*) FILTER (WHERE is_being_worked = 't') AS BIGINT) AS open_count, "
    "CAST(avg(dur) AS FLOAT) AS avg_duration_days FROM p WHERE d IS NOT NULL GROUP BY 1, 2"
)

DURATION_BY_LEVEL_SQL = (
    "WITH p AS (SELECT job_level, CAST(datediff('day', " + _FS + ", " + _LP + ") AS INTEGER) AS dur "
    "FROM job_postings WHERE job_level IS NOT NULL) "
    "SELECT job_level, CAST(count(*) AS BIGINT) AS job_count, CAST(count(dur) AS BIGINT) AS dated_count, "
    "CAST(avg(dur) AS FLOAT) AS avg_duration_days, min(dur) AS min_duration_days, "
    "max(dur) AS max_duration_days FROM p GROUP BY job_level"
)


def skill_trends(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Per month first seen and cleaned skill: distinct postings listing it and its share of the month.

    A posting counts in the month of its earliest valid first-seen date. Both
    sides are reduced per job_link before the join, so a link on many rows
    joins once.
    """
    firsts = (postings.select("job_link", leading_date("first_seen").alias("d"))
              .filter(F.col("d").isNotNull())
              .groupBy("job_link").agg(F.min("d").alias("d"))
              .select("job_link", F.year("d").alias("year"), F.month("d").alias("month")))
    month_sizes = firsts.groupBy("year", "month").agg(F.count(F.lit(1)).alias("month_postings"))
    listed = (firsts.join(normalized_mentions(skills), "job_link")
              .groupBy("year", "month", "skill").agg(F.count(F.lit(1)).alias("postings")))
    return (listed.join(month_sizes, ["year", "month"])
            .select("year", "month", "skill", "postings", "month_postings",
                    (F.col("postings") / F.col("month_postings")).alias("share")))


SKILL_TRENDS_SQL = (
    "WITH f AS (SELECT job_link, min(" + _FS + ") AS d FROM job_postings WHERE " + _FS + " IS NOT NULL "
    "GROUP BY job_link), m AS (SELECT DISTINCT job_link, skill FROM (SELECT job_link, lower(trim(piece, ' ')) AS skill "
    "FROM (SELECT job_link, unnest(string_split(job_skills, ',')) AS piece FROM job_skills "
    "WHERE job_skills IS NOT NULL)) WHERE skill <> ''), "
    "sizes AS (SELECT year(d) AS year, month(d) AS month, count(*) AS month_postings FROM f GROUP BY 1, 2) "
    "SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, skill, "
    "CAST(count(*) AS BIGINT) AS postings, CAST(any_value(s.month_postings) AS BIGINT) AS month_postings, "
    "count(*) / any_value(s.month_postings) AS share "
    "FROM f JOIN m USING (job_link) JOIN sizes s ON s.year = year(d) AND s.month = month(d) GROUP BY 1, 2, 3"
)


def company_hiring_trend(postings: DataFrame) -> DataFrame:
    """Per company and month first seen: postings, open postings and the open share.

    Rows without a valid first-seen date or without a company are left out;
    companies are compared exactly, as in the company counts.
    """
    first = leading_date("first_seen")
    return (postings.filter(F.col("company").isNotNull())
            .select("company", first.alias("d"), is_open().alias("open"))
            .filter(F.col("d").isNotNull())
            .groupBy("company", F.year("d").alias("year"), F.month("d").alias("month"))
            .agg(F.count(F.lit(1)).alias("posting_count"), F.count_if("open").alias("open_count"))
            .withColumn("open_share", F.col("open_count") / F.col("posting_count")))


COMPANY_HIRING_TREND_SQL = (
    "WITH p AS (SELECT company, " + _FS + " AS d, is_being_worked FROM job_postings WHERE company IS NOT NULL) "
    "SELECT company, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    "CAST(count(*) AS BIGINT) AS posting_count, "
    "CAST(count(*) FILTER (WHERE is_being_worked = 't') AS BIGINT) AS open_count, "
    "count(*) FILTER (WHERE is_being_worked = 't') / count(*) AS open_share "
    "FROM p WHERE d IS NOT NULL GROUP BY 1, 2, 3"
)


def posting_survival(postings: DataFrame) -> DataFrame:
    """Per job level and age in days at which postings closed: those at risk, closed, and the share still open after it.

    A posting with status 'f' closed at its age; one with 't' is only known to have stayed open
    until then, so it counts among those at risk up to its age (the Kaplan-Meier estimate).
    Windows run over one row per level and age.
    """
    ages = (postings.filter(F.col("job_level").isNotNull() & F.col("is_being_worked").isin("t", "f"))
            .select("job_level", duration_days().alias("age_days"), (~is_open()).cast("long").alias("closed")).filter(F.col("age_days") >= 0)
            .groupBy("job_level", "age_days").agg(F.sum("closed").alias("closed"), F.count("*").alias("_rows")))
    older = Window.partitionBy("job_level").orderBy(F.desc("age_days"))
    up_to = Window.partitionBy("job_level").orderBy("age_days")
    return (ages.withColumn("at_risk", F.sum("_rows").over(older)).filter(F.col("closed") > 0)
            .select("job_level", "age_days", "at_risk", "closed",
                    F.product(1 - F.col("closed") / F.col("at_risk")).over(up_to).alias("open_share")))


POSTING_SURVIVAL_SQL = (
    "WITH ages AS (SELECT job_level, CAST(datediff('day', " + _FS + ", " + _LP + ") AS INTEGER) AS age_days, "
    "is_being_worked = 'f' AS closed FROM job_postings WHERE job_level IS NOT NULL AND is_being_worked IN ('t', 'f')), "
    "ends AS (SELECT job_level, age_days, count(*) AS closed FROM ages WHERE closed AND age_days >= 0 GROUP BY ALL), "
    "risk AS (SELECT e.job_level, e.age_days, count(*) AS at_risk, any_value(e.closed) AS closed "
    "FROM ends e JOIN ages a ON a.job_level = e.job_level AND a.age_days >= e.age_days GROUP BY ALL) "
    "SELECT job_level, age_days, at_risk, closed, "
    "product(1 - closed / at_risk) OVER (PARTITION BY job_level ORDER BY age_days) AS open_share FROM risk"
)


def open_posting_age(postings: DataFrame) -> DataFrame:
    """Per job location and level, how long the postings still open have been listed so far.

    A posting is open when its status is exactly 't'; its age is the signed
    days from first seen to last processed. Locations must be non-blank, as
    in the heat map; levels are compared exactly.
    """
    age = duration_days()
    return (postings.filter(has_location("job_location") & F.col("job_level").isNotNull() & is_open())
            .select(F.col("job_location").alias("location_key"), "job_level", age.alias("age"))
            .groupBy("location_key", "job_level")
            .agg(F.count(F.lit(1)).alias("open_count"), F.count("age").alias("dated_count"),
                 avg_as_float("age").alias("avg_age_days"), F.max("age").alias("max_age_days")))


OPEN_POSTING_AGE_SQL = (
    "WITH p AS (SELECT job_location, job_level, datediff('day', " + _FS + ", " + _LP + ") AS age "
    "FROM job_postings WHERE job_location IS NOT NULL AND trim(job_location, ' ') <> '' "
    "AND job_level IS NOT NULL AND is_being_worked = 't') "
    "SELECT job_location AS location_key, job_level, CAST(count(*) AS BIGINT) AS open_count, "
    "CAST(count(age) AS BIGINT) AS dated_count, CAST(avg(age) AS FLOAT) AS avg_age_days, "
    "CAST(max(age) AS INTEGER) AS max_age_days FROM p GROUP BY 1, 2"
)
