"""How many companies hire where, over any period, from stored monthly summaries.

Distinct counts of single months can't be added up, since a company may post in
several. So every summary keeps a sketch of its companies. Sketches merge
without loss, and a period is answered by merging those of its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import has_location, leading_date

#: Sketches of 2^14 registers: a standard error of 0.8 %, so that 5 % is six of them.
REGISTERS = 14


def _month_number():
    return F.col("year") * 12 + F.col("month")


def monthly_companies(postings: DataFrame) -> DataFrame:
    """Per location and month first seen the number of postings and a sketch of their companies."""
    return (postings.filter(has_location("job_location"))
            .select(F.col("job_location").alias("location_key"), "company", leading_date("first_seen").alias("_day"))
            .filter(F.col("_day").isNotNull())
            .groupBy("location_key", F.year("_day").alias("year"), F.month("_day").alias("month"))
            # Sketches pass over '', which is a company here.
            .agg(F.count("*").alias("job_count"), F.hll_sketch_agg(F.concat(F.lit("="), "company"), REGISTERS).alias("companies")))


def companies_over_periods(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Per location and month of the summaries the postings and estimated companies of the ``months`` that end with it."""
    ends = monthly.select("location_key", "year", "month", _month_number().alias("_end"))
    parts = monthly.select("location_key", "job_count", "companies",
                           F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda later: _month_number() + later)).alias("_end"))
    return (ends.join(parts, ["location_key", "_end"]).groupBy("location_key", "year", "month")
            .agg(F.sum("job_count").alias("job_count"), F.hll_union_agg("companies").alias("_companies"))
            .select("location_key", "year", "month", "job_count",
                    F.coalesce(F.hll_sketch_estimate("_companies"), F.lit(0)).cast("double").alias("companies_estimate")))
