"""Batch jobs over postings and skills: each takes (spark, data_dir) and returns its result.

Jobs whose result is a published summary write it under the session's shared
folder, replacing the previous version, and return a scan of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import approx, companies, geo, graph, hiring, quality, reports, skills, trends
from jobscope.plans import inputs
from jobscope.session import table_path
from jobscope.sources.tables import (
    load_columnar,
    materialize,
    materialize_parts,
    merge_into_versioned,
    publish_summary,
)


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return table_path(spark, inputs.dataset_id(data_dir), *parts)


# Loading and skill mentions.

def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse postings: the export copied unchanged into a columnar table."""
    return load_columnar(inputs.postings(spark, data_dir), _out(spark, data_dir, "warehouse", "job_postings"))


def load_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse skills: the export copied unchanged into a columnar table."""
    return load_columnar(inputs.skills(spark, data_dir), _out(spark, data_dir, "warehouse", "job_skills"))


def materialize_skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of verbatim skill mentions."""
    return materialize(skills.explode_skills(inputs.skills(spark, data_dir)),
                       _out(spark, data_dir, "warehouse", "skill_mentions"))


# Published summaries.

def location_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job location: postings, mean duration, remote postings, distinct companies, greatest and most common job type; published keyed by location."""
    return publish_summary(geo.location_stats(inputs.postings(spark, data_dir)),
                           _out(spark, data_dir, "summaries", "location_heat_map"), ["location_key"])


def country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search country: open postings, all postings and mean duration; published keyed by country."""
    return publish_summary(geo.country_stats(inputs.postings(spark, data_dir)),
                           _out(spark, data_dir, "summaries", "country_features"), ["search_country"])


def city_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search city (same-named cities of different countries merged): open, all and mean duration; published keyed by city."""
    return publish_summary(geo.city_stats(inputs.postings(spark, data_dir)),
                           _out(spark, data_dir, "summaries", "city_features"), ["search_city"])


def year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean durations per year; merged into the keyed yearly table, which keeps years of earlier inputs too."""
    table = _out(spark, data_dir, "summaries", "year_features")
    own = materialize(trends.monthly_duration(inputs.postings(spark, data_dir)), f"{table}_of_run")
    merge_into_versioned(own, table, ["year"])
    return own


def company_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per (job level, company); published sorted by level, then count descending."""
    return publish_summary(companies.company_counts(inputs.postings(spark, data_dir)),
                           _out(spark, data_dir, "summaries", "company_level_counts"),
                           ["job_level", "company"], order=[F.asc("job_level"), F.desc("total_job_postings")])


def skill_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill mentions per (job level, skill) with ``table_id``; published keyed by level and skill."""
    counts = skills.mention_counts(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir), "job_level")
    return publish_summary(skills.with_table_id(counts), _out(spark, data_dir, "summaries", "skill_level_counts"),
                           ["job_level", "skill"])


def top_skills_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most mentioned skills of every job level; published as its own table."""
    counts = skills.mention_counts(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir), "job_level")
    return publish_summary(skills.with_table_id(skills.top_skills(counts, "job_level")),
                           _out(spark, data_dir, "summaries", "top_skills_by_level"),
                           ["job_level", "skill"], order=[F.asc("job_level"), F.desc("skill_count")])


# Analyses returned directly.

def posting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting row: parsed dates, signed duration and the open, remote and has-location flags."""
    return geo.posting_features(inputs.postings(spark, data_dir))


def remote_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search country: postings, remote postings and their share."""
    return geo.remote_share_by_country(inputs.postings(spark, data_dir))


def city_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search cities seen under two or more search countries, with those countries."""
    return geo.city_country_conflicts(inputs.postings(spark, data_dir))


def monthly_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New postings per month first seen, with open postings and mean duration."""
    return trends.monthly_posting_counts(inputs.postings(spark, data_dir))


def duration_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job level: postings, dated postings and mean, shortest and longest duration."""
    return trends.duration_by_level(inputs.postings(spark, data_dir))


def top_companies_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within every job level, the five companies with most postings."""
    return companies.top_companies_by_level(companies.company_counts(inputs.postings(spark, data_dir)))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest (job level, company) posting counts overall."""
    return companies.top_companies(companies.company_counts(inputs.postings(spark, data_dir)))


def company_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (company, level): postings, the company's total and the level's share of it."""
    return companies.company_level_mix(companies.company_counts(inputs.postings(spark, data_dir)))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that differ only in case or spacing, with their spellings."""
    return companies.company_name_variants(inputs.postings(spark, data_dir))


def company_location_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: postings, open postings, distinct locations and distinct search countries."""
    return companies.company_location_spread(inputs.postings(spark, data_dir))


def level_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and open postings for every (job level, job type) as written."""
    return companies.level_type_matrix(inputs.postings(spark, data_dir))


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every postings row paired with every verbatim skill mention of its link."""
    return skills.posting_skills(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir))


def skill_mentions_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned mentions: trimmed, lower-cased, blanks and repeats per link dropped."""
    return skills.normalized_mentions(inputs.skills(spark, data_dir))


def top_skills_for_level(spark: SparkSession, data_dir: str, level: str = "Entry level") -> DataFrame:
    """The five most mentioned skills of one job level, 'Entry level' by default."""
    return skills.top_skills_for_level(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir), level)


def skill_share_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each skill's share of all mentions of its job level."""
    counts = skills.mention_counts(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir), "job_level")
    return skills.skill_share(counts, "job_level")


def skills_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most mentioned skills of every search country."""
    counts = skills.mention_counts(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir),
                                   "search_country")
    return skills.top_skills(counts, "search_country")


def company_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five skills every company's postings mention most."""
    counts = skills.mention_counts(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir), "company")
    return skills.top_skills(counts, "company")


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per unordered pair of cleaned skills listed together."""
    return skills.skill_cooccurrence(inputs.skills(spark, data_dir))


def skill_graph_components(spark: SparkSession, data_dir: str, min_postings: int = 2) -> DataFrame:
    """Cleaned skills grouped into families linked by postings that list them together."""
    return graph.skill_graph_components(inputs.skills(spark, data_dir), min_postings)


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month first seen and cleaned skill: postings listing it and its share of the month's postings."""
    return trends.skill_trends(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir))


def company_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and month first seen: postings, open postings and the open share."""
    return trends.company_hiring_trend(inputs.postings(spark, data_dir))


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job level the share of postings still open after each number of days, open ones counted fairly."""
    return trends.posting_survival(inputs.postings(spark, data_dir))


def companies_hiring_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and month: postings and estimated companies of the twelve months up to it, from stored monthly summaries."""
    monthly = publish_summary(hiring.monthly_companies(inputs.postings(spark, data_dir)),
                              _out(spark, data_dir, "summaries", "monthly_companies"), ["location_key", "year", "month"])
    return hiring.companies_over_periods(monthly)


def open_posting_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job location and level: open postings and how many days they have been listed so far."""
    return trends.open_posting_age(inputs.postings(spark, data_dir))


# Data quality.

def validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending rows with their issues; the table of checked postings keeps them apart from the clean rows.

    The postings are read and checked once. In a version of the table, ``clean=true`` holds the
    clean rows and ``clean=false`` is the quarantine, with all columns and the issues.
    """
    checked = quality.with_issues(inputs.postings(spark, data_dir)).withColumn("clean", F.size("issues") == 0)
    stored = materialize_parts(checked, _out(spark, data_dir, "checked", "job_postings"), "clean")
    return stored.filter(~F.col("clean")).select("job_link", "issues")


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per job link: a most recently processed copy, with the number of copies."""
    return quality.dedupe_postings(inputs.postings(spark, data_dir))


def duplicate_job_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links on more than one postings row, with rows and distinct versions."""
    return quality.duplicate_job_links(inputs.postings(spark, data_dir))


def postings_without_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted links that have no skills row at all."""
    return quality.postings_without_skills(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir))


def orphan_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills links that match no posting."""
    return quality.orphan_skill_lists(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir))


# Estimates.

def approx_unique_companies_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location postings with an estimate of distinct companies (within 5%)."""
    return approx.approx_unique_companies_by_location(inputs.postings(spark, data_dir))


def approx_top_skills_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five skills per level with count estimates (within 0.1% of the level's mentions)."""
    return approx.approx_top_skills_by_level(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir))


def approx_duration_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile duration per search country."""
    return approx.approx_duration_quantiles_by_country(inputs.postings(spark, data_dir))


def approx_distinct_skills_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level: mentions and an estimate of distinct skills (within 5%)."""
    return approx.approx_distinct_skills_per_level(inputs.postings(spark, data_dir), inputs.skills(spark, data_dir))


# Reports over the summaries.

def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location request answered from the heat map, with a status."""
    requests = inputs.requests(spark, data_dir)
    return reports.lookup_locations(geo.location_stats(reports.requested(inputs.postings(spark, data_dir), requests)), requests)


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five labelled display values per location of the heat map."""
    return reports.location_report(geo.location_stats(inputs.postings(spark, data_dir)))


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open jobs, all jobs and mean duration per city as labelled display values."""
    return reports.city_report(geo.city_stats(inputs.postings(spark, data_dir)))


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per year and month, one row per month, empty months kept."""
    return reports.yearly_report(trends.monthly_duration(inputs.postings(spark, data_dir)))


def location_request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request validated, looked up and rendered as display values."""
    requests = inputs.requests(spark, data_dir)
    return reports.location_request_reports(geo.location_stats(reports.requested(inputs.postings(spark, data_dir), requests)), requests)
