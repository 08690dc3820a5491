"""Hand-built rows with NULLs, blanks, bad dates and negative durations, and their expected summaries.

All posting and feed rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope.functions import format_two_decimals, leading_date
from jobscope.operators import companies, geo, reports, skills, trends
from jobscope.schemas import POSTING_COLUMNS, POSTINGS_SCHEMA, SKILLS_SCHEMA


def _posting(link, last, open_flag, company, location, first, city, country, level, job_type):
    row = dict.fromkeys(POSTING_COLUMNS)
    row.update(job_link=link, last_processed_time=last, is_being_worked=open_flag, company=company,
               job_location=location, first_seen=first, search_city=city, search_country=country,
               job_level=level, job_type=job_type)
    return tuple(row[c] for c in POSTING_COLUMNS)


ROWS = [
    _posting("j1", "2024-01-21 07:12:29.00256+00", "t", "Acme", "Austin, TX", "2024-01-15", "Austin", "US",
             "Associate", "Hybrid"),
    _posting("j2", "2024-01-20", "f", "Acme", "Austin, TX", "2024-01-17", "Austin", "US", "Associate", "Hybrid"),
    _posting("j3", "2024-02-11", "true", "Bolt", "Austin, TX", "2024-02-01", "Austin", "US", "Associate", "Remote"),
    _posting("j4", "2023-12-30", "t", None, "Remote, UK", "2023-12-31", "London", "UK", "Entry level", None),
    _posting("j5", "2024-03-05", "f", "Bolt", "  ", "n/a", "", "UK", "Entry level", "Onsite"),
    _posting("j6", None, None, "Core", None, None, None, None, None, "Onsite"),
]
SKILLS = [("j1", "SQL, Python"), ("j2", "Python,SQL,SQL"), ("j3", "Go,Rust,Java,"), ("j4", ""), ("j5", None),
          ("j6", "SQL"), ("j9", "SQL")]


@pytest.fixture(scope="module")
def postings(spark):
    return spark.createDataFrame(ROWS, POSTINGS_SCHEMA)


@pytest.fixture(scope="module")
def skill_lists(spark):
    return spark.createDataFrame(SKILLS, SKILLS_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_location_stats(postings):
    got = {r["location_key"]: tuple(r) for r in geo.location_stats(postings).collect()}
    assert set(got) == {"Austin, TX", "Remote, UK"}
    austin = got["Austin, TX"]
    assert austin[1] == 3 and austin[2] == pytest.approx(6.3333335) and austin[3:] == (1, 2, "Remote", "Hybrid")
    assert got["Remote, UK"][1:] == (1, -1.0, 1, 0, "UNKNOWN", "UNKNOWN")


def test_country_and_city_stats(postings):
    countries = {r[0]: tuple(r)[1:] for r in geo.country_stats(postings).collect()}
    assert countries["UK"] == (1, 2, -1.0)
    assert countries["US"][:2] == (1, 3) and countries["US"][2] == pytest.approx(6.3333335)
    cities = {r[0]: tuple(r)[1:] for r in geo.city_stats(postings).collect()}
    assert cities["London"] == (1, 1, -1.0) and cities[""] == (0, 1, None)
    assert set(cities) == {"Austin", "London", ""}


def test_monthly_duration(postings):
    years = {r["year"]: r for r in trends.monthly_duration(postings).collect()}
    assert set(years) == {2023, 2024, None}
    assert years[2023]["avg_duration_dec"] == -1.0
    assert years[2024]["avg_duration_jan"] == 4.5 and years[2024]["avg_duration_feb"] == 10.0
    assert all(v is None for k, v in years[None].asDict().items() if k != "year")
    assert sum(v is not None for v in years[2024].asDict().values()) == 3


def test_company_counts_and_rankings(postings):
    counts = companies.company_counts(postings)
    assert _rows(counts) == sorted([("Associate", "Acme", 2), ("Associate", "Bolt", 1),
                                    ("Entry level", "Bolt", 1)], key=repr)
    assert _rows(companies.top_companies(counts, 2)) == sorted([("Associate", "Acme", 2),
                                                                ("Associate", "Bolt", 1)], key=repr)
    mix = {(r[0], r[1]): r[4] for r in companies.company_level_mix(counts).collect()}
    assert mix[("Bolt", "Associate")] == 0.5 and mix[("Acme", "Associate")] == 1.0


def test_skill_mentions_and_rankings(postings, skill_lists):
    mentions = skills.explode_skills(skill_lists).collect()
    assert len(mentions) == 12 and sum(m["skill"] == "" for m in mentions) == 2
    assert not any(m["job_link"] == "j5" for m in mentions)
    counts = {(r[0], r[1]): r[2] for r in skills.mention_counts(postings, skill_lists, "job_level").collect()}
    assert counts[("Associate", "SQL")] == 3 and counts[("Entry level", "")] == 1
    assert sum(counts.values()) == 10
    top = skills.top_skills(skills.mention_counts(postings, skill_lists, "job_level"), "job_level")
    order = [r["skill"] for r in top.filter(F.col("job_level") == "Associate")
             .orderBy(F.desc("skill_count"), "skill").collect()]
    assert order == ["SQL", "", " Python", "Go", "Java"]


def test_normalized_mentions_trim_fold_and_dedupe(spark):
    lists = spark.createDataFrame([("a", " SQL,sql , ,Python,"), ("a", "SQL"), ("b", None), ("c", "ÉCOLE,école")],
                                  SKILLS_SCHEMA)
    got = _rows(skills.normalized_mentions(lists))
    assert got == sorted([("a", "sql"), ("a", "python"), ("c", "école")], key=repr)


def test_cooccurrence_counts_postings_once(spark):
    lists = spark.createDataFrame([("a", "SQL,Python,sql"), ("a", "Go"), ("b", "python, SQL"), ("c", "Go")],
                                  SKILLS_SCHEMA)
    got = _rows(skills.skill_cooccurrence(lists))
    assert got == sorted([("go", "python", 1), ("go", "sql", 1), ("python", "sql", 2)], key=repr)


def test_leading_date_edge_cases(spark):
    cases = {"2024-01-21 23:30:00-08": dt.date(2024, 1, 21), "2024-1-5": dt.date(2024, 1, 5),
             "  2024-03-01": dt.date(2024, 3, 1), "2023-09-08T08:44:04Z": dt.date(2023, 9, 8),
             "2024": None, "2024-02-30": None, "n/a": None, "07/14/2023": None, "": None, "unknown": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", leading_date("s")).collect()}
    assert got == cases


def test_two_decimal_display(spark):
    values = [6.3333335, -1.0, 0.5, 1.005, 0.0, 2.675, None, -6.335]
    df = spark.createDataFrame([(v,) for v in values], "x float")
    got = [r[0] for r in df.select(format_two_decimals("x")).collect()]
    assert got == ["6.33", "-1.00", "0.50", "1.01", "0.00", "2.68", "N/A", "-6.34"]


def test_lookup_statuses(spark, postings):
    heat_map = geo.location_stats(postings)
    req = spark.createDataFrame([(1, "Austin, TX"), (2, "austin, tx"), (3, ""), (4, None), (5, " Austin, TX")],
                                "request_id bigint, location string")
    got = {r["request_id"]: (r["status"], r["job_count"]) for r in reports.lookup_locations(heat_map, req).collect()}
    assert got == {1: ("ok", 3), 2: ("not_found", None), 3: ("invalid", None), 4: ("invalid", None),
                   5: ("not_found", None)}
    shown = {(r[0], r[1]): r[2] for r in reports.location_report(heat_map).collect()}
    assert shown[("Austin, TX", "avg_duration_days")] == "6.33"
    assert shown[("Remote, UK", "unique_companies")] == "0"


def test_skill_counts_with_a_hot_link(spark):
    # Made-up skew: one link holds a third of the postings rows and of the skills rows.
    postings = [_posting("hot", None, "t", "Acme", "X", None, None, "US", "Senior" if i % 2 else "Associate", None)
                for i in range(30)]
    postings += [_posting(f"p{i}", None, "t", "Acme", "X", None, None, "US", "Senior", None) for i in range(60)]
    lists = [("hot", "SQL,Go" if i % 3 else "SQL") for i in range(20)] + [(f"p{i}", "Go, SQL") for i in range(40)]
    p = spark.createDataFrame(postings, POSTINGS_SCHEMA)
    s = spark.createDataFrame(lists, SKILLS_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in skills.mention_counts(p, s, "job_level").collect()}
    want: dict = {}
    for row in postings:
        for link, lst in lists:
            if link == row[0]:
                for piece in lst.split(","):
                    key = (row[12], piece)
                    want[key] = want.get(key, 0) + 1
    assert got == want
    mentions = skills.explode_skills(s)
    assert {(r[0], r[1]): r[2] for r in skills.skill_counts_from_mentions(p, mentions).collect()} == want
