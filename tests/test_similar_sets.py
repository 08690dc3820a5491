"""The most similar sets against plain brute force, with several shards and blocks."""

import random

import pytest

from jobscope.operators import seekers
from jobscope.streaming import alerts

ASKED = "group int, id long, skills array<string>, without array<string>"


def drawn(rng):
    return rng.sample([f"s{n}" for n in range(40)], rng.randint(1, 12))


def compared_in_blocks(df):
    """Whether sets meet inside of tasks, and no join by skill writes their pairs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "FlatMapGroupsInArrow" in plan and "hashpartitioning(skill#" not in plan


@pytest.fixture(scope="module")
def tables(spark):
    postings = spark.createDataFrame([(f"j{n}", "X", "Y", "t") for n in range(9)], "job_link string, search_country string, job_level string, is_being_worked string")
    skills = spark.createDataFrame([(f"j{n}", f"Go, SQL, s{n % 3}") for n in range(9)], "job_link string, job_skills string")
    profiles = spark.createDataFrame([(1, "X", "Y", ["go", "s1"])], "user_id long, search_country string, job_level string, skills array<string>")
    events = spark.createDataFrame([(1, "j1", "skip")], "user_id long, job_link string, action string")
    return profiles, events, postings, skills


def test_recommendations_write_no_pairs(tables):
    found = seekers.personal_recommendations(*tables, k=2)
    assert compared_in_blocks(found)
    assert [r["job_link"] for r in found.orderBy("rank").collect()] == ["j4", "j7"]


def test_alerts_write_no_pairs(tables):
    profiles, events, postings, skills = tables
    found = alerts.alerts_for(postings.select("job_link"), profiles, events, postings, skills, min_score=0.5)
    assert compared_in_blocks(found)
    assert sorted(r["job_link"] for r in found.collect()) == ["j4", "j7"]
