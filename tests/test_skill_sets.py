"""Cleaned skill sets: one row per link, and never one row per skill in a shuffle by link."""

import re

import pytest
from pyspark.sql import functions as F

from jobscope.operators import graph, like_model, seekers, skills

LISTS = [("a", "Go, SQL ,go"), ("a", "Jira"), ("a", "Jira"), ("b", None), ("c", " ,"), ("d", "sql,Go")]


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame(LISTS, "job_link string, job_skills string")


def shuffled_by_skill(df):
    """Whether rows of one link and skill are dealt out somewhere in the plan."""
    return re.search(r"hashpartitioning\(job_link#\d+, skill#", df._jdf.queryExecution().executedPlan().toString())


def test_skill_sets_join_all_lists_of_a_link(lists):
    found = {r["job_link"]: sorted(r["skills"]) for r in skills.skill_sets(lists).collect()}
    assert found == {"a": ["go", "jira", "sql"], "c": [], "d": ["go", "sql"]}


def test_mentions_are_split_after_the_shuffle(lists):
    mentions = skills.normalized_mentions(lists)
    assert not shuffled_by_skill(mentions)
    assert sorted(map(tuple, mentions.collect())) == [("a", "go"), ("a", "jira"), ("a", "sql"), ("d", "go"), ("d", "sql")]


def test_pairs_of_skills_need_no_join(lists):
    pairs = skills.skill_cooccurrence(lists)
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, pairs.collect())) == [("go", "jira", 1), ("go", "sql", 2), ("jira", "sql", 1)]


def test_skill_families_read_sets_not_mentions(lists, monkeypatch):
    edges = []
    monkeypatch.setattr(graph, "connected_components", lambda v, e: edges.append(e) or v.withColumn("label", F.col("v")))
    assert graph.skill_graph_components(lists).count() == 3
    assert not shuffled_by_skill(edges[0])


def test_skill_gaps_join_sets(spark, lists):
    profiles = spark.createDataFrame([(1, "X", "Y", ["GO"])], "user_id long, search_country string, job_level string, skills array<string>")
    postings = spark.createDataFrame([("a", "X", "Y", "t"), ("d", "X", "Y", "t")], "job_link string, search_country string, job_level string, is_being_worked string")
    gaps = seekers.skill_gaps(profiles, postings, lists)
    assert not shuffled_by_skill(gaps)
    assert sorted(map(tuple, gaps.collect())) == [(1, 1, "sql", 2, 1.0), (1, 2, "jira", 1, 0.5)]


def test_facts_of_likes_join_sets(spark, lists):
    profiles = spark.createDataFrame([(1, "X", "Y", ["GO"])], "user_id long, search_country string, job_level string, skills array<string>")
    postings = spark.createDataFrame([("d", "X", "Y", "t")], "job_link string, search_country string, job_level string, is_being_worked string")
    pairs = spark.createDataFrame([(1, "d", 0, 1), (1, "c", 1, 0)], "user_id long, job_link string, fold int, liked int")
    facts = like_model.describe(pairs, pairs, profiles, postings, lists, 0.5)
    assert not shuffled_by_skill(facts)
    assert {r["job_link"]: round(r["shared_skills"] ** 2, 6) for r in facts.collect()} == {"d": 0.5, "c": 0.0}
