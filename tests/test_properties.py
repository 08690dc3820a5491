"""Queries without a SQL statement: round trips, laws, brute-force versions and error bounds."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import duckdb
import pandas as pd
import pytest

from jobscope.operators.geo import COUNTRY_FEATURES_SQL
from jobscope.operators.skills import SKILL_COOCCURRENCE_SQL, SKILL_MENTIONS_NORMALIZED_SQL, TOP_SKILLS_BY_LEVEL_SQL
from jobscope.plans import batch_jobs, feed_jobs, summaries
from jobscope.schemas import POSTING_COLUMNS, POSTING_FIELDS
from tests import feed_rules as rules
from tests.conftest import diff, duck, rows_of_spark, same_multiset

DATASETS = ["sf_small", "odd_dir"]


def _read(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_publish_feed_round_trip(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    messages = feed_jobs.publish_feed(spark, d).collect()
    postings = _read(d, "job_postings")
    want = sorted(json.dumps({c: r[c] for c in POSTING_COLUMNS if r[c] is not None}, sort_keys=True)
                  for r in postings.to_dict("records"))
    got = sorted(json.dumps(json.loads(m["value"]), sort_keys=True) for m in messages)
    assert got == want
    assert all(m["key"] == json.loads(m["value"])["job_link"] for m in messages)
    assert all(rules.reason(m["value"]) is None for m in messages)


def test_tables_have_a_lasting_place(spark, tmp_path):
    from jobscope.session import TABLES_DIR, table_path
    spark.conf.set(TABLES_DIR, f"{tmp_path}/tables/")
    try:
        assert table_path(spark.newSession(), "a") != table_path(spark, "a") == f"{tmp_path}/tables/jobscope/a"
    finally:
        spark.conf.unset(TABLES_DIR)


def _checked_postings(spark, sf_dir, clean):
    from jobscope.plans.inputs import dataset_id
    from jobscope.session import table_path
    from jobscope.sources.tables import latest_version
    return spark.read.parquet(f"{latest_version(spark, table_path(spark, dataset_id(sf_dir), 'checked', 'job_postings'))}/clean={clean}")


def test_valid_and_offending_postings_make_up_the_input(spark, sf_small):
    batch_jobs.validate_postings(spark, sf_small)
    good, bad = (_checked_postings(spark, sf_small, clean).select(*POSTING_COLUMNS) for clean in ("true", "false"))
    assert same_multiset(rows_of_spark(good.unionByName(bad)), rows_of_spark(spark.read.parquet(f"{sf_small}/job_postings.parquet").select(*POSTING_COLUMNS)))


def test_offending_postings_are_read_from_their_part_alone(spark, sf_small):
    result = batch_jobs.validate_postings(spark, sf_small)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(clean" in plan and "job_postings.parquet" not in plan


def test_a_long_chain_is_one_component(spark):
    from jobscope.operators.graph import connected_components
    edges = spark.range(300).selectExpr("id as src", "id + 1 as dst")
    assert {r["label"] for r in connected_components(spark.range(301).toDF("v"), edges).collect()} == {0}


def test_build_all_summaries_counts_and_rerun(spark, sf_small):
    first = dict(summaries.build_all_summaries(spark, sf_small).collect())
    again = dict(summaries.build_all_summaries(spark, sf_small).collect())
    assert first == again
    for name in ["location_heat_map", "country_features", "city_features", "company_level_counts",
                 "skill_level_counts", "top_skills_by_level"]:
        assert first[name] == getattr(batch_jobs, name)(spark, sf_small).count(), name
    assert first["year_features"] == batch_jobs.yearly_report(spark, sf_small).count() // 12


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximations_within_bounds(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    exact = {r["location_key"]: r["unique_companies"] for r in batch_jobs.location_heat_map(spark, d).collect()}
    for r in batch_jobs.approx_unique_companies_by_location(spark, d).collect():
        assert abs(r["unique_companies_estimate"] - exact[r["location_key"]]) <= 0.05 * exact[r["location_key"]]

    counts = pd.DataFrame([r.asDict() for r in batch_jobs.skill_level_counts(spark, d).collect()])
    for r in batch_jobs.approx_distinct_skills_per_level(spark, d).collect():
        g = counts[counts.job_level == r["job_level"]]
        assert r["mention_count"] == g.skill_count.sum()
        assert abs(r["distinct_skills_estimate"] - len(g)) <= 0.05 * len(g)
    got = defaultdict(list)
    for r in batch_jobs.approx_top_skills_by_level(spark, d).collect():
        got[r["job_level"]].append(r)
    for level, g in counts.groupby("job_level"):
        m = g.skill_count.sum()
        fifth = sorted(g.skill_count, reverse=True)[min(4, len(g) - 1)]
        rows = got[level]
        assert len(rows) == min(5, len(g))
        true = dict(zip(g.skill, g.skill_count))
        for r in rows:
            assert true[r["skill"]] >= fifth - 0.001 * m
            assert abs(r["skill_count_estimate"] - true[r["skill"]]) <= 0.001 * m

    durations = duck(d).execute(r"""
        SELECT search_country, datediff('day',
          try_cast(regexp_extract(first_seen, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE),
          try_cast(regexp_extract(last_processed_time, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE)) AS dur
        FROM job_postings WHERE search_country IS NOT NULL""").df().dropna()
    for r in batch_jobs.approx_duration_quantiles_by_country(spark, d).collect():
        values = sorted(durations[durations.search_country == r["search_country"]].dur)
        n = len(values)
        assert r["dated_count"] == n
        for q, v in [(0.5, r["median_duration_days"]), (0.9, r["p90_duration_days"])]:
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("dataset", DATASETS)
def test_skill_families_match_union_find(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    con = duck(d)
    skills = [r[0] for r in con.execute(f"SELECT DISTINCT skill FROM ({SKILL_MENTIONS_NORMALIZED_SQL})").fetchall()]
    parent = {s: s for s in skills}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, n in con.execute(SKILL_COOCCURRENCE_SQL).fetchall():
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for s in skills:
        members[find(s)].append(s)
    want = [(s, min(members[find(s)]), len(members[find(s)])) for s in skills]
    got = rows_of_spark(batch_jobs.skill_graph_components(spark, d))
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_live_features_and_changes(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    feed, store, postings = _read(d, "feed_messages"), _read(d, "posting_store"), _read(d, "job_postings")
    state = rules.merged_store(feed, store)
    current = rules.current_postings(postings, state)
    con = duckdb.connect()
    con.register("job_postings", current)
    for sql, job in [(COUNTRY_FEATURES_SQL.replace("is_being_worked = 't'", "is_being_worked IN ('t', 'true')"),
                      feed_jobs.live_country_features),
                     (TOP_SKILLS_BY_LEVEL_SQL, feed_jobs.live_top_skills_by_level)]:
        if "job_skills" in sql:
            con.register("job_skills", _read(d, "job_skills"))
        want = [tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in r) for r in con.execute(sql).fetchall()]
        got = rows_of_spark(job(spark, d))
        assert same_multiset(got, want), diff(got, want)

    acc = rules.accepted(feed)
    batch_links, store_links = set(postings.job_link), set(store.job_link)
    want = []
    for link, g in acc.groupby("job_link"):
        fields = {k for f in g.fields for k, v in f.items() if v is not None and k != "job_link"}
        want.append((link, link in batch_links, link in store_links, len(fields & set(POSTING_FIELDS)),
                     len(fields - set(POSTING_COLUMNS)), len(g)))
    got = rows_of_spark(feed_jobs.live_posting_changes(spark, d))
    assert same_multiset(got, want), diff(got, want)


def test_validate_quarantine_keeps_all_columns(spark, sf_small):
    flagged = batch_jobs.validate_postings(spark, sf_small).count()
    stored = _checked_postings(spark, sf_small, "false")
    assert stored.columns == [*POSTING_COLUMNS, "issues"] and stored.count() == flagged > 0
