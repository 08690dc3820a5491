"""Physical plans: built-in expressions only, no cartesian products, pruned scans, limits before shuffles."""

from __future__ import annotations

import pytest

from jobscope.operators import companies, feed, geo, skills
from jobscope.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return {name: getattr(inputs, name)(spark, sf_small) for name in ["postings", "skills", "feed", "store"]}


def test_top_k_limits_rows_before_the_shuffle(tables):
    counts = skills.mention_counts(tables["postings"], tables["skills"], "job_level")
    plan = skills.top_skills(counts, "job_level")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns_with_pushed_filters(tables):
    plan = _plan(companies.company_counts(tables["postings"]))
    assert "ReadSchema: struct<company:string,job_level:string>" in plan
    assert "IsNotNull(job_level)" in plan and "IsNotNull(company)" in plan
    plan = _plan(skills.top_skills_for_level(tables["postings"], tables["skills"], "Entry level"))
    assert "EqualTo(job_level,Entry level)" in plan


def test_aggregations_combine_map_side(tables):
    plan = _plan(geo.location_stats(tables["postings"]))
    assert plan.count("Exchange") == 2
    assert "partial_count" in plan and "partial_mode" in plan


def test_results_do_not_depend_on_partitioning(spark, tables):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        p, s, f = (tables[k].repartition(partitions) for k in ["postings", "skills", "feed"])
        out = {
            "heat": geo.location_stats(p),
            "top": skills.top_skills(skills.mention_counts(p, s, "job_level"), "job_level"),
            "latest": feed.latest_postings(f).drop("extra"),
            "mix": companies.company_level_mix(companies.company_counts(p)),
        }
        return {k: sorted(map(tuple, v.collect()), key=repr) for k, v in out.items()}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert run(1) == run(7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
