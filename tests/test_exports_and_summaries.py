"""CSV exports with broken records, stored monthly summaries, sketches of frequent skills, and lookups by key."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from jobscope.operators import feed, geo, hiring, reports
from jobscope.plans import batch_jobs, inputs
from jobscope.schemas import POSTING_COLUMNS, POSTINGS_SCHEMA
from jobscope.sources.csv_exports import load_exports
from jobscope.sources.tables import read_latest
from tests.conftest import duck


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_broken_csv_records_are_set_aside(spark, tmp_path):
    # Records made up for this test, some broken on purpose.
    good = ['"a","x, ""y""\\, z\nnext line"', '"b",""', '"",","', '"e","é\t "']
    broken = ['"c"', '"d","one","two"', '"only ""one""\nfield"']
    for k, records in enumerate(([good[0], broken[0], good[1]], [broken[1], good[2], broken[2], good[3]], [])):
        (tmp_path / "skills").mkdir(exist_ok=True)
        (tmp_path / "skills" / f"{k}.csv").write_text("\n".join(["job_link,job_skills", *records]) + "\n", newline="")
    (tmp_path / "postings.csv").write_text(",".join(POSTING_COLUMNS) + "\n" + ",".join(['"p"'] * 14) + "\n" + ",".join(['"q"'] * 13) + "\n", newline="")
    paths = {"postings": f"{tmp_path}/postings.csv", "skills": f"{tmp_path}/skills"}
    for _ in range(2):
        found = load_exports(spark, paths, f"{tmp_path}/tables").collect()
        loaded = sorted(tuple(r["fields"]) for r in found if r["export"] == "skills" and r["fields"])
        assert loaded == sorted([("a", 'x, "y"\\, z\nnext line'), ("b", ""), ("", ","), ("e", "é\t ")])
        assert sorted(r["rejected_record"] for r in found if not r["fields"]) == sorted([*broken, ",".join(['"q"'] * 13)])
        assert all((r["fields"] is None) != (r["rejected_record"] is None) for r in found)
        table = read_latest(spark, f"{tmp_path}/tables/postings")
        assert table.filter("loaded = 'true'").select(*POSTING_COLUMNS).collect() == [("p",) * 14]
        assert table.count() == 2


@pytest.mark.parametrize("dataset", ["sf_small", "odd_dir"])
def test_companies_over_twelve_months(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    months = defaultdict(list)
    day = r"try_cast(regexp_extract(first_seen, '^ *(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE)"
    for place, company, year, month in duck(data_dir).execute(
            f"SELECT job_location, company, year({day}), month({day}) FROM job_postings WHERE trim(job_location, ' ') <> '' AND {day} IS NOT NULL").fetchall():
        months[place, 12 * year + month - 1].append(company)
    found = batch_jobs.companies_hiring_over_time(spark, data_dir).collect()
    assert len(found) == len(months)
    for r in found:
        end = 12 * r["year"] + r["month"] - 1
        rows = [c for k in range(12) for c in months.get((r["location_key"], end - k), [])]
        assert r["job_count"] == len(rows)
        exact = len({c for c in rows if c is not None})
        assert abs(r["companies_estimate"] - exact) <= 0.05 * exact


def test_periods_are_answered_from_stored_summaries(spark, tmp_path):
    rows = [("x", None, None, None, None, None, f"c{k % 30_000}", "Bern", f"2024-{1 + k % 6}-01", *[None] * 5) for k in range(60_000)]
    postings = spark.createDataFrame(rows, POSTINGS_SCHEMA)
    hiring.monthly_companies(postings).write.parquet(f"{tmp_path}/monthly")
    stored = spark.read.parquet(f"{tmp_path}/monthly")
    last = hiring.companies_over_periods(stored).filter("month = 6").first()
    assert last["job_count"] == 60_000 and abs(last["companies_estimate"] - 30_000) <= 1500
    assert hiring.companies_over_periods(stored, months=1).filter("month = 6").first()["job_count"] == 10_000


def test_lookups_aggregate_requested_locations_only(spark, sf_small):
    requests = inputs.requests(spark, sf_small)
    plan = plan_of(geo.location_stats(reports.requested(inputs.postings(spark, sf_small), requests)))
    # The top line is the last step: the postings are reduced below the aggregation.
    assert 0 <= plan.index("Aggregate") < plan.index("LeftSemi")
    assert "LeftSemi" in plan_of(batch_jobs.location_lookup(spark, sf_small))


def test_yearly_rows_are_those_of_the_input(spark, tmp_path):
    def run(year):
        rows = [("x", f"{year}-03-05", *[None] * 6, f"{year}-03-01", *[None] * 5)]
        spark.createDataFrame(rows, POSTINGS_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/job_postings.parquet")
        return [(r["year"], r["avg_duration_mar"]) for r in batch_jobs.year_features(spark, str(tmp_path)).collect()]

    assert run(2023) == [(2023, 4.0)] and run(2024) == [(2024, 4.0)]
    table = read_latest(spark, batch_jobs._out(spark, str(tmp_path), "summaries", "year_features"))
    assert sorted(r["year"] for r in table.collect()) == [2023, 2024]
