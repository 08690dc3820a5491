"""Feed, store and live-view jobs against the plain-Python statement of the feed rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from jobscope.operators.geo import LOCATION_HEAT_MAP_SQL
from jobscope.plans import feed_jobs
from jobscope.schemas import POSTING_FIELDS
from tests import feed_rules as rules
from tests.conftest import diff, rows_of_spark, same_multiset

DATASETS = ["sf_small", "odd_dir"]


def _read(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _store_rows_spark(df):
    return [(r["job_link"], *[r[c] for c in POSTING_FIELDS], tuple(sorted((r["extra"] or {}).items())))
            for r in df.collect()]


@pytest.mark.parametrize("dataset", DATASETS)
def test_posting_cells(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    want = rules.cells(_read(d, "feed_messages"))
    got = rows_of_spark(feed_jobs.posting_cells(spark, d))
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_parse_feed_keys_and_extra(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    acc = rules.accepted(_read(d, "feed_messages"))
    want = [(r.partition, r.offset, r.job_link,
             *[rules.text(r.fields.get(c)) for c in POSTING_FIELDS],
             tuple(sorted((k, rules.text(v)) for k, v in r.fields.items()
                          if k not in POSTING_FIELDS and k != "job_link" and v is not None)))
            for r in acc.itertuples()]
    got = [(r["partition"], r["offset"], r["job_link"], *[r[c] for c in POSTING_FIELDS],
            tuple(sorted(r["extra"].items()))) for r in feed_jobs.parse_feed(spark, d).collect()]
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_latest_postings(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    want = rules.store_rows(rules.merged_store(_read(d, "feed_messages")))
    got = _store_rows_spark(feed_jobs.latest_postings(spark, d))
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_activity_and_drift(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    acc = rules.accepted(_read(d, "feed_messages"))
    acc["day"] = acc["timestamp"].dt.tz_convert("UTC").dt.date
    firsts = acc.sort_values(["offset", "partition"]).drop_duplicates("job_link")
    new = firsts.groupby("day").size()
    want = [(day, len(g), g.job_link.nunique(), int(new.get(day, 0))) for day, g in acc.groupby("day")]
    got = rows_of_spark(feed_jobs.daily_live_activity(spark, d))
    assert same_multiset(got, want), diff(got, want)

    stats: dict = {}
    for r in acc.itertuples():
        for k, v in r.fields.items():
            s = stats.setdefault(k, [0, 0, 0, r.timestamp])
            s[0] += v is not None
            s[1] += v is None
            s[2] += v == ""
            s[3] = min(s[3], r.timestamp)
    want = [(k, k in ["job_link", *POSTING_FIELDS], a, b, c, t.tz_convert("UTC").tz_localize(None).to_pydatetime())
            for k, (a, b, c, t) in stats.items()]
    got = rows_of_spark(feed_jobs.feed_schema_drift(spark, d))
    assert same_multiset(got, want), diff(got, want)
