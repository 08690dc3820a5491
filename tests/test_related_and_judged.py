"""Judged postings, association rules, status periods and seen offsets against plain statements of the same rules."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pandas as pd
import pytest

from jobscope.operators import frequent_groups
from jobscope.operators.feed import posting_status_periods
from jobscope.schemas import FEED_SCHEMA
from tests import feed_rules as rules


def test_frequent_groups_are_counted_over_many_blocks(spark, monkeypatch):
    """Sets and groups that fill several blocks give the same counts as one by one."""
    monkeypatch.setattr(frequent_groups, "BLOCK", 50)
    monkeypatch.setattr(frequent_groups, "GROUPS", 3)
    rng = random.Random(11)
    sets = [[s for k, s in enumerate("éabcdef") if rng.random() < 0.9 - k / 10] for _ in range(333)]
    want = {group: n for size in range(1, 8) for group in combinations("abcdefé", size) if (n := sum(set(group) <= set(s) for s in sets)) >= 40}
    table = spark.createDataFrame([(s,) for s in sets], "items array<string>").repartition(5)
    assert {tuple(r["items"]): r["count"] for r in frequent_groups.frequent_groups(table, 40).collect()} == want
    assert max(map(len, want)) > 3


def test_a_busy_posting_is_spread_over_many_parts(spark):
    """One link has nearly all updates; its periods are the same as from one sorted list."""
    rng = random.Random(3)
    start, said = datetime(2024, 5, 1), []
    is_open = True
    for offset in range(3000):
        is_open ^= rng.random() < 0.02
        said.append(("hot" if offset % 50 else f"cold{offset % 3}", offset, is_open, start + timedelta(minutes=offset)))
    feed = spark.createDataFrame([(None, json.dumps({"job_link": link, "is_being_worked": now}), "feed", 0, o, at) for link, o, now, at in said], FEED_SCHEMA)
    want = []
    for link in {x[0] for x in said}:
        runs = [list(g) for _, g in groupby([x for x in said if x[0] == link], key=lambda x: x[2])]
        want += [(link, n, run[0][2], run[0][3], runs[n][0][3] if n < len(runs) else None, len(run)) for n, run in enumerate(runs, 1)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        periods = posting_status_periods(feed)
        assert sorted(map(tuple, periods.collect())) == sorted(want)
        # No window sorts all updates of a link: those over single updates are also split by part.
        windows = [line for line in periods._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
        assert windows and all("_part" in line for line in windows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
