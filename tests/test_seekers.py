"""Seekers' recommendations, status periods and predicted likes on small made-up rows, and the quality of the predictions."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest

from jobscope.operators import seekers
from jobscope.operators.feed import posting_status_periods
from jobscope.operators.skills import normalized_mentions
from jobscope.schemas import FEED_SCHEMA

POSTINGS = "job_link string, is_being_worked string, search_country string, job_level string"
PROFILES = "user_id long, search_country string, job_level string, skills array<string>"


def test_recommendations_fit_the_profile_and_leave_out_judged_postings(spark):
    postings = spark.createDataFrame(
        [("short", "t", "US", "Senior"), ("short", "t", "US", "Senior"), ("long", "true", "US", "Senior"),
         ("closed", "f", "US", "Senior"), ("abroad", "t", "UK", "Senior"), ("skipped", "t", "US", "Senior"),
         ("viewed", "t", "US", "Senior"), ("nowhere", "t", None, "Senior")], POSTINGS)
    skills = spark.createDataFrame(
        [("short", "SQL, go"), ("long", "sql,Go,a,b,c,d"), ("closed", "sql"), ("abroad", "sql"), ("skipped", "sql"),
         ("viewed", "SQL,,x"), ("nowhere", "sql"), ("short", None)], "job_link string, job_skills string")
    profiles = spark.createDataFrame(
        [(1, "US", "Senior", ["Sql ", "GO", None, ""]), (2, "US", None, ["sql"]), (3, "US", "Senior", None)], PROFILES)
    events = spark.createDataFrame([(1, "skipped", "skip"), (1, "viewed", "view"), (1, "long", None), (3, "short", "like")],
                                   "user_id long, job_link string, action string")
    got = seekers.personal_recommendations(profiles, events, postings, skills).orderBy("user_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, "short", 1.0), (1, 2, "long", 1 / 3), (1, 3, "viewed", 1 / 3)]


def test_status_periods(spark):
    at = lambda minute: datetime(2024, 5, 1, 12, minute)
    # Made-up feed records; offset 3 arrives twice, offset 4 has no clear status, offset 5 is late.
    said = [(0, "t", 0), (1, True, 1), (2, "f", 2), (3, "true", 9), (3, "true", 9), (4, "yes", 10), (5, False, 3)]
    value = lambda s: '{"job_link":"a","is_being_worked":%s}' % (str(s).lower() if isinstance(s, bool) else f'"{s}"')
    feed = spark.createDataFrame([("a", value(s), "live", 0, offset, at(m)) for offset, s, m in said], FEED_SCHEMA)
    got = posting_status_periods(feed).orderBy("period").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, True, at(0), at(2), 2), ("a", 2, False, at(2), at(9), 1), ("a", 3, True, at(9), at(3), 1),
        ("a", 4, False, at(3), None, 1)]


def test_likes_of_a_busy_seeker_are_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(seekers, "LIKES_AT_ONCE", 4)
    at = datetime(2024, 12, 1)
    rows = [(k, 1, f"p{k:02}", "like", at) for k in range(30)] + [(100, 2, "p00", "like", at), (101, 2, "p29", "like", at), (102, 3, "p05", "like", at)]
    events = spark.createDataFrame(rows, "event_id long, user_id long, job_link string, action string, ts timestamp")
    found = {(r["job_link"], r["rank"]): (r["other_job_link"], r["shared_likes"]) for r in seekers.also_liked(events).collect()}
    assert len(found) == 150
    assert [found["p00", n] for n in (1, 2, 3)] == [("p29", 2), ("p01", 1), ("p02", 1)]
    assert [found["p05", n] for n in (1, 2)] == [("p00", 1), ("p01", 1)]
