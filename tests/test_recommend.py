"""Segment recommendations against a direct pandas computation on made-up postings."""

from __future__ import annotations

import pandas as pd

from jobscope.operators.recommend import recommend_postings
from jobscope.schemas import POSTING_COLUMNS, POSTINGS_SCHEMA, SKILLS_SCHEMA


def _row(link, open_flag, country, level, last, title="T", company="C"):
    r = dict.fromkeys(POSTING_COLUMNS)
    r.update(job_link=link, is_being_worked=open_flag, search_country=country, job_level=level,
             last_processed_time=last, job_title=title, company=company)
    return tuple(r[c] for c in POSTING_COLUMNS)


# Made-up postings and skill lists.
POSTINGS = [
    _row("p1", "t", "US", "Senior", "2024-05-01"), _row("p1", "t", "US", "Senior", "2024-05-01"),
    _row("p2", "true", "US", "Senior", "2024-06-01"), _row("p3", "f", "US", "Senior", "2024-07-01"),
    _row("p4", "t", "US", "Senior", None), _row("p5", "t", "UK", "Senior", "2024-01-01"),
    _row("p6", "t", None, "Senior", "2024-01-01"), _row("p7", "t", "US", "Senior", "2024-06-01"),
]
SKILLS = [("p1", "SQL, python"), ("p2", "sql,Go"), ("p3", "SQL,Go,Rust"), ("p4", "Python"), ("p5", "SQL"),
          ("p7", "Go"), ("p7", "sql"), ("p9", "SQL")]


def _brute(k):
    p = pd.DataFrame(POSTINGS, columns=POSTING_COLUMNS)
    s = pd.DataFrame(SKILLS, columns=["job_link", "job_skills"])
    m = {(link, x.strip(" ").lower()) for link, lst in s.itertuples(index=False) for x in lst.split(",")}
    m = pd.DataFrame(sorted(m), columns=["job_link", "skill"])
    m = m[m.skill != ""]
    seg = p.dropna(subset=["search_country", "job_level"])
    out = []
    for key, g in seg.groupby(["search_country", "job_level"]):
        links = set(g.job_link)
        mm = m[m.job_link.isin(links)]
        weight = mm.groupby("skill").job_link.nunique() / len(links)
        rows = []
        for link, gg in g[g.is_being_worked.isin(["t", "true"])].groupby("job_link"):
            sk = mm[mm.job_link == link].skill
            if len(sk) == 0:
                continue
            last = pd.to_datetime(gg.last_processed_time, errors="coerce").max()
            rows.append((link, float(weight[sk].sum()), len(sk), last))
        rows.sort(key=lambda r: (-r[1], -(r[3].value if pd.notna(r[3]) else -2**62), r[0]))
        out += [(*key, r[0], round(r[1], 9), r[2]) for r in rows[:k]]
    return sorted(out)


def test_matches_brute_force(spark):
    postings = spark.createDataFrame(POSTINGS, POSTINGS_SCHEMA)
    skills = spark.createDataFrame(SKILLS, SKILLS_SCHEMA)
    for k in (1, 2, 10):
        got = sorted((r[0], r[1], r[2], round(r[5], 9), r[6]) for r in recommend_postings(postings, skills, k).collect())
        assert got == _brute(k), k


def test_feedback_reorders_within_a_segment(spark):
    postings = spark.createDataFrame(POSTINGS, POSTINGS_SCHEMA)
    skills = spark.createDataFrame(SKILLS, SKILLS_SCHEMA)
    plain = [r["job_link"] for r in recommend_postings(postings, skills, 10)
             .filter("search_country = 'US'").orderBy("score", ascending=False).collect()]
    # Made-up feedback: the top posting is skipped often, the last one liked.
    votes = spark.createDataFrame([(plain[0], 0, 9), (plain[-1], 9, 0)], "job_link string, likes long, skips long")
    ranked = recommend_postings(postings, skills, 10, feedback=votes).filter("search_country = 'US'").collect()
    by_link = {r["job_link"]: r["score"] for r in ranked}
    base = {r["job_link"]: r["score"] for r in recommend_postings(postings, skills, 10).collect()}
    assert by_link[plain[0]] < base[plain[0]] and by_link[plain[-1]] > base[plain[-1]]
    untouched = plain[1:-1]
    assert all(abs(by_link[link] - base[link]) < 1e-12 for link in untouched)
