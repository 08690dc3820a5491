"""A plain-Python statement of the feed rules, used to check the Spark operators.

It reads records one by one with the standard ``json`` module: strict syntax,
no NaN, no trailing text, repeated names detected through the pairs hook.
"""

from __future__ import annotations

import json

import pandas as pd

from jobscope.schemas import POSTING_COLUMNS, POSTING_FIELDS


class _Object(list):
    """A JSON object kept as its list of (name, value) pairs, repeats included."""


def _reject_constant(name):
    raise ValueError(name)


def reason(value):
    if value is None:
        return "null_value"
    try:
        obj = json.loads(value, object_pairs_hook=_Object, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, _Object):
        return "not_an_object"
    names = [k for k, _ in obj]
    if len(names) != len(set(names)):
        return "duplicate_field"
    d = dict(obj)
    if "job_link" not in d or d["job_link"] is None:
        return "missing_job_link"
    if not isinstance(d["job_link"], str) or d["job_link"] == "":
        return "invalid_job_link"
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def distinct_records(feed: pd.DataFrame) -> pd.DataFrame:
    return feed.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


def classified_records(feed: pd.DataFrame) -> pd.DataFrame:
    d = distinct_records(feed).copy()
    d["reason"] = [reason(v) for v in d["value"]]
    d["fields"] = [json.loads(v) if r is None else None for v, r in zip(d["value"], d["reason"])]
    return d


def accepted(feed: pd.DataFrame) -> pd.DataFrame:
    d = classified_records(feed)
    d = d[d["reason"].isna()].copy()
    d["job_link"] = [f["job_link"] for f in d["fields"]]
    return d


def cells(feed: pd.DataFrame) -> list[tuple]:
    out = []
    for r in accepted(feed).itertuples():
        for k, v in r.fields.items():
            if k != "job_link" and v is not None:
                out.append((r.partition, r.offset, r.job_link, k, text(v)))
    return out


def merged_store(feed: pd.DataFrame, store: pd.DataFrame | None = None) -> dict:
    """job_link -> (13 field values, extra dict), applying records in (offset, partition) order."""
    state: dict = {}
    if store is not None:
        for r in store.to_dict("records"):
            extra = dict(r["extra"]) if r["extra"] is not None else {}
            state[r["job_link"]] = ({c: r[c] for c in POSTING_FIELDS}, extra)
    acc = accepted(feed).sort_values(["offset", "partition"])
    for r in acc.itertuples():
        fields, extra = state.setdefault(r.job_link, ({c: None for c in POSTING_FIELDS}, {}))
        for k, v in r.fields.items():
            if k == "job_link" or v is None:
                continue
            if k in POSTING_COLUMNS:
                fields[k] = text(v)
            else:
                extra[k] = text(v)
    return state


def store_rows(state: dict) -> list[tuple]:
    return [(k, *[f[c] for c in POSTING_FIELDS], tuple(sorted(e.items()))) for k, (f, e) in state.items()]


def current_postings(postings: pd.DataFrame, state: dict) -> pd.DataFrame:
    rows = []
    batch_links = set(postings["job_link"])
    for r in postings.to_dict("records"):
        live = state.get(r["job_link"])
        if live is not None:
            for c in POSTING_FIELDS:
                if live[0][c] is not None:
                    r[c] = live[0][c]
        rows.append(r)
    for k, (f, _) in state.items():
        if k not in batch_links:
            rows.append({"job_link": k, **f})
    return pd.DataFrame(rows, columns=POSTING_COLUMNS)
