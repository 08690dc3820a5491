"""Random feed values, cleanly written or damaged, judged by Spark and by Python's strict JSON reader.

All values are made up by the test.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobscope.functions.feed_json import field_text_map, with_reason
from jobscope.schemas import FEED_SCHEMA
from tests import feed_rules as rules

names = st.sampled_from(["job_link", "company", "job_level", "salary", "tags", "benefits", "naïve", "a b", ""])
scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.text(st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(names, inner, max_size=3)), max_leaves=6)
objects = st.dictionaries(names, values, max_size=5)


@st.composite
def feed_value(draw):
    obj = draw(objects)
    if draw(st.booleans()):
        obj["job_link"] = draw(st.one_of(st.text(max_size=6), st.integers(0, 9), st.none()))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()),
                      separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    damage = draw(st.sampled_from(["none", "none", "none", "truncate", "single_quotes", "repeat", "array",
                                   "trailing", "padded", "scalar", "null"]))
    if damage == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif damage == "single_quotes":
        text = text.replace('"', "'")
    elif damage == "repeat" and obj:
        key = next(iter(obj))
        text = text[:-1] + ("," if len(text) > 2 else "") + json.dumps(key) + ":1}"
    elif damage == "array":
        text = "[" + text + "]"
    elif damage == "trailing":
        text = text + draw(st.sampled_from([" x", "}", "]", ",1", "{}"]))
    elif damage == "padded":
        text = "  " + text + "\n"
    elif damage == "scalar":
        text = json.dumps(draw(scalars))
    elif damage == "null":
        return None
    return text


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.data_too_large])
@given(st.lists(feed_value(), min_size=40, max_size=40))
def test_reasons_and_field_text_agree(spark, batch):
    rows = [("k", v, "t", 0, i, None) for i, v in enumerate(batch)]
    df = with_reason(spark.createDataFrame(rows, FEED_SCHEMA))
    got = {r["offset"]: (r["reason"], r["fields"]) for r in
           df.select("offset", "reason", field_text_map("value").alias("fields")).collect()}
    for i, v in enumerate(batch):
        want = rules.reason(v)
        assert got[i][0] == want, (v, got[i][0], want)
        if want is None:
            parsed = json.loads(v)
            fields = got[i][1]
            assert set(fields) == set(parsed), v
            for k, x in parsed.items():
                if isinstance(x, (dict, list)):
                    # Nested values are compact JSON in the order written; characters beyond U+FFFF
                    # may come back escaped, so both sides are compared in their escaped form.
                    compact = json.dumps(x, separators=(",", ":"))
                    assert json.dumps(json.loads(fields[k]), separators=(",", ":")) == compact, v
                    assert len(fields[k].encode("utf-16-le")) <= len(compact.encode("utf-16-le")), v
                else:
                    assert fields[k] == rules.text(x), v
