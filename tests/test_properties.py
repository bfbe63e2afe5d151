"""Properties: encoding then parsing returns every reading, and the pages of
a feed cover each record exactly once."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from plume import operators as ops
from plume.schemas import TYPED_SCHEMA

text = st.one_of(st.none(), st.text(max_size=12))
number = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.integers(min_value=-(10**6), max_value=10**6).map(float),
)
readings = st.lists(
    st.tuples(
        text,
        text,
        st.one_of(st.none(), st.dictionaries(st.text(max_size=5), st.text(max_size=8), max_size=3)),
        st.one_of(st.none(), st.dictionaries(st.text(max_size=5), st.floats(allow_nan=False, width=64), max_size=3)),
        text,
        text,
        text,
        number,
    ),
    min_size=1,
    max_size=40,
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    return a == b


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings)
def test_encode_then_parse_returns_each_reading(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, " + TYPED_SCHEMA.simpleString()[7:-1])
    back = ops.flatten_measurement(ops.parse_measurement(ops.decode_payload(ops.encode_measurement(df, keep=("i",)), keep=("i",))))
    got = {r["i"]: tuple(r)[1:] for r in back.collect()}
    assert len(got) == len(rows)
    for i, row in enumerate(rows):
        assert all(_same(w, g) for w, g in zip(row, got[i])), (row, got[i])


feeds = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=10**6)), st.sampled_from([7, 100, 1000, 10000])),
    min_size=1,
    max_size=30,
)


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feeds)
def test_pages_cover_each_record_once(spark, rows):
    polls = spark.createDataFrame([(i, f, l) for i, (f, l) in enumerate(rows)], "poll_id long, found long, page_limit int")
    per_poll = (
        ops.expand_pages(polls)
        .groupBy("poll_id")
        .agg(F.count("*").alias("n"), F.countDistinct("page").alias("distinct"), F.min("page").alias("first"), F.max("page").alias("last"))
        .collect()
    )
    pages = {r["poll_id"]: r for r in per_poll}
    assert len(pages) == len(rows)
    for i, (found, limit) in enumerate(rows):
        r = pages[i]
        assert r["n"] == r["distinct"] == r["last"] and r["first"] == 1
        if found is None or found == 0:
            assert r["n"] == 1
            continue
        assert (r["n"] - 1) * limit < found <= r["n"] * limit
