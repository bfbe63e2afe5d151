"""Outages, corrections, episodes, drift and coverage equal plain models."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from plume import jobs
from plume.operators.drift import schema_drift
from plume.plans.coverage import coverage_gaps
from tests import model

NOW = {"availableNow": True}
COPIES = ("partition", "offset")


def decided_rows(spark, topic):
    stored = topic.read(spark)
    decided = model.stored_messages(stored)
    return decided, spark.createDataFrame([r for r, _ in decided], stored.schema)


def test_drift(spark, odd):
    decided, rows = decided_rows(spark, jobs.raw_topic(odd))
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    objects = {(r["partition"], r["offset"]): (r["timestamp"], json.loads(t)) for r, t in decided if model.load_object(t)}
    names = {n for _, o in objects.values() for n in o} | set(model.FIELDS)
    want = defaultdict(list)
    for at, o in objects.values():
        for name in names:
            want[name, kinds[type(o[name])] if name in o else "absent"].append(at)
    found = schema_drift(rows).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        k: (k[0] in model.FIELDS, len(v), min(v), max(v)) for k, v in want.items()
    }
    assert len(found) == len(want)


def test_drift_of_repeated_names(spark):
    # Made-up messages that repeat a name, at the top and within a value.
    texts = ['{"a":1,"a":"2"}', '{"a":{"x":1,"x":2},"b":[1],"b":true}', "{}", "[]", None]
    rows = [(0, i, jobs.AS_OF, None if t is None else t.encode()) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    found = {(r["field"], r["json_type"]): r["messages"] for r in schema_drift(messages, known=("c",)).collect()}
    assert found == {("a", "string"): 1, ("a", "object"): 1, ("a", "absent"): 1, ("b", "boolean"): 1, ("b", "absent"): 2,
                     ("c", "absent"): 3}


def plain_gaps(polls) -> set[tuple]:
    """``polls``: profile, start, end and whether complete."""
    want = set()
    for profile in {p[0] for p in polls}:
        own = [p[1:] for p in polls if p[0] == profile]
        at, end = min(p[0] for p in own), max(p[1] for p in own)
        for start, stop in [*sorted(p[:2] for p in own if p[2]), (end, end)]:
            if start > at:
                failed = sum(not p[2] and max(p[0], at) < min(p[1], start) for p in own)
                want.add((profile, at, start, failed))
            at = max(at, stop)
    return want


def test_coverage_over_midnight(spark):
    """Made-up polls: windows that touch at midnight, days without any, one profile
    without a complete poll."""
    at = lambda text: datetime.fromisoformat(f"2025-09-{text}")
    polls = [
        ("a", at("01 22:00"), 60, True), ("a", at("02 00:00"), 120, True), ("a", at("02 01:00"), 60, True),
        ("a", at("05 12:00"), 30, True), ("a", at("05 00:00"), 60, False), ("a", at("05 11:30"), 600, False),
        ("a", at("07 00:00"), 60, True), ("b", at("03 00:00"), 60, False), ("b", at("04 00:00"), 60, False),
    ]
    rows = spark.createDataFrame([(i, p[0], p[1], p[2]) for i, p in enumerate(polls)],
                                 "poll_id long, profile string, as_of timestamp, lookback_minutes int")
    report = spark.createDataFrame([(i, False, 0 if p[3] else 1) for i, p in enumerate(polls)],
                                   "poll_id long, count_missing boolean, pages_failed int")
    want = plain_gaps([(p[0], p[1] - timedelta(minutes=p[2]), p[1], p[3]) for p in polls])
    assert {tuple(r) for r in coverage_gaps(rows, report).collect()} == want
    assert ("a", at("02 01:00"), at("05 11:30"), 2) in want and ("b", at("02 23:00"), at("04 00:00"), 2) in want
