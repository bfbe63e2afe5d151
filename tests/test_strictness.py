"""What counts as one JSON object, and the field rules that all parses share."""

from __future__ import annotations

import http.client
import urllib.request
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from plume import jobs
from plume import operators as ops
from plume.functions.json import is_json_object
from plume.session import scratch_root
from plume.sources.api import urllib_get
from tests import model

# All texts are made up for the test.
OBJECTS = [
    '{"a":1}',
    " " * 70 + '{"a":1}' + "\n" * 70,
    '{"a":"x\\"y]["}',
    '{"a":[[1],[2]]}',
    '{"a":1,"a":2}',
    '{"a":"it\'s"}',
]
OTHERS = [
    '{"a":"x\ty"}',
    "{'a':1}",
    '{"a":1}][{"b":2}',
    '{"a":1},0][{"b":2}',
    '{"a":1} tail',
    "[1]",
    '{"a":',
    "",
    None,
]


def test_only_whole_objects_count(spark):
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(OBJECTS + OTHERS)], "i int, text string")
    found = [r[1] for r in rows.select("i", is_json_object(F.col("text"))).orderBy("i").collect()]
    assert found == [True] * len(OBJECTS) + [False] * len(OTHERS)


def test_control_characters_never_become_a_reading(spark):
    record = spark.createDataFrame([('{"city":"x\ty","value":5}',)], "record string")
    assert list(ops.conform_measurement(record).first()) == [None] * 8


def test_a_repeated_key_keeps_the_page(spark):
    body = '{"meta":{"found":2},"results":[{"a":1,"a":2},{"b":3}]}'
    pages = ops.parse_envelope(spark.createDataFrame([(body,), (body + " tail",)], "body string"))
    assert [(r["found"], r["n_results"]) for r in pages.collect()] == [(2, 2), (None, None)]
    assert ops.explode_results(pages).count() == 2


def test_an_envelope_keeps_numbers_and_elements_as_written(spark):
    # Made-up bodies; the second repeats a name in a record, the third hides text in a value.
    bodies = [
        '{"meta": {"found": 7, "a":12.50,"b" : 1e3,"c":"1.50","d":null,"e":-0.0}, "results":[{"x":1},null,"t",2]}',
        '{"meta":{"found":2},"results":[{"a":1,"a":2},null]}',
        '{"meta":{"a":": 5","found":1.0},"results":null}',
        '{"meta":{"deep":{"found":3},"found":4}}',
    ]
    pages = [r for r in ops.parse_envelope(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()]
    assert pages[0]["meta"] == {"found": "7", "a": "12.50", "b": "1e3", "c": "1.50", "d": None, "e": "-0.0"}
    assert pages[0]["results"] == ['{"x":1}', "null", '"t"', "2"]
    assert pages[1]["results"][1] == "null" and pages[1]["n_results"] == 2
    assert [p["found"] for p in pages] == [7, 2, 1, 4]
    assert pages[2]["meta"]["a"] == ": 5" and pages[2]["results"] is None


NAN, INFINITE = float("nan"), float("inf")


def test_a_broken_answer_is_no_answer(monkeypatch):
    def broken(*args, **kwargs):
        raise http.client.IncompleteRead(b"")

    monkeypatch.setattr(urllib.request, "urlopen", broken)
    assert urllib_get("http://api.example/x", 1) == (None, None)


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        class conf:
            get = staticmethod(lambda name, default=None: "yarn" if name == "spark.master" else default)

        class sparkContext:
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(Cluster)


def test_late_readings_equal_the_model(spark, sf001):
    decided = model.stored_messages(jobs.reading_topic(sf001).read(spark))
    want = {}
    for row, text in decided:
        moment = model.parse_instant((model.typed_row(text)[2] or {}).get("utc"))
        if moment is not None:
            delay = (row["timestamp"].replace(tzinfo=timezone.utc) - moment).total_seconds()
            if delay > 3600:
                want[row["partition"], row["offset"]] = pytest.approx(delay)
    positions = {(row["partition"], row["offset"]) for row, _ in decided}
    found = [r for r in jobs.late_readings(spark, sf001).collect() if (r["partition"], r["offset"]) in positions]
    assert len(found) == len(want) > 50
    assert {(r["partition"], r["offset"]): r["delay_seconds"] for r in found} == want
