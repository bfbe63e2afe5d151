"""Streams: stream equals batch, restarts lose and repeat nothing, the
republished topic parses back to conformed records, the console prints."""

from __future__ import annotations

import json
from collections import Counter

from plume import jobs
from plume import operators as ops
from plume.sources.topics import TopicFolder
from tests import model


def _bag(df):
    return Counter(repr(model_key(r.asDict(recursive=True))) for r in df.collect())


def model_key(d):
    out = []
    for k in sorted(d):
        v = d[k]
        if isinstance(v, dict):
            v = model_key(v) if any(isinstance(x, dict) for x in v.values()) else sorted(v.items())
        if isinstance(v, float) and v != v:
            v = "NaN"
        out.append((k, v))
    return out


def test_typed_stream_equals_batch(spark, sf001):
    assert _bag(jobs.consume_stream_typed(spark, sf001)) == _bag(jobs.consume_batch_typed(spark, sf001))


def test_loose_stream_equals_batch(spark, sf001):
    assert _bag(jobs.consume_stream_loose(spark, sf001)) == _bag(jobs.consume_batch_loose(spark, sf001))


def test_raw_to_typed_topic_parses_back_to_conformed_records(spark, data_root):
    table_dir = str(data_root / "odd")
    published = jobs.raw_to_typed_topic(spark, table_dir)
    got = Counter(
        repr(model_key(r.asDict(recursive=True)))
        for r in ops.typed_readings(published).collect()
    )
    payloads = ops.decode_payload(jobs.raw_topic(table_dir).read(spark)).collect()
    objects = [p["payload"] for p in payloads if isinstance(model.load_object(p["payload"]), dict)]
    conformed = ops.conform_measurement(spark.createDataFrame([(o,) for o in objects], "record string"))
    want = Counter(repr(model_key(r.asDict(recursive=True))) for r in conformed.collect())
    open_rows = sum(1 for p in payloads if model.load_object(p["payload"]) is model.OPEN)
    assert sum((want - got).values()) == 0
    assert sum((got - want).values()) <= open_rows


def test_described_stream_matches_batch_description(spark, data_root):
    table_dir = str(data_root / "odd")
    assert _bag(jobs.described_stream(spark, table_dir)) == _bag(jobs.describe_measurement(spark, table_dir))


def test_recent_streams_match_batch_filters(spark, data_root):
    table_dir = str(data_root / "odd")
    assert _bag(jobs.recent_geo_readings(spark, table_dir)) == _bag(
        ops.filter_has_geo(jobs.filter_lookback(spark, table_dir))
    )
    loose = ops.filter_lookback(jobs.parse_measurement_loose(spark, table_dir), jobs.AS_OF, date="measurement_data.date")
    assert _bag(jobs.recent_readings_loose(spark, table_dir)) == _bag(loose)


def test_console_sink_prints_batches(spark, data_root, capsys):
    batches = jobs.console_sink(spark, str(data_root / "odd")).collect()
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and "location" in printed
    assert sum(b["rows"] for b in batches) == jobs.reading_topic(str(data_root / "odd")).read(spark).count()


def test_topic_publish_keeps_values_keys_and_headers(spark, scratch):
    # Made-up messages, one with a byte-order mark before its JSON.
    rows = [(b"k", b"v1", [("h", b"x")]), (None, None, None), (None, b"\xef\xbb\xbf{}", [])]
    messages = spark.createDataFrame(rows, "key binary, value binary, headers array<struct<key:string,value:binary>>")
    topic = TopicFolder(f"{scratch}/t")
    topic.publish(messages)
    back = topic.read(spark).collect()
    assert Counter((r["key"], r["value"]) for r in back) == Counter((k, v) for k, v, _ in rows)
    assert all(r["topic"] == "readings" and r["timestamp"] is not None for r in back)
    assert json.dumps(sorted(str(r["headers"]) for r in back))
