"""Reading operators checked row by row against the plain-Python model, on
the odd tables (nulls, repeats, broken payloads) and the smallest scale."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from plume import jobs
from plume import operators as ops
from plume.schemas import READING_FIELDS
from tests import model
from tests.compare import assert_same_rows

FOLDERS = ["odd", "sf0.001"]
AS_OF = datetime(2025, 9, 15, 12, 0, tzinfo=timezone.utc)


def _text(value):
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def _row(r, names=READING_FIELDS):
    return tuple(r[n] for n in names)


def _numbers_as_float(value):
    """JSON equality: 17 and 17.0 are the same number."""
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, dict):
        return {k: _numbers_as_float(v) for k, v in value.items()}
    return [_numbers_as_float(v) for v in value]


def _check(pairs):
    checked = 0
    for got, want in pairs:
        if want is model.OPEN:
            continue
        assert model.same(want, got), (want, got)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_readings_match_model(spark, data_root, folder):
    messages = jobs.reading_topic(str(data_root / folder)).read(spark)
    with_raw = messages.withColumn("raw", F.col("value"))
    flat = ops.typed_readings(with_raw, keep=("raw",)).collect()
    assert len(flat) == messages.count()
    _check((_row(r), model.typed_row(_text(r["raw"]))) for r in flat)


@pytest.mark.parametrize("folder", FOLDERS)
def test_loose_readings_match_model(spark, data_root, folder):
    messages = jobs.raw_topic(str(data_root / folder)).read(spark)
    rows = ops.loose_readings(messages.withColumn("raw", F.col("value")), keep=("raw",)).collect()
    assert len(rows) == messages.count()
    pairs = []
    for r in rows:
        s = r["measurement_data"]
        got = None if s is None else tuple(s[n] for n in READING_FIELDS)
        want = model.loose_row(_text(r["raw"]))
        if want is not model.OPEN and got is None:
            got = (None,) * 8 if _text(r["raw"]) in (None, "") else got
        pairs.append((got, want))
    _check(pairs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_matches_model(spark, data_root, folder):
    rows = jobs.explode_results(spark, str(data_root / folder)).collect()
    records = spark.createDataFrame([(i, r["record"]) for i, r in enumerate(rows)], "i long, record string")
    conformed = {r["i"]: _row(r) for r in ops.conform_measurement(records).collect()}
    assert len(conformed) == len(rows)
    _check((conformed[i], model.conformed_row(r["record"])) for i, r in enumerate(rows))


@pytest.mark.parametrize("folder", FOLDERS)
def test_filters_and_description_match_model(spark, data_root, folder):
    table_dir = str(data_root / folder)
    readings = [_row(r) for r in jobs.flatten_measurement(spark, table_dir).collect()]
    recent = [_row(r) for r in jobs.filter_lookback(spark, table_dir).collect()]
    geo = [_row(r) for r in jobs.filter_has_geo(spark, table_dir).collect()]
    want_recent = [r for r in readings if model.within_lookback(r[2], AS_OF)]
    want_geo = [r for r in readings if isinstance(r[3], dict) and len(r[3]) > 0]
    assert sorted(map(repr, recent)) == sorted(map(repr, want_recent))
    assert sorted(map(repr, geo)) == sorted(map(repr, want_geo))
    described = jobs.describe_measurement(spark, table_dir).collect()
    assert len(described) == len(readings)
    for r in described:
        assert r["description"] == model.describe(_row(r))


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_and_records_match_python_json(spark, data_root, folder):
    table_dir = str(data_root / folder)
    bodies = jobs._read(spark, table_dir, "api_responses").select("poll_id", "page", "body").collect()
    expected = []
    for b in bodies:
        obj = model.load_object(b["body"])
        if isinstance(obj, dict) and isinstance(obj.get("results"), list):
            expected += [(b["poll_id"], b["page"], pos, e) for pos, e in enumerate(obj["results"])]
    got = [(r["poll_id"], r["page"], r["pos"], json.loads(r["record"])) for r in jobs.explode_results(spark, table_dir).collect()]
    key = lambda t: (t[0], t[1], t[2], json.dumps(_numbers_as_float(t[3]), sort_keys=True))
    assert sorted(map(key, got)) == sorted(map(key, expected))
    passthrough = [(r["poll_id"], r["page"], r["pos"], json.loads(bytes(r["value"]))) for r in jobs.encode_passthrough(spark, table_dir).collect()]
    assert sorted(map(key, passthrough)) == sorted(map(key, expected))
    envelopes = jobs.parse_envelope(spark, table_dir).collect()
    assert len(envelopes) == len(bodies)
    for e in envelopes:
        if e["results"] is not None:
            assert e["n_results"] == len(e["results"])
        else:
            assert e["n_results"] is None
        if e["meta"] is not None and e["meta"].get("found", "").isdigit():
            assert e["found"] == int(e["meta"]["found"])


def test_unparsable_messages_match_model(spark, data_root):
    table_dir = str(data_root / "odd")
    messages = jobs.reading_topic(table_dir).read(spark).collect()
    want, open_keys = set(), set()
    for m in messages:
        row = model.typed_row(_text(m["value"]))
        if row is model.OPEN:
            open_keys.add((m["partition"], m["offset"]))
        elif all(v is None for v in row):
            want.add((m["partition"], m["offset"]))
    got = [(r["partition"], r["offset"]) for r in jobs.unparsable_messages(spark, table_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) - open_keys == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_typed_readings_match_duckdb_for_valid_utf8(spark, data_root, folder):
    table_dir = str(data_root / folder)
    messages = jobs.reading_topic(table_dir).read(spark)
    valid = messages.where(F.col("value").isNull() | F.is_valid_utf8(F.col("value").cast("string")))
    assert_same_rows(ops.typed_readings(valid), table_dir, jobs.VALID_UTF8_TYPED_READINGS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_readings_parse_back_to_themselves(spark, data_root, folder):
    readings = jobs.flatten_measurement(spark, str(data_root / folder))
    back = ops.typed_readings(ops.encode_measurement(readings))

    def bag(df):
        return sorted(repr(model_key(r)) for r in df.collect())

    def model_key(row):
        return tuple(
            sorted((k, "NaN" if v != v else v) for k, v in x.items()) if isinstance(x, dict) else ("NaN" if x != x else x)
            for x in row
        )

    assert bag(back) == bag(readings)
