"""Topics stored as a folder of Parquet files give the rows of those stored as one file."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plume import jobs
from tests.compare import multiset


def messages() -> pa.Table:
    """Made-up readings of two stations, seven hours apart, an hour before they are stored."""
    rows = []
    for k in range(12):
        measured = datetime(2025, 9, 14, tzinfo=timezone.utc) + timedelta(hours=7 * (k // 2))
        reading = {
            "location": f"Station {k % 2}",
            "parameter": "pm25",
            "date": {"utc": measured.strftime("%Y-%m-%dT%H:%M:%SZ")},
            "coordinates": {"latitude": 40.5, "longitude": 8.25},
            "unit": "µg/m³",
            "country": "XA",
            "city": "Somewhere",
            "value": 10.5 + k,
        }
        place = {"topic": "readings", "partition": 0, "offset": k, "timestamp_type": 0, "key": None, "headers": None}
        rows.append(place | {"timestamp": measured + timedelta(hours=1), "value": json.dumps(reading).encode()})
    header = pa.struct([("key", pa.string()), ("value", pa.binary())])
    kinds = {
        "topic": pa.string(),
        "partition": pa.int32(),
        "offset": pa.int64(),
        "timestamp": pa.timestamp("us", "UTC"),
        "timestamp_type": pa.int32(),
        "key": pa.binary(),
        "value": pa.binary(),
        "headers": pa.list_(header),
    }
    return pa.Table.from_pylist(rows, pa.schema(kinds))


def assert_same_in_both(spark, scratch: str, topic: str, job) -> None:
    """``job`` finds the same rows with ``topic`` in one file and in three files of a folder."""
    stored, one, many = messages(), f"{scratch}/one", f"{scratch}/many"
    os.makedirs(one)
    os.makedirs(f"{many}/{topic}.parquet")
    pq.write_table(stored, f"{one}/{topic}.parquet")
    for part in range(3):
        pq.write_table(stored.slice(4 * part, 4), f"{many}/{topic}.parquet/part-{part}.parquet")
    expected = multiset(job(spark, one).collect())
    assert expected
    assert multiset(job(spark, many).collect()) == expected


@pytest.mark.parametrize(
    "job",
    [
        jobs.topic_stream_scan,
        jobs.consume_stream_typed,
        jobs.described_stream,
        jobs.recent_geo_readings,
    ],
)
def test_typed_topic(spark, scratch, job):
    assert_same_in_both(spark, scratch, "reading_topic", job)


@pytest.mark.parametrize(
    "job",
    [
        jobs.consume_stream_loose,
        jobs.recent_readings_loose,
    ],
)
def test_loose_topic(spark, scratch, job):
    assert_same_in_both(spark, scratch, "raw_topic", job)
