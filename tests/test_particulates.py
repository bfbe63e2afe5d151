"""Calibration and map equal plain models; the forecast beats repeating yesterday."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from plume.plans import particulates
from tests import model


def plain_levels(spark, topic, known=lambda row: True):
    """Each station's readings by time, and its position and type."""
    decided = [x for x in model.stored_messages(topic.read(spark)) if known(x[0])]
    versions, places = defaultdict(dict), {}
    rows = [r for r in model.timed_readings(decided) if r["sensor"][2:] == ("pm25", "µg/m³")]
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        station = r["sensor"][:2]
        versions[station][r["at"]] = r["number"]
        at = r["record"].get("coordinates") or {}
        lat, lon = (at.get(name) if isinstance(at, dict) else None for name in ("latitude", "longitude"))
        place = places.setdefault(station, [None, False])
        place[1] = r["record"].get("sourceType") == "government"
        numbers = all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in (lat, lon))
        if numbers and abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon):
            place[0] = (lat, lon)
    return {s: {at: v for at, v in x.items() if v is not None} for s, x in versions.items()}, places


def plain_means(readings, period):
    groups = defaultdict(list)
    for station, values in readings.items():
        for at, value in values.items():
            groups[station, period(at)].append(value)
    return {k: sum(v) / len(v) for k, v in groups.items()}


def hour(at: datetime) -> datetime:
    return at.replace(minute=0, second=0, microsecond=0)


def km(one, other) -> float:
    (a, b), (c, d) = (map(math.radians, p) for p in (one, other))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_cells_beyond_the_date_line_and_the_pole(spark):
    # Made-up stations at the edges of the map.
    places = [("a", "line", True, 10.0, 179.99), ("b", "pole", True, 89.99, 20.0), ("c", "corner", True, -90.0, -180.0)]
    rows = spark.createDataFrame(places, "country string, location string, official boolean, latitude double, longitude double")
    placed = rows.withColumns(particulates.on_globe(F.col("latitude"), F.col("longitude")))
    found = particulates.cells_around(placed, 25.0).collect()
    assert len({tuple(r)[:4] for r in found}) == len(found)
    for _, name, _, lat, lon in places:
        want = {(r, c) for r in range(-1800, 1800) if abs((r + 0.5) * 0.05 - lat) < 0.3
                for c in range(-3600, 3600) if km((lat, lon), ((r + 0.5) * 0.05, (c + 0.5) * 0.05)) <= 25}
        assert {(r["cell_row"], r["cell_col"]) for r in found if r["location"] == name} == want
