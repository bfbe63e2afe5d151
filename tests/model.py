"""A plain-Python model of the reading rules, used as a brute-force check.

It parses with the standard ``json`` module, so it shares no code with the
Spark expressions it checks. ``OPEN`` marks a case whose result the rules
leave open; such rows are left out of comparisons.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

OPEN = object()
FIELDS = ("location", "parameter", "date", "coordinates", "unit", "country", "city", "value")
TEXT = ("location", "parameter", "unit", "country", "city")
NAMED = ("NaN", "Infinity", "-Infinity")
DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z|^[+-]?(NaN|Infinity)\Z")
INSTANT = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z"
)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def load_object(text):
    """The JSON object ``text`` holds; None for other JSON or bad text;
    OPEN where parsers may disagree (trailing text, repeated keys, BOM)."""
    if text is None or text == "":
        return None
    if text.startswith("﻿") or "�" in text:
        return OPEN
    pairs_seen = []

    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            pairs_seen.append(True)
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=hook)
    except ValueError:
        try:
            value, _ = json.JSONDecoder().raw_decode(text)
            return OPEN
        except ValueError:
            return None
    if pairs_seen:
        return OPEN
    return value if isinstance(value, dict) else None


def text_field(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return OPEN


def date_field(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return dict(v) if all(isinstance(x, str) for x in v.values()) else None
    return None


def coordinates_field(v, width):
    if v is None:
        return None
    if isinstance(v, dict):
        if all(_is_number(x) for x in v.values()):
            return {k: width(x) for k, x in v.items()}
        if width is float and all(_is_number(x) or x in NAMED for x in v.values()):
            return {k: float(x) for k, x in v.items()}
        return None
    return None


def typed_value(v):
    if _is_number(v):
        return float(v)
    if v in NAMED:
        return float(v)
    if isinstance(v, str) and v in ("+INF", "-INF", "+Infinity"):
        return OPEN
    return None


def loose_value(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return ("float", v)
    return OPEN


def _float32(x):
    return float(np.float32(x))


def typed_row(payload):
    """parse_measurement then flatten: eight values, or OPEN."""
    obj = load_object(payload)
    if obj is OPEN:
        return OPEN
    if obj is None:
        return (None,) * 8
    row = []
    for name in FIELDS:
        v = obj.get(name)
        if name in TEXT:
            row.append(text_field(v))
        elif name == "date":
            row.append(date_field(v))
        elif name == "coordinates":
            row.append(coordinates_field(v, float))
        else:
            row.append(typed_value(v))
    return OPEN if any(x is OPEN for x in row) else tuple(row)


def loose_row(payload):
    """parse_measurement_loose: the struct's eight values, or OPEN."""
    obj = load_object(payload)
    if obj is OPEN:
        return OPEN
    if obj is None:
        return (None,) * 8
    row = []
    for name in FIELDS:
        v = obj.get(name)
        if name in TEXT:
            row.append(text_field(v))
        elif name == "date":
            row.append(date_field(v))
        elif name == "coordinates":
            row.append(coordinates_field(v, _float32))
        else:
            row.append(loose_value(v))
    return OPEN if any(x is OPEN for x in row) else tuple(row)


def conformed_row(record_text):
    """conform_measurement of one raw record's JSON text."""
    obj = load_object(record_text)
    if obj is OPEN:
        return OPEN
    if obj is None:
        return (None,) * 8
    row = []
    for name in FIELDS[:-1]:
        v = obj.get(name)
        if name in TEXT:
            row.append(text_field(v))
        elif name == "date":
            row.append(date_field(v))
        else:
            row.append(coordinates_field(v, float))
    v = obj.get("value")
    if v is None:
        row.append(0.0)
    elif _is_number(v):
        row.append(float(v))
    elif isinstance(v, str):
        row.append(float(v) if DECIMAL_TEXT.match(v) else None)
    else:
        row.append(None)
    return OPEN if any(x is OPEN for x in row) else tuple(row)


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = INSTANT.match(text)
    if not m:
        return None
    day, clock, fraction, zone = m.groups()
    micros = int((fraction or ".0")[1:7].ljust(6, "0"))
    try:
        moment = datetime.fromisoformat(f"{day}T{clock}").replace(microsecond=micros)
    except ValueError:
        return None
    if zone in (None, "Z"):
        offset = timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        offset = sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return moment.replace(tzinfo=timezone(offset))


def within_lookback(date, as_of, lookback=timedelta(hours=1)):
    if not isinstance(date, dict):
        return False
    moment = parse_instant(date.get("utc"))
    return moment is not None and moment >= as_of - lookback


def describe(row):
    location, parameter, _, _, unit, country, city, value = row

    def text(v):
        return "null" if v is None else v

    if value is None:
        shown = "null"
    elif math.isnan(value):
        shown = "NaN"
    elif math.isinf(value):
        shown = "Infinity" if value > 0 else "-Infinity"
    else:
        shown = str(Decimal(repr(value)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))
    return (
        f"Measurement: Param={text(parameter)}, Value={shown} {text(unit)} at "
        f"{text(location)}, {text(city)}, {text(country)}."
    )


def same(a, b) -> bool:
    """Value equality with NaN equal to NaN and loose float text compared by
    value."""
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "float":
        return isinstance(b, str) and float(b) == a[1]
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def stored_messages(messages):
    """Rows of a topic whose parse the rules decide, each with its ``text``."""
    decided = []
    for row in messages.collect():
        text = None if row["value"] is None else bytes(row["value"]).decode("utf-8", "replace")
        if load_object(text) is not OPEN:
            decided.append((row, text))
    return decided


def usable_number(value):
    """The number a loose value spells, if finite and not negative, else None."""
    if isinstance(value, tuple):
        value = value[1]
    elif value is None or not DECIMAL_TEXT.match(value):
        return None
    return float(value) + 0.0 if 0 <= float(value) < math.inf else None


def timed_readings(decided):
    """Dicts of the readings with a known sensor and a readable time."""
    for row, text in decided:
        reading = dict(zip(FIELDS, loose_row(text)))
        moment = parse_instant((reading["date"] or {}).get("utc"))
        if reading["parameter"] is not None:
            reading["parameter"] = reading["parameter"].strip(" ").lower()
        sensor = tuple(reading[name] for name in ("country", "location", "parameter", "unit"))
        if moment is None or None in sensor:
            continue
        utc = moment.astimezone(timezone.utc).replace(tzinfo=None)
        yield {**reading, **row.asDict(), "sensor": sensor, "at": utc, "number": usable_number(reading["value"]),
               "record": json.loads(text)}
