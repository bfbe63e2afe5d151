"""Readings that count: loose messages with a place, a time and a usable number."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from plume.functions import decimal_text_to_double, parse_instant
from plume.operators.records import decode_payload, parse_reading
from plume.schemas import LOOSE_SCHEMA

SENSOR = ("country", "location", "parameter", "unit")


def usable_number(text: Column) -> Column:
    """The finite number that ``text`` spells, if it is not negative, else null.
    Feeds write a missing value as -999."""
    number = decimal_text_to_double(text)
    return F.when((number >= 0) & (number < float("inf")), number + 0.0)


def hour_start(moment: Column) -> Column:
    """The start of the UTC hour of ``moment``, whatever the session's time zone."""
    seconds = F.unix_seconds(moment)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def timed_readings(messages: DataFrame, keep: tuple[str, ...] = (), more: Mapping[str, StructField] = {}) -> DataFrame:
    """Loose messages with a known sensor and a readable time, one row each.

    Columns: ``keep`` from the message; the sensor (``country``, ``location``,
    ``parameter`` without surrounding spaces and in lower case, ``unit``);
    ``measured_at``; ``value``, null unless it is a usable number; ``city``,
    ``coordinates`` and ``date`` as parsed. ``more`` names further columns and the field
    each is read from, which may lie within another ("coordinates.latitude").
    """
    reading = F.col("reading")
    schema = StructType([*LOOSE_SCHEMA.fields, *more.values()])
    parsed = parse_reading(decode_payload(messages, keep=keep), "payload", schema, "reading").select(
        *keep,
        reading["country"].alias("country"),
        reading["location"].alias("location"),
        F.lower(F.trim(reading["parameter"])).alias("parameter"),
        reading["unit"].alias("unit"),
        parse_instant(reading["date"]["utc"]).alias("measured_at"),
        usable_number(reading["value"]).alias("value"),
        *[reading[name].alias(name) for name in ("city", "coordinates", "date")],
        *[reading.getField(field.name).alias(name) for name, field in more.items()],
    )
    return parsed.dropna(subset=[*SENSOR, "measured_at"])


def counting_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`timed_readings` whose value is a usable number."""
    return timed_readings(messages, keep).dropna(subset=["value"])
