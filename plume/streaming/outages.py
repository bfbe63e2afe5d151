"""Sensors that fell silent, from a board of the times at which they reported."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from plume.operators.measured import counting_readings

STATION = ("country", "location", "parameter")
PRESENCE_KEY = (*STATION, "span")
SILENCE = timedelta(hours=6)


def presence(messages: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """First and last reading of each sensor in each span of time as long as
    ``silence``, from a stream or a table of loose messages.

    No silence fits between two readings of one span, so this is all that outages need,
    and a late reading changes a single row. Readings measured after their message was
    stored are left out. A row without a sensor has the time of the latest message of
    all, read or not, in ``seen``."""
    length = int(silence.total_seconds())
    span = F.floor(F.unix_seconds("measured_at") / length).alias("span")
    readings = counting_readings(messages, keep=("timestamp",)).filter("measured_at <= timestamp")
    empty = {**dict.fromkeys(STATION, "string"), "span": "long", "measured_at": "timestamp"}
    clock = messages.select(*[F.lit(None).cast(kind).alias(name) for name, kind in empty.items()], "timestamp")
    rows = readings.select(*STATION, span, "measured_at", "timestamp").unionByName(clock)
    return rows.groupBy(*PRESENCE_KEY).agg(
        F.min("measured_at").alias("first"), F.max("measured_at").alias("last"), F.max("timestamp").alias("seen")
    )


def outages(board: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """Every stretch of more than ``silence`` without a reading of a sensor, from a
    :func:`presence` board of the same ``silence``: ``silent_from``, and ``back_at``,
    null while it lasts. The latest message tells the time."""
    now = board.agg(F.max("seen").alias("now")).first()["now"]
    ordered = Window.partitionBy(*STATION).orderBy("span")
    next_reading = F.lead("first").over(ordered).alias("back_at")
    sensors = board.filter(F.col("span").isNotNull())
    stretches = sensors.select(*STATION, F.col("last").alias("silent_from"), next_reading)
    until = F.coalesce(F.col("back_at"), F.lit(now).cast("timestamp"))
    length = F.unix_micros(until) - F.unix_micros("silent_from")
    return stretches.filter(length > int(silence.total_seconds()) * 1_000_000)
