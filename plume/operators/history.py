"""What became of readings over time: corrected values, and days above a limit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, functions as F

from plume.functions import parse_instant
from plume.operators.measured import SENSOR, counting_readings, timed_readings

# WHO air quality guidelines of 2021: highest 24-hour means, in micrograms a cubic metre.
DAILY_LIMITS = {"pm25": 15.0, "pm10": 45.0}
MICROGRAMS = "µg/m³"


def corrected_readings(messages: DataFrame) -> DataFrame:
    """Every change of a reading's value by a later message.

    Messages of one sensor and time of measurement are versions of one reading, in the
    order they were stored. A version with an unusable value withdraws the one before.
    One row per version that differs from the one before it, with the changes of each
    reading numbered from 1. Copies of a message change nothing."""
    position = ("partition", "offset")
    readings = timed_readings(messages, keep=(*position, "timestamp"))
    reading = [*SENSOR, "measured_at"]
    versions = Window.partitionBy(*reading).orderBy("timestamp", *position)
    before = F.lag(F.struct("value")).over(versions)
    changes = (
        readings.select(*reading, *position, "timestamp", "value", before.alias("before"))
        .filter(F.col("before").isNotNull() & ~F.col("before.value").eqNullSafe(F.col("value")))
    )
    return changes.select(
        *reading,
        *position,
        F.col("timestamp").alias("changed_at"),
        F.col("before.value").alias("old_value"),
        F.col("value").alias("new_value"),
        F.row_number().over(versions).cast("long").alias("change_no"),
    )


def exceedance_episodes(messages: DataFrame, limits: Mapping[str, float] = DAILY_LIMITS) -> DataFrame:
    """Unbroken runs of days on which a station's daily mean was above its limit.

    ``limits`` has the highest mean allowed of each parameter. Days are the station's
    own, as its local time is written. Repeated readings count once; a day without
    readings ends a run. Distinct readings are spread over all tasks, and days add up
    partial sums, so a busy station fills no task."""
    station = ("country", "location", "parameter")
    local = F.col("date")["local"]
    day = F.when(parse_instant(local).isNotNull(), F.substring(local, 1, 10).cast("date"))
    readings = counting_readings(messages).filter((F.col("unit") == MICROGRAMS) & F.col("parameter").isin(*limits))
    distinct = readings.select(*station, "measured_at", "value", day.alias("day")).distinct().dropna(subset=["day"])
    allowed = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    days = distinct.groupBy(*station, "day").agg(F.avg("value").alias("mean"))
    above = days.filter(F.col("mean") > allowed[F.col("parameter")])
    # In a run, the day and its number grow alike, so their difference tells runs apart.
    number = F.row_number().over(Window.partitionBy(*station).orderBy("day"))
    runs = above.withColumn("run", F.date_sub("day", number)).groupBy(*station, "run")
    return runs.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("days"),
        F.max("mean").alias("peak"),
    ).drop("run")
