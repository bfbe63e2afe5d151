"""Fine particles (PM2.5): calibrated sensors, a forecast, and a map."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from plume.functions import instant_literal
from plume.operators.history import MICROGRAMS
from plume.operators.measured import hour_start, timed_readings

STATION = ("country", "location")
EARTH_KM = 6371.0
CELL = 0.05
PLACE = {
    "latitude": StructField("coordinates.latitude", DoubleType()),
    "longitude": StructField("coordinates.longitude", DoubleType()),
    "source_type": StructField("sourceType", StringType()),
}


def particle_messages(messages: DataFrame) -> DataFrame:
    """Loose messages about PM2.5 in micrograms, with their place in the ``order`` of
    storage."""
    timed = timed_readings(messages, keep=("timestamp", "partition", "offset"), more=PLACE)
    found = timed.filter((F.col("parameter") == "pm25") & (F.col("unit") == MICROGRAMS))
    order = F.struct("timestamp", "partition", "offset").alias("order")
    return found.select(*STATION, "measured_at", "value", *PLACE, "timestamp", order)


def used_readings(found: DataFrame) -> DataFrame:
    """The last version of each reading, unless it withdraws the reading."""
    last = found.groupBy(*STATION, "measured_at").agg(F.max_by("value", "order").alias("value"))
    return last.dropna(subset=["value"])


def means(readings: DataFrame, period: Column, name: str) -> DataFrame:
    """Each station's mean of every ``period``."""
    return readings.groupBy(*STATION, period.alias(name)).agg(F.avg("value").alias("mean"))


def stations(found: DataFrame) -> DataFrame:
    """Each station's last usable position and whether it is ``official``.

    Positions out of range, and 0 and 0, are mistakes. ``x``, ``y`` and ``z`` place the
    station on a globe measured in kilometres."""
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    last = found.groupBy(*STATION).agg(
        F.max_by(F.struct("latitude", "longitude"), F.when(usable, F.col("order"))).alias("at"),
        F.max_by(F.coalesce(F.col("source_type") == "government", F.lit(False)), "order").alias("official"),
    )
    placed = last.filter(F.col("at").isNotNull()).select(*STATION, "official", "at.*")
    return placed.withColumns(on_globe(lat, lon))


def on_globe(latitude: Column, longitude: Column) -> dict[str, Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    out = EARTH_KM * F.cos(lat)
    return {"x": out * F.cos(lon), "y": out * F.sin(lon), "z": EARTH_KM * F.sin(lat)}


def distance_km(one: dict[str, Column], other: dict[str, Column]) -> Column:
    """The great-circle distance of two places on the globe."""
    squares = [(one[axis] - other[axis]) * (one[axis] - other[axis]) for axis in "xyz"]
    chord = F.sqrt(squares[0] + squares[1] + squares[2])
    return 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0)))


def nearest_references(placed: DataFrame, within_km: float) -> DataFrame:
    """For each sensor the nearest official station at most ``within_km`` away.

    The globe is cut into cubes of that size. A station is sent to its cube and those
    around it, so a sensor meets only what may be near, also at a pole or the date line."""
    cube = [F.floor(F.col(axis) / within_km).alias(f"cube_{axis}") for axis in "xyz"]
    around = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    official = placed.filter("official").select(*[F.col(c).alias(f"reference_{c}") for c in (*STATION, *"xyz")], *cube)
    for axis in "xyz":
        official = official.withColumn("step", around).withColumn(f"cube_{axis}", F.col(f"cube_{axis}") + F.col("step"))
    sensors = placed.filter("NOT official").select(*STATION, *"xyz", *cube)
    met = sensors.join(official.drop("step"), [f"cube_{axis}" for axis in "xyz"])
    here, there = ({a: F.col(f"{prefix}{a}") for a in "xyz"} for prefix in ("", "reference_"))
    near = met.withColumn("distance_km", distance_km(here, there)).filter(F.col("distance_km") <= within_km)
    reference = F.struct("distance_km", "reference_country", "reference_location")
    return near.groupBy(*STATION).agg(F.min(reference).alias("near")).select(*STATION, "near.*")


def calibrate_sensors(found: DataFrame, within_km: float = 5.0) -> DataFrame:
    """The line that turns each low-cost sensor's hourly means into those of the
    nearest official station, by least squares over the hours that both measured.

    One row per sensor with an official station at most ``within_km`` away. ``slope``
    and ``intercept`` are null where the sensor's means hardly differ. ``found``, from
    :func:`particle_messages`, is read several times, so it should be a stored table."""
    hourly = means(used_readings(found), hour_start(F.col("measured_at")), "hour")
    measuring = stations(found).join(hourly.select(*STATION).distinct(), list(STATION), "left_semi")
    pairs = nearest_references(measuring, within_km)
    theirs = hourly.select(*[F.col(c).alias(f"reference_{c}") for c in (*STATION, "mean")], "hour")
    both = pairs.join(hourly, list(STATION)).join(theirs, ["reference_country", "reference_location", "hour"])
    x, y = "mean", "reference_mean"
    varied = F.max(x) - F.min(x) >= 1e-9
    lines = both.groupBy(*STATION).agg(
        F.count("*").alias("hours"),
        F.when(varied, F.regr_slope(y, x)).alias("slope"),
        F.when(varied, F.regr_intercept(y, x)).alias("intercept"),
    )
    columns = [*STATION, "reference_country", "reference_location", "distance_km"]
    fitted = pairs.join(lines, list(STATION), "left")
    return fitted.select(*columns, F.coalesce("hours", F.lit(0)).cast("long").alias("hours"), "slope", "intercept")


def forecast_levels(messages: DataFrame, start: datetime, days: int = 7, fading: float = 0.8) -> DataFrame:
    """Each station's expected hourly means for the 24 hours from ``start``.

    Levels follow the hours of the day, so an hour is expected to be like the same hour
    of the last ``days``, each day back counting ``fading`` as much as the one after it.
    An hour without such means is expected to be like the station's others. Only messages
    stored before ``start`` are used."""
    begin = instant_literal(start)
    known = particle_messages(messages.filter(F.col("timestamp") < begin))
    recent = (F.col("measured_at") >= instant_literal(start - timedelta(days=days))) & (F.col("measured_at") < begin)
    # Hours are counted from the start, so they need not begin on the hour.
    hour = F.floor((F.unix_seconds("measured_at") - F.unix_seconds(begin)) / 3600)
    hourly = means(used_readings(known.filter(recent)), hour, "back")
    weight = F.pow(F.lit(fading), F.floor(-F.col("back") / 24 - 1e-9))
    ahead, level = F.pmod("back", F.lit(24)).alias("ahead"), (F.col("mean") * weight).alias("level")
    weighted = hourly.select(*STATION, ahead, level, weight.alias("weight"))
    same_hour = weighted.groupBy(*STATION, "ahead").agg(F.sum("level").alias("level"), F.sum("weight").alias("weight"))
    like = F.struct("ahead", (F.col("level") / F.col("weight")).alias("mean"))
    whole = same_hour.groupBy(*STATION).agg(
        (F.sum("level") / F.sum("weight")).alias("usual"),
        F.map_from_entries(F.collect_list(like)).alias("like"),
    )
    hours = whole.select(*STATION, "usual", "like", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("ahead"))
    expected = F.coalesce(F.try_element_at("like", F.col("ahead").cast("long")), "usual")
    moment = F.timestamp_seconds(F.unix_seconds(begin) + F.col("ahead") * 3600)
    return hours.select(*STATION, moment.alias("hour"), expected.alias("forecast"))


def cells_around(placed: DataFrame, within_km: float) -> DataFrame:
    """Grid cells whose centre is at most ``within_km`` from a station, with the
    distance ``km``. Cells beyond the date line or a pole are reached too."""
    rows, columns, reach = round(90 / CELL), round(180 / CELL), within_km / EARTH_KM
    high = math.ceil(math.degrees(reach) / CELL) + 1
    row = F.floor(F.col("latitude") / CELL)
    near_rows = F.sequence(F.greatest(row - high, F.lit(-rows)), F.least(row + high, F.lit(rows - 1)))
    lines = placed.withColumn("cell_row", F.explode(near_rows))
    # How far east and west a row is within reach, by the law of cosines on a sphere.
    lat, center = F.radians("latitude"), F.radians((F.col("cell_row") + 0.5) * CELL)
    wide = (math.cos(reach) - F.sin(lat) * F.sin(center)) / F.greatest(F.cos(lat) * F.cos(center), F.lit(1e-12))
    half = F.degrees(F.acos(F.greatest(F.least(wide, F.lit(1.0)), F.lit(-1.0))))
    first = F.floor((F.col("longitude") - half) / CELL) - 1
    last = F.least(F.floor((F.col("longitude") + half) / CELL) + 1, first + 2 * columns - 1)
    around = lines.withColumn("cell_col", F.explode(F.sequence(first, last)))
    around = around.withColumn("cell_col", F.pmod(F.col("cell_col") + columns, F.lit(2 * columns)) - columns)
    middle = on_globe((F.col("cell_row") + 0.5) * CELL, (F.col("cell_col") + 0.5) * CELL)
    found = around.withColumn("km", distance_km({a: F.col(a) for a in "xyz"}, middle)).filter(F.col("km") <= within_km)
    return found.select(*STATION, F.col("cell_row").cast("int"), F.col("cell_col").cast("int"), "km")


def pollution_map(found: DataFrame, within_km: float = 25.0) -> DataFrame:
    """Levels between the stations: for each UTC day and grid cell, the average of the
    daily means of all ``stations`` within reach, near ones counting more (by the
    inverse square of the distance). ``found``, from :func:`particle_messages`, is read
    twice, so it should be a stored table."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("measured_at") / 86_400).cast("int"))
    daily = means(used_readings(found), day, "day")
    near = cells_around(stations(found), within_km)
    km = F.greatest("km", F.lit(0.1))
    weight = 1 / (km * km)
    return (
        daily.join(near, list(STATION))
        .groupBy("day", "cell_row", "cell_col")
        .agg(F.count("*").alias("stations"), (F.sum(F.col("mean") * weight) / F.sum(weight)).alias("pm25"))
    )
