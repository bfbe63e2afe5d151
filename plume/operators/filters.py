"""Filters over readings and page responses.

The producers send the lookback and coordinates conditions to the API as
request parameters; these operators apply the same conditions to any reading
table or stream. Status filters are plain column predicates, so Spark pushes
them into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.functions import instant_literal, parse_instant
from plume.schemas import LOOSE, TYPED

DEFAULT_LOOKBACK = timedelta(hours=1)


def within_lookback(date: Column, as_of: datetime, lookback: timedelta = DEFAULT_LOOKBACK) -> Column:
    """True when ``date['utc']`` reads as an instant at or after ``as_of`` less
    ``lookback``. There is no upper bound, and unreadable dates are false."""
    return F.coalesce(parse_instant(date.getItem("utc")) >= instant_literal(as_of - lookback), F.lit(False))


def filter_lookback(
    df: DataFrame, as_of: datetime, lookback: timedelta = DEFAULT_LOOKBACK, date: str = "date"
) -> DataFrame:
    """Keep readings measured at or after ``as_of - lookback``.

    ``as_of`` is fixed by the caller rather than read from the clock, so a
    rerun or a restarted stream keeps the same rows. ``date`` may name a
    nested field such as ``measurement_data.date``.
    """
    return df.where(within_lookback(F.col(date), as_of, lookback))


def has_geo(coordinates: Column) -> Column:
    """True for a non-null coordinates map with at least one entry."""
    return F.coalesce(coordinates.isNotNull() & (F.size(coordinates) > 0), F.lit(False))


def filter_has_geo(df: DataFrame, coordinates: str = "coordinates") -> DataFrame:
    """Keep readings that carry coordinates. The values are not checked."""
    return df.where(has_geo(F.col(coordinates)))


def status_accepted(status: Column, profile: Column | str) -> Column:
    """The profile's status rule: any 2xx for typed, exactly 200 for loose.

    ``profile`` is a profile name or a column holding one per row. A null
    status is never accepted.
    """
    two_xx = status.between(200, 299)
    exactly_200 = status == 200
    if isinstance(profile, str):
        if profile == TYPED:
            rule = two_xx
        elif profile == LOOSE:
            rule = exactly_200
        else:
            raise ValueError(f"unknown profile {profile!r}")
    else:
        rule = F.when(profile == TYPED, two_xx).when(profile == LOOSE, exactly_200)
    return F.coalesce(rule, F.lit(False))


def filter_ok_responses(responses: DataFrame, profile: str) -> DataFrame:
    """Keep page responses whose status the profile accepts. Bodies are not
    examined."""
    if profile == TYPED:
        return responses.where(F.col("status").between(200, 299))
    if profile == LOOSE:
        return responses.where(F.col("status") == 200)
    raise ValueError(f"unknown profile {profile!r}")
