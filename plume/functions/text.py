"""Text-building expressions: request URLs and reading descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plume.schemas import TYPED

# The one-line description of a reading; a null field prints as "null".
DESCRIPTION_FORMAT = "Measurement: Param=%s, Value=%f %s at %s, %s, %s."


def describe(parameter: Column, value: Column, unit: Column, location: Column, city: Column, country: Column) -> Column:
    """Render a reading as ``Measurement: Param=P, Value=V U at L, C, K.`` with
    six decimals for the value."""
    return F.format_string(DESCRIPTION_FORMAT, parameter, value, unit, location, city, country)


def request_url(base_url: Column, page_limit: Column, page: Column, profile: Column, date_from: Column) -> Column:
    """The page request URL: the base as stored, then ``limit``, ``page``,
    ``has_geo=true`` for the typed profile only, and ``date_from`` with its
    colons percent-encoded."""
    has_geo = F.when(profile == F.lit(TYPED), F.lit("&has_geo=true")).otherwise(F.lit(""))
    return F.concat(
        base_url,
        F.lit("?limit="),
        page_limit.cast("string"),
        F.lit("&page="),
        page.cast("string"),
        has_geo,
        F.lit("&date_from="),
        F.replace(date_from, F.lit(":"), F.lit("%3A")),
    )
