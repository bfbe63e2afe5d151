"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then T or one space, HH:mm:ss, an optional fraction, then Z, an
# offset +hh:mm / -hh:mm, or nothing (which means UTC).
_INSTANT_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_instant(text: Column) -> Column:
    """Read ISO-like date-time text as an instant; null when it does not match
    the accepted form or names an impossible date or time."""
    day = F.regexp_extract(text, _INSTANT_TEXT, 1)
    clock = F.regexp_extract(text, _INSTANT_TEXT, 2)
    fraction = F.substring(F.regexp_extract(text, _INSTANT_TEXT, 3), 1, 10)
    zone = F.regexp_extract(text, _INSTANT_TEXT, 4)
    zone = F.when(zone == "", F.lit("Z")).otherwise(zone)
    canonical = F.concat(day, F.lit("T"), clock, fraction, zone)
    return F.when(text.rlike(_INSTANT_TEXT), F.try_to_timestamp(canonical, F.lit(_INSTANT_PATTERN)))


def instant_literal(moment: datetime) -> Column:
    """A timestamp literal for ``moment``; a naive datetime is taken as UTC.

    Built from epoch microseconds so that neither the Python process' nor the
    session's time zone can shift it.
    """
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_second_text(epoch_seconds: Column) -> Column:
    """Whole epoch seconds as UTC text ``yyyy-MM-ddTHH:mm:ss``, computed by
    arithmetic so that the session time zone plays no part."""
    seconds = epoch_seconds.cast("bigint")
    days = F.floor(seconds / F.lit(86_400)).cast("int")
    of_day = F.pmod(seconds, F.lit(86_400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (of_day / 3600).cast("int"),
        F.pmod((of_day / 60).cast("int"), F.lit(60)),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )
    return F.concat(F.date_from_unix_date(days).cast("string"), F.lit("T"), clock)
