"""Schemas of the records, envelopes, responses and topics the engine handles.

Two producer profiles exist side by side:

* ``typed``: accepts any 2xx page, asks the API for readings with coordinates,
  publishes the eight reading fields with ``value`` as a double and reads them
  back with double coordinates.
* ``loose``: accepts status 200 only, publishes every API record whole and
  reads it back with ``value`` kept as text and 32-bit float coordinates.

All fields are nullable: JSON parsing never guarantees a field.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TYPED = "typed"
LOOSE = "loose"
PROFILES = (TYPED, LOOSE)

# The eight reading fields in the consumers' column order.
READING_FIELDS = ("location", "parameter", "date", "coordinates", "unit", "country", "city", "value")

# Field order of a typed message as the typed producer writes it.
MESSAGE_FIELD_ORDER = ("location", "parameter", "date", "value", "unit", "coordinates", "country", "city")

TEXT_FIELDS = ("location", "parameter", "unit", "country", "city")


def _reading_schema(coordinate_type, value_type) -> StructType:
    types = {
        "location": StringType(),
        "parameter": StringType(),
        "date": MapType(StringType(), StringType()),
        "coordinates": MapType(StringType(), coordinate_type),
        "unit": StringType(),
        "country": StringType(),
        "city": StringType(),
        "value": value_type,
    }
    return StructType([StructField(name, types[name], True) for name in READING_FIELDS])


# A reading as the typed consumer sees it.
TYPED_SCHEMA = _reading_schema(DoubleType(), DoubleType())

# A reading as the loose consumer sees it: value as text, 32-bit coordinates.
LOOSE_SCHEMA = _reading_schema(FloatType(), StringType())

# A raw API record read with value as text, so that quoted numbers survive the
# parse and can be converted by rule afterwards.
RAW_RECORD_SCHEMA = _reading_schema(DoubleType(), StringType())

# One answered page request.
RESPONSE_SCHEMA = StructType(
    [
        StructField("poll_id", LongType(), True),
        StructField("page", IntegerType(), True),
        StructField("status", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
    ]
)

# One poll request: what a scheduler asks the ingest to run.
POLL_SCHEMA = StructType(
    [
        StructField("poll_id", LongType(), True),
        StructField("profile", StringType(), True),
        StructField("base_url", StringType(), True),
        StructField("page_limit", IntegerType(), True),
        StructField("lookback_minutes", IntegerType(), True),
        StructField("as_of", TimestampType(), True),
        StructField("found", LongType(), True),
    ]
)

HEADER_SCHEMA = ArrayType(
    StructType([StructField("key", StringType(), True), StructField("value", BinaryType(), True)]),
    True,
)

# A stored message, as Kafka's source returns it. Folder topics keep the same
# columns so that the same consumers read both.
TOPIC_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestamp_type", IntegerType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("headers", HEADER_SCHEMA, True),
    ]
)


def reading_schema(profile: str) -> StructType:
    """The consumer-side schema of one reading for ``profile``."""
    if profile == TYPED:
        return TYPED_SCHEMA
    if profile == LOOSE:
        return LOOSE_SCHEMA
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
