"""Operators on readings and messages.

Every operator maps a DataFrame to a DataFrame with narrow, built-in
expressions only, so each works the same on a batch table and on a stream and
never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plume.functions import (
    decimal_text_to_double,
    describe,
    is_json_object,
    sealed_json,
    sealed_reading,
    seals_object,
)
from plume.schemas import (
    LOOSE_SCHEMA,
    MESSAGE_FIELD_ORDER,
    RAW_RECORD_SCHEMA,
    READING_FIELDS,
    TYPED_SCHEMA,
)


def _others(df: DataFrame, *drop: str) -> list[str]:
    return [c for c in df.columns if c not in drop]


def evaluated_once(df: DataFrame, keep: list[str], value: Column, name: str) -> DataFrame:
    """Select ``keep`` and ``value`` as ``name``, with ``value`` computed once.

    ``value`` (a parse) goes through a one-element ``explode``. Catalyst does
    not push a filter on a generated column below its generator, so later
    filters on parsed fields read the parsed column instead of inlining the
    parser once per reference. A null ``value`` still gives its row.
    """
    return df.select(*keep, F.explode(F.array(value)).alias(name))


def decode_payload(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Read each message's bytes as UTF-8 text in ``payload``.

    The bytes are kept as they are: a byte-order mark stays as U+FEFF, and
    bytes that are not valid UTF-8 do not fail the job. Transport columns are
    dropped unless named in ``keep``.
    """
    return messages.select(*keep, F.col(value).cast("string").alias("payload"))


def once_per_position(messages: DataFrame) -> DataFrame:
    """``messages`` without copies of a stored (partition, offset). Messages without a
    position can't be told to be copies and are all kept."""
    own = F.when(F.col("partition").isNull() | F.col("offset").isNull(), F.monotonically_increasing_id())
    return messages.withColumn("_own", own).dropDuplicates(["partition", "offset", "_own"]).drop("_own")


def null_struct_fields(schema: StructType) -> Column:
    """A struct of ``schema`` whose fields are all null."""
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def parse_reading(
    df: DataFrame, payload: str, schema: StructType, name: str, unreadable: Column | None = None
) -> DataFrame:
    """Replace ``payload`` by ``name``, the reading it holds as a struct of ``schema``.

    All parses of readings go through here, so they share the field rules of
    :func:`plume.functions.json.sealed_reading`. Anything that is not exactly one JSON
    object (malformed or cut-off text, an array, a bare value) gives ``unreadable``, by
    default a struct of nulls, so a cut-off message never passes off its first fields as
    a reading. A null or empty payload gives a null struct, and no row is dropped. An
    object that repeats a name is parsed apart, with the last value of each name and
    looser types.
    """
    text, sealed = F.col(payload), F.col("_sealed")
    parsed = evaluated_once(df, df.columns, sealed_json(text), "_sealed")
    if unreadable is None:
        unreadable = null_struct_fields(schema)
    reading = (
        F.when(seals_object(sealed, text), sealed_reading(sealed, schema))
        .when(is_json_object(text), F.from_json(text, schema))
        .when(F.coalesce(text, F.lit("")) != "", unreadable)
    )
    return evaluated_once(parsed, _others(df, payload), reading, name)


def parse_measurement(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Replace ``payload`` by ``json``, the payload parsed with the typed schema (see
    :func:`parse_reading`)."""
    return parse_reading(df, payload, TYPED_SCHEMA, "json")


def parse_measurement_loose(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Replace ``payload`` by ``measurement_data``, parsed with the loose
    schema: value kept as text, coordinates as 32-bit floats, result nested."""
    return parse_reading(df, payload, LOOSE_SCHEMA, "measurement_data")


def check_reading_type(schema: StructType, expected: StructType = TYPED_SCHEMA) -> None:
    """Raise if the reading columns of ``schema`` differ in name, order or type
    from the record type. The check runs once on the plan, not per row."""
    names = [f.name for f in expected.fields]
    got = [f for f in schema.fields if f.name in names]
    if [(f.name, f.dataType) for f in got] != [(f.name, f.dataType) for f in expected.fields]:
        found = [(f.name, f.dataType.simpleString()) for f in got]
        raise TypeError(f"reading columns {found} do not match {expected.simpleString()}")
    if not all(f.nullable for f in got):
        raise TypeError("reading columns must be nullable")


def flatten_measurement(df: DataFrame, parsed: str = "json") -> DataFrame:
    """Expand the parsed struct into the eight reading columns, checked
    against the reading type.

    A null struct flattens to eight nulls. The type check is made on the
    schema, so no value is rebuilt or changed.
    """
    keep = _others(df, parsed)
    flat = df.select(*keep, *[F.col(parsed).getField(name).alias(name) for name in READING_FIELDS])
    check_reading_type(flat.schema)
    return flat


def conform_measurement(records: DataFrame, record: str = "record", missing_value: float | None = 0.0) -> DataFrame:
    """Bind raw API records (JSON text in ``record``) to the eight typed fields.

    Unknown fields are dropped, names match case-sensitively and text is kept as
    written. A missing or null ``value`` becomes ``missing_value``: the default 0.0 is
    what a primitive double field gives, ``None`` keeps it null. Numbers and text that
    spells a decimal number, NaN or Infinity become that double; other text becomes
    null. A record that is not an object keeps a null value.
    """
    keep = _others(records, record)
    raw, text = F.col("_raw"), F.col("_raw.value")
    parsed = parse_reading(records, record, RAW_RECORD_SCHEMA, "_raw", F.lit(None).cast(RAW_RECORD_SCHEMA))
    value = F.when(text.isNull(), F.lit(missing_value).cast("double")).otherwise(decimal_text_to_double(text))
    fields = {name: raw.getField(name) for name in READING_FIELDS} | {"value": F.when(raw.isNotNull(), value)}
    return parsed.select(*keep, *[column.alias(name) for name, column in fields.items()])


def measurement_json() -> Column:
    """The eight typed fields as one JSON object, nulls written as null and
    NaN as the string "NaN"."""
    return F.to_json(
        F.struct(*[F.col(name) for name in MESSAGE_FIELD_ORDER]), {"ignoreNullFields": "false"}
    )


def encode_measurement(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One UTF-8 JSON message (``value``, binary) per typed reading."""
    return df.select(*keep, measurement_json().cast("binary").alias("value"))


def encode_passthrough(records: DataFrame, record: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per raw record holding the record whole: unknown fields,
    nulls and quoted numbers are kept as they are."""
    return records.select(*keep, F.col(record).cast("binary").alias("value"))


def describe_measurement(df: DataFrame) -> DataFrame:
    """Add ``description``, the one-line text of each typed reading."""
    return df.withColumn(
        "description",
        describe(F.col("parameter"), F.col("value"), F.col("unit"), F.col("location"), F.col("city"), F.col("country")),
    )


def typed_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages to flat typed readings: decode, parse, flatten."""
    return flatten_measurement(parse_measurement(decode_payload(messages, keep=keep)))


def loose_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages to nested loose readings: decode, parse loosely."""
    return parse_measurement_loose(decode_payload(messages, keep=keep))
