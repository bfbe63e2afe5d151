"""A census of the fields and JSON types that records really carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plume.functions import is_json_object, sealed_json, seals_object
from plume.operators.records import decode_payload, evaluated_once, once_per_position
from plume.schemas import READING_FIELDS

ABSENT = "absent"


def _kind(value: Column) -> Column:
    """The JSON type of a variant."""
    schema = F.schema_of_variant(value)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind = F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array")
    for schema_name, name in names.items():
        kind = kind.when(schema == schema_name, name)
    return kind.otherwise("number")


def _kind_of_text(text: Column) -> Column:
    """The JSON type that a value's text suggests."""
    kind = F.when(text.isNull(), "null").when(text.startswith("{"), "object").when(text.startswith("["), "array")
    kind = kind.when(text.isin("true", "false"), "boolean")
    return kind.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), "number").otherwise("string")


def _fields(entries: Column, kind) -> Column:
    """Sorted ``name`` and ``kind`` of an object's entries, the last of each name."""

    def last(entry: Column, i: Column) -> Column:
        later = F.slice(entries, i + 2, F.size(entries))
        return ~F.exists(later, lambda other: other["key"] == entry["key"])

    named = lambda e: F.struct(e["key"].alias("name"), kind(e["value"]).alias("kind"))
    return F.array_sort(F.transform(F.filter(entries, last), named))


def field_kinds(messages: DataFrame) -> DataFrame:
    """``partition``, ``offset``, ``timestamp`` and ``fields`` (name and JSON type of
    each top-level field) of every message that is exactly one JSON object.

    A repeated name has its last value. Should an object within the message repeat a
    name too, types are told by the values' texts."""
    text, sealed = F.col("payload"), F.col("_sealed")
    decoded = decode_payload(messages, keep=("partition", "offset", "timestamp"))
    parsed = evaluated_once(decoded, decoded.columns, sealed_json(text), "_sealed")
    names = F.map_entries(F.try_variant_get(sealed, "$[0]", "map<string,variant>"))
    repeated = F.map_entries(F.from_json(text, "map<string,variant>"))
    texts = F.map_entries(F.from_json(text, "map<string,string>"))
    fields = F.when(seals_object(sealed, text), _fields(names, _kind)).when(
        is_json_object(text), F.coalesce(_fields(repeated, _kind), _fields(texts, _kind_of_text))
    )
    found = evaluated_once(parsed, ["partition", "offset", "timestamp"], fields, "fields")
    return found.filter(F.col("fields").isNotNull())


def schema_drift(messages: DataFrame, known: tuple[str, ...] = READING_FIELDS) -> DataFrame:
    """Which top-level fields messages carry, with which JSON types, and since when.

    One row per ``field`` and ``json_type``, "absent" included, that a message shows:
    whether the field is ``known``, the number of ``messages``, and the earliest and
    latest of their times. Fields are all names seen and the ``known`` ones. Copies of
    a stored message count once.

    Messages are first counted by their whole set of fields. There are few such sets,
    so looking for absent fields costs nothing, and only the names of fields reach the
    driver."""
    once = once_per_position(field_kinds(messages))
    span = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    shapes = once.groupBy("fields").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).persist()
    seen = {row[0] for row in shapes.select(F.explode("fields.name")).distinct().collect()}
    names = F.array(*[F.lit(name) for name in sorted({*seen, *known})])
    absent = lambda name: F.struct(name.alias("name"), F.lit(ABSENT).alias("kind"))
    missing = F.transform(F.array_except(names, F.col("fields.name")), absent)
    each = shapes.select(F.explode(F.concat("fields", missing)).alias("at"), "messages", "first_seen", "last_seen")
    counted = each.groupBy(F.col("at.name").alias("field"), F.col("at.kind").alias("json_type"))
    found = counted.agg(F.sum("messages").alias("messages"), *span)
    is_known = F.col("field").isin(*known).alias("known")
    return found.select("field", "json_type", is_known, "messages", "first_seen", "last_seen")
