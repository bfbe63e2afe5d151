"""Republish the loose topic as a typed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plume.functions import is_json_object
from plume.operators.records import conform_measurement, decode_payload, encode_measurement
from plume.streaming.sinks import with_trigger


def loose_to_typed_messages(messages: DataFrame) -> DataFrame:
    """Each loose message that is one JSON object, conformed to the typed
    reading and encoded as a typed message that keeps its source partition
    and offset. Null, empty and non-object payloads publish nothing."""
    position = ("partition", "offset")
    payloads = decode_payload(messages, keep=position).where(is_json_object(F.col("payload")))
    return encode_measurement(conform_measurement(payloads, record="payload"), keep=position)


def raw_to_typed_topic(
    spark: SparkSession,
    source,
    target,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream from the loose ``source`` topic to the typed ``target``
    topic; progress lives in ``checkpoint``, so a restart neither loses nor
    repeats a message."""
    stream = loose_to_typed_messages(source.read_stream(spark, max_files_per_trigger))
    return with_trigger(target.publish_stream(stream, checkpoint), trigger).start()
