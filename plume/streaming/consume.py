"""Consumers: stream a topic into reading rows and append them to a table.

They are stateless, append-only streams: each micro-batch maps messages to
readings with narrow expressions and no shuffle, so throughput grows with the
number of topic partitions (Kafka) or files (folder topic).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plume.operators.records import loose_readings, typed_readings
from plume.schemas import LOOSE, TYPED
from plume.streaming.sinks import append_to_table

Transform = Callable[[DataFrame], DataFrame]


def readings(messages: DataFrame, profile: str) -> DataFrame:
    """Messages to readings: eight flat typed columns, or one nested loose
    struct ``measurement_data``."""
    if profile == TYPED:
        return typed_readings(messages)
    if profile == LOOSE:
        return loose_readings(messages)
    raise ValueError(f"unknown profile {profile!r}")


def reading_stream(
    spark: SparkSession,
    topic,
    profile: str,
    transform: Transform | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream of readings, optionally passed through
    ``transform`` (a filter or a projection)."""
    stream = readings(topic.read_stream(spark, max_files_per_trigger), profile)
    return transform(stream) if transform else stream


def consume_stream(
    spark: SparkSession,
    topic,
    profile: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    transform: Transform | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start streaming ``topic`` into reading rows appended to ``table``.

    The stream starts at the topic's first message (a folder's first file,
    Kafka's configured starting offsets) and resumes from ``checkpoint`` after
    a stop. Nothing is aggregated or deduplicated.
    """
    stream = reading_stream(spark, topic, profile, transform, max_files_per_trigger)
    return append_to_table(stream, table, checkpoint, trigger)
