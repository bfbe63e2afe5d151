"""Streams that start in the middle of a folder topic: at a time, or at its end."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plume.functions import instant_literal
from plume.sources.topics import TopicFolder

EARLIEST, LATEST = "earliest", "latest"
STARTS = "partition int, first_offset long"


def start_offsets(messages: DataFrame, start: datetime | str) -> DataFrame:
    """``partition`` and ``first_offset``, where a replay from ``start`` begins in each
    partition: the lowest offset stored at or after that time. A partition without one,
    and every partition when ``start`` is "latest", begins behind its last message."""
    behind = F.max("offset") + 1
    if start == LATEST:
        first = behind
    else:
        first = F.coalesce(F.min(F.when(F.col("timestamp") >= instant_literal(start), F.col("offset"))), behind)
    return messages.groupBy("partition").agg(first.cast("long").alias("first_offset"))


def from_offsets(starts: dict[int, int]) -> Column:
    """True for messages at or behind the start of their partition, and for those of
    partitions that are not listed. Parquet scans can skip row groups by it."""
    if not starts:
        return F.lit(True)
    behind = [(F.col("partition") == p) & (F.col("offset") >= offset) for p, offset in sorted(starts.items())]
    return reduce(lambda a, b: a | b, behind, ~F.col("partition").isin(list(starts)))


def replay_stream(
    spark: SparkSession,
    topic: TopicFolder,
    start: datetime | str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``topic`` as a stream that begins at ``start``: a time, "earliest" or "latest".

    From its first offset on, every message of a partition is read, whatever its own
    time. The offsets are kept in ``checkpoint``, the folder that the query must use
    too, so a restarted stream goes on from there and ignores ``start``. One row per
    topic partition reaches the driver. Kafka topics take a ``starting_time`` of their
    own."""
    stream = topic.read_stream(spark, max_files_per_trigger)
    kept = f"{checkpoint}/start-offsets"
    try:
        starts = spark.read.schema(STARTS).parquet(kept)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        if start == EARLIEST:
            starts = spark.createDataFrame([], STARTS)
        else:
            starts = start_offsets(topic.read(spark), start)
        starts.coalesce(1).write.parquet(kept)
        starts = spark.read.schema(STARTS).parquet(kept)
    return stream.filter(from_offsets({row["partition"]: row["first_offset"] for row in starts.collect()}))
