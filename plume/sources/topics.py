"""Message topics: a Kafka topic, or a folder of Parquet files that stands in
for one.

Both return the columns of Spark's Kafka source (``topic``, ``partition``,
``offset``, ``timestamp``, ``timestamp_type``, ``key``, ``value``, ``headers``),
so every consumer reads either kind. Reads always apply a fixed schema.

A folder topic is append-only. A batch publish adds files with fresh names;
readers that stream the folder pick them up in the next micro-batch. A folder
filled by a streaming publish carries the sink's commit log, and readers then
see only committed files. Do not mix the two kinds of writer in one folder.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plume.schemas import HEADER_SCHEMA, TOPIC_SCHEMA

TOPIC_COLUMNS = tuple(f.name for f in TOPIC_SCHEMA.fields)

# Producer settings of the typed producer: wait for all replicas, and batch
# 16,384 bytes with a 1 ms linger and a 32 MiB buffer.
DEFAULT_PRODUCER_SETTINGS = {
    "acks": "all",
    "batch.size": "16384",
    "linger.ms": "1",
    "buffer.memory": "33554432",
}


def at_least(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """``df`` spread round-robin over ``min_partitions`` tasks when its input
    splits are fewer; unchanged otherwise. Meant for file scans, whose split
    count is known from planning alone; on a plan with adaptive shuffles,
    asking for the partition count would run those shuffles."""
    if min_partitions and input_splits(df, min_partitions) < min_partitions:
        return df.repartition(min_partitions)
    return df


def input_splits(df: DataFrame, unknown: int) -> int:
    """The partition count of a file scan, or ``unknown`` where the session
    cannot tell it without running the plan (a remote session)."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return unknown


def _message_columns(messages: DataFrame) -> list:
    """key, value and headers of outgoing messages; absent ones are null."""
    present = set(messages.columns)
    key = F.col("key").cast("binary") if "key" in present else F.lit(None).cast("binary")
    headers = F.col("headers") if "headers" in present else F.lit(None).cast(HEADER_SCHEMA)
    return [key.alias("key"), F.col("value").cast("binary").alias("value"), headers.alias("headers")]


@dataclass(frozen=True)
class TopicFolder:
    """A topic kept as Parquet files in ``path``, or as one file with that path.

    ``min_partitions``, like Kafka's option of that name, spreads reads over at
    least that many tasks: a batch read is repartitioned only when its files give
    fewer splits; a stream decides once, at start, from the files the folder holds
    then.
    """

    path: str
    name: str = "readings"
    min_partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Every stored message, once, as a batch."""
        messages = spark.read.schema(TOPIC_SCHEMA).parquet(self.path)
        return at_least(messages, self.min_partitions)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as an unbounded stream, starting from its first file."""
        folder, options = self._streamed_folder(spark)
        if max_files_per_trigger is not None:
            options["maxFilesPerTrigger"] = str(max_files_per_trigger)
        messages = spark.readStream.schema(TOPIC_SCHEMA).options(**options).parquet(folder)
        if self.min_partitions and self._stored_splits(spark) < self.min_partitions:
            return messages.repartition(self.min_partitions)
        return messages

    def _streamed_folder(self, spark: SparkSession) -> tuple[str, dict]:
        """The folder to stream and its reader options. Spark streams folders only, so
        a topic that is one file is streamed as the only file to read of its folder."""
        folder, name = os.path.split(self.path.rstrip("/"))
        only_file = {"pathGlobFilter": name}
        try:
            scan = spark.read.schema(TOPIC_SCHEMA).options(**only_file).parquet(self.path)
        except AnalysisException:  # a folder that nothing was published to yet
            return self.path, {}
        return (folder or ".", only_file) if scan.inputFiles() else (self.path, {})

    def _stored_splits(self, spark: SparkSession) -> int:
        """Input splits of what the folder holds now; a missing folder holds
        nothing yet, so there is nothing to spread."""
        try:
            scan = spark.read.schema(TOPIC_SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.min_partitions or 0
        return input_splits(scan, self.min_partitions or 0)

    def _stored(self, messages: DataFrame) -> DataFrame:
        """Outgoing messages with the columns of a topic. Positions are a broker's to
        give: messages that carry ``partition`` and ``offset`` (a republished topic)
        keep them, others have none. The timestamp is the publish time (create time,
        type 0)."""
        present = set(messages.columns)
        position = {"partition": "int", "offset": "bigint"}
        return messages.select(
            F.lit(self.name).alias("topic"),
            *[(F.col(c) if c in present else F.lit(None)).cast(kind).alias(c) for c, kind in position.items()],
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
            *_message_columns(messages),
        )

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages`` (``value``, optional ``key`` and ``headers``).
        A failed write raises and fails the job."""
        self._stored(messages).write.mode("append").parquet(self.path)

    def publish_stream(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """A writer that appends a stream of messages exactly once; call
        ``trigger(...)`` and ``start()`` on it."""
        return (
            self._stored(messages)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.path)
            .option("checkpointLocation", checkpoint)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read and written with Spark's Kafka connector.

    Reads start from ``starting_offsets`` (earliest by default, so messages
    published while a consumer was down are not missed); restarts resume from
    the stream checkpoint. ``min_partitions`` splits topic partitions over more
    tasks, and ``max_offsets_per_trigger`` bounds a micro-batch. A ``starting_time``
    starts each partition at its first message stored at or after it instead. With
    ``fail_on_data_loss`` (the default) a stream stops when messages it has not
    read yet were deleted by retention; turn it off to continue past them.
    """

    bootstrap_servers: str
    name: str
    starting_offsets: str = "earliest"
    min_partitions: int | None = None
    max_offsets_per_trigger: int | None = None
    fail_on_data_loss: bool = True
    starting_time: datetime | None = None
    producer_settings: dict = field(default_factory=lambda: dict(DEFAULT_PRODUCER_SETTINGS))

    def source_options(self, streaming: bool = True) -> dict:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.starting_time is not None:
            options["startingTimestamp"] = str(int(self.starting_time.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if self.min_partitions is not None:
            options["minPartitions"] = str(self.min_partitions)
        if streaming and self.max_offsets_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if not streaming:
            options["endingOffsets"] = "latest"
        return options

    def sink_options(self) -> dict:
        options = {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.name}
        options.update({f"kafka.{k}": v for k, v in self.producer_settings.items()})
        return options

    @staticmethod
    def _as_topic_columns(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("timestampType", "timestamp_type").select(*TOPIC_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        with connector_hint(spark):
            messages = spark.read.format("kafka").options(**self.source_options(False)).load()
        return self._as_topic_columns(messages)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        with connector_hint(spark):
            messages = spark.readStream.format("kafka").options(**self.source_options()).load()
        return self._as_topic_columns(messages)

    def publish(self, messages: DataFrame) -> None:
        """Send ``messages``; Spark's Kafka sink is at-least-once, and a send
        that fails fails the job."""
        with connector_hint(messages.sparkSession):
            messages.select(*_message_columns(messages)).write.format("kafka").options(**self.sink_options()).save()

    def publish_stream(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        return (
            messages.select(*_message_columns(messages))
            .writeStream.format("kafka")
            .options(**self.sink_options())
            .option("checkpointLocation", checkpoint)
        )


class KafkaConnectorMissing(RuntimeError):
    """Spark's Kafka connector is not on the session's classpath."""


@contextmanager
def connector_hint(spark: SparkSession):
    """Turn Spark's "data source not found" for Kafka into an error that names
    the connector package to add."""
    try:
        yield
    except AnalysisException as error:
        if "Failed to find data source: kafka" not in str(error):
            raise
        raise KafkaConnectorMissing(
            "Spark's Kafka connector is not on the classpath; start the session with "
            f"spark.jars.packages={kafka_package(spark)}"
        ) from error


def kafka_package(spark: SparkSession) -> str:
    """The Maven coordinate of the Kafka connector for this Spark build."""
    try:
        scala = spark.sparkContext._jvm.scala.util.Properties.versionNumberString()
        scala = ".".join(scala.split(".")[:2])
    except Exception:
        scala = "2.13"
    return f"org.apache.spark:spark-sql-kafka-0-10_{scala}:{spark.version}"
