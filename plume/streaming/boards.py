"""Tables that a stream keeps up to date: newest readings and hourly averages.

The stream aggregates without a watermark, so a message counts however late it comes.
Its state lies in the checkpoint. Each micro-batch appends the rows that it changed,
whole and with the batch's number; the last row of a key is the valid one. A batch
that runs again after a failure appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from plume.operators.measured import SENSOR, counting_readings, hour_start
from plume.streaming.sinks import with_trigger

NEWEST_KEY = SENSOR
HOURLY_KEY = (*SENSOR, "hour")
BATCH = "batch_id"


def newest_readings(messages: DataFrame) -> DataFrame:
    """The newest reading of each sensor, from a stream or a table of loose messages.

    The latest time of measurement decides, then the latest message. Readings
    measured after their message was stored are left out: a wrong clock would hide
    all later ones."""
    order = ("measured_at", "timestamp", "partition", "offset")
    readings = counting_readings(messages, keep=("partition", "offset", "timestamp"))
    taken = F.struct("measured_at", "value", "city", "coordinates", "timestamp")
    newest = F.max_by(taken, F.struct(*order)).alias("newest")
    return readings.filter("measured_at <= timestamp").groupBy(*NEWEST_KEY).agg(newest).select(*NEWEST_KEY, "newest.*")


def hourly_averages(messages: DataFrame) -> DataFrame:
    """Number, average, lowest and highest of each sensor's readings in each UTC hour,
    from a stream or a table of loose messages. Repeated readings count once.

    Distinct readings are told apart by all their fields, so those of one busy sensor
    are spread over all tasks; the hours then add up partial sums."""
    distinct = counting_readings(messages).dropDuplicates([*SENSOR, "measured_at", "value"])
    value = F.col("value")
    return (
        distinct.withColumn("hour", hour_start(F.col("measured_at")))
        .groupBy(*HOURLY_KEY)
        .agg(
            F.count(value).alias("readings"),
            F.avg(value).alias("average"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )


def keep_board(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending every changed row of the aggregated stream ``rows`` to the
    Parquet table ``table``. Read it with :func:`read_board`."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("append").parquet(table)

    writer = rows.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_board(spark: SparkSession, table: str, key: Sequence[str]) -> DataFrame:
    """The valid row of each ``key`` in a table kept by :func:`keep_board`."""
    stored = spark.read.parquet(table)
    others = [c for c in stored.columns if c not in (*key, BATCH)]
    last = F.max_by(F.struct(*others), BATCH).alias("last")
    return stored.groupBy(*key).agg(last).select(*key, "last.*")
