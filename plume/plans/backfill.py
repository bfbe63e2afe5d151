"""Backfill: read a whole topic once as a batch into a reading table.

It gives the same rows as the streaming consumer over the same messages, and
it runs where no stream is kept running: a first load, or a rebuild after a
schema change.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from plume.streaming.consume import readings


def consume_batch(spark: SparkSession, topic, profile: str, table: str) -> str:
    """Write every stored message of ``topic`` as a reading row to the Parquet
    table ``table``; repeats and all-null rows are kept. Returns ``table``."""
    readings(topic.read(spark), profile).write.mode("errorifexists").parquet(table)
    return table
