"""Reading tables and staging steps in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plume.session import run_folder, table_path


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def staged(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written below ``spark.checkpoint.dir`` and read back, so that
    what follows neither computes them twice nor loses them with an executor."""
    folder = run_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged_meanwhile(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """``rows`` staged for the steps within the block only. The new folder that this
    writes goes when the block ends, so large steps don't fill the disk."""
    spark = rows.sparkSession
    folder = run_folder(spark, label)
    rows.write.mode("errorifexists").parquet(folder)
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
