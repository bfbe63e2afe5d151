"""Session helpers: where runs keep their tables and checkpoints."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, staged tables and output tables live below it so that
    any executor, and a restarted driver, can reach them. When the setting is
    absent, a local session gets a fresh local folder; a cluster gets an error,
    since its machines do not see each other's folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors and the driver share")
        root = tempfile.mkdtemp(prefix="plume-")
        log.warning("spark.checkpoint.dir is unset; using the local folder %s", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            log.warning("this session has no SparkContext; %s is used for this run only", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run of ``label``; nothing is created
    until a job writes to it."""
    return f"{scratch_root(spark)}/plume-runs/{label}-{uuid.uuid4().hex}"


def table_path(table_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``table_dir``."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"
