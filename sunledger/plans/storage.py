"""Where jobs keep what they write when the caller names no location.

Files go under the session's warehouse directory, the shared location a cluster is configured
with (``spark.sql.warehouse.dir``). Lineage cuts and streaming progress go under
``spark.checkpoint.dir``. Both are read from the session, never set here.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

FILES_FOLDER = "sunledger_files"


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def files_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's file output, under the warehouse directory."""
    return posixpath.join(warehouse_dir(spark).rstrip("/"), FILES_FOLDER, *parts)


def checkpoint_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Raises when the session names none: progress kept on one machine would not survive the
    loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return posixpath.join(base.rstrip("/"), *parts)


def ensure_spark_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the session's ``spark.checkpoint.dir``."""
    path = checkpoint_dir(spark, "lineage")
    spark.sparkContext.setCheckpointDir(path)
    return path
