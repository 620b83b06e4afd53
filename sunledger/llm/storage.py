"""Cutting lineage and placing files in folders that all executors share."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.storage import files_dir


def shared_copy(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    The folder is the one in ``spark.checkpoint.dir``. Where a session names none, as in a local
    trial, it lies under the warehouse directory.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_checkpoints(df.sparkSession))
    return df.checkpoint()


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`shared_copy`, as Parquet: Spark then knows the size when it plans a join."""
    spark = df.sparkSession
    path = posixpath.join(_checkpoints(spark).rstrip("/"), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _checkpoints(spark: SparkSession) -> str:
    return spark.conf.get("spark.checkpoint.dir", None) or files_dir(spark, "checkpoints")


def fresh_files_dir(spark: SparkSession, name: str) -> str:
    """A folder under the warehouse directory that no other run uses."""
    return files_dir(spark, name, uuid.uuid4().hex)
