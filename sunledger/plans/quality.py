"""Quarantine runs: check every line once, then publish the good, the bad and the counts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger import sinks
from sunledger.operators import typing, validation


def _publish_checked(spark: SparkSession, checked: DataFrame, out_dir: str) -> DataFrame:
    """Write the checked lines once and return them as read back, for the later writes."""
    path = posixpath.join(out_dir, "checked")
    sinks.parquet_sink(checked, path)
    return spark.read.parquet(path)


def run_reading_checks(spark: SparkSession, readings: DataFrame, out_dir: str,
                       quarantine_table: str = "reading_quarantine") -> DataFrame:
    """Check reading lines; accepted ones go, typed, to ``out_dir/observations``.

    Quarantined lines replace the table ``quarantine_table``, and counts per reason are
    written to ``out_dir/reason_counts``. Returns every line with its status and reason.
    """
    checked = _publish_checked(spark, validation.validate_readings(readings), out_dir)
    accepted = checked.filter(F.col("status") == validation.ACCEPTED)
    sinks.parquet_sink(typing.parse_readings(accepted, keep=("member", "released")),
                       posixpath.join(out_dir, "observations"))
    sinks.table_sink(checked.filter(F.col("status") == validation.QUARANTINED), quarantine_table)
    sinks.parquet_sink(validation.reason_counts(checked), posixpath.join(out_dir, "reason_counts"))
    return checked


def run_catalog_checks(spark: SparkSession, sources: DataFrame, out_dir: str,
                       quarantine_table: str = "catalog_quarantine") -> DataFrame:
    """Check catalog lines; accepted ones go to ``out_dir/catalog``, the rest to a table."""
    checked = _publish_checked(spark, validation.validate_catalog(sources), out_dir)
    sinks.parquet_sink(checked.filter(F.col("status") == validation.ACCEPTED),
                       posixpath.join(out_dir, "catalog"))
    sinks.table_sink(checked.filter(F.col("status") == validation.QUARANTINED), quarantine_table)
    sinks.parquet_sink(validation.reason_counts(checked), posixpath.join(out_dir, "reason_counts"))
    return checked
