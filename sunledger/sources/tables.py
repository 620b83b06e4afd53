"""Readers for the station tables kept as Parquet folders or files.

``data_dir`` holds one Parquet dataset per table, named ``<table>.parquet``:

* ``sun_readings``  reading lines split into five text fields, plus member and release time
* ``sun_sources``   catalog lines split into twelve text fields
* ``sun_members``   whole archive members: archive, member path, modification time, bytes
* ``sun_editions``  the same for archives published several times, with the time of each

Only the columns a plan uses are read: Catalyst prunes the scan to them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

READINGS = "sun_readings"
SOURCES = "sun_sources"
MEMBERS = "sun_members"
EDITIONS = "sun_editions"

READING_FIELDS = ("staid", "souid", "date", "ss", "q_ss")
READING_COLUMNS = READING_FIELDS + ("member", "released")
CATALOG_FIELDS = ("staid", "souid", "souname", "cn", "lat", "lon", "hght", "elei",
                  "start", "stop", "parid", "parname")
MEMBER_COLUMNS = ("archive", "member", "modified", "content")


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``, split as ``spark.sql.files.maxPartitionBytes`` says."""
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCES)


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEMBERS)
