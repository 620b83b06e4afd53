"""Batch and streaming analytics for daily sunshine readings of weather stations, on Spark.

The package is a set of plain functions over DataFrames and Columns:

* ``sunledger.functions``  column expressions: parsing raw text fields, seasons, calendar helpers
* ``sunledger.sources``    readers: station tables, archives of text members, CSV and Parquet
* ``sunledger.sinks``      writers: CSV, Parquet, catalog tables, one text file per member
* ``sunledger.operators``  DataFrame transformations: staging, typing, reports, analytics
* ``sunledger.plans``      whole dataflows: archive to report, star schema, merges, exports
* ``sunledger.streaming``  Structured Streaming ingest and running aggregates
* ``sunledger.jobs``       one function per named job, taking ``(spark, data_dir)``
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
