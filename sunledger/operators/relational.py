"""Row count and width of tables, to check a stage, and shuffles of many small rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK, MOST_ROWS_PER_TASK = 500_000, 4_000_000
#: Up to so many partitions, Spark writes a shuffle row by row. For more, each task that writes first
#: collects its rows in memory to sort them, and one that scans reading files has tens of millions.
UNSORTED_PARTITIONS = 200


def joined_by_shuffle(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that must not broadcast them, such as one row per station and day.

    Reading lines compress to a few bytes each. The planner takes the size of their files for the size
    of the rows, and would collect millions of them on the driver.
    """
    return rows.hint("merge")


def dealt_by(rows: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK,
             most_rows: int = MOST_ROWS_PER_TASK) -> DataFrame:
    """``rows`` partitioned by a hash of ``keys``, with about ``rows_per_task`` rows in a partition.

    Where that would take more than :data:`UNSORTED_PARTITIONS`, partitions grow up to ``most_rows``
    before there are more of them.

    Typed reading lines compress to a few bytes each. By the size of a shuffle, millions of them would
    go to one task, which needs hundreds of bytes for each to sort and group them. Counts the rows
    first, so they should come from a table with few steps in between.
    """
    n = rows.count()
    wanted, least = -(-n // rows_per_task), -(-n // most_rows)
    return rows.repartition(max(8, min(wanted, UNSORTED_PARTITIONS), least), *keys)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name, n_rows, n_columns, column_names``.

    Each count is a distributed aggregate; the results are unioned, never collected.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows",
                     F.lit(len(df.columns)).cast("int").alias("n_columns"),
                     F.lit(",".join(df.columns)).alias("column_names"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
