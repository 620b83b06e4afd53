"""Global row numbers and running totals, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.storage import shared_copy

#: ``monotonically_increasing_id`` holds the partition above these bits and the row below them.
ROW_BITS = 33


def with_row_number(rows: DataFrame, *order: Column | str, name: str = "row_number") -> DataFrame:
    """Number all rows from 0, without gaps, in the order of ``order``.

    The rows are dealt out by ranges of the order and sorted within each partition, so a row's
    number is its place in its partition plus the rows of all partitions before. Only one count
    per partition is gathered. ``rows`` should be narrow: they are written once, so that a lost
    partition can't come back with other rows. Rows that tie in ``order`` may swap numbers from
    run to run.
    """
    placed = shared_copy(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).count()
              .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (placed.withColumn("_part", part).join(starts, "_part")
            .withColumn(name, F.col("_before") + within).drop("_part", "_place", "_before"))
