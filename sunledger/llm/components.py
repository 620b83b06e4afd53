"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.storage import shared_copy


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two columns of ids, in any order and with repeats. Returns ``id`` and
    ``component``, one row for every id that is linked to a smaller one; the smallest id of a
    component and ids without links have no row.

    Alternates two steps until nothing changes: every id first passes its smallest neighbour on
    to its larger neighbours, then to its smaller ones. A chain of links shrinks by a constant
    factor each time, and a much-linked id costs one minimum and one join, never a collected list.
    """
    a, b = links.columns
    edges = shared_copy(_larger_first(links.select(F.col(a).alias("id"), F.col(b).alias("near"))))
    before = _digest(edges)
    while before[0]:
        edges = shared_copy(_to_smaller(_to_larger(edges)))
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select("id", F.col("near").alias("component"))


def _larger_first(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger id to its smaller one; links of an id to itself go."""
    return edges.where("id <> near").select(
        F.greatest("id", "near").alias("id"), F.least("id", "near").alias("near")).distinct()


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("near").alias("id"), F.col("id").alias("near")))
    least = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("least"))
    return _larger_first(both.where("near > id").join(least, "id")
                         .select(F.col("near").alias("id"), F.col("least").alias("near")))


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("id").agg(F.min("near").alias("least"))
    passed = edges.join(least, "id").select(F.col("near").alias("id"), F.col("least").alias("near"))
    return _larger_first(passed.unionByName(least.withColumnRenamed("least", "near")))


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free sum over the links: equal only if no link changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("id", "near").cast("decimal(20,0)")))
                 .first())
