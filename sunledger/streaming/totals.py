"""Totals per station and day that a stream writes batch by batch, merged from time to time.

* ``<path>/batch=<n>``: what micro-batch ``n`` gave. A replayed batch replaces its folder, so nothing
  counts twice;
* ``<path>_merged``: the totals of all batches up to the one noted there, as a
  :class:`~sunledger.plans.buckets.BucketStore`.

Reading the totals opens the merged ones and the batches since then, however long the stream has run.
Folders of merged batches stay until somebody removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.plans.buckets import BucketStore, distinct_buckets, station_bucket

MERGE_AFTER = 10


class StreamTotals:
    """Totals at ``path``, keyed by ``key``: a station, a day and any further columns.

    ``schema`` is that of the rows that batches write. With ``add`` those are sums over the batch alone,
    which are added up; otherwise each row holds its key's whole total, and the newest one counts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str],
                 add: bool = False):
        self.spark, self.path, self.key, self.add = spark, path.rstrip("/"), key, add
        self.values = [c for c in schema.names if c not in key]
        self.schema = StructType(schema.fields).add("batch", "long")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch's rows; for ``foreachBatch``."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """The current total of every key."""
        merged = self._merged()
        return self._combine(merged.read("totals", self.schema).unionByName(
            self._since(merged))).drop("batch")

    def merge_batches(self, after: int = MERGE_AFTER) -> None:
        """Merge finished batches once there are ``after`` of them, in the buckets that they touch.

        Call it between runs of the stream: a batch that may still be replayed must not be merged.
        """
        merged = self._merged()
        recent = self._since(merged)
        n, last = recent.agg(F.count_distinct("batch"), F.max("batch")).first()
        if n < after:
            return
        touched = distinct_buckets(recent, self._bucket())
        totals = self._combine(merged.read("totals", self.schema, touched).unionByName(recent))
        upto = self.spark.createDataFrame([(last,)], "batch long")
        merged.replace("totals", totals, self._bucket(), touched).replace("upto", upto).commit()

    def _merged(self) -> BucketStore:
        return BucketStore.open(self.spark, f"{self.path}_merged")

    def _since(self, merged: BucketStore) -> DataFrame:
        """Rows of the batches that are not merged yet; other batches' files are not opened."""
        upto = merged.read("upto", "batch long").first()
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows.where(F.col("batch") > upto.batch) if upto else rows

    def _combine(self, rows: DataFrame) -> DataFrame:
        if self.add:
            totals = [F.sum(c).alias(c) for c in self.values]
            return rows.groupBy(*self.key).agg(*totals, F.max("batch").alias("batch"))
        newest = F.max_by(F.struct(*self.values, "batch"), "batch").alias("newest")
        return rows.groupBy(*self.key).agg(newest).select(*self.key, "newest.*")

    def _bucket(self) -> Column:
        return station_bucket(self.key[0], F.col(self.key[1]))
