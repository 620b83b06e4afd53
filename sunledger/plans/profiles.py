"""A profile of the readings table at every release, kept from sketches of each release alone.

A release's lines are read once and leave a count and two sketches per field: one of distinct values and
one of quantiles. Sketches merge, so the profile of the whole table at any release comes from those of
the releases up to it. They lie in a :class:`~sunledger.plans.buckets.BucketStore`, in its table
``sketches``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.operators.typing import OBSERVATION_COLUMNS, parse_readings
from sunledger.plans.buckets import BucketStore, distinct_buckets

SKETCHES_SCHEMA = ("released timestamp, field string, n_rows long, n_null long, distinct_values binary,"
                   " quantiles binary")
#: Sizes of the sketches: about 0.8 % error of distinct counts, and 0.3 % of a value's rank.
DISTINCT_BITS, QUANTILE_SIZE = 14, 2000
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
BUCKET_DAYS = 30


def profile_releases(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Bring the sketches at ``root`` up to date and return the profile at every release.

    ``lines`` are raw reading lines with ``released``. Of releases profiled before only that column is
    read, to count their lines; one that has gained or lost lines since is read again. Lines without
    ``released`` belong to no release. Returns ``released, field, n_rows, n_null, n_distinct`` and the
    percentiles, of which the last four are approximate; days count as numbers such as 20201231.
    """
    store = BucketStore.open(spark, root)
    known = store.read("sketches", SKETCHES_SCHEMA)
    counts = lines.where("released IS NOT NULL").groupBy("released").agg(F.count("*").alias("n_rows"))
    new = [r.t for r in counts.join(known, ["released", "n_rows"], "left_anti").select(
        F.unix_micros("released").alias("t")).collect()]       # one per publication
    if new:
        chosen = F.col("released").isin(*(F.timestamp_micros(F.lit(t)) for t in new))
        touched = distinct_buckets(counts.where(chosen), _bucket())
        kept = store.read("sketches", SKETCHES_SCHEMA, touched).where(~chosen)
        store = store.replace("sketches", kept.unionByName(sketch_fields(lines.where(chosen))),
                              _bucket(), touched).commit()
    return merged_profile(store.read("sketches", SKETCHES_SCHEMA))


def sketch_fields(lines: DataFrame) -> DataFrame:
    """Counts and sketches of the five typed fields for each release in ``lines``."""
    def sketch(field: str) -> Column:
        value = F.date_format("DATE", "yyyyMMdd") if field == "DATE" else F.col(field)
        return F.struct(
            F.lit(field).alias("field"), F.count("*").alias("n_rows"),
            F.count_if(F.col(field).isNull()).alias("n_null"),
            F.hll_sketch_agg(F.when(F.col(field).isNotNull(), F.xxhash64(field)), DISTINCT_BITS)
            .alias("distinct_values"),
            F.kll_sketch_agg_double(value.cast("double"), QUANTILE_SIZE).alias("quantiles"))

    return (parse_readings(lines, keep=("released",)).groupBy("released")
            .agg(F.array(*map(sketch, OBSERVATION_COLUMNS)).alias("fields"))
            .select("released", F.inline("fields")))


def merged_profile(sketches: DataFrame) -> DataFrame:
    """The profile of all lines up to each release, from the releases' own sketches."""
    upto = Window.partitionBy("field").orderBy("released")
    whole = sketches.select(
        "released", "field", F.sum("n_rows").over(upto).alias("n_rows"),
        F.sum("n_null").over(upto).alias("n_null"),
        F.hll_union_agg("distinct_values").over(upto).alias("distinct_values"),
        F.kll_merge_agg_double("quantiles", QUANTILE_SIZE).over(upto).alias("quantiles"))
    return whole.select(
        "released", "field", "n_rows", "n_null",
        F.hll_sketch_estimate("distinct_values").cast("double").alias("n_distinct"),
        *(F.when(F.col("n_rows") > F.col("n_null"), F.kll_sketch_get_quantile_double(
            "quantiles", F.lit(share))).alias(name) for name, share in PERCENTILES.items()))


def _bucket() -> Column:
    return F.floor(F.unix_seconds("released") / (BUCKET_DAYS * 86400)).cast("int")
