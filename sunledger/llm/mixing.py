"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the mix than it has text is repeated, one that should make up
less is thinned. Every document is drawn a random number of times, with its source's repetition rate
as the mean: the number is read off a Poisson distribution at a point that a hash of the document
gives. No document needs to know of another, the same seed gives the same mix, and the expected
share of every source is exact.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.storage import written_table

#: Hash values are cut to so many bits, which a double holds exactly.
UNIT_BITS = 52
#: A document's copies are numbered in runs of so many, so that no long list is held in memory.
RUN = 4096


def unit_hash(*of: Column | str, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the values and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 64 - UNIT_BITS)
            / F.lit(float(1 << UNIT_BITS)))


def lowest_count(rate: Column) -> Column:
    """The first count in :func:`poisson_steps`; smaller ones have a chance of less than 1e-16."""
    return F.greatest(F.floor(rate - 10 * F.sqrt(rate) - 20), F.lit(0).cast("long"))


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution's cumulative chances of the counts that a draw can reach.

    They begin with :func:`lowest_count` and end where all but 1e-16 is covered. Each chance follows
    from the one before it in logarithms, so that a high rate is as right as a low one.
    """
    @F.pandas_udf("array<double>")
    def steps(rates: pd.Series, lowest: pd.Series) -> pd.Series:
        def of(rate: float, first: int) -> np.ndarray:
            counts = np.arange(first + 1, np.ceil(rate + 10 * np.sqrt(rate) + 20) + 1)
            with np.errstate(divide="ignore"):      # a rate of 0 leaves only the count 0
                logs = np.cumsum(np.concatenate(([0.0], np.log(rate / counts))))
            chances = np.cumsum(np.exp(logs - logs.max()))
            return chances / chances[-1]

        return pd.Series([of(r, k) for r, k in zip(rates, lowest)], dtype=object)

    return steps(rate, lowest_count(rate))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     epochs: float = 1.0) -> DataFrame:
    """Per source, how often its documents should be repeated on average.

    The mix is ``epochs`` times as large as the input, measured in bytes of text. ``weights`` gives
    the sources' shares of it, in any unit; a source without a weight, null included, gets the mean
    of the given ones, so that without ``weights`` all sources get equal shares.
    """
    given = dict(weights or {})
    usual = sum(given.values()) / len(given) if given else 1.0
    weight = F.lit(usual)
    for source, share in given.items():
        weight = F.when(F.col("source") == source, F.lit(float(share))).otherwise(weight)
    sizes = written_table(docs.groupBy("source").agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("bytes"))
        .withColumn("weight", weight), "source_sizes")
    all_bytes, all_weights = sizes.agg(F.sum("bytes"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(all_weights) * F.lit(all_bytes)
    return sizes.select("source", (share * epochs / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0,
                seed: int = 1, number: str | None = "copy") -> DataFrame:
    """Repeat documents to the target weights and shuffle the copies globally.

    Returns the columns of ``docs`` and one named by ``number``, which counts the copies of each
    document from 1. It takes the place of a column of that name; with None there is none. The rows
    are dealt out at random and lie in random order within each partition.

    Null and empty texts are mixed like others. Rows that share ``doc_id`` and text are repeated
    alike. An empty table gives an empty mix.
    """
    rates = repetition_rates(docs, weights, epochs).select(
        F.col("source").alias("_source"), lowest_count(F.col("rate")).alias("_lowest"),
        poisson_steps(F.col("rate")).alias("_steps"))
    copies = (F.col("_lowest") + F.size(
        F.filter("_steps", lambda chance: chance <= F.col("_point")))).cast("int")
    run = F.sequence(F.col("_first"), F.least(F.col("_copies"), F.col("_first") + (RUN - 1)))
    # Documents travel under names of their place, so that their own columns can have any names.
    own = {name: f"_column{i}" for i, name in enumerate(docs.columns)}
    source, doc_id, text = (own[name] for name in ("source", "doc_id", "text"))
    drawn = (docs.toDF(*own.values()).withColumn("_point", unit_hash(doc_id, text, seed=seed))
             .join(rates, F.col(source).eqNullSafe(F.col("_source")))
             .select(*own.values(), copies.alias("_copies")).where("_copies > 0")
             .select(*own.values(), "_copies", F.explode(
                 F.sequence(F.lit(1), "_copies", F.lit(RUN))).alias("_first"))
             .select(*own.values(), F.explode(run).alias("_copy")))
    place = F.xxhash64(F.lit(seed), "_copy", doc_id, text)
    kept = [F.col(column).alias(name) for name, column in own.items() if name != number]
    return (drawn.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
            .select(*kept, *([F.col("_copy").alias(number)] if number else [])))
