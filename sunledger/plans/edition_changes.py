"""Why the report moved when an archive was published again.

Every edition of an archive has a report of its own: the one that its members alone give. Two editions
in a row mostly hold the same members, so each version of a member is decoded once, and reports are only
computed for stations that a changed member or catalog line touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators import members as M
from sunledger.plans.staging import observations_from_lines, pairs_from_lines
from sunledger.plans.storage import ensure_spark_checkpoint_dir

EDITION = ["archive", "published"]
VERSION = ["archive", "member", "checksum"]


def edition_change_causes(editions: DataFrame) -> DataFrame:
    """Count and sum up the changes of every edition's report by country and cause.

    A report row, of a station, country and day, is a change when the edition before has no such row or
    another sum; before the first edition there are none. The cause is the first that fits:

    * ``station_added``, ``station_removed``: only one of the two reports has the station;
    * ``day_added``, ``day_removed``: only one of them has the station's day, under any country;
    * ``country``: both have the day, but only one of them under this country;
    * ``value``: the sum differs.

    Returns ``archive, published, Country_code, cause, n_changes, sun_change``. The last is new minus old
    sunshine in tenths of an hour, so a country's values add up to the change of its total.
    """
    ensure_spark_checkpoint_dir(editions.sparkSession)
    listed = editions.select(*EDITION, "member", F.sha2("content", 256).alias("checksum")).checkpoint()
    sides = _sides(listed)
    versions = _versions(editions, listed)
    whole = ("archive", "member")
    totals = _with_version(
        observations_from_lines(M.stage_station_members(versions), keep=whole).where("Q_SS = 0")
        .groupBy(*whole, "STAID", "DATE").agg(F.sum("SS").alias("SS"))).checkpoint()
    pairs = (_with_version(pairs_from_lines(M.stage_catalog_member(versions), keep=whole))
             .join(sides, VERSION).groupBy(*EDITION, "side", "STAID", "CN").agg(F.count("*").alias("k")))

    sums = (_of_stations(totals.join(sides, VERSION), _touched(sides, totals, pairs))
            .groupBy(*EDITION, "side", "STAID", "DATE").agg(F.sum("SS").alias("SS")))
    total = (F.col("SS") * F.coalesce("k", F.lit(1))).alias("total")
    rows = sums.join(pairs, [*EDITION, "side", "STAID"], "left").select(
        *EDITION, "side", "STAID", "CN", "DATE", total)
    return _by_cause(rows)


def _sides(listed: DataFrame) -> DataFrame:
    """The members that each edition is compared by: its own as ``new``, those before it as ``old``."""
    order = Window.partitionBy("archive").orderBy("published")
    following = listed.select(*EDITION).distinct().select(
        *EDITION, F.lead("published").over(order).alias("next")).where("next IS NOT NULL")
    old = listed.join(following, EDITION).select(
        "archive", F.col("next").alias("published"), "member", "checksum", F.lit("old").alias("side"))
    return listed.withColumn("side", F.lit("new")).unionByName(old)


def _versions(editions: DataFrame, listed: DataFrame) -> DataFrame:
    """Each version of a member once, from its first edition; ``archive`` also holds the checksum."""
    first = listed.groupBy(*VERSION).agg(F.min("published").alias("published"))
    return editions.select(*EDITION, "member", "content").join(first, [*EDITION, "member"]).select(
        F.struct("archive", "checksum").alias("archive"), "member", "content")


def _with_version(rows: DataFrame) -> DataFrame:
    return rows.select("archive.*", *(c for c in rows.columns if c != "archive"))


def _touched(sides: DataFrame, totals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stations of each edition that have a member version or a catalog pair on one side only."""
    moved = sides.groupBy(*EDITION, "member", "checksum").count().where("count = 1")
    stations = totals.select(*VERSION, "STAID").distinct().join(moved, VERSION).select(*EDITION, "STAID")
    placed = pairs.groupBy(*EDITION, "STAID", "CN", "k").count().where("count = 1")
    return stations.union(placed.select(*EDITION, "STAID")).distinct()


def _of_stations(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows of some editions' stations, those without a readable station id included."""
    chosen = stations.toDF("in_archive", "in_edition", "station")
    return rows.join(chosen, (F.col("archive") == F.col("in_archive"))
                     & (F.col("published") == F.col("in_edition"))
                     & F.col("STAID").eqNullSafe(F.col("station")), "left_semi")


def _by_cause(rows: DataFrame) -> DataFrame:
    def side(name: str):
        here = F.col("side") == name
        return F.count_if(here).alias(f"in_{name}"), F.max(F.when(here, F.col("total"))).alias(name)

    both = rows.groupBy(*EDITION, "STAID", "CN", "DATE").agg(*side("new"), *side("old"))
    station = Window.partitionBy(*EDITION, "STAID")
    day = Window.partitionBy(*EDITION, "STAID", "DATE")
    cause = (F.when(F.max("in_old").over(station) == 0, "station_added")
             .when(F.max("in_new").over(station) == 0, "station_removed")
             .when(F.max("in_old").over(day) == 0, "day_added")
             .when(F.max("in_new").over(day) == 0, "day_removed")
             .when(F.col("in_new") != F.col("in_old"), "country").otherwise("value"))
    # Sums of the same readings may differ in their last digits, depending on the order of addition.
    same = (F.col("in_new") == F.col("in_old")) & F.round("new", 6).eqNullSafe(F.round("old", 6))
    change = F.coalesce("new", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))
    return (both.select("*", cause.alias("cause")).where(~same)
            .groupBy(*EDITION, F.col("CN").alias("Country_code"), "cause")
            .agg(F.count("*").alias("n_changes"), F.sum(change).alias("sun_change")))
