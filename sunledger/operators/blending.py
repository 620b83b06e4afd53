"""Continuous series and maps: gaps filled from the nearest station or from cells close by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.geo import haversine_km
from sunledger.operators.relational import joined_by_shuffle
from sunledger.operators.report import current_valid
from sunledger.plans.storage import ensure_spark_checkpoint_dir


def best_source_days(current: DataFrame) -> DataFrame:
    """One valid reading per station and day, from the source with most valid readings there.

    The smaller source id wins a tie. Returns ``Station_id, DATE, Sun_hours, Source_id``.
    """
    valid = current_valid(current).select("STAID", "SOUID", "DATE", "SS")
    sizes = valid.groupBy("STAID", "SOUID").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "SOUID", "SS")).alias("best")
    return (valid.join(sizes, ["STAID", "SOUID"])
            .groupBy(F.col("STAID").alias("Station_id"), "DATE").agg(best)
            .select("Station_id", "DATE", (F.col("best.SS") / 10.0).alias("Sun_hours"),
                    F.col("best.SOUID").alias("Source_id")))


def blended_series(current: DataFrame, nearest: DataFrame, max_km: float = 100.0) -> DataFrame:
    """One series per station: its own best source, and its nearest station's where it has none.

    ``nearest`` has ``Station_id, nearest_id, distance_km``. Days are only filled between a
    station's first and last own value, with the neighbour's own values and never with filled ones.
    """
    ensure_spark_checkpoint_dir(current.sparkSession)
    own = best_source_days(current).checkpoint()
    spans = own.groupBy("Station_id").agg(F.min("DATE").alias("first"), F.max("DATE").alias("last"))
    donors = (nearest.filter(F.col("distance_km") <= max_km)
              .select("Station_id", F.col("nearest_id").alias("Origin_id"))
              .join(spans, "Station_id"))
    # Of these two sides only the one with a row per station may be broadcast.
    given = (own.withColumnRenamed("Station_id", "Origin_id").join(F.broadcast(donors), "Origin_id")
             .filter(F.col("DATE").between(F.col("first"), F.col("last")))
             .join(joined_by_shuffle(own.select("Station_id", "DATE")), ["Station_id", "DATE"],
                   "left_anti")
             .withColumn("filled", F.lit(True)))
    columns = ["Station_id", "DATE", "Sun_hours", "Origin_id", "Source_id", "filled"]
    return (own.withColumns({"Origin_id": F.col("Station_id"), "filled": F.lit(False)})
            .select(*columns).unionByName(given.select(*columns)))


def monthly_grid(totals: DataFrame, positions: DataFrame, min_days: int = 20, reach: int = 2
                 ) -> DataFrame:
    """Mean daily hours per month on a one-degree grid, with gaps between stations filled.

    A cell with stations has the mean of their monthly means, of at least ``min_days`` days each.
    Another cell gets the mean of the measured ones up to ``reach`` cells away in latitude and
    longitude, weighted by one over the squared distance, and ``n_stations`` 0. The grid ends at the
    poles and at 180 degrees. Each measured cell is offered to its surroundings once, so the work
    grows with the measured cells.
    """
    monthly = (totals.groupBy("Station_id", F.year("DATE").alias("year"),
                              F.month("DATE").alias("month"))
               .agg(F.avg("Sun_hours").alias("hours"), F.count("*").alias("n"))
               .filter(F.col("n") >= min_days))
    cells = positions.select("Station_id", F.floor("lat").cast("int").alias("lat"),
                             F.floor("lon").cast("int").alias("lon"))
    measured = (monthly.join(cells, "Station_id").groupBy("year", "month", "lat", "lon")
                .agg(F.avg("hours").alias("hours"), F.count("*").alias("n_stations")))
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    offered = (measured.withColumn("up", F.explode(steps)).withColumn("right", F.explode(steps))
               .withColumns({"lat_cell": F.col("lat") + F.col("up"),
                             "lon_cell": F.col("lon") + F.col("right"),
                             "here": (F.col("up") == 0) & (F.col("right") == 0)})
               .filter(F.col("here") | F.col("lat_cell").between(-90, 89)
                       & F.col("lon_cell").between(-180, 179)))
    distance = haversine_km(*(F.col(c) + 0.5 for c in ("lat", "lon", "lat_cell", "lon_cell")))
    weight = F.when(~F.col("here"), F.pow(distance, F.lit(-2.0)))
    return (offered.withColumn("weight", weight).groupBy("year", "month", "lat_cell", "lon_cell")
            .agg(F.max(F.when(F.col("here"), F.col("n_stations"))).alias("n"),
                 F.max(F.when(F.col("here"), F.col("hours"))).alias("own"),
                 (F.sum(F.col("weight") * F.col("hours")) / F.sum("weight")).alias("around"))
            .select("year", "month", "lat_cell", "lon_cell",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_stations"),
                    F.coalesce("own", "around").alias("mean_hours")))
