"""The daily station report in its three forms, and the tables behind it.

* :func:`report_totals` is the deployed report: valid floored readings joined to every catalog
  pair of their station, summed per station, country and day. A station with ``k`` identical
  catalog pairs gets ``k`` times its sum, exactly as joining before summing does.
* :func:`daily_totals` and :func:`draft_report` are the star-schema form: sum first, then join
  to distinct pairs, so there is no fan-out.
* :func:`corrected_report` keeps only the current version of each reading, sums sources per
  station-day, divides by ten to give hours and joins to distinct pairs.

All three aggregate to the station-day grain *before* joining the catalog. A station-day holds
at most one row per calendar day per station, so the join input is bounded per station by the
calendar, however many lines or sources a hot station has, and the catalog side is broadcast
only after its size is checked. Fan-out is reproduced by multiplying with the pair count, which
needs no row duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import sql_text
from sunledger.functions.calendar import date_to_utc_midnight
from sunledger.operators.relational import dealt_by

REPORT_COLUMNS = ("Station_id", "Country_code", "DATE", "Sun_hrs", "Data_quality")
CORRECTED_COLUMNS = ("Station_id", "Country_code", "DATE", "Sun_hours")
FIRST_DAY = "1900-01-01"


def pair_counts(pairs: DataFrame, station: str = "STAID", country: str = "CN") -> DataFrame:
    """``(STAID, CN, k)``: how many catalog rows join each station to each country."""
    return (pairs.groupBy(F.col(station).alias("STAID"), F.col(country).alias("CN"))
            .agg(F.count(F.lit(1)).alias("k")))


def distinct_pairs(pairs: DataFrame, station: str = "STAID", country: str = "CN") -> DataFrame:
    return (pairs.select(F.col(station).alias("STAID"), F.col(country).alias("CN"))
            .distinct().withColumn("k", F.lit(1).cast("bigint")))


def _attach_countries(station_days: DataFrame, counted_pairs: DataFrame) -> DataFrame:
    """Left join station-day sums to ``(STAID, CN, k)``; null or unknown stations keep null."""
    return station_days.join(counted_pairs, "STAID", "left")


def report_totals(obs: DataFrame, pairs: DataFrame, dedupe_catalog: bool = False,
                  unit: str = "tenths", codes=(0,)) -> DataFrame:
    """The deployed report from typed observations and ``(STAID, CN)`` catalog pairs.

    Keeps readings whose ``Q_SS`` is in ``codes`` and sums ``SS`` per station, country and day;
    a reading counts once per matching catalog row unless ``dedupe_catalog``. ``unit="hours"``
    divides by ten after summing. ``DATE`` is the day at midnight UTC.
    """
    sums = (obs.filter(F.col("Q_SS").isin(*codes))
            .groupBy("STAID", "DATE").agg(F.sum("SS").alias("S")))
    counted = distinct_pairs(pairs) if dedupe_catalog else pair_counts(pairs)
    joined = _attach_countries(sums, counted)
    total = F.col("S") * F.coalesce(F.col("k"), F.lit(1))
    if unit == "hours":
        total = total / 10.0
    elif unit != "tenths":
        raise ValueError(f"unknown unit {unit!r}")
    return joined.select(
        F.col("STAID").alias("Station_id"), F.col("CN").alias("Country_code"),
        date_to_utc_midnight("DATE").alias("DATE"), total.cast("double").alias("Sun_hrs"),
        F.lit(0).cast("bigint").alias("Data_quality"))


def daily_totals(obs: DataFrame, unit: str = "tenths", codes=(0,)) -> DataFrame:
    """Daily metrics: valid ``SS`` summed per station and day across sources, before any join."""
    total = F.sum("SS")
    if unit == "hours":
        total = total / 10.0
    return (obs.filter(F.col("Q_SS").isin(*codes))
            .groupBy(F.col("STAID").alias("Station_id"), "DATE")
            .agg(total.cast("double").alias("Sun_hrs"))
            .withColumn("Data_quality", F.lit(0).cast("bigint")))


def station_countries(catalog: DataFrame, station: str = "STAID",
                      country: str = "CN") -> DataFrame:
    """Distinct ``(Station_id, Country_code)`` pairs of typed catalog rows.

    A station listed in two countries keeps both rows.
    """
    return (catalog.select(F.col(station).alias("Station_id"),
                           F.col(country).alias("Country_code")).distinct())


def draft_report(metrics: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily metrics left-joined to distinct ``(Station_id, Country_code)`` pairs."""
    return (metrics.join(countries, "Station_id", "left")
            .select("Station_id", "DATE", "Sun_hrs", "Data_quality", "Country_code"))


def current_readings(parsed: DataFrame, cluster_by_station_day: bool = False) -> DataFrame:
    """The current version of every ``(STAID, SOUID, DATE)``: the latest release wins.

    ``parsed`` has the typed fields and ``released``. Rows with a null key part are skipped.
    Among rows of the latest release, the greater ``SS`` wins, then the greater ``Q_SS``, nulls
    losing; exact repeats count once. Done as one aggregate of a struct maximum (nulls order
    first, so they lose), so the result does not depend on the order or batching of releases.

    ``cluster_by_station_day`` hash-partitions on ``(STAID, DATE)`` first. That partitioning
    also satisfies a later per-station-day aggregate, so source merging and summing over
    sources share one shuffle; a hot station is spread over its days, and the number of tasks
    grows with the lines.
    """
    key = ["STAID", "SOUID", "DATE"]
    best = F.max(F.struct("released", "SS", "Q_SS")).alias("v")
    rows = dealt_by(parsed, "STAID", "DATE") if cluster_by_station_day else parsed
    rows = rows.filter(F.col("STAID").isNotNull() & F.col("SOUID").isNotNull()
                       & F.col("DATE").isNotNull())
    return rows.groupBy(*key).agg(best).select(*key, "v.SS", "v.Q_SS", "v.released")


def current_valid(current: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """Current readings on or after ``first_day`` with quality 0 and a value."""
    return current.filter((F.col("DATE") >= F.lit(first_day).cast("date"))
                          & (F.col("Q_SS") == 0) & F.col("SS").isNotNull())


def station_day_totals(current: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """``(Station_id, DATE, Sun_hours)``: current valid readings summed over sources, in hours.

    One row per station and day; the grain of every per-station series analysis.
    """
    return (current_valid(current, first_day)
            .groupBy(F.col("STAID").alias("Station_id"), "DATE")
            .agg((F.sum("SS") / 10.0).alias("Sun_hours")))


def corrected_report(totals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Station-day totals joined to each distinct country of their station, else null country."""
    countries = (pairs.select(F.col("STAID").alias("Station_id"),
                              F.col("CN").alias("Country_code")).distinct())
    return (totals.join(countries, "Station_id", "left")
            .select(*CORRECTED_COLUMNS))


# Expected results as DuckDB SQL over the raw tables, for tests.
DEPLOYED_REPORT_SQL = sql_text.DEPLOYED_REPORT

REPORT_DEDUPLICATED_CATALOG_SQL = (
    "SELECT o.STAID AS Station_id, c.CN AS Country_code, CAST(o.DATE AS TIMESTAMP) AS DATE, "
    "sum(o.SS) AS Sun_hrs, CAST(0 AS BIGINT) AS Data_quality FROM ("
    + sql_text.FLOORED_READINGS + ") o LEFT JOIN (SELECT DISTINCT * FROM ("
    + sql_text.CATALOG_PAIRS + ")) c ON o.STAID = c.STAID "
    "WHERE o.Q_SS = 0 GROUP BY o.STAID, c.CN, o.DATE")

DAILY_METRICS_SQL = (
    "SELECT STAID AS Station_id, DATE, sum(SS) AS Sun_hrs, CAST(0 AS BIGINT) AS Data_quality "
    "FROM (" + sql_text.typed_readings() + ") WHERE Q_SS = 0 GROUP BY 1, 2")

STATION_COUNTRIES_SQL = (
    "SELECT DISTINCT * FROM (SELECT " + sql_text.parse_id("staid") + " AS Station_id, "
    "NULLIF(trim(cn, ' '), '') AS Country_code FROM sun_sources) WHERE Station_id IS NOT NULL")

DRAFT_REPORT_SQL = (
    "SELECT m.Station_id, m.DATE, m.Sun_hrs, m.Data_quality, c.Country_code FROM ("
    + DAILY_METRICS_SQL + ") m LEFT JOIN (" + STATION_COUNTRIES_SQL
    + ") c ON m.Station_id = c.Station_id")

CORRECTED_REPORT_SQL = sql_text.CORRECTED_REPORT
