"""Climate summaries over the corrected report and its station-day totals.

Inputs:

* ``corrected``: ``(Station_id, Country_code, DATE, Sun_hours)``, one row per station-day and
  each distinct country of the station (null country when it has none);
* ``totals``: ``(Station_id, DATE, Sun_hours)``, one row per station-day whatever its countries.

Every per-station computation runs on station-day totals, so its group size is bounded by the
calendar (about 53,000 days since 1881) however many lines or sources a station has. Country
groups can be huge, so country statistics are plain aggregates that combine map-side; exact
percentiles use Spark's ``percentile``, whose per-task state is a count per distinct value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import sql_text
from sunledger.functions.calendar import days_in_month, season_meteorological
from sunledger.operators.geo import STATION_COORDINATES_SQL as _STATION_COORDINATES_SQL

QUANTILES = (0.1, 0.5, 0.9)


def _year(c="DATE"):
    return F.year(c).cast("int")


def _month(c="DATE"):
    return F.month(c).cast("int")


def station_years(corrected: DataFrame, min_days: int = 335,
                  keys=("Station_id", "Country_code")) -> DataFrame:
    """Complete station-years: at least ``min_days`` rows; ``annual_hours`` is their sum."""
    return (corrected.groupBy(*keys, _year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("Sun_hours").alias("annual_hours"))
            .filter(F.col("n_days") >= min_days))


def country_annual_sunshine(corrected: DataFrame, min_days: int = 335) -> DataFrame:
    """Hours of sunshine per country and year, over its complete station-years."""
    return (station_years(corrected, min_days)
            .groupBy("Country_code", "year")
            .agg(F.count(F.lit(1)).alias("n_stations"),
                 F.avg("annual_hours").alias("mean_annual_hours"),
                 F.min("annual_hours").alias("min_annual_hours"),
                 F.max("annual_hours").alias("max_annual_hours")))


def country_rank_by_year(annual: DataFrame) -> DataFrame:
    """Rank countries within each year by mean annual hours; ties share a rank, gaps follow.

    The window holds one row per country and year, so its partitions stay small.
    """
    w = Window.partitionBy("year").orderBy(F.col("mean_annual_hours").desc())
    return (annual.filter(F.col("Country_code").isNotNull())
            .select("Country_code", "year", "mean_annual_hours",
                    F.rank().over(w).cast("int").alias("rank")))


def annual_trend_per_station(totals: DataFrame, min_days: int = 335,
                             min_years: int = 10) -> DataFrame:
    """Least-squares slope of annual hours against year, over a station's complete years."""
    years = station_years(totals, min_days, keys=("Station_id",))
    return (years.groupBy("Station_id")
            .agg(F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"),
                 F.regr_slope("annual_hours", F.col("year").cast("double"))
                 .alias("slope_hours_per_year"),
                 F.avg("annual_hours").alias("mean_annual_hours"))
            .filter(F.col("n_years") >= min_years))


def country_monthly_normals(corrected: DataFrame, first: str = "1991-01-01",
                            last: str = "2020-12-31") -> DataFrame:
    """Mean daily hours per country and calendar month over a normal period."""
    rows = corrected.filter(F.col("DATE").between(F.lit(first).cast("date"),
                                                  F.lit(last).cast("date")))
    return (rows.groupBy("Country_code", _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_station_days"),
                 F.countDistinct("Station_id").alias("n_stations"),
                 F.avg("Sun_hours").alias("mean_hours")))


def country_sunshine_percentiles(corrected: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Exact percentiles per country, interpolated linearly at position ``(n - 1) p``."""
    p = F.percentile("Sun_hours", list(quantiles))
    return (corrected.groupBy("Country_code")
            .agg(F.count(F.lit(1)).alias("n_rows"), p.alias("p"))
            .select("Country_code", "n_rows",
                    *[F.col("p")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)]))


def approx_country_percentiles(corrected: DataFrame, quantiles=QUANTILES,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per country from a mergeable quantile summary.

    Each returned value is a value of the country; its rank error is at most ``1/accuracy``
    of the country's rows.
    """
    p = F.percentile_approx("Sun_hours", list(quantiles), accuracy)
    return (corrected.groupBy("Country_code")
            .agg(F.count(F.lit(1)).alias("n_rows"), p.alias("p"))
            .select("Country_code", "n_rows",
                    *[F.col("p")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)]))


def country_year_season_cube(corrected: DataFrame) -> DataFrame:
    """Mean hours over every subset of {country, year, meteorological season}, as a cube.

    ``level`` is the grouping id: 4 when country is rolled up, plus 2 for year, plus 1 for
    season; the grand total has level 7.
    """
    rows = corrected.select("Country_code", _year().alias("year"),
                            season_meteorological("DATE").alias("season"), "Sun_hours")
    return (rows.cube("Country_code", "year", "season")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count(F.lit(1)).alias("n_rows"), F.avg("Sun_hours").alias("mean_hours"))
            .select("Country_code", "year", "season", "level", "n_rows", "mean_hours"))


def year_over_year_change(corrected: DataFrame) -> DataFrame:
    """Per country and year, mean hours and the change from the country's previous year.

    The window holds one row per country and year.
    """
    yearly = (corrected.groupBy("Country_code", _year().alias("year"))
              .agg(F.avg("Sun_hours").alias("avg_hours")))
    w = Window.partitionBy("Country_code").orderBy("year")
    return yearly.select(
        "Country_code", "year", "avg_hours", F.lag("year").over(w).alias("prev_year"),
        (F.col("avg_hours") - F.lag("avg_hours").over(w)).alias("change"))


def station_monthly_climatology(totals: DataFrame) -> DataFrame:
    """Mean daily hours per station and calendar month over its whole record."""
    return (totals.groupBy("Station_id", _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("Sun_hours").alias("mean_hours")))


def station_monthly_totals(totals: DataFrame) -> DataFrame:
    """Monthly hours per station, with the valid days behind each total and the month length."""
    return (totals.groupBy("Station_id", _year().alias("year"), _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("valid_days"), F.sum("Sun_hours").alias("total_hours"),
                 F.first(days_in_month("DATE")).cast("int").alias("days_in_month")))


def normal_period_change(totals: DataFrame, min_days: int = 3650) -> DataFrame:
    """Per station, mean daily hours in 1991-2020 minus that in 1961-1990."""
    def period(first, last):
        return F.col("DATE").between(F.lit(first).cast("date"), F.lit(last).cast("date"))

    early, late = period("1961-01-01", "1990-12-31"), period("1991-01-01", "2020-12-31")
    agg = totals.groupBy("Station_id").agg(
        F.count(F.when(early, 1)).alias("early_days"),
        F.avg(F.when(early, F.col("Sun_hours"))).alias("early_mean"),
        F.count(F.when(late, 1)).alias("late_days"),
        F.avg(F.when(late, F.col("Sun_hours"))).alias("late_mean"))
    return (agg.filter((F.col("early_days") >= min_days) & (F.col("late_days") >= min_days))
            .withColumn("change", F.col("late_mean") - F.col("early_mean")))


def europe_daily_mean_series(totals: DataFrame) -> DataFrame:
    """One figure per calendar day across all stations: count, mean, minimum and maximum."""
    return totals.groupBy("DATE").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("Sun_hours").alias("mean_hours"),
        F.min("Sun_hours").alias("min_hours"), F.max("Sun_hours").alias("max_hours"))


def station_rank_within_country(corrected: DataFrame) -> DataFrame:
    """Dense rank of stations within each country by mean daily hours.

    The window holds one row per station of a country, never the station-days themselves.
    """
    stations = (corrected.groupBy("Country_code", "Station_id")
                .agg(F.count(F.lit(1)).alias("n_days"), F.avg("Sun_hours").alias("mean_hours")))
    w = Window.partitionBy("Country_code").orderBy(F.col("mean_hours").desc())
    return stations.withColumn("rank", F.dense_rank().over(w).cast("int"))


def day_length_hours(lat_deg, day) -> Column:
    """Astronomical day length in hours at a latitude and date.

    Solar declination from the day of the year (Cooper's formula), hour angle of sunset from
    ``cos w = -tan(lat) tan(decl)``, clipped to polar night (0 h) and polar day (24 h).
    """
    decl = F.radians(F.lit(23.44) * F.sin(F.lit(2 * math.pi / 365) * (F.dayofyear(day) + 284)))
    cos_w = -F.tan(F.radians(lat_deg)) * F.tan(decl)
    return F.lit(24 / math.pi) * F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos_w)))


def relative_sunshine_monthly(totals: DataFrame, latitudes: DataFrame) -> DataFrame:
    """Per station and month: sunshine as a share of the possible (astronomical) day length.

    Comparing stations by relative sunshine removes the effect of latitude on day length, so a
    northern summer and a southern one can be compared. ``latitudes`` is ``(Station_id, lat)``;
    stations without a latitude are left out.
    """
    rows = totals.join(latitudes.select("Station_id", "lat"), "Station_id")
    possible = day_length_hours(F.col("lat"), F.col("DATE"))
    return (rows.groupBy("Station_id", _year().alias("year"), _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("Sun_hours").alias("sun_hours"),
                 F.sum(possible).alias("possible_hours"))
            .withColumn("relative_sunshine",
                        F.when(F.col("possible_hours") > 0,
                               F.col("sun_hours") / F.col("possible_hours"))))


def sunniest_days(corrected: DataFrame, k: int = 10) -> DataFrame:
    """Every row ranked within the top ``k`` of its country by hours, ties included.

    A row's rank is 1 plus the number of rows of its country with strictly more hours. The
    ranking is done on distinct ``(country, hours)`` values with their counts, so no task holds
    a whole country; the qualifying values, at most ``k`` per country, are then joined back to
    the rows.
    """
    values = (corrected.groupBy("Country_code", "Sun_hours")
              .agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy("Country_code").orderBy(F.col("Sun_hours").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (values.withColumn("rank", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1)
                                .cast("int"))
              .filter(F.col("rank") <= k)
              .select(F.col("Country_code").alias("c"), F.col("Sun_hours").alias("v"), "rank"))
    cond = (corrected["Country_code"].eqNullSafe(F.col("c"))
            & (corrected["Sun_hours"] == F.col("v")))
    return (corrected.join(ranked, cond, "inner")
            .select("Country_code", "rank", "Station_id", "DATE", "Sun_hours"))


# Expected results as DuckDB SQL over the raw tables, for tests.
_T = f"WITH t AS ({sql_text.STATION_DAY_TOTALS}) "
_C = f"WITH r AS ({sql_text.CORRECTED_REPORT}) "
_SY = ("sy AS (SELECT Station_id, Country_code, CAST(year(DATE) AS INT) AS year, "
       "count(*) AS n, sum(Sun_hours) AS annual_hours FROM r GROUP BY 1, 2, 3 HAVING n >= 335) ")

COUNTRY_ANNUAL_SUNSHINE_SQL = _C + ", " + _SY + (
    "SELECT Country_code, year, count(*) AS n_stations, avg(annual_hours) AS mean_annual_hours, "
    "min(annual_hours) AS min_annual_hours, max(annual_hours) AS max_annual_hours "
    "FROM sy GROUP BY 1, 2")

COUNTRY_RANK_BY_YEAR_SQL = (
    "WITH a AS (" + COUNTRY_ANNUAL_SUNSHINE_SQL + ") SELECT Country_code, year, "
    "mean_annual_hours, CAST(rank() OVER (PARTITION BY year ORDER BY mean_annual_hours DESC) "
    "AS INT) AS rank FROM a WHERE Country_code IS NOT NULL")

ANNUAL_TREND_PER_STATION_SQL = _T + (
    ", y AS (SELECT Station_id, CAST(year(DATE) AS INT) AS year, count(*) AS n, "
    "sum(Sun_hours) AS annual_hours FROM t GROUP BY 1, 2 HAVING n >= 335) "
    "SELECT Station_id, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year, "
    "regr_slope(annual_hours, year) AS slope_hours_per_year, "
    "avg(annual_hours) AS mean_annual_hours FROM y GROUP BY 1 HAVING count(*) >= 10")

COUNTRY_MONTHLY_NORMALS_SQL = _C + (
    "SELECT Country_code, CAST(month(DATE) AS INT) AS month, count(*) AS n_station_days, "
    "count(DISTINCT Station_id) AS n_stations, avg(Sun_hours) AS mean_hours FROM r "
    "WHERE DATE BETWEEN DATE '1991-01-01' AND DATE '2020-12-31' GROUP BY 1, 2")

COUNTRY_SUNSHINE_PERCENTILES_SQL = _C + (
    "SELECT Country_code, count(*) AS n_rows, quantile_cont(Sun_hours, 0.1) AS p10, "
    "quantile_cont(Sun_hours, 0.5) AS p50, quantile_cont(Sun_hours, 0.9) AS p90 "
    "FROM r GROUP BY 1")

_METEO = ("CASE WHEN month(DATE) IN (12, 1, 2) THEN 'Winter' WHEN month(DATE) IN (3, 4, 5) "
          "THEN 'Spring' WHEN month(DATE) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END")
COUNTRY_YEAR_SEASON_CUBE_SQL = _C + (
    "SELECT Country_code, year, season, CAST(GROUPING(Country_code, year, season) AS INT) "
    "AS level, count(*) AS n_rows, avg(Sun_hours) AS mean_hours FROM (SELECT Country_code, "
    f"CAST(year(DATE) AS INT) AS year, {_METEO} AS season, Sun_hours FROM r) "
    "GROUP BY CUBE (Country_code, year, season)")

YEAR_OVER_YEAR_CHANGE_SQL = _C + (
    ", y AS (SELECT Country_code, CAST(year(DATE) AS INT) AS year, avg(Sun_hours) AS avg_hours "
    "FROM r GROUP BY 1, 2) SELECT Country_code, year, avg_hours, "
    "lag(year) OVER (PARTITION BY Country_code ORDER BY year) AS prev_year, "
    "avg_hours - lag(avg_hours) OVER (PARTITION BY Country_code ORDER BY year) AS change "
    "FROM y")

STATION_MONTHLY_CLIMATOLOGY_SQL = _T + (
    "SELECT Station_id, CAST(month(DATE) AS INT) AS month, count(*) AS n_days, "
    "avg(Sun_hours) AS mean_hours FROM t GROUP BY 1, 2")

STATION_MONTHLY_TOTALS_SQL = _T + (
    "SELECT Station_id, CAST(year(DATE) AS INT) AS year, CAST(month(DATE) AS INT) AS month, "
    "count(*) AS valid_days, sum(Sun_hours) AS total_hours, "
    "CAST(day(last_day(min(DATE))) AS INT) AS days_in_month FROM t GROUP BY 1, 2, 3")

NORMAL_PERIOD_CHANGE_SQL = _T + (
    ", s AS (SELECT Station_id, "
    "count(*) FILTER (WHERE DATE BETWEEN DATE '1961-01-01' AND DATE '1990-12-31') AS early_days, "
    "avg(Sun_hours) FILTER (WHERE DATE BETWEEN DATE '1961-01-01' AND DATE '1990-12-31') "
    "AS early_mean, "
    "count(*) FILTER (WHERE DATE BETWEEN DATE '1991-01-01' AND DATE '2020-12-31') AS late_days, "
    "avg(Sun_hours) FILTER (WHERE DATE BETWEEN DATE '1991-01-01' AND DATE '2020-12-31') "
    "AS late_mean FROM t GROUP BY 1) SELECT *, late_mean - early_mean AS change FROM s "
    "WHERE early_days >= 3650 AND late_days >= 3650")

EUROPE_DAILY_MEAN_SERIES_SQL = _T + (
    "SELECT DATE, count(*) AS n_stations, avg(Sun_hours) AS mean_hours, "
    "min(Sun_hours) AS min_hours, max(Sun_hours) AS max_hours FROM t GROUP BY 1")

STATION_RANK_WITHIN_COUNTRY_SQL = _C + (
    ", s AS (SELECT Country_code, Station_id, count(*) AS n_days, avg(Sun_hours) AS mean_hours "
    "FROM r GROUP BY 1, 2) SELECT *, CAST(dense_rank() OVER (PARTITION BY Country_code "
    "ORDER BY mean_hours DESC) AS INT) AS rank FROM s")

SUNNIEST_DAYS_TOP10_SQL = _C + (
    "SELECT Country_code, rank, Station_id, DATE, Sun_hours FROM (SELECT *, "
    "CAST(rank() OVER (PARTITION BY Country_code ORDER BY Sun_hours DESC) AS INT) AS rank "
    "FROM r) WHERE rank <= 10")

_DAY_LENGTH = ("24 / pi() * acos(greatest(-1.0, least(1.0, -tan(radians(p.lat)) * "
               "tan(radians(23.44 * sin(2 * pi() / 365 * (dayofyear(t.DATE) + 284)))))))")
RELATIVE_SUNSHINE_MONTHLY_SQL = _T + (
    ", c AS (" + _STATION_COORDINATES_SQL + "), p AS (SELECT Station_id, avg(lat_deg) AS lat "
    "FROM c WHERE lat_deg IS NOT NULL AND lon_deg IS NOT NULL GROUP BY 1) "
    "SELECT t.Station_id, CAST(year(t.DATE) AS INT) AS year, CAST(month(t.DATE) AS INT) AS "
    f"month, count(*) AS n_days, sum(Sun_hours) AS sun_hours, sum({_DAY_LENGTH}) AS "
    f"possible_hours, CASE WHEN sum({_DAY_LENGTH}) > 0 THEN sum(Sun_hours) / "
    f"sum({_DAY_LENGTH}) END AS relative_sunshine FROM t JOIN p ON t.Station_id = p.Station_id "
    "GROUP BY 1, 2, 3")
