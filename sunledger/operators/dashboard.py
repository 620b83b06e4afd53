"""Dashboard tables over the deployed report.

The report has one row per station, country and day, so every station-day weighs the same and
a station with a long record outweighs one with a short record. Null keys form their own
groups; ``avg`` and ``sum`` skip null values. Every function is a single aggregation whose
partial aggregates combine map-side, so a hot country costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import sql_text
from sunledger.functions.calendar import SEASONS, season_label, season_meteorological, utc_day


def avg_by_country(report: DataFrame, value: str = "Sun_hrs") -> DataFrame:
    """Mean sunshine per country: the map."""
    return report.groupBy("Country_code").agg(F.avg(value).alias("avg_sun"))


def count_by_country(report: DataFrame) -> DataFrame:
    """Report rows per country: the bar chart."""
    return report.groupBy("Country_code").agg(F.count(F.lit(1)).alias("record_count"))


def avg_drilldown(report: DataFrame, value: str = "Sun_hrs") -> DataFrame:
    """Country mean with drill-down to year and then station, as one rollup.

    ``level`` is the grouping id: 0 for (country, year, station), 1 for (country, year),
    3 for country alone. The grand total (7) is left out. ``level`` tells a subtotal from a
    null key value.
    """
    rows = report.select("Country_code", F.year(utc_day("DATE")).cast("bigint").alias("year"),
                         "Station_id", value)
    return (rows.rollup("Country_code", "year", "Station_id")
            .agg(F.grouping_id().cast("bigint").alias("level"), F.avg(value).alias("avg_sun"))
            .filter(F.col("level") != 7)
            .select("Country_code", "year", "Station_id", "level", "avg_sun"))


def season_pivot(report: DataFrame, scheme: str = "published", value: str = "Sun_hrs",
                 day_is_timestamp: bool = True) -> DataFrame:
    """Country by season matrix of means, as four conditional averages in one aggregation.

    A pivot would first collect the season values; the labels are fixed, so one pass does.
    """
    day = utc_day("DATE") if day_is_timestamp else F.col("DATE")
    rows = report.select("Country_code", season_label(day, scheme).alias("season"), value)
    return rows.groupBy("Country_code").agg(
        *[F.avg(F.when(F.col("season") == s, F.col(value))).alias(s) for s in SEASONS])


def yearly_by_country(report: DataFrame, value: str = "Sun_hrs") -> DataFrame:
    """Per country and year: mean, total and number of report rows (station-days)."""
    return (report.groupBy("Country_code",
                           F.year(utc_day("DATE")).cast("bigint").alias("year"))
            .agg(F.avg(value).alias("avg_sun"), F.sum(value).alias("total_sun"),
                 F.count(F.lit(1)).alias("station_days")))


def season_labels(report: DataFrame) -> DataFrame:
    """Each distinct report day with its published and its meteorological season."""
    days = report.select(utc_day("DATE").alias("day")).filter(F.col("day").isNotNull()).distinct()
    return days.select("day", season_label("day", "published").alias("season"),
                       season_meteorological("day").alias("season_meteorological"))


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` report rows by station, country and day, nulls first: a top-n sort."""
    return (report.orderBy(F.col("Station_id").asc_nulls_first(),
                           F.col("Country_code").asc_nulls_first(),
                           F.col("DATE").asc_nulls_first())
            .limit(n))


# Expected results as DuckDB SQL over the raw tables, for tests.
_REPORT = f"WITH r AS ({sql_text.DEPLOYED_REPORT}) "
_CORRECTED = f"WITH r AS ({sql_text.CORRECTED_REPORT}) "
_PUBLISHED_SEASON = ("CASE WHEN month(d) < 3 AND day(d) <= 20 THEN 'Winter' "
                     "WHEN month(d) < 6 AND day(d) <= 21 THEN 'Spring' "
                     "WHEN month(d) < 3 AND day(d) <= 23 THEN 'Autumn' ELSE 'Summer' END")
_METEO_SEASON = ("CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) "
                 "THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END")

AVG_BY_COUNTRY_SQL = _REPORT + "SELECT Country_code, avg(Sun_hrs) AS avg_sun FROM r GROUP BY 1"

COUNT_BY_COUNTRY_SQL = (_REPORT + "SELECT Country_code, count(*) AS record_count FROM r "
                        "GROUP BY 1")

AVG_DRILLDOWN_SQL = _REPORT + (
    "SELECT * FROM (SELECT Country_code, CAST(year(DATE) AS BIGINT) AS year, Station_id, "
    "CAST(GROUPING(Country_code, year(DATE), Station_id) AS BIGINT) AS level, "
    "avg(Sun_hrs) AS avg_sun FROM r GROUP BY ROLLUP (Country_code, year(DATE), Station_id)) "
    "WHERE level <> 7")

SEASON_PIVOT_SQL = _REPORT + (
    f"SELECT Country_code, {', '.join(f'avg(CASE WHEN s = {q!r} THEN Sun_hrs END) AS {q}' for q in SEASONS)} "
    f"FROM (SELECT *, {_PUBLISHED_SEASON.replace('(d)', '(DATE)')} AS s FROM r) GROUP BY 1")

YEARLY_BY_COUNTRY_SQL = _REPORT + (
    "SELECT Country_code, CAST(year(DATE) AS BIGINT) AS year, avg(Sun_hrs) AS avg_sun, "
    "sum(Sun_hrs) AS total_sun, count(*) AS station_days FROM r GROUP BY 1, 2")

SEASON_LABELS_SQL = _REPORT + (
    f"SELECT d AS day, {_PUBLISHED_SEASON} AS season, {_METEO_SEASON} AS season_meteorological "
    "FROM (SELECT DISTINCT CAST(DATE AS DATE) AS d FROM r WHERE DATE IS NOT NULL)")

REPORT_PREVIEW_SQL = _REPORT + (
    "SELECT * FROM r ORDER BY Station_id NULLS FIRST, Country_code NULLS FIRST, "
    "DATE NULLS FIRST LIMIT 20")

METEOROLOGICAL_SEASON_PIVOT_SQL = _CORRECTED + (
    f"SELECT Country_code, {', '.join(f'avg(CASE WHEN s = {q!r} THEN Sun_hours END) AS {q}' for q in SEASONS)} "
    f"FROM (SELECT *, {_METEO_SEASON.replace('(d)', '(DATE)')} AS s FROM r) GROUP BY 1")
