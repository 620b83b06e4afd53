"""Audits of the raw tables: releases, revisions, repeats, quality mix, catalog coverage.

Each audit reduces the reading lines with aggregates that combine map-side before they
shuffle, so a hot station, member or release only adds rows to its own partial aggregate.
Joins to the catalog happen after that reduction, against a side whose size is checked
before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import sql_text
from sunledger.functions.calendar import utc_day
from sunledger.functions.parsing import (
    blank_to_null,
    parse_compact_date,
    parse_id,
    trim_ws,
)
from sunledger.operators.relational import dealt_by
from sunledger.sources.tables import READING_COLUMNS


def late_release_audit(readings: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Per release: its lines, how many are late, and the span of days they carry.

    A line is late when its day is more than ``late_after_days`` before the release day.
    """
    day = parse_compact_date("date")
    late = F.datediff(utc_day("released"), day) > late_after_days
    return (readings.groupBy("released")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("late_lines"),
                 F.min(day).alias("earliest_day"), F.max(day).alias("latest_day")))


def revision_log(parsed: DataFrame) -> DataFrame:
    """Station-source-days with two versions or more of ``(SS, Q_SS)`` across releases.

    ``parsed`` has the typed fields and ``released``. Versions are reduced per key first, so
    the per-key step sees one row per version. Both steps share one shuffle.
    """
    key = ["STAID", "SOUID", "DATE"]
    versions = (dealt_by(parsed, *key)
                .filter(F.col("STAID").isNotNull() & F.col("SOUID").isNotNull()
                        & F.col("DATE").isNotNull())
                .groupBy(*key, "SS", "Q_SS")
                .agg(F.min("released").alias("first"), F.max("released").alias("last")))
    current = F.max(F.struct(F.col("last").alias("released"), "SS", "Q_SS"))
    return (versions.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n_versions"), F.min("first").alias("first_released"),
                 F.max("last").alias("last_released"), current.alias("c"))
            .filter(F.col("n_versions") >= 2)
            .select(*key, "n_versions", "first_released", "last_released",
                    F.col("c.SS").alias("current_ss"), F.col("c.Q_SS").alias("current_q_ss")))


def repeated_line_audit(readings: DataFrame) -> DataFrame:
    """Per member: its lines, its exact repeated lines and its distinct trimmed station texts."""
    lines = (dealt_by(readings, *READING_COLUMNS)
             .groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return (lines.groupBy("member")
            .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"),
                 F.countDistinct(trim_ws("staid")).alias("n_stations"))
            .select("member", "n_lines", (F.col("n_lines") - F.col("n_distinct"))
                    .alias("n_repeats"), "n_stations"))


def heavy_hitters(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations holding at least ``share`` of all lines, with their line counts.

    Counts are exact: a per-station count combines map-side, so each task holds one counter
    per station it sees, the same state a frequency sketch would need. The total is a scalar
    subquery summing the same per-station counts, whose shuffle Spark reuses, so the lines
    are scanned once.
    """
    counts = (readings.groupBy(trim_ws("staid").alias("station"))
              .agg(F.count(F.lit(1)).alias("est_lines")))
    total = counts.select(F.sum("est_lines")).scalar()
    return counts.filter(F.col("est_lines") >= F.lit(share) * total)


def quality_mix(obs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per country and year: readings that are valid, suspect, missing or anything else.

    Counted per station and year first; each count then goes once to every distinct country of
    its station, or to a null country when there is none.
    """
    q = F.col("Q_SS")
    per_station = (obs.groupBy("STAID", F.year("DATE").cast("int").alias("year"))
                   .agg(F.count(F.when(q == 0, 1)).alias("n_valid"),
                        F.count(F.when(q == 1, 1)).alias("n_suspect"),
                        F.count(F.when(q == 9, 1)).alias("n_missing"),
                        F.count(F.when(q.isNull() | ~q.isin(0, 1, 9), 1)).alias("n_other")))
    countries = pairs.select("STAID", "CN").distinct()
    joined = per_station.join(countries, "STAID", "left")
    return (joined.groupBy(F.col("CN").alias("Country_code"), "year")
            .agg(*[F.sum(c).alias(c) for c in ("n_valid", "n_suspect", "n_missing", "n_other")]))


def approx_distinct_station_days(obs: DataFrame, pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country, an estimate of distinct station-days with valid readings (HyperLogLog++).

    Each valid reading goes to every distinct country of its station, or to null country.
    The sketches merge across tasks, so no task holds a country's station-days.
    """
    valid = obs.filter((F.col("Q_SS") == 0) & F.col("STAID").isNotNull()
                       & F.col("DATE").isNotNull()).select("STAID", "DATE")
    countries = pairs.select("STAID", "CN").distinct()
    joined = valid.join(countries, "STAID", "left")
    return (joined.groupBy(F.col("CN").alias("Country_code"))
            .agg(F.approx_count_distinct(F.struct("STAID", "DATE"), rsd).cast("double")
                 .alias("station_days")))


def stations_missing_from_catalog(obs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stations with valid readings but no catalog line that passes the span floor."""
    per_station = (obs.filter((F.col("Q_SS") == 0) & F.col("STAID").isNotNull())
                   .groupBy(F.col("STAID").alias("Station_id"))
                   .agg(F.count(F.lit(1)).alias("n_readings"), F.min("DATE").alias("first_day"),
                        F.max("DATE").alias("last_day")))
    known = pairs.select(F.col("STAID").alias("Station_id")).distinct()
    return per_station.join(known, "Station_id", "left_anti")


def catalog_stations_without_readings(sources: DataFrame, readings: DataFrame) -> DataFrame:
    """Catalog stations (no floor) with no reading line at all, any quality or day."""
    cat = (sources.select(parse_id("staid").alias("Station_id"),
                          parse_id("souid").alias("souid"),
                          parse_compact_date("start").alias("start"),
                          parse_compact_date("stop").alias("stop"))
           .filter(F.col("Station_id").isNotNull())
           .groupBy("Station_id")
           .agg(F.countDistinct("souid").alias("n_sources"),
                F.min("start").alias("first_start"), F.max("stop").alias("last_stop")))
    reading_stations = (readings.select(parse_id("staid").alias("Station_id"))
                        .filter(F.col("Station_id").isNotNull()).distinct())
    return cat.join(reading_stations, "Station_id", "left_anti")


def source_spans(sources: DataFrame) -> DataFrame:
    """``(Station_id, Source_id, span_start, span_stop)`` over the catalog rows of a source."""
    return (sources.select(parse_id("staid").alias("Station_id"),
                           parse_id("souid").alias("Source_id"),
                           parse_compact_date("start").alias("start"),
                           parse_compact_date("stop").alias("stop"))
            .filter(F.col("Station_id").isNotNull() & F.col("Source_id").isNotNull())
            .groupBy("Station_id", "Source_id")
            .agg(F.min("start").alias("span_start"), F.max("stop").alias("span_stop")))


def readings_outside_source_span(current: DataFrame, spans: DataFrame) -> DataFrame:
    """Sources whose current readings fall before their catalog start or after their stop."""
    rows = current.select(F.col("STAID").alias("Station_id"), F.col("SOUID").alias("Source_id"),
                          "DATE")
    joined = rows.join(spans, ["Station_id", "Source_id"])
    outside = joined.filter((F.col("DATE") < F.col("span_start"))
                            | (F.col("DATE") > F.col("span_stop")))
    return (outside.groupBy("Station_id", "Source_id", "span_start", "span_stop")
            .agg(F.count(F.lit(1)).alias("n_outside"), F.min("DATE").alias("first_outside"),
                 F.max("DATE").alias("last_outside")))


def participant_summary(sources: DataFrame, current_valid: DataFrame) -> DataFrame:
    """Per data provider: its stations, its sources and the valid readings they gave."""
    links = (sources.select(parse_id("staid").alias("Station_id"),
                            parse_id("souid").alias("souid"),
                            blank_to_null(trim_ws("parid")).alias("participant"))
             .filter(F.col("Station_id").isNotNull())
             .groupBy("participant", "Station_id")
             .agg(F.countDistinct("souid").alias("n_sources")))
    per_station = (current_valid.groupBy(F.col("STAID").alias("Station_id"))
                   .agg(F.count(F.lit(1)).alias("n")))
    # Both sides hold one row per station (and participant): no line-level data is joined.
    joined = links.join(per_station, "Station_id", "left")
    return (joined.groupBy("participant")
            .agg(F.count(F.lit(1)).alias("n_stations"),
                 F.sum("n_sources").cast("bigint").alias("n_sources"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_valid_readings")))


def station_country_conflicts(sources: DataFrame) -> DataFrame:
    """Stations the catalog places in two countries or more, with the sorted codes."""
    rows = (sources.select(parse_id("staid").alias("Station_id"),
                           blank_to_null(trim_ws("cn")).alias("country"))
            .filter(F.col("Station_id").isNotNull() & F.col("country").isNotNull()))
    return (rows.groupBy("Station_id")
            .agg(F.array_sort(F.collect_set("country")).alias("countries"))
            .select("Station_id", F.size("countries").cast("bigint").alias("n_countries"),
                    "countries")
            .filter(F.col("n_countries") >= 2))


# Expected results as DuckDB SQL over the raw tables, for tests.
_PARSED_DATE = sql_text.parse_date("date")

LATE_RELEASE_AUDIT_SQL = (
    f"SELECT released, count(*) AS lines, count(*) FILTER (WHERE date_diff('day', d, "
    "CAST(released AS DATE)) > 365) AS late_lines, min(d) AS earliest_day, max(d) AS latest_day "
    f"FROM (SELECT *, {_PARSED_DATE} AS d FROM sun_readings) GROUP BY 1")

REVISION_LOG_SQL = (
    "WITH p AS (" + sql_text.typed_readings(keep="released") + "), k AS (SELECT * FROM p WHERE "
    "STAID IS NOT NULL AND SOUID IS NOT NULL AND DATE IS NOT NULL), v AS (SELECT STAID, SOUID, "
    "DATE, count(DISTINCT (SS, Q_SS)) AS n_versions, min(released) AS first_released, "
    "max(released) AS last_released FROM k GROUP BY 1, 2, 3 HAVING count(DISTINCT (SS, Q_SS)) "
    ">= 2), c AS (" + sql_text.CURRENT_READINGS + ") SELECT v.STAID, v.SOUID, v.DATE, "
    "n_versions, first_released, last_released, c.SS AS current_ss, c.Q_SS AS current_q_ss "
    "FROM v JOIN c ON v.STAID = c.STAID AND v.SOUID = c.SOUID AND v.DATE = c.DATE")

REPEATED_LINE_AUDIT_SQL = (
    "SELECT member, count(*) AS n_lines, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * "
    "FROM sun_readings s WHERE s.member = r.member)) AS n_repeats, "
    f"count(DISTINCT {sql_text.trim_ws('staid')}) AS n_stations FROM sun_readings r GROUP BY 1")

HEAVY_HITTER_STATIONS_SQL = (
    f"SELECT {sql_text.trim_ws('staid')} AS station, count(*) AS est_lines FROM sun_readings "
    "GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM sun_readings)")

_DISTINCT_COUNTRIES = f"SELECT DISTINCT STAID, CN FROM ({sql_text.CATALOG_PAIRS})"
QUALITY_MIX_BY_COUNTRY_YEAR_SQL = (
    f"SELECT c.CN AS Country_code, CAST(year(o.DATE) AS INT) AS year, "
    "count(*) FILTER (WHERE Q_SS = 0) AS n_valid, count(*) FILTER (WHERE Q_SS = 1) AS n_suspect, "
    "count(*) FILTER (WHERE Q_SS = 9) AS n_missing, count(*) FILTER (WHERE Q_SS IS NULL OR "
    f"Q_SS NOT IN (0, 1, 9)) AS n_other FROM ({sql_text.FLOORED_READINGS}) o LEFT JOIN "
    f"({_DISTINCT_COUNTRIES}) c ON o.STAID = c.STAID GROUP BY 1, 2")

APPROX_DISTINCT_STATION_DAYS_SQL = (
    "SELECT c.CN AS Country_code, CAST(count(DISTINCT (o.STAID, o.DATE)) AS DOUBLE) AS "
    f"station_days FROM ({sql_text.FLOORED_READINGS}) o LEFT JOIN ({_DISTINCT_COUNTRIES}) c "
    "ON o.STAID = c.STAID WHERE o.Q_SS = 0 AND o.STAID IS NOT NULL AND o.DATE IS NOT NULL "
    "GROUP BY 1")

STATIONS_MISSING_FROM_CATALOG_SQL = (
    "SELECT STAID AS Station_id, count(*) AS n_readings, min(DATE) AS first_day, "
    f"max(DATE) AS last_day FROM ({sql_text.FLOORED_READINGS}) WHERE Q_SS = 0 AND STAID IS NOT "
    f"NULL AND STAID NOT IN (SELECT STAID FROM ({sql_text.CATALOG_PAIRS})) GROUP BY 1")

CATALOG_STATIONS_WITHOUT_READINGS_SQL = (
    f"SELECT Station_id, count(DISTINCT souid) AS n_sources, min(s) AS first_start, "
    f"max(e) AS last_stop FROM (SELECT {sql_text.parse_id('staid')} AS Station_id, "
    f"{sql_text.parse_id('souid')} AS souid, {sql_text.parse_date('start')} AS s, "
    f"{sql_text.parse_date('stop')} AS e FROM sun_sources) WHERE Station_id IS NOT NULL AND "
    f"Station_id NOT IN (SELECT {sql_text.parse_id('staid')} FROM sun_readings WHERE "
    f"{sql_text.parse_id('staid')} IS NOT NULL) GROUP BY 1")

READINGS_OUTSIDE_SOURCE_SPAN_SQL = (
    f"WITH sp AS (SELECT {sql_text.parse_id('staid')} AS Station_id, "
    f"{sql_text.parse_id('souid')} AS Source_id, min({sql_text.parse_date('start')}) AS "
    f"span_start, max({sql_text.parse_date('stop')}) AS span_stop FROM sun_sources GROUP BY 1, 2 "
    "HAVING Station_id IS NOT NULL AND Source_id IS NOT NULL), cur AS ("
    + sql_text.CURRENT_READINGS + ") SELECT sp.Station_id, sp.Source_id, span_start, span_stop, "
    "count(*) AS n_outside, min(DATE) AS first_outside, max(DATE) AS last_outside FROM cur "
    "JOIN sp ON cur.STAID = sp.Station_id AND cur.SOUID = sp.Source_id WHERE DATE < span_start "
    "OR DATE > span_stop GROUP BY 1, 2, 3, 4")

PARTICIPANT_SUMMARY_SQL = (
    f"WITH cat AS (SELECT {sql_text.parse_id('staid')} AS Station_id, "
    f"{sql_text.parse_id('souid')} AS souid, NULLIF({sql_text.trim_ws('parid')}, '') AS "
    "participant FROM sun_sources), cat2 AS (SELECT * FROM cat WHERE Station_id IS NOT NULL), "
    "cur AS (" + sql_text.CURRENT_READINGS + "), v AS (SELECT STAID, count(*) AS n FROM cur "
    "WHERE DATE >= DATE '1900-01-01' AND Q_SS = 0 AND SS IS NOT NULL GROUP BY 1), "
    "l AS (SELECT DISTINCT participant, Station_id FROM cat2) SELECT p.participant, "
    "p.n_stations, p.n_sources, CAST(coalesce(q.n, 0) AS BIGINT) AS n_valid_readings FROM "
    "(SELECT participant, count(DISTINCT Station_id) AS n_stations, count(DISTINCT "
    "(Station_id, souid)) FILTER (WHERE souid IS NOT NULL) AS n_sources FROM cat2 GROUP BY 1) p "
    "LEFT JOIN (SELECT participant, sum(n) AS n FROM l JOIN v ON l.Station_id = v.STAID "
    "GROUP BY 1) q ON p.participant IS NOT DISTINCT FROM q.participant")

STATION_COUNTRY_CONFLICTS_SQL = (
    f"SELECT Station_id, count(DISTINCT c) AS n_countries, list_sort(list(DISTINCT c)) AS "
    f"countries FROM (SELECT {sql_text.parse_id('staid')} AS Station_id, "
    f"NULLIF({sql_text.trim_ws('cn')}, '') AS c FROM sun_sources) WHERE Station_id IS NOT NULL "
    "AND c IS NOT NULL GROUP BY 1 HAVING count(DISTINCT c) >= 2")
