"""The field parsers written as DuckDB SQL text, to state expected results independently.

These build the statements that tests run in DuckDB over the same Parquet tables, registered as
views under their table names; they are not used by the Spark jobs.
"""

from __future__ import annotations

WS = "' ' || chr(9)"


def trim_ws(x: str) -> str:
    return f"trim({x}, {WS})"


def parse_id(x: str) -> str:
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^(-?[0-9]+)', 1) AS BIGINT) END)")


def parse_decimal(x: str) -> str:
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
            f"([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def parse_date(x: str) -> str:
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') AND NOT starts_with({t}, '0000') "
            f"THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)")


def blank_null(x: str) -> str:
    return f"NULLIF({x}, '')"


def typed_readings(where: str = "TRUE", keep: str = "") -> str:
    extra = f", {keep}" if keep else ""
    return (f"SELECT {parse_id('staid')} AS STAID, {parse_id('souid')} AS SOUID, "
            f"{parse_date('date')} AS DATE, {parse_decimal('ss')} AS SS, "
            f"{parse_id('q_ss')} AS Q_SS{extra} FROM sun_readings WHERE {where}")


FLOORED_READINGS = typed_readings(
    f"date >= '19000101' AND {trim_ws('staid')} IS DISTINCT FROM 'STAID'")

_CN_NO_SPACES = blank_null("replace(cn, ' ', '')")

CATALOG_PAIRS = (
    f"SELECT * FROM (SELECT {parse_id('staid')} AS STAID, "
    f"{_CN_NO_SPACES} AS CN FROM sun_sources "
    f"WHERE {trim_ws('start')} >= '19000101' AND {trim_ws('stop')} >= '19000101') "
    f"WHERE STAID IS NOT NULL")

CURRENT_READINGS = (
    "SELECT STAID, SOUID, DATE, SS, Q_SS, released FROM ("
    "SELECT *, row_number() OVER (PARTITION BY STAID, SOUID, DATE ORDER BY released DESC, "
    "SS DESC NULLS LAST, Q_SS DESC NULLS LAST) AS rn FROM ("
    + typed_readings(keep="released") +
    ") WHERE STAID IS NOT NULL AND SOUID IS NOT NULL AND DATE IS NOT NULL) WHERE rn = 1")

STATION_DAY_TOTALS = (
    "SELECT STAID AS Station_id, DATE, sum(SS) / 10.0 AS Sun_hours FROM ("
    + CURRENT_READINGS +
    ") WHERE DATE >= DATE '1900-01-01' AND Q_SS = 0 AND SS IS NOT NULL GROUP BY STAID, DATE")

CORRECTED_REPORT = (
    "SELECT t.Station_id, c.CN AS Country_code, t.DATE, t.Sun_hours FROM ("
    + STATION_DAY_TOTALS + ") t LEFT JOIN (SELECT DISTINCT STAID, CN FROM (" + CATALOG_PAIRS
    + ")) c ON t.Station_id = c.STAID")

DEPLOYED_REPORT = (
    "SELECT o.STAID AS Station_id, c.CN AS Country_code, CAST(o.DATE AS TIMESTAMP) AS DATE, "
    "sum(o.SS) AS Sun_hrs, CAST(0 AS BIGINT) AS Data_quality FROM ("
    + FLOORED_READINGS + ") o LEFT JOIN (" + CATALOG_PAIRS + ") c ON o.STAID = c.STAID "
    "WHERE o.Q_SS = 0 GROUP BY o.STAID, c.CN, o.DATE")


def over(source: str, body: str) -> str:
    """``body`` with ``src`` bound to the rows of ``source``."""
    return f"WITH src AS ({source}) {body}"
