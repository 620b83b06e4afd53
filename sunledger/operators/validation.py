"""Rule checks that pass good lines on and quarantine bad ones with the first rule they break.

Each rule is a Column predicate; the reason is the first rule that fails, in a fixed order,
evaluated row by row inside one projection (no shuffle), except the catalog's repeat rule,
which numbers identical catalog lines within their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import sql_text
from sunledger.functions.parsing import (
    parse_compact_date,
    parse_decimal,
    parse_dms,
    parse_id,
    parse_whole_in_range,
    trim_ws,
)
from sunledger.sources.tables import CATALOG_FIELDS, READING_COLUMNS

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure predicate is true, else null."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def with_status(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED))


def reading_rules(q: Column, v: Column, d: Column) -> list[tuple[str, Column]]:
    """Reading checks, in order; each predicate is true when the rule fails.

    They take the parsed quality code, value and day, which several of them look at.
    """
    return [
        ("header", trim_ws("staid") == "STAID"),
        ("missing_field", F.col("souid").isNull() | F.col("date").isNull()
         | F.col("ss").isNull() | F.col("q_ss").isNull()),
        ("bad_station", parse_id("staid").isNull()),
        ("bad_source", parse_id("souid").isNull()),
        ("bad_date", d.isNull()),
        ("before_floor", d < F.lit("1900-01-01").cast("date")),
        ("bad_quality", q.isNull() | ~q.isin(0, 1, 9)),
        ("bad_value", v.isNull() | (q.isin(0, 1) & ~v.between(0, 240))
         | ((q == 9) & (v != -9999))),
    ]


def validate_readings(readings: DataFrame) -> DataFrame:
    """Every reading line with its seven columns, ``status`` and ``reason``."""
    parsed = {"quality": parse_id("q_ss"), "value": parse_decimal("ss"), "day": parse_compact_date("date")}
    rows = readings.select(*READING_COLUMNS, *(c.alias(name) for name, c in parsed.items()))
    out = with_status(rows, first_failure(reading_rules(*map(F.col, parsed))))
    return out.select(*READING_COLUMNS, "status", "reason")


_COUNTRY = r"^[A-Z]{2}\z"


def catalog_rules() -> list[tuple[str, Column]]:
    """Catalog checks before the repeat rule, in order; true when the rule fails."""
    start, stop = parse_compact_date("start"), parse_compact_date("stop")
    return [
        ("header", trim_ws("staid") == "STAID"),
        ("bad_station", parse_id("staid").isNull()),
        ("bad_source", parse_id("souid").isNull()),
        ("bad_country", ~F.coalesce(trim_ws("cn").rlike(_COUNTRY), F.lit(False))),
        ("bad_coordinates", parse_dms("lat", 90, degree_digits=2).isNull()
         | parse_dms("lon", 180, degree_digits=3).isNull()),
        ("bad_height", parse_whole_in_range("hght", -500, 5000).isNull()),
        ("bad_span", start.isNull() | stop.isNull() | (start > stop)),
    ]


def validate_catalog(sources: DataFrame) -> DataFrame:
    """Every catalog line with its twelve columns, ``status`` and ``reason``.

    Among lines identical in all twelve columns, one is the original and the others are
    ``repeat``, unless an earlier rule already fails (it then fails for all of them).
    """
    w = Window.partitionBy(*CATALOG_FIELDS).orderBy(F.lit(1))
    numbered = sources.select(*CATALOG_FIELDS, F.row_number().over(w).alias("copy"))
    rules = catalog_rules() + [("repeat", F.col("copy") > 1)]
    out = with_status(numbered, first_failure(rules))
    return out.select(*CATALOG_FIELDS, "status", "reason")


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per status and reason."""
    return checked.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


# Expected results as DuckDB SQL over the raw tables, for tests.
def _reason_sql(rules: list[tuple[str, str]]) -> str:
    return "CASE " + " ".join(f"WHEN coalesce({c}, false) THEN '{n}'" for n, c in rules) + " END"


def _whole_in_range_sql(x: str, low: int, high: int) -> str:
    t = sql_text.trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) "
            f"BETWEEN {low} AND {high} THEN TRY_CAST({t} AS BIGINT) END)")


def _dms_ok_sql(x: str, digits: int, max_deg: int) -> str:
    t = sql_text.trim_ws(x)
    pat = f"'^[+-]([0-9]{{{digits}}}):([0-9]{{2}}):([0-9]{{2}})$'"
    parts = [f"TRY_CAST(regexp_extract({t}, {pat}, {i}) AS INT)" for i in (1, 2, 3)]
    return (f"(regexp_matches({t}, {pat}) AND {parts[0]} <= {max_deg} AND {parts[1]} < 60 AND "
            f"{parts[2]} < 60)")


_Q, _V, _D = (sql_text.parse_id("q_ss"), sql_text.parse_decimal("ss"),
              sql_text.parse_date("date"))
_READING_RULES_SQL = [
    ("header", f"{sql_text.trim_ws('staid')} = 'STAID'"),
    ("missing_field", "souid IS NULL OR date IS NULL OR ss IS NULL OR q_ss IS NULL"),
    ("bad_station", f"{sql_text.parse_id('staid')} IS NULL"),
    ("bad_source", f"{sql_text.parse_id('souid')} IS NULL"),
    ("bad_date", f"{_D} IS NULL"),
    ("before_floor", f"{_D} < DATE '1900-01-01'"),
    ("bad_quality", f"{_Q} IS NULL OR {_Q} NOT IN (0, 1, 9)"),
    ("bad_value", f"{_V} IS NULL OR ({_Q} IN (0, 1) AND NOT {_V} BETWEEN 0 AND 240) "
                  f"OR ({_Q} = 9 AND {_V} <> -9999)"),
]
READING_VALIDATION_QUARANTINE_SQL = (
    f"SELECT *, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status "
    f"FROM (SELECT *, {_reason_sql(_READING_RULES_SQL)} AS reason FROM sun_readings)")
READING_VALIDATION_QUARANTINE_SQL = (
    "SELECT staid, souid, date, ss, q_ss, member, released, status, reason FROM ("
    + READING_VALIDATION_QUARANTINE_SQL + ")")

_START, _STOP = sql_text.parse_date("start"), sql_text.parse_date("stop")
_CATALOG_RULES_SQL = [
    ("header", f"{sql_text.trim_ws('staid')} = 'STAID'"),
    ("bad_station", f"{sql_text.parse_id('staid')} IS NULL"),
    ("bad_source", f"{sql_text.parse_id('souid')} IS NULL"),
    ("bad_country", f"NOT coalesce(regexp_full_match({sql_text.trim_ws('cn')}, '[A-Z]{{2}}'), "
                    "false)"),
    ("bad_coordinates", f"NOT coalesce({_dms_ok_sql('lat', 2, 90)}, false) OR "
                        f"NOT coalesce({_dms_ok_sql('lon', 3, 180)}, false)"),
    ("bad_height", f"{_whole_in_range_sql('hght', -500, 5000)} IS NULL"),
    ("bad_span", f"{_START} IS NULL OR {_STOP} IS NULL OR {_START} > {_STOP}"),
    ("repeat", "copy > 1"),
]
_ALL12 = ", ".join(CATALOG_FIELDS)
CATALOG_VALIDATION_QUARANTINE_SQL = (
    f"SELECT {_ALL12}, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS "
    f"status, reason FROM (SELECT *, {_reason_sql(_CATALOG_RULES_SQL)} AS reason FROM (SELECT *, "
    f"row_number() OVER (PARTITION BY {_ALL12}) AS copy FROM sun_sources))")
