"""Typing of reading and catalog lines.

Readings carry five text fields (station, source, day, sunshine in tenths of an hour, quality
code); catalog lines carry twelve. These functions apply the 1900 floors, parse the fields with
the null-safe parsers of :mod:`sunledger.functions.parsing` and keep every surviving row,
repeats included. They are narrow transformations: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import sql_text
from sunledger.functions.parsing import (
    blank_to_null,
    keep_numeric_chars,
    parse_compact_date,
    parse_decimal,
    parse_id,
    parse_whole_in_range,
    strip_spaces,
    trim_ws,
)
from sunledger.sources.tables import CATALOG_FIELDS, READING_FIELDS

DATE_FLOOR = "19000101"

OBSERVATION_COLUMNS = ("STAID", "SOUID", "DATE", "SS", "Q_SS")


def typed_reading_columns(staid="staid", souid="souid", date="date", ss="ss",
                          q_ss="q_ss") -> list[Column]:
    """The five typed observation columns from five raw text fields."""
    return [parse_id(staid).alias("STAID"), parse_id(souid).alias("SOUID"),
            parse_compact_date(date).alias("DATE"), parse_decimal(ss).alias("SS"),
            parse_id(q_ss).alias("Q_SS")]


def text_floor(c, floor: str = DATE_FLOOR) -> Column:
    """Trimmed text is at least ``floor`` when compared as text; null fails."""
    return trim_ws(c) >= F.lit(floor)


def is_header_row(staid="staid") -> Column:
    """A file's header line read back as data: its station id is the word ``STAID``."""
    return trim_ws(staid).eqNullSafe(F.lit("STAID"))


def type_observations(readings: DataFrame, floor: str | None = DATE_FLOOR) -> DataFrame:
    """Floor reading lines on their date text, drop header lines and type the five fields.

    The date is compared as it stands in the file, so a day padded with a space fails the floor.
    ``floor=None`` types every line, headers included. Junk that passes the text floor, such as
    ``20190230``, keeps its row with a null ``DATE``.
    """
    rows = readings if floor is None else readings.filter(
        (F.col("date") >= F.lit(floor)) & ~is_header_row())
    return rows.select(*typed_reading_columns())


def parse_readings(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the five fields of every reading line, with no floor, keeping ``keep`` columns."""
    return readings.select(*typed_reading_columns(), *[F.col(c) for c in keep])


def type_catalog(sources: DataFrame, floor: str | None = DATE_FLOOR,
                 fields: tuple[str, ...] = ("start", "stop")) -> DataFrame:
    """Catalog lines to ``(STAID, CN)`` pairs, as the report joins them.

    A line is kept when each of ``fields``, trimmed, is at least ``floor`` as text (a null
    drops it). ``CN`` loses every space and an empty result is null. Lines without a parsable
    station id, such as a header read back as data, are dropped. Repeats are kept.
    """
    rows = sources
    if floor is not None:
        for f in fields:
            rows = rows.filter(text_floor(f, floor))
    return (rows.select(parse_id("staid").alias("STAID"),
                        blank_to_null(strip_spaces("cn")).alias("CN"))
            .filter(F.col("STAID").isNotNull()))


def catalog_full_typed(sources: DataFrame, floor: str | None = DATE_FLOOR) -> DataFrame:
    """All twelve catalog columns typed, each field trimmed so names stay readable.

    Kept when trimmed start and stop both pass the text floor. Ids and height are bigint,
    start and stop are dates, the rest stays text with inner spaces kept; empty text is null.
    """
    rows = sources
    if floor is not None:
        rows = rows.filter(text_floor("start", floor) & text_floor("stop", floor))
    typed = {
        "staid": parse_id("staid"), "souid": parse_id("souid"), "hght": parse_id("hght"),
        "start": parse_compact_date("start"), "stop": parse_compact_date("stop"),
    }
    cols = [typed.get(c, blank_to_null(trim_ws(c))).alias(c.upper()) for c in CATALOG_FIELDS]
    return rows.select(*cols).filter(F.col("STAID").isNotNull())


def numeric_text_cleanup(readings: DataFrame) -> DataFrame:
    """In every reading field keep only ASCII digits, minus signs and dots."""
    return readings.select(*[keep_numeric_chars(c).alias(c) for c in READING_FIELDS],
                           "member", "released")


def catalog_pairs(sources: DataFrame, floor: str | None = None) -> DataFrame:
    """Distinct ``(Station_id, Country_code)`` pairs; ``Country_code`` is cn trimmed of spaces.

    With no floor, as the star schema builds its station dimension.
    """
    rows = sources
    if floor is not None:
        rows = rows.filter(text_floor("start", floor) & text_floor("stop", floor))
    return (rows.select(parse_id("staid").alias("Station_id"),
                        blank_to_null(F.btrim(F.col("cn"), F.lit(" "))).alias("Country_code"))
            .filter(F.col("Station_id").isNotNull())
            .distinct())


def height_m(c) -> Column:
    """Elevation in metres: a whole number from -500 to 5000, else null."""
    return parse_whole_in_range(c, -500, 5000)


# Expected results as DuckDB SQL over the raw tables, for tests.
TYPE_OBSERVATIONS_SQL = sql_text.FLOORED_READINGS

TYPE_CATALOG_SQL = sql_text.CATALOG_PAIRS

_TRIMMED = {c: f"NULLIF({sql_text.trim_ws(c)}, '')" for c in CATALOG_FIELDS}
_TYPED = {"staid": sql_text.parse_id("staid"), "souid": sql_text.parse_id("souid"),
          "hght": sql_text.parse_id("hght"), "start": sql_text.parse_date("start"),
          "stop": sql_text.parse_date("stop")}
CATALOG_FULL_TYPED_SQL = (
    "SELECT * FROM (SELECT "
    + ", ".join(f"{_TYPED.get(c, _TRIMMED[c])} AS {c.upper()}" for c in CATALOG_FIELDS)
    + f" FROM sun_sources WHERE {sql_text.trim_ws('start')} >= '19000101' AND "
    f"{sql_text.trim_ws('stop')} >= '19000101') WHERE STAID IS NOT NULL")

NUMERIC_TEXT_CLEANUP_SQL = (
    "SELECT "
    + ", ".join(f"regexp_replace({c}, '[^0-9.\\-]', '', 'g') AS {c}" for c in READING_FIELDS)
    + ", member, released FROM sun_readings")
