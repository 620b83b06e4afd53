"""The country that the catalog gives a station on a certain day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import sql_text
from sunledger.functions.parsing import blank_to_null, parse_compact_date, parse_id, strip_spaces


def country_spans(sources: DataFrame) -> DataFrame:
    """``STAID``, ``CN``, ``start`` and ``stop``: when a station is listed under a country.

    Catalog lines hold from their start to their stop, both included, whichever source they describe.
    Lines of one country that overlap or follow each other make one span, so that a day lies in one
    at most. Lines without a country, or with a part that doesn't parse, are ignored.
    """
    lines = sources.select(
        parse_id("staid").alias("STAID"), blank_to_null(strip_spaces("cn")).alias("CN"),
        parse_compact_date("start").alias("start"), parse_compact_date("stop").alias("stop")
    ).dropna().where("start <= stop")
    in_turn = Window.partitionBy("STAID", "CN").orderBy("start", "stop")
    before = F.max("stop").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.date_sub("start", 1) <= before, 0).otherwise(1)
    return (lines.withColumn("starts", starts).withColumn("span", F.sum("starts").over(in_turn))
            .groupBy("STAID", "CN", "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .drop("span"))


def country_by_validity(totals: DataFrame, sources: DataFrame) -> DataFrame:
    """Station-day totals with every country that the station is listed under on that very day.

    A day outside all spans of its station has a null country, and so has an unknown station.
    """
    spans = country_spans(sources)
    holds = ((totals["Station_id"] == spans["STAID"])
             & totals["DATE"].between(spans["start"], spans["stop"]))
    return totals.join(spans, holds, "left").select(
        "Station_id", F.col("CN").alias("Country_code"), "DATE", "Sun_hours")


# Expected result as DuckDB SQL over the raw tables, for tests.
COUNTRY_BY_VALIDITY_SQL = (
    "SELECT DISTINCT t.Station_id, c.CN AS Country_code, t.DATE, t.Sun_hours FROM ("
    + sql_text.STATION_DAY_TOTALS + ") t LEFT JOIN (SELECT "
    + sql_text.parse_id("staid") + " AS STAID, NULLIF(replace(cn, ' ', ''), '') AS CN, "
    + sql_text.parse_date("start") + " AS a, " + sql_text.parse_date("stop") + " AS b "
    "FROM sun_sources) c ON c.CN IS NOT NULL AND t.Station_id = c.STAID AND t.DATE BETWEEN c.a AND c.b")
