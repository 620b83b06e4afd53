"""Dashboard figures that follow the releases, and countries by the day, against full computations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_rows_equal, assert_same, spark_rows
from sunledger import jobs
from sunledger.functions.calendar import SEASONS, season_label
from sunledger.operators import validity
from sunledger.operators.report import corrected_report, current_readings, station_day_totals
from sunledger.operators.typing import parse_readings
from sunledger.sources import tables as T


def at(month):
    return dt.datetime(2020, month, 1)


def recomputed(lines, pairs, month):
    """Figures of one release from all lines up to it."""
    parsed = parse_readings(lines.where(F.col("released") <= at(month)), keep=("released",))
    rows = corrected_report(station_day_totals(current_readings(parsed)), pairs)
    season = season_label(F.col("DATE"), "published")
    return rows.groupBy("Country_code").agg(
        F.count("*"), F.avg("Sun_hours"), *(F.avg(F.when(season == s, F.col("Sun_hours")))
                                            for s in SEASONS)).select(F.lit(at(month)), "*")


def test_the_last_release_equals_the_corrected_report(spark, small, tmp_path):
    got = jobs.dashboard_release_history(spark, small, str(tmp_path / "store"))
    last = got.join(got.agg(F.max("released").alias("released")), "released", "left_semi")
    want = jobs.corrected_rows(spark, small).groupBy("Country_code").agg(
        F.count("*"), F.avg("Sun_hours"))
    assert_rows_equal(spark_rows(last.select("Country_code", "record_count", "avg_sun")),
                      spark_rows(want))
    assert (got.select("released").distinct().count()
            == T.read_readings(spark, small).select("released").distinct().count())


@pytest.mark.parametrize("name", ["small", "odd"])
def test_countries_by_the_day(spark, name, request):
    folder = request.getfixturevalue(name)
    assert_same(jobs.country_by_validity(spark, folder), validity.COUNTRY_BY_VALIDITY_SQL, folder)


def test_spans_that_touch_are_one(spark):
    # Made-up catalog lines: (station, country, start, stop).
    rows = [("1", "DE", "20000101", "20001231"), ("1", "DE", "20010101", "20011231"),
            ("1", "D E", "20000601", "20000701"), ("1", "DE", "20030101", "20030101"),
            ("1", "FR", "20000101", "20001231"), ("1", " ", "20000101", "20001231"),
            ("1", "IT", "20010101", "20000101"), ("x", "DE", "20000101", "20001231")]
    spans = validity.country_spans(spark.createDataFrame(rows, "staid string, cn string, start string,"
                                                               " stop string"))
    assert sorted((r.CN, str(r.start), str(r.stop)) for r in spans.collect()) == [
        ("DE", "2000-01-01", "2001-12-31"), ("DE", "2003-01-01", "2003-01-01"),
        ("FR", "2000-01-01", "2000-12-31")]
