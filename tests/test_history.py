"""Changes per release, catalog versions, loads, blended series and maps, on rows made up here."""

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same
from sunledger import jobs
from sunledger.operators import blending, report
from sunledger.sources import tables as T

DAY = dt.date(2001, 5, 1)


def _time(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, n)


def test_changes_applied_in_order_give_the_report(spark, small):
    changes = jobs.report_change_feed(spark, small)
    last = (changes.groupBy("Station_id", "DATE").agg(F.max_by("new_hours", "released").alias("h"))
            .filter("h IS NOT NULL"))
    totals = jobs.station_days(spark, small)
    both = totals.join(last, ["Station_id", "DATE"], "full")
    assert totals.count() == both.count() == both.filter("abs(h - Sun_hours) < 0.000001").count()


def _catalog(*lines: str) -> bytearray:
    return bytearray("\n".join(["about"] * 23 + ["STAID,SOUID,NAME,CN", "", *lines]).encode())


def test_blended_series_fills_gaps_from_the_nearest_station_only(spark):
    def day(n: int) -> dt.date:
        return DAY + dt.timedelta(n)

    rows = [(1, 10, day(0), 10.0), (1, 11, day(0), 90.0), (1, 10, day(3), 20.0),
            (2, 20, day(-1), 5.0), (2, 20, day(1), 30.0), (2, 20, day(4), 40.0),
            (3, 30, day(0), 1.0), (3, 30, day(2), 1.0)]
    current = spark.createDataFrame(rows, "STAID long, SOUID long, DATE date, SS double").withColumn(
        "Q_SS", F.lit(0))
    nearest = spark.createDataFrame([(1, 2, 50.0), (2, 1, 50.0), (3, 2, 101.0)],
                                    "Station_id long, nearest_id long, distance_km double")
    got = {(r.Station_id, (r.DATE - DAY).days): (r.Sun_hours, r.Origin_id, r.Source_id, r.filled)
           for r in blending.blended_series(current, nearest).collect()}
    assert len(got) == 10
    assert got[1, 0] == (1.0, 1, 10, False) and got[1, 1] == (3.0, 2, 20, True)
    assert got[2, 0] == (1.0, 1, 10, True) and got[2, 3] == (2.0, 1, 10, True)
    assert (1, 4) not in got and (3, 1) not in got


def test_grid_fills_cells_around_measured_ones(spark):
    totals = spark.range(20).selectExpr("explode(array(1L, 2L, 3L)) AS Station_id",
                                        "date_add(DATE'2001-05-01', int(id)) AS DATE",
                                        "double(Station_id) AS Sun_hours")
    short = totals.selectExpr("Station_id + 3 AS Station_id", "DATE", "Sun_hours").where(
        "DATE > '2001-05-01'")
    positions = spark.createDataFrame(
        [(1, 0.5, 0.5), (2, 0.1, 0.9), (3, 0.5, 2.5), (4, 50.0, 50.0), (5, 89.5, 179.5)],
        "Station_id long, lat double, lon double")
    got = {(r.lat_cell, r.lon_cell): (r.n_stations, r.mean_hours) for r in
           blending.monthly_grid(totals.union(short), positions).collect()}
    assert got[0, 0] == (2, 1.5) and got[0, 2] == (1, 3.0)
    assert got[0, 1][0] == 0 and abs(got[0, 1][1] - 2.25) < 1e-9
    assert len(got) == 5 * 7
    assert got[0, -2] == (0, 1.5)


def test_warehouse_load_replaces_the_table(spark, odd, scratch):
    for _ in range(2):
        loaded = jobs.report_warehouse_load(spark, odd, temporary_location=f"{scratch}/load")
    assert_same(loaded, report.DEPLOYED_REPORT_SQL, odd)
