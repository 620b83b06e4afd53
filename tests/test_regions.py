"""Climate clusters and break points on series built by the test."""

import datetime as dt
import math


def _series(spark, stations, years, value):
    """Made-up daily totals: ``value(station, day)`` for every day of ``years``."""
    rows = []
    for sid in stations:
        day = dt.date(years[0], 1, 1)
        while day.year <= years[-1]:
            rows.append((sid, day, float(value(sid, day))))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "Station_id long, DATE date, Sun_hours double")


def test_day_length_at_known_places(spark):
    from sunledger.operators.climate import day_length_hours
    from pyspark.sql import functions as F

    rows = spark.createDataFrame(
        [(0.0, dt.date(2020, 3, 20)), (60.0, dt.date(2020, 6, 21)),
         (70.0, dt.date(2020, 12, 21)), (70.0, dt.date(2020, 6, 21))],
        "lat double, day date").select(day_length_hours(F.col("lat"), F.col("day")).alias("h"))
    h = [r[0] for r in rows.collect()]
    assert abs(h[0] - 12.0) < 0.1
    assert 18.3 < h[1] < 19.0
    assert h[2] == 0.0 and h[3] == 24.0
