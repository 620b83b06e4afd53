"""Totals of a stream stay the same when its batches are merged, and old batches are not read again."""

import datetime as dt
import os

import pytest

from sunledger.streaming import ingest as streams
from sunledger.streaming.totals import StreamTotals

SCHEMA = "Station_id long, DATE date, Sun_hrs double"


def day(n):
    return dt.date(2020, 1, n)


# Made-up batches: whole totals of keys, some of them null, that later batches replace.
BATCHES = [[(1, day(1), 5.0), (1, day(2), 1.0), (None, day(1), 2.0)], [(1, day(1), 6.0)], [],
           [(2, None, None), (None, day(1), 3.0)], [(2, None, 4.0), (1, day(2), None)]]


@pytest.mark.parametrize("add", [False, True])
def test_merged_batches_give_the_same_totals(spark, tmp_path, add):
    path = str(tmp_path / "totals")
    totals = StreamTotals(spark, path, spark.createDataFrame([], SCHEMA).schema,
                          ["Station_id", "DATE"], add)
    want = {}
    for number, rows in enumerate(BATCHES):
        totals.write(spark.createDataFrame(rows, SCHEMA), number)
        totals.write(spark.createDataFrame(rows, SCHEMA), number)      # replayed after a failure
        for station, date, value in rows:
            old = want.get((station, date))
            added = value if old is None else old if value is None else old + value
            want[station, date] = added if add else value
        totals.merge_batches(after=2)
        assert {(r.Station_id, r.DATE): r.Sun_hrs for r in totals.read().collect()} == want
    # Batches that are merged aren't opened any more, so it does no harm when they can't be read.
    for file in (file for n in range(4) for file in (tmp_path / "totals" / f"batch={n}").glob("*.parquet")):
        file.write_bytes(b"x")
        file.with_name(f".{file.name}.crc").unlink()
    assert {(r.Station_id, r.DATE): r.Sun_hrs for r in totals.read().collect()} == want


def test_the_weekly_stream_keeps_no_state(spark, small, tmp_path):
    schema = spark.read.parquet(os.path.join(small, "sun_readings.parquet")).schema
    streams.weekly_station_sunshine_stream(spark, small, str(tmp_path / "s"), str(tmp_path / "c"), schema)
    assert os.path.isdir(tmp_path / "c" / "commits") and not os.path.exists(tmp_path / "c" / "state")


def test_daily_sums_keep_no_state(spark, small, tmp_path):
    schema = spark.read.parquet(os.path.join(small, "sun_readings.parquet")).schema
    streams.station_day_totals_stream(spark, small, str(tmp_path / "s"), str(tmp_path / "c"), schema)
    assert os.path.isdir(tmp_path / "c" / "commits") and not os.path.exists(tmp_path / "c" / "state")


def test_country_means_keep_no_state(spark, small, tmp_path):
    schema = spark.read.parquet(os.path.join(small, "sun_readings.parquet")).schema
    sources = spark.read.parquet(os.path.join(small, "sun_sources.parquet"))
    streams.country_daily_avg_stream(spark, small, sources, str(tmp_path / "s"), str(tmp_path / "c"), schema)
    assert os.path.isdir(tmp_path / "c" / "commits") and not os.path.exists(tmp_path / "c" / "state")
