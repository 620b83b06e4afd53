"""Stores kept current across runs, and streams, against one-shot results."""

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_rows_equal, spark_rows
from sunledger import jobs
from sunledger.sources import tables as T
from sunledger.streaming import ingest as streams


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def release_batches(spark, folder, n):
    """The distinct release times of the readings, cut into ``n`` consecutive groups."""
    times = sorted(r[0] for r in T.read_readings(spark, folder).select("released")
                   .distinct().collect())
    step = max(1, len(times) // n)
    return [times[i:i + step] for i in range(0, len(times), step)]


def test_weekly_stream_drops_only_late_lines(spark, tmp_path):
    import datetime as dt

    def line(day, released, ss):   # made up for this test
        return ("1", "2", day, ss, "0", "m", dt.datetime.fromisoformat(released))

    # The week of 2020-01-02 ends on 2020-01-09, and lines may come 30 days later.
    lines = [line("20200103", "2020-02-08", "5"), line("20200104", "2020-02-09", "7"),
             line("19500105", "1950-01-20", "3"), line("19500106", "2020-02-01", "9")]
    schema = ("staid string, souid string, date string, ss string, q_ss string, member string,"
              " released timestamp")
    results = []
    for name, batches in (("one", [lines]), ("three", [lines[:1], lines[1:3], lines[3:]])):
        table = tmp_path / name / "sun_readings.parquet"
        for batch in batches:      # the table is a folder that gains part files between runs
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(str(table))
            out = streams.weekly_station_sunshine_stream(
                spark, str(tmp_path / name), str(tmp_path / f"{name}-s"), str(tmp_path / f"{name}-c"),
                spark.createDataFrame([], schema).schema)
        results.append(sorted((str(r.week_start), r.sun_tenths, r.n_lines) for r in out.collect()))
    assert results[0] == results[1]
    assert [r[1:] for r in results[0]] == [(3, 1), (5, 1)]


def arrival_folder(tmp_path, folder, table, n_files):
    """Split one table into ``n_files`` files in a new folder, as if they arrived in turn."""
    t = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    out = tmp_path / "arrivals"
    out.mkdir(exist_ok=True)
    step = max(1, t.num_rows // n_files + 1)
    for i in range(0, t.num_rows, step):
        pq.write_table(t.slice(i, step), out / f"{table}_{i:09d}.parquet")
    return str(out)


def stream_of(spark, folder, table):
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).schema


def test_readings_stream_matches_batch_typing_and_restarts(spark, small, tmp_path):
    src = arrival_folder(tmp_path, small, "sun_readings", 3)
    schema = stream_of(spark, small, "sun_readings")
    glob = "sun_readings*"
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    first = streams.readings_stream_ingest(spark, src, store, ckpt, schema, name=glob)
    again = streams.readings_stream_ingest(spark, src, store, ckpt, schema, name=glob)
    assert first.count() == again.count()
    assert_rows_equal(spark_rows(again), spark_rows(jobs.observations(spark, small)))


def test_station_day_stream_matches_daily_metrics(spark, small, tmp_path):
    src = arrival_folder(tmp_path, small, "sun_readings", 3)
    out = streams.station_day_totals_stream(spark, src, str(tmp_path / "s"),
                                            str(tmp_path / "c"),
                                            stream_of(spark, small, "sun_readings"),
                                            name="sun_readings*")
    assert_rows_equal(spark_rows(out.select("Station_id", "DATE", "Sun_hrs", "Data_quality")),
                      spark_rows(jobs.daily_metrics(spark, small)))


def test_country_daily_stream_matches_report(spark, small, tmp_path):
    src = arrival_folder(tmp_path, small, "sun_readings", 3)
    out = streams.country_daily_avg_stream(spark, src, T.read_sources(spark, small),
                                           str(tmp_path / "s"), str(tmp_path / "c"),
                                           stream_of(spark, small, "sun_readings"),
                                           name="sun_readings*")
    from pyspark.sql import functions as F
    rep = jobs.deployed_report_rows(spark, small)
    want = (rep.groupBy("Country_code", F.to_date("DATE").alias("day"))
            .agg(F.avg("Sun_hrs").alias("avg_sun"), F.count(F.lit(1)).alias("station_days")))
    assert_rows_equal(spark_rows(out), spark_rows(want))
