"""Laws the report must obey, on rows made up for the test and on the odd tables."""

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_rows_equal, spark_rows
from sunledger import jobs
from sunledger.operators import report


def _obs(spark):
    d = dt.date
    rows = [(1, 11, d(2020, 1, 1), 5.0, 0), (1, 12, d(2020, 1, 1), 7.0, 0),
            (1, 11, d(2020, 1, 2), None, 0), (2, 21, d(2020, 1, 1), 3.0, 1),
            (2, 21, d(2020, 1, 3), 4.0, 0), (None, 31, d(2020, 1, 3), 9.0, 0),
            (3, 31, None, 2.0, 0), (4, 41, d(2020, 1, 4), 1.0, None)]
    return spark.createDataFrame(rows, "STAID long, SOUID long, DATE date, SS double, Q_SS long")


def test_repeating_a_catalog_row_multiplies_the_sum(spark):
    obs = _obs(spark)
    once = spark.createDataFrame([(1, "AA"), (2, "BB")], "STAID long, CN string")
    thrice = spark.createDataFrame([(1, "AA")] * 3 + [(2, "BB")], "STAID long, CN string")
    a = {(r[0], r[1], r[2]): r[3] for r in report.report_totals(obs, once).collect()}
    b = {(r[0], r[1], r[2]): r[3] for r in report.report_totals(obs, thrice).collect()}
    assert set(a) == set(b)
    for key, v in a.items():
        if key[0] == 1 and v is not None:
            assert b[key] == 3 * v
        else:
            assert b[key] == v
    assert a[(1, "AA", dt.datetime(2020, 1, 2))] is None
    assert (4, None, dt.datetime(2020, 1, 4)) not in a


def test_deduplicated_report_equals_metrics_joined_to_countries(spark, odd):
    dedup = jobs.report_deduplicated_catalog(spark, odd).select(
        "Station_id", "Country_code", F.to_date("DATE").alias("DATE"), "Sun_hrs")
    metrics = jobs.daily_metrics(spark, odd).filter(F.col("DATE") >= F.lit("1900-01-01"))
    pairs = jobs.catalog(spark, odd).select(F.col("STAID").alias("Station_id"),
                                            F.col("CN").alias("Country_code")).distinct()
    joined = (metrics.join(pairs, "Station_id", "left")
              .select("Station_id", "Country_code", "DATE", "Sun_hrs"))
    assert_rows_equal(spark_rows(dedup.filter(F.col("DATE").isNotNull())), spark_rows(joined))


def test_result_does_not_depend_on_partitioning(spark, small):
    base = spark_rows(jobs.corrected_rows(spark, small))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = spark_rows(jobs.corrected_rows(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_rows_equal(again, base)
