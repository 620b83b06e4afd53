"""The date floor on written-out reading lines, in the typed table and in the report."""

import datetime as dt

from sunledger import jobs
from sunledger.operators import typing

# Made-up lines: (staid, souid, date, ss, q_ss) as text, and whether the floor keeps them.
LINES = [
    (("    33", " 1001", "20030105", "   12", "    0"), True),
    (("    33", " 1001", " 20030106", "   13", "    0"), False),     # padded day
    (("    33", " 1001", " 2003 0107", "   14", "    0"), False),
    (("    33", " 1001", "18991231", "   15", "    0"), False),
    (("    33", " 1001", "20190230", "   16", "    0"), True),       # junk above the floor
    (("    33", " 1001", None, "   17", "    0"), False),
    ((None, " 1001", "20030108", "   18", "    0"), True),
    (("STAID", " SOUID", "    DATE", "   SS", " Q_SS"), False),       # padded header
    (("STAID", "SOUID", "DATE", "SS", "Q_SS"), False),               # header that passes as text
    ((" STAID\t", "SOUID", "DATE", "SS", "0"), False),
]
SCHEMA = "staid string, souid string, date string, ss string, q_ss string"


def test_padded_days_and_headers_are_dropped(spark):
    typed = typing.type_observations(spark.createDataFrame([line for line, _ in LINES], SCHEMA))
    got = sorted((tuple(r) for r in typed.collect()), key=str)
    day = dt.date
    assert got == sorted([(33, 1001, day(2003, 1, 5), 12.0, 0), (33, 1001, None, 16.0, 0),
                          (None, 1001, day(2003, 1, 8), 18.0, 0)], key=str)


def test_the_report_has_only_rows_above_the_floor(spark, tmp_path):
    readings = spark.createDataFrame([line for line, _ in LINES], SCHEMA).selectExpr(
        "*", "'m' AS member", "timestamp'2010-01-01' AS released")
    readings.write.parquet(str(tmp_path / "sun_readings.parquet"))
    sources = spark.createDataFrame(
        [("33", "1001", "N", "DE", *[""] * 4, "19500101", "20200101", "", "")],
        ", ".join(f"{c} string" for c in typing.CATALOG_FIELDS))
    sources.write.parquet(str(tmp_path / "sun_sources.parquet"))
    report = jobs.deployed_report(spark, str(tmp_path), table="report_of_floor_test")
    got = sorted((tuple(r)[:4] for r in report.collect()), key=str)
    assert got == sorted([(33, "DE", dt.datetime(2003, 1, 5), 12.0), (33, "DE", None, 16.0),
                          (None, None, dt.datetime(2003, 1, 8), 18.0)], key=str)
