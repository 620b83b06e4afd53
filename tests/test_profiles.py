"""Profiles at every release against exact counts and ranks, and what a later run reads."""

import bisect

import pytest
from pyspark.sql import functions as F

from sunledger.operators.typing import OBSERVATION_COLUMNS, parse_readings
from sunledger.plans.profiles import PERCENTILES, profile_releases
from sunledger.sources import tables as T


def assert_profile(rows, lines):
    """Compare with all values up to the first, a middle and the last release."""
    parsed = parse_readings(lines, keep=("released",)).withColumn(
        "DATE", F.date_format("DATE", "yyyyMMdd").cast("long")).toPandas()
    times = sorted(parsed["released"].unique())
    got = {(r.released, r.field): r for r in rows.collect()}
    assert len(got) == len(times) * len(OBSERVATION_COLUMNS)
    for time in {times[0], times[len(times) // 2], times[-1]}:
        held = parsed[parsed["released"] <= time]
        for field in OBSERVATION_COLUMNS:
            row, values = got[time.to_pydatetime(), field], sorted(held[field].dropna())
            assert (row.n_rows, row.n_null) == (len(held), len(held) - len(values))
            assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05)
            for name, share in PERCENTILES.items():
                if not values:
                    assert row[name] is None
                    continue
                below = bisect.bisect_left(values, row[name]) / len(values)
                upto = bisect.bisect_right(values, row[name]) / len(values)
                assert below < upto and below <= share + 0.01 and upto >= share - 0.01


@pytest.mark.parametrize("name", ["small", "odd"])
def test_profiles_follow_the_releases(spark, request, tmp_path, name):
    lines = T.read_readings(spark, request.getfixturevalue(name))
    times = sorted(r.released for r in lines.select("released").distinct().collect())
    first = lines.where(F.col("released") <= times[len(times) // 2])
    assert_profile(profile_releases(spark, first, str(tmp_path / "p")), first)
    assert_profile(profile_releases(spark, lines, str(tmp_path / "p")), lines)


def test_only_new_and_changed_releases_are_read(spark, tmp_path):
    def lines(*rows):      # made-up lines: a release and its sunshine
        return spark.createDataFrame([("1", "2", "20200101", ss, "0", day) for day, ss in rows],
                                     "staid string, souid string, date string, ss string, q_ss string,"
                                     " released string").withColumn("released", F.to_timestamp("released"))

    def medians(*rows):
        found = profile_releases(spark, lines(*rows), str(tmp_path / "p")).where("field = 'SS'")
        return [(r.n_rows, r.n_null, r.p50) for r in found.orderBy("released").collect()]

    assert medians() == []
    assert medians(("2020-02-01", "x"), (None, "1")) == [(1, 1, None)]
    # The first release now has another value but as many lines, so it isn't read again.
    assert medians(("2020-02-01", "7"), ("2020-03-01", "5")) == [(1, 1, None), (2, 1, 5)]
    assert medians(("2020-02-01", "7"), ("2020-02-01", "7"), ("2020-03-01", "5")) == [
        (2, 0, 7), (3, 0, 7)]
