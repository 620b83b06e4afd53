"""Jobs whose results are bounded rather than fixed, and jobs checked by brute force."""

import math
from collections import defaultdict

import pytest

from compare import assert_same, duck, spark_rows
from sunledger import jobs
from sunledger.functions import sql_text
from sunledger.operators import validation


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_reading_quarantine_matches_sql(spark, folder, tmp_path):
    out = jobs.reading_validation_quarantine(spark, folder, out_dir=str(tmp_path / "r"))
    assert_same(out, validation.READING_VALIDATION_QUARANTINE_SQL, folder)
    accepted = spark.read.parquet(str(tmp_path / "r" / "observations")).count()
    assert accepted == out.filter("status = 'accepted'").count()


def test_catalog_quarantine_matches_sql(spark, folder, tmp_path):
    out = jobs.catalog_validation_quarantine(spark, folder, out_dir=str(tmp_path / "c"))
    assert_same(out, validation.CATALOG_VALIDATION_QUARANTINE_SQL, folder)


def test_approx_distinct_station_days_within_five_percent(spark, folder):
    got = {r[0]: r[1] for r in jobs.approx_distinct_station_days(spark, folder).collect()}
    sql = ("SELECT c.CN, count(DISTINCT (o.STAID, o.DATE)) FROM (" + sql_text.FLOORED_READINGS
           + ") o LEFT JOIN (SELECT DISTINCT STAID, CN FROM (" + sql_text.CATALOG_PAIRS
           + ")) c ON o.STAID = c.STAID WHERE o.Q_SS = 0 AND o.STAID IS NOT NULL AND o.DATE IS "
           "NOT NULL GROUP BY 1")
    want = dict(duck(folder).execute(sql).fetchall())
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)


def test_approx_percentiles_within_rank_error(spark, folder):
    got = jobs.approx_country_percentiles(spark, folder).collect()
    values = defaultdict(list)
    for r in spark_rows(jobs.corrected_rows(spark, folder).select("Country_code", "Sun_hours")):
        values[r[0]].append(r[1])
    assert {r[0] for r in got} == set(values)
    for r in got:
        vs = values[r[0]]
        assert r[1] == len(vs)
        for p, v in zip((0.1, 0.5, 0.9), r[2:]):
            assert v in vs
            below = sum(x < v for x in vs) / len(vs)
            at_most = sum(x <= v for x in vs) / len(vs)
            assert below <= p + 0.01 and at_most >= p - 0.01, (r[0], p, v)


def test_stratified_sample_is_reproducible_and_bounded(spark, folder):
    a = spark_rows(jobs.stratified_reading_sample(spark, folder, seed=7))
    b = spark_rows(jobs.stratified_reading_sample(spark, folder, seed=7))
    assert sorted(a, key=str) == sorted(b, key=str)
    assert len(set(a)) == len(a)
    full = set(spark_rows(jobs.corrected_rows(spark, folder)))
    assert set(a) <= full
    per_country = defaultdict(int)
    kept = defaultdict(int)
    for r in full:
        per_country[r[1]] += 1
    for r in a:
        kept[r[1]] += 1
    for c, n in per_country.items():
        f = 0.01
        assert abs(kept[c] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, (c, kept[c], n)


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = (math.sin((la2 - la1) / 2) ** 2
         + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_colocated_groups_match_brute_force(spark, folder):
    coords = spark_rows(jobs.station_coordinates(spark, folder)
                        .select("Station_id", "lat_deg", "lon_deg"))
    points = [(s, la, lo) for s, la, lo in coords if la is not None and lo is not None]
    parent = {s: s for s, _, _ in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, p in enumerate(points):
        for q in points[i + 1:]:
            if p[0] != q[0] and _haversine(p[1:], q[1:]) <= 1.0:
                ra, rb = find(p[0]), find(q[0])
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for s in parent:
        members[find(s)].append(s)
    want = sorted((s, min(m), len(m)) for m in members.values() for s in m)
    got = sorted(spark_rows(jobs.colocated_station_groups(spark, folder)))
    assert got == want
