"""Archive members against a plain-Python reading of the same bytes."""

import datetime as dt
import math
import os
import re
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from compare import assert_rows_equal, spark_rows
from sunledger import jobs


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def member_rows(folder):
    return pq.read_table(os.path.join(folder, "sun_members.parquet")).to_pylist()


def is_station(m):
    return m.startswith("SS_") and m.endswith(".txt")


def is_catalog(m):
    return m.startswith("sources") and m.endswith(".txt")


def basic_lines(text):
    if text == "":
        return []
    parts = re.split(r"\r\n|\n|\r", text)
    if text.endswith(("\n", "\r")):
        parts.pop()
    return parts


def p_id(s):
    if s is None:
        return None
    t = s.strip(" \t")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    v = int(re.match(r"-?[0-9]+", t).group())
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def p_dec(s):
    if s is None:
        return None
    t = s.strip(" \t")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def p_date(s):
    if s is None:
        return None
    t = s.strip(" \t")
    if not re.fullmatch(r"[0-9]{8}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[4:6]), int(t[6:]))
    except ValueError:
        return None


def staged_station_lines(rows):
    out = []
    for r in rows:
        if not is_station(r["member"]):
            continue
        lines = basic_lines(r["content"].decode("utf-8"))
        if len(lines) <= 20:
            continue
        for i, line in enumerate(lines):
            parts = line.split(",")
            if i >= 20 and len(parts) >= 3 and parts[2] >= "19000101":
                out.append((r["archive"], "raw/" + r["member"].replace(".txt", ".csv"), i,
                            line.replace(" ", "")))
    return out


def staged_catalog_lines(rows, floor=True):
    out = []
    for r in rows:
        if not is_catalog(r["member"]):
            continue
        for i, line in enumerate(basic_lines(r["content"].decode("utf-8"))):
            if i < 23 or not line.strip():
                continue
            parts = line.split(",")
            if floor and not (len(parts) >= 10 and parts[8] >= "19000101"
                              and parts[9] >= "19000101"):
                continue
            out.append((r["archive"], "sources/" + r["member"].replace(".txt", ".csv"), i,
                        line.replace(" ", "")))
    return out


def test_member_listing(spark, folder):
    want = [(r["archive"], r["member"], r["modified"].replace(tzinfo=None).isoformat(),
             len(r["content"]), is_station(r["member"]), is_catalog(r["member"]))
            for r in member_rows(folder)]
    assert_rows_equal(spark_rows(jobs.member_listing(spark, folder)), want)


def test_member_line_split(spark, folder):
    want = []
    for r in member_rows(folder):
        if is_station(r["member"]) or is_catalog(r["member"]):
            for i, line in enumerate(r["content"].decode("utf-8").splitlines()):
                want.append((r["archive"], r["member"], i, line))
    assert_rows_equal(spark_rows(jobs.member_line_split(spark, folder)), want)


def test_short_member_report(spark, folder):
    want = []
    for r in member_rows(folder):
        if is_station(r["member"]):
            n = len(r["content"].decode("utf-8").splitlines())
            want.append((r["archive"], r["member"], n, n > 20))
    assert_rows_equal(spark_rows(jobs.short_member_report(spark, folder)), want)


def test_stage_station_members(spark, folder, tmp_path):
    got = spark_rows(jobs.stage_station_members(spark, folder, str(tmp_path)))
    assert_rows_equal(got, staged_station_lines(member_rows(folder)))
    written = spark.read.text(str(tmp_path / "raw")).count()
    assert written == len(got)


def test_stage_catalog_member(spark, folder, tmp_path):
    got = spark_rows(jobs.stage_catalog_member(spark, folder, str(tmp_path)))
    assert_rows_equal(got, staged_catalog_lines(member_rows(folder)))


def expected_report(rows):
    sums = defaultdict(lambda: [None])
    pairs = defaultdict(int)
    for _, _, _, line in staged_catalog_lines(rows):
        f = line.split(",")
        sid = p_id(f[0])
        if sid is not None:
            cn = f[3] if len(f) > 3 and f[3] != "" else None
            pairs[(sid, cn)] += 1
    by_station = defaultdict(list)
    for (sid, cn), k in pairs.items():
        by_station[sid].append((cn, k))
    for _, _, _, line in staged_station_lines(rows):
        f = (line.split(",") + [None] * 5)[:5]
        if f[0] == "STAID":
            continue
        sid, day, ss, q = p_id(f[0]), p_date(f[2]), p_dec(f[3]), p_id(f[4])
        if q != 0:
            continue
        for cn, k in by_station.get(sid, [(None, 1)]):
            cell = sums[(sid, cn, day)]
            if ss is not None:
                cell[0] = (cell[0] or 0.0) + ss * k
    return [(sid, cn, None if day is None else dt.datetime(day.year, day.month, day.day)
             .isoformat(), v[0], 0) for (sid, cn, day), v in sums.items()]


def test_archive_to_report(spark, folder, tmp_path):
    got = spark_rows(jobs.archive_to_report(spark, folder, str(tmp_path), table="report_check"))
    assert_rows_equal(got, expected_report(member_rows(folder)))
