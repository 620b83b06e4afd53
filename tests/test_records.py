"""Record gaps, disagreeing sources and member hashes, against rows worked out by hand."""

import datetime as dt
import hashlib

from sunledger.operators import records


def day(text):
    return dt.date.fromisoformat(text)


def test_gaps_of_a_record(spark):
    days = [(1, day("2019-01-02")), (1, day("2019-01-02")), (1, day("2019-12-31")),
            (1, day("2021-12-30")), (2, day("2020-12-31"))]
    got = {tuple(r) for r in records.record_gaps_by_year(
        spark.createDataFrame(days, "Station_id long, DATE date"), min_days=2).collect()}
    assert got == {(1, 2019, 2, 362, day("2019-01-03"), True), (1, 2020, 0, 366, day("2020-01-01"), False),
                   (1, 2021, 1, 363, day("2021-01-01"), False), (2, 2020, 1, 365, day("2020-01-01"), False)}


def test_sources_that_disagree(spark):
    rows = [(1, 1, day("2020-01-01"), 10, 0), (1, 2, day("2020-01-01"), 20, 0),     # exactly 10 apart
            (1, 1, day("2020-01-02"), 10, 0), (1, 2, day("2020-01-02"), 21, 0),
            (1, 3, day("2020-01-02"), 11, 0), (1, 4, day("2020-01-02"), 90, 1),     # a suspect one
            (1, 1, day("1899-12-31"), 0, 0), (1, 2, day("1899-12-31"), 50, 0)]
    found = records.source_overlaps(spark.createDataFrame(
        rows, "STAID long, SOUID long, DATE date, SS long, Q_SS long"))
    assert {tuple(r)[2:] for r in found.collect()} == {(1, 10.0, 3, 16.0), (2, 21.0, 3, 10.5),
                                                       (3, 11.0, 3, 15.5)}
    assert {r.Source_id: r.mean_difference for r in records.source_disagreement(found).collect()} == {
        1: 6.0, 2: 10.5, 3: 4.5}


def test_members_of_several_archives(spark):
    members = spark.createDataFrame([("a", "x", b"1"), ("a", "y", b"1"), ("a", "z", b"")],
                                    "archive string, member string, content binary")
    editions = spark.createDataFrame(
        [("a", dt.datetime(2020, 1, 1), "x", b""), ("b", dt.datetime(2020, 1, 1), "w", b"2")],
        "archive string, published timestamp, member string, content binary")
    got = {(r.archive, r.published is None, r.member): (r.n_bytes, r.n_archives, r.republished)
           for r in records.member_checksums(members, editions).collect()}
    assert got == {("a", True, "x"): (1, 1, False), ("a", True, "y"): (1, 1, False),
                   ("a", True, "z"): (0, 2, True), ("a", False, "x"): (0, 2, True),
                   ("b", False, "w"): (1, 1, False)}
    assert hashlib.sha256(b"2").hexdigest() in {
        r.sha256 for r in records.member_checksums(members, editions).collect()}
