"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sun_readings", "sun_sources", "sun_members")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 3))
        if isinstance(v, bool):
            return (2, int(v))
        if isinstance(v, int):
            return (1, float(v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_rows_equal(got: list, want: list) -> None:
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. got/expected {bad[:3]}"


def assert_same(df, sql: str, data_dir: str) -> None:
    assert_rows_equal(spark_rows(df), sql_rows(duck(data_dir), sql))
