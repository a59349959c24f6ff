"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if hasattr(value, "asDict"):
        return canon(value.asDict(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v, digits)) for k, v in value.items()))
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return [tuple(canon(v) for v in row) for row in df.collect()]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False, digits: int = 9):
    cols, expected = duck(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(canon(v, digits) for v in row) for row in df.collect()]
    want = [tuple(canon(v, digits) for v in row) for row in expected]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (repr(g)[:600], repr(w)[:600])
