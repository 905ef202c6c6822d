"""Comparing a Spark result with rows a DuckDB statement gives over the same stored tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 6):
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalized(got, digits), normalized(expected, digits)
    for x, y in zip(a, b):
        assert x == y, (x, y)
