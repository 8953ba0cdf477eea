"""Comparison of Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["incidents", "open_incidents", "train_feed", "score_feed", "model_store", "vocab_entries",
          "events", "embeddings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _rounded(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, list):
        return "[" + ",".join(_rounded(v) for v in x) + "]"
    return str(x)


def _key(row):
    return tuple((x is None, _rounded(x)) for x in row)


def assert_same(spark_df, con, sql: str, tol: float = 1e-9) -> int:
    """Spark rows equal the SQL rows as multisets, columns in order, floats within tol."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_cols = [c.lower() for c in rel.columns]
    assert want_cols == [c.lower() for c in cols], (want_cols, cols)
    want = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)
    return len(got)
