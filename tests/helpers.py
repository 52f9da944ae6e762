"""Comparison helpers shared by the tests."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import duckdb


def duck(data_dir: str, sql: str):
    """Rows of a DuckDB statement over the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.sql(sql).fetchall()


def rows_close(a, b, tol: float = 1e-6) -> bool:
    """Same multiset of rows, floats compared with a relative tolerance."""
    import math

    import datetime as dt

    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    def key(r):
        return repr(tuple(round(v, 6) if isinstance(v, float) and math.isfinite(v) else norm(v) for v in r))

    def close(x, y):
        if x is None or y is None:
            return x is None and y is None
        if isinstance(x, tuple) and isinstance(y, tuple):
            return len(x) == len(y) and all(close(p, q) for p, q in zip(x, y))
        if isinstance(x, float) or isinstance(y, float):
            if x == "nan" or y == "nan":
                return x == y
            return abs(float(x) - float(y)) <= tol * max(1.0, abs(float(x)), abs(float(y)))
        return x == y

    a = sorted((tuple(norm(v) for v in r) for r in a), key=key)
    b = sorted((tuple(norm(v) for v in r) for r in b), key=key)
    return len(a) == len(b) and all(all(close(x, y) for x, y in zip(r, s)) for r, s in zip(a, b))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def plan(df) -> str:
    """The physical plan as Spark explains it."""
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()
