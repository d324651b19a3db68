"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("fetch_requests", "api_responses", "film_raw", "film_catalogue", "film_refreshes")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-9, abs_=1e-6, round_cols=()):
    """None when equal as multisets of rows (floats within tolerance), else a message."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    # Floats can sort differently within tolerance; match greedily by the non-float part.
    float_idx = {i for r in a + b for i, v in enumerate(r) if isinstance(v, float)}

    def exact_part(r):
        return tuple(v for i, v in enumerate(r) if i not in float_idx)

    a = sorted(a, key=lambda r: _key(exact_part(r)))
    b = sorted(b, key=lambda r: _key(exact_part(r)))
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_):
            return f"rows differ:\n  spark {x}\n  duck  {y}"
    return None


def compare(df, con, sql: str, **kw):
    rows = df.collect()
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return diff(rows, df.columns, res.fetchall(), cols, **kw)
