"""Comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("readings", "forecasts", "epoch_logs", "logger_lines", "installations", "sites")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is date:
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_rel, key=None, tol=1e-6, allow_empty=False):
    """Assert both results hold the same rows (any order, floats within tol)."""
    sp = spark_df.toPandas()
    dk = duck_rel.df()
    cols = list(sp.columns)
    assert sorted(cols) == sorted(dk.columns), (cols, list(dk.columns))
    if key:
        order = list(key) + [c for c in cols if c not in key]
    else:
        order = cols
    a = sorted(_rows(sp, order), key=_key)
    b = sorted(_rows(dk, order), key=_key)
    if not allow_empty:
        assert len(a) > 0, "empty result"
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, tol), f"row {i} differs:\n spark {x}\n duck  {y}"
