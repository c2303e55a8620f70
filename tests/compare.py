"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def normalize_rows(rows, digits=6):
    """Rows sorted by a rounded key; the rows keep full precision for comparison."""
    keyed = [(tuple(_norm(x, digits) for x in r), tuple(_norm(x, 15) for x in r)) for r in rows]
    keyed.sort(key=lambda kr: tuple((x is None, str(type(x)), str(x)) for x in kr[0]))
    return [r for _, r in keyed]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    proj = ", ".join(f'"{c}"' for c in columns)
    return con.sql(f"SELECT {proj} FROM ({sql})").fetchall()


def assert_same(df, con, sql, digits=6, near=1e-6):
    """Rows of ``df`` and of ``sql`` agree (doubles to ``digits`` significant digits)."""
    cols = df.columns
    a = normalize_rows(spark_rows(df), digits)
    b = normalize_rows(duck_rows(con, sql, cols), digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, near)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"


def _close(x, y, near):
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b, near) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= near * max(1.0, abs(x), abs(y))
    return False
