"""Compare a Spark result with a DuckDB reference query, order-insensitively."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

FLOAT_DIGITS = 9


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), FLOAT_DIGITS)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(x) for x in r))
    return cols, out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, con, sql: str, float_tol: float = 1e-9):
    cols_s, rows_s = rows_of_spark(spark_df)
    cols_d, rows_d = rows_of_duck(con, sql)
    assert cols_s == cols_d, (cols_s, cols_d)
    assert len(rows_s) == len(rows_d), (len(rows_s), len(rows_d))
    rows_s.sort(key=_key)
    rows_d.sort(key=_key)
    bad = [(a, b) for a, b in zip(rows_s, rows_d) if not _close(a, b, float_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b
