"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            out[col] = s.map(_plain)
    return out


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    return v


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, (int, bool)):
        return (1, float(v))
    return (2, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    norm = _normalise(df)
    rows = [tuple(_plain(v) for v in r) for r in norm.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def assert_same(spark_df, sql: str, data_dir: str, float_tol: float = 1e-6):
    """The Spark DataFrame and the SQL return the same bag of rows and columns."""
    got = spark_df.toPandas()
    con = duck_for(data_dir)
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                    continue
                assert math.isclose(float(x), float(y), rel_tol=float_tol, abs_tol=float_tol), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
