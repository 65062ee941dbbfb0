"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "raw_readings",
    "stations",
    "measures",
    "devices",
    "uploads",
    "report_requests",
)


def duckdb_frame(sql: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, str)) and pd.isna(x)) else x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def assert_same(spark_df, sql: str, table_dir: str, rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same number of rows, same values up to float tolerance."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, table_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, a, b)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (c, a, b)
            else:
                assert x == y, (c, a, b)
