"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["flight_records", "flight_csv_lines", "flight_schedule", "carriers", "aircraft_legs"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x) if not isinstance(x, float) else round(x, 6))
                 for x in row)


def rows_of(df_pd: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df_pd.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def close(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b) or abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, tol: float = 1e-9) -> int:
    rel = duck(base_dir).execute(sql)
    want_cols = [d[0] for d in rel.description]
    want_raw = rel.fetchall()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_raw), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(close(x, y, tol) for x, y in zip(g, w)), (g, w)
    return len(got)
