"""Comparison of Spark results with DuckDB statements of what they return."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["txn_feed", "uploads", "run_settings"]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            out[c] = s.astype(object)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.map(_plain).astype(object)
    return out


def _plain(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return int((datetime.datetime(v.year, v.month, v.day) - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    tmp = df.copy()
    order = []
    for k in keys:
        tmp[f"__{k}"] = tmp[k].map(lambda v: (1, "") if v is None or (isinstance(v, float) and math.isnan(v)) else (0, v))
        order.append(f"__{k}")
    return tmp.sort_values(order, kind="mergesort").drop(columns=order).reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None, rtol=1e-9, atol=1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    keys = keys or list(a.columns)
    a, e = _sort(a, keys), _sort(e, keys)
    for c in a.columns:
        av, ev = a[c].tolist(), e[c].tolist()
        for i, (x, y) in enumerate(zip(av, ev)):
            xn = x is None or (isinstance(x, float) and math.isnan(x))
            yn = y is None or (isinstance(y, float) and math.isnan(y))
            if xn or yn:
                assert xn and yn, (c, i, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=atol), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def np_close(a, b, tol=1e-9) -> bool:
    return bool(np.allclose(a, b, rtol=tol, atol=tol))
