"""Comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["rides", "station_map", "scenarios", "demand_requests"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return None if math.isnan(float(v)) else float(f"{float(v):.7g}")
    if isinstance(v, (pd.Timestamp, dt.date)):
        return str(pd.Timestamp(v).as_unit("us"))
    return str(v)


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.astype(object).itertuples(index=False):
        rows.append(tuple(_norm_value(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"
