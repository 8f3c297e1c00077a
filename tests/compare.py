"""Comparing a Spark result with a DuckDB result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("indicator_catalog", "panels", "fetch_runs", "payloads", "observations", "tone_records", "events")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(float(v), digits) + 0.0
        return r
    if isinstance(v, np.integer | int) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({k: _norm(x, digits) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, list | tuple | np.ndarray):
        return json.dumps([_norm(x, digits) for x in v])
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, list | tuple | np.ndarray | dict) and pd.isna(x)) else x, digits)
                         for x in rec))
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def spark_rows(df) -> pd.DataFrame:
    data = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(data, columns=df.columns)


def assert_same(sdf, expected: pd.DataFrame, digits: int = 6, columns=None):
    got = spark_rows(sdf)
    cols = columns or list(sdf.columns)
    assert list(expected.columns)[:len(cols)] == cols or set(cols) <= set(expected.columns), (cols, list(expected.columns))
    a = rows(got[cols], digits)
    b = rows(expected[cols], digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mism = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
