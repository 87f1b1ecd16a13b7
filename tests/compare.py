"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("instruments", "daily_bars", "minute_bars", "ticks", "served_models", "forecast_log", "corporate_actions")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: pd.Series([_norm_value(v) for v in df[c].tolist()], dtype=object) for c in df.columns})
    for c in out.columns:
        vals = [v for v in out[c] if v is not None]
        if vals and all(isinstance(v, str) and len(v) >= 19 and v[10] == " " for v in vals):
            out[c] = [None if v is None else pd.Timestamp(v).isoformat(sep=" ") for v in out[c]]
        elif vals and all(isinstance(v, str) and len(v) == 19 and v[10] == " " and v.endswith("00:00:00") for v in vals):
            out[c] = [None if v is None else v[:10] for v in out[c]]
    return out


def _date_like(out: pd.DataFrame) -> pd.DataFrame:
    for c in out.columns:
        vals = [v for v in out[c] if v is not None]
        if vals and all(isinstance(v, str) and (len(v) == 10 or (len(v) == 19 and v.endswith(" 00:00:00"))) for v in vals):
            out[c] = [None if v is None else v[:10] for v in out[c]]
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    a = None if isinstance(a, float) and math.isnan(a) else a
    b = None if isinstance(b, float) and math.isnan(b) else b
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-6, abs_: float = 1e-6) -> None:
    """Same columns (by name), same number of rows, equal values after sorting by ``keys``."""
    a = _date_like(normalize(spark_pdf))
    b = _date_like(normalize(duck_pdf))
    assert list(a.columns) == list(b.columns), f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    keys = keys or list(a.columns)
    sort_key = lambda df: df.assign(**{c: df[c].map(lambda v: (v is None, str(v))) for c in keys}).sort_values(keys).index
    a = a.loc[sort_key(a)].reset_index(drop=True)
    b = b.loc[sort_key(b)].reset_index(drop=True)
    bad = []
    for i in range(len(a)):
        for c in a.columns:
            if not _close(a.at[i, c], b.at[i, c], rel, abs_):
                bad.append((i, c, a.at[i, c], b.at[i, c]))
                if len(bad) > 8:
                    break
        if len(bad) > 8:
            break
    assert not bad, "values differ (row, column, spark, oracle): " + "; ".join(map(str, bad)) + "\nkeys: " + str(a.loc[bad[0][0], keys].to_dict())
