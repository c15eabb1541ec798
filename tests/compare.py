"""Helpers to compare a Spark result with a DuckDB result, order-insensitively."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["pump_readings", "pump_assets", "reading_uploads", "reading_requests", "fault_survey",
          "prediction_audit", "batch_predictions", "registry_events", "drift_references", "category_references"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def normalised_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    assert_same_frames(list(spark_df.columns), spark_df.toPandas(), duck_df)


def assert_same_frames(cols: list[str], left: pd.DataFrame, duck_df: pd.DataFrame) -> None:
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    a, b = normalised_rows(left, cols), normalised_rows(duck_df, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(u, v) for u, v in zip(x, y)), f"rows differ:\n spark {x}\n sql   {y}"


def _close(u, v) -> bool:
    """Equal, or floats within 1e-6 (absolute or relative): both sides round to 6 dp,
    so a value on a rounding boundary may land one unit apart."""
    if isinstance(u, float) and isinstance(v, float):
        return abs(u - v) <= 1.5e-6 * max(1.0, abs(u), abs(v))
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(p, q) for p, q in zip(u, v))
    return u == v
