"""Comparing a Spark result with a reference result row by row."""

import math
import os

import duckdb
import pandas as pd

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TABLES = [
    "call_feed", "fte_feed", "occupancy_feed", "hybrid_feed", "planner_cells", "usage_events",
    "analog_requests", "point_requests", "period_requests", "shock_requests",
]


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return [_norm(x) for x in v]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, ref: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    assert len(got) == len(ref), (len(got), len(ref))
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    ref = ref.sort_values(key, na_position="first").reset_index(drop=True)
    for i in range(len(got)):
        for c in got.columns:
            a, b = _norm(got.at[i, c]), _norm(ref.at[i, c])
            assert _close(a, b, rel, abs_), (c, i, a, b, got.loc[i, key].tolist())
