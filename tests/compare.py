"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "ratings", "rating_lines", "members", "titles", "genres", "point_lines",
    "api_requests", "user_factors", "item_factors", "saved_centers", "catalog_lines",
)


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def canon(v, digits: int = 9):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        if f == 0 or math.isinf(f):
            return f
        return float(f"{f:.{digits}g}")
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(canon(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(canon(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: repr(r))


def assert_same(spark_df, duck_df: pd.DataFrame, digits: int = 9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a, b = rows_of(got), rows_of(duck_df)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
