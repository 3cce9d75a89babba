"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["communities", "listings", "post_stream", "post_table", "score_updates",
          "model_outputs", "fact_checks"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    return duck(base_dir).execute(sql).df()


def _norm_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (pd.Timestamp, np.datetime64)) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm_value(x) for x in rec)
            for rec in df[columns].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.4f}" if isinstance(x, float) else str(x))
                 for x in row)


def assert_same(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6) -> None:
    """Same columns (names and order) and the same rows as a multiset."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for ca, cb, name in zip(ra, rb, cols):
            if isinstance(ca, float) and isinstance(cb, float):
                assert abs(ca - cb) <= float_tol * max(1.0, abs(cb)), (name, ra, rb)
            else:
                assert ca == cb, (name, ra, rb)
