"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool) or type(v).__name__ in ("bool_", "bool"):
        return (2, float(bool(v)))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, v)
    if hasattr(v, "isoformat"):
        return (3, pd.Timestamp(v).isoformat())
    if isinstance(v, int) or type(v).__name__.startswith("int"):
        return (2, float(v))
    return (5, str(v))


def same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-6) -> None:
    """Assert equal columns and equal rows as multisets (floats within ``rel``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    a = sorted(tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None))
    b = sorted(tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False, name=None))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if p != q:
                assert p[0] == q[0] == 2 and abs(p[1] - q[1]) <= rel * max(1.0, abs(p[1]), abs(q[1])), (x, y)
