"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.floating, float)):
        v = float(v)
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v.to_datetime64().astype("datetime64[us]"))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def _sort_key(row):
    def one(x):
        if isinstance(x, float):
            return (1, x, "")
        if x is None:
            return (2, 0.0, "")
        return (0, 0.0, repr(x))

    return tuple(one(x) for x in row)


def normalized_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame; whole numbers stay such in columns with nulls."""
    got = df.toPandas()
    for name, kind in df.dtypes:
        if kind in ("int", "bigint") and got[name].isna().any():
            got[name] = pd.Series([None if pd.isna(v) else int(v) for v in got[name]], dtype=object)
    return got


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    got = spark_frame(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = normalized_rows(got)
    b = normalized_rows(expected[list(got.columns)])
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_tol)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
