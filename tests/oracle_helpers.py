"""Comparison helpers: DuckDB over the test tables, multiset equality of rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("term_records", "upload_files", "degree_programs", "score_requests", "metric_reports", "events")


def duck_query(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if df[c].dtype.kind == "M":
            df[c] = df[c].astype("datetime64[us]")
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Same multiset of rows (floats within 1e-9), columns in the same order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = _norm(got), _norm(expected)
    a = a.astype(object).where(a.notna(), None)
    b = b.astype(object).where(b.notna(), None)
    key = list(a.columns)
    a = a.sort_values(key, key=lambda s: s.map(repr)).reset_index(drop=True)
    b = b.sort_values(key, key=lambda s: s.map(repr)).reset_index(drop=True)
    assert len(a) == len(b)
    for c in key:
        for x, y in zip(a[c], b[c]):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or np.isclose(float(x), float(y), atol=1e-9, equal_nan=True), c
            else:
                assert x == y, (c, x, y)
