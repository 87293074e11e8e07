"""Comparing Spark results with DuckDB and pandas."""

import os

import duckdb
import pandas as pd


def duck(sql: str, root: str) -> pd.DataFrame:
    """Run SQL in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con.execute(sql).fetchdf()


def assert_frames_match(spark_df, expected: pd.DataFrame, key, rtol=1e-9, atol=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    key = [key] if isinstance(key, str) else list(key)
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    exp = expected.sort_values(key, na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            pd.testing.assert_series_equal(a.astype(float), b.astype(float), check_names=False,
                                           rtol=rtol, atol=atol)
        else:
            assert a.astype(object).where(a.notna(), None).tolist() == \
                b.astype(object).where(b.notna(), None).tolist(), c


def _canon(v, digits=6):
    import math
    import numpy as np
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{float(v):.{digits}g}") if v != 0 else 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def canonical_rows(pdf: pd.DataFrame, digits=6):
    rows = []
    for rec in pdf.itertuples(index=False):
        rows.append(tuple(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "__len__") and pd.isna(x))
                          else _canon(x, digits) for x in rec))
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits=6):
    """Order-insensitive comparison of whole rows, arrays included, floats to ``digits``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    a, b = canonical_rows(got, digits), canonical_rows(expected, digits)
    for x, y in zip(a, b):
        assert x == y
