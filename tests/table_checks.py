"""Row comparison helpers shared by the tests: DuckDB over the test tables, and order-free row equality.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("review_docs", "crawl_pages", "rating_export", "review_events")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
    return value


def rows_of(frame: pd.DataFrame, columns) -> list:
    out = []
    for rec in frame[list(columns)].itertuples(index=False):
        out.append(tuple(None if (not isinstance(v, (list, dict, str, tuple, np.ndarray)) and pd.isna(v)) else _norm(v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6):
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert abs(va - ve) <= tol * max(1.0, abs(ve)), (ra, re_)
            else:
                assert va == ve, (ra, re_)
