"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if not isinstance(v, (list, tuple)) and pd.isna(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    def key(x):
        if x is None:
            return (1, 0, 0.0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (0, 0, float(x), "")
        return (0, 1, 0.0, str(x))

    return sorted(rows, key=lambda r: tuple(key(x) for x in r))


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= rel * (1.0 + abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    ra, rb = rows_of(actual), rows_of(expected)
    for x, y in zip(ra, rb):
        assert same_value(x, y, rel), (x, y)
