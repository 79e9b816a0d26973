"""Row-set comparison of Spark results with reference results."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple(("" if x is None else str(x)) for x in r))


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, keys=None, rel=1e-7, abs_=1e-9):
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    cols = list(left.columns)
    sort_cols = list(keys) if keys else cols
    order = [cols.index(c) for c in sort_cols]

    def fmt(x):
        if x is None:
            return ""
        if isinstance(x, float) and x.is_integer() and abs(x) < 2 ** 53:
            return str(int(x))
        if isinstance(x, float):
            return f"{x:.9g}"
        return str(x)

    def sort_key(r):
        return tuple(fmt(r[i]) for i in order) + tuple(fmt(x) for x in r)

    lrows = sorted((tuple(_norm(v) for v in rec) for rec in left.itertuples(index=False, name=None)), key=sort_key)
    rrows = sorted((tuple(_norm(v) for v in rec) for rec in right.itertuples(index=False, name=None)), key=sort_key)
    for a, b in zip(lrows, rrows):
        for col, x, y in zip(cols, a, b):
            if isinstance(x, bool) or isinstance(y, bool):
                assert x == y, (col, a, b)
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and (isinstance(x, float) or isinstance(y, float)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (col, a, b)
            elif isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (col, a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (col, a, b)
            else:
                assert x == y, (col, a, b)
