"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd


def _value(v):
    if isinstance(v, np.ma.MaskedArray):
        return tuple(None if m else _value(x) for x, m in zip(v.data, np.ma.getmaskarray(v)))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (np.generic,)):
        v = v.item()
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time()).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    return v


def normalise(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in rec) for rec in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_con, sql: str) -> int:
    got = spark_df.toPandas()
    want = duck_con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
    return len(g)
