"""Order-free comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, cols: list) -> list:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                              and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x))
                                           for x in r))


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, duck_pdf: pd.DataFrame):
    a = spark_df.toPandas()
    cols = list(a.columns)
    assert set(cols) <= set(duck_pdf.columns), (cols, list(duck_pdf.columns))
    ra, rb = rows_of(a, cols), rows_of(duck_pdf, cols)
    assert len(ra) == len(rb), (len(ra), len(rb))
    diff = [(x, y) for x, y in zip(ra, rb) if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    assert not diff, diff[:5]
