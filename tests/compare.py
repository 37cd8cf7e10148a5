"""Bag comparison of a Spark result with a DuckDB result."""

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(str)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.to_datetime64().astype("datetime64[us]").astype(str)
        except (ValueError, TypeError):
            return str(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(records):
    return [tuple(_norm_value(x) for x in r) for r in records]


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x if not isinstance(x, float) else round(x, 6))) for x in row)


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same_bag(spark_df, duck_con, sql, rtol=1e-7, atol=1e-9, columns=None):
    """Spark rows equal DuckDB rows as a bag, floats within tolerance."""
    cols = columns or spark_df.columns
    got = rows_of(spark_df.select(*cols).collect())
    res = duck_con.execute(sql)
    names = [d[0] for d in res.description]
    want_full = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = rows_of([[r[i] for i in idx] for r in want_full])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got_s, want_s) if not _close(g, w, rtol, atol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
