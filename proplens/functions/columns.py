"""Scalar column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column reference that tolerates dots, spaces and parentheses in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_over_cap(caps: Mapping[str, float]) -> Column:
    """True when any listed column is strictly above its cap.

    NaN sorts above every number in Spark, so a NaN value is over its cap.  A
    null value contributes false, so it never selects a row by itself; the
    result is therefore never null.
    """
    terms = [F.coalesce(col(c) > F.lit(float(cap)), F.lit(False)) for c, cap in caps.items()]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def city_token(address: Column | str, index: int = 1, trim: bool = False) -> Column:
    """The comma-separated part at ``index`` (zero-based) of an address.

    Untouched by default: no trimming, case kept.  An address with too few
    parts, and a null address, give null.
    """
    a = col(address) if isinstance(address, str) else address
    tok = F.get(F.split(a, ","), F.lit(index))
    return F.trim(tok) if trim else tok


def positive_log(c: Column | str) -> Column:
    """Natural log of a positive number; null for zero, negative, NaN or null."""
    x = col(c) if isinstance(c, str) else c
    xd = x.cast("double")
    return F.when((xd > 0) & ~F.isnan(xd), F.ln(xd))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Built from the regression aggregates so that a constant side or fewer than
    two rows gives null instead of raising under ANSI mode.  The result is
    clamped into [-1, 1] against rounding.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    ok = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0) & ~F.isnan(r)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def unix_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    t = col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
