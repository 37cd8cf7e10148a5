"""Outlier removal: fixed caps and interquartile-range fences.

Both are plain filters, so they need no shuffle, keep repeated rows, and let
Catalyst push the predicate and the column selection into the scan.  (The
bag difference ``df.exceptAll(outliers)`` gives the same rows but shuffles
every column of the table.)
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.functions.columns import col, is_over_cap
from proplens.operators.ranks import approx_quantiles, exact_quantiles
from proplens.schema import AREA, DEFAULT_CAPS, PRICE


def outlier_rows(df: DataFrame, caps: Mapping[str, float] = DEFAULT_CAPS) -> DataFrame:
    """Rows where any listed column is strictly above its cap (NaN counts as above)."""
    return df.filter(is_over_cap(caps))


def drop_outliers(df: DataFrame, caps: Mapping[str, float] = DEFAULT_CAPS) -> DataFrame:
    """Every row that ``outlier_rows`` does not select, nulls and copies kept."""
    return df.filter(~is_over_cap(caps))


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str] = (PRICE, AREA),
    approx: bool = False,
    accuracy: int = 10_000,
    k: float = 1.5,
) -> DataFrame:
    """Quartiles and Tukey fences of each column.

    Null and NaN values are ignored.  Exact quartiles interpolate linearly at
    zero-based position (n - 1)p and come from a distributed rank table.  With ``approx`` the quartiles come from
    mergeable quantile sketches whose rank error is at most n / ``accuracy``;
    use it when a column holds too many distinct values to sort exactly.

    Returns one row per column: column_name, n, q1, q3, lower_fence, upper_fence.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.nanvl(col(c).cast("double"), F.lit(None)).alias("v")) for c in columns]
    rows = df.select(F.inline(F.array(*values)))
    quartiles = approx_quantiles if approx else exact_quantiles
    settings = {"accuracy": accuracy} if approx else {}
    found = quartiles(rows, F.col("v"), [F.col("column_name")], (0.25, 0.75), ("q1", "q3"), **settings)
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    rows = names.join(found.withColumnRenamed("g0", "column_name"), "column_name", "left")
    spread = F.lit(k) * (F.col("q3") - F.col("q1"))
    return rows.select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "q1",
        "q3",
        (F.col("q1") - spread).alias("lower_fence"),
        (F.col("q3") + spread).alias("upper_fence"),
    )


def apply_fences(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Keep rows where every fenced column is null or inside its fences.

    Bounds are inclusive and NaN is outside.  The fences are a few numbers
    (one row per column), so they are fetched and applied as literals, which
    lets the predicate reach the Parquet scan.
    """
    cond = F.lit(True)
    for r in fences.collect():
        v = col(r["column_name"]).cast("double")
        if r["lower_fence"] is None:
            inside = F.lit(False)
        else:
            inside = (v >= F.lit(r["lower_fence"])) & (v <= F.lit(r["upper_fence"])) & ~F.isnan(v)
        cond = cond & (v.isNull() | F.coalesce(inside, F.lit(False)))
    return df.filter(cond)


def iqr_filter(
    df: DataFrame,
    columns: Sequence[str] = (PRICE, AREA),
    approx: bool = False,
    accuracy: int = 10_000,
    k: float = 1.5,
) -> DataFrame:
    """Drop rows outside the interquartile-range fences of the listed columns.

    Fences are fitted on the whole input.  A fixed list of columns is taken
    because a lopsided 0/1 column has an IQR of 0 and would lose its minority.
    """
    return apply_fences(df, iqr_fences(df, columns, approx=approx, accuracy=accuracy, k=k))
