"""Distribution summaries behind the exploration charts, as tables.

Box-plot statistics per group, the rows drawn as outlier dots, equal-width
density histograms, Gaussian kernel density estimates and least-squares
lines with confidence bands.  Exact quantiles come from the distributed rank
table of :mod:`proplens.operators.ranks`; ``approx=True`` switches to
mergeable quantile sketches for very large groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proplens.functions.columns import col, guarded_corr
from proplens.operators.ranks import approx_quantiles, exact_quantiles, ranked_values, quantiles_from_ranks
from proplens.session import bounded_broadcast, small_table

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")


def _fences(q: DataFrame, k: float = 1.5) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lf", F.col("q1") - F.lit(k) * iqr).withColumn("uf", F.col("q3") + F.lit(k) * iqr)


def box_stats(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    approx: bool = False,
    accuracy: int = 10_000,
    k: float = 1.5,
) -> DataFrame:
    """Tukey box-plot statistics of ``value`` per group.

    Only rows with a non-null, non-NaN value count; a group with none is left
    out, and a null group key is a group of its own.  Quartiles interpolate
    linearly at zero-based position (n - 1)p (or come from sketches with
    ``approx``).  A whisker is the most extreme value within its fence, and
    never lies inside the box.  ``n_outliers`` counts rows beyond the whiskers.

    The per-group figures are small (one row per group) and are held as
    local tables once computed, so the distinct-value table is read a fixed
    number of times.  Returns groups..., n, q1, median, q3, whisker_low,
    whisker_high, n_outliers.
    """
    gcols = [col(g) for g in groups]
    gnames = [f"g{i}" for i in range(len(groups))] or ["g0"]
    glist = gcols or [F.lit("__all")]
    v = col(value).cast("double")
    v = F.when(~F.isnan(v), v)
    ranked = None
    if approx:
        q = approx_quantiles(df, v, gcols, QUARTILES, QUARTILE_NAMES, accuracy)
        base = df.select(*[c.alias(n) for c, n in zip(glist, gnames)], v.alias("v"))
        left = base.filter(F.col("v").isNotNull()).withColumn("cnt", F.lit(1))
    else:
        ranked = ranked_values(df, v, glist).persist()
        q = quantiles_from_ranks(ranked, len(glist), QUARTILES, QUARTILE_NAMES)
        left = ranked
    try:
        q = _fences(q, k)
        q_local = small_table(q)
        if q_local is not None:
            q = q_local
        qb = bounded_broadcast(q.select(*[F.col(g).alias("q_" + g) for g in gnames], "lf", "uf"))
        cond = [F.col(g).eqNullSafe(F.col("q_" + g)) for g in gnames]
        j = left.select(*gnames, "v", "cnt").join(qb, cond, "inner")
        agg = j.groupBy(*["q_" + g for g in gnames]).agg(
            F.min(F.when(F.col("v") >= F.col("lf"), F.col("v"))).alias("min_in"),
            F.max(F.when(F.col("v") <= F.col("uf"), F.col("v"))).alias("max_in"),
            F.sum(F.when((F.col("v") < F.col("lf")) | (F.col("v") > F.col("uf")), F.col("cnt")).otherwise(0)).alias("n_out"),
        )
        agg_local = small_table(agg)
        if q_local is None or agg_local is None:
            # Very many groups: the result stays distributed and is computed
            # later from the written rank table (the cache is only a speed-up).
            agg_side = agg
        else:
            agg_side = F.broadcast(agg_local)
        res = q.join(agg_side, [F.col(g).eqNullSafe(F.col("q_" + g)) for g in gnames], "inner")
        out_groups = [F.col(f"g{i}").alias(name) for i, name in enumerate(groups)]
        return res.select(
            *out_groups,
            F.col("n").cast("bigint").alias("n"),
            "q1",
            "median",
            "q3",
            F.least(F.col("q1"), F.col("min_in")).alias("whisker_low"),
            F.greatest(F.col("q3"), F.col("max_in")).alias("whisker_high"),
            F.col("n_out").cast("bigint").alias("n_outliers"),
        )
    finally:
        if ranked is not None:
            ranked.unpersist()


def box_outliers(
    df: DataFrame,
    stats: DataFrame,
    value: str,
    groups: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Rows whose value lies beyond their group's whiskers (null values never).

    ``stats`` is a :func:`box_stats` result; it has one row per group and is
    broadcast after a size check, so the rows are filtered where they lie.
    """
    s = stats.select(*[col(g).alias(f"__s{i}") for i, g in enumerate(groups)], "whisker_low", "whisker_high")
    sb = bounded_broadcast(s)
    cond = [col(g).eqNullSafe(sb[f"__s{i}"]) for i, g in enumerate(groups)]
    v = col(value)
    j = df.join(sb, cond, "inner")
    return j.filter(v.isNotNull() & ~F.isnan(v) & ((v < sb["whisker_low"]) | (v > sb["whisker_high"]))).select(
        *[col(c) for c in keep]
    )


def unpivot_as_text(df: DataFrame, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per input row and feature: (extra..., feature, value as text)."""
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), col(f).cast("string").alias("value")) for f in features]
    )
    return df.select(*[col(c) for c in extra], F.inline(pairs))


def category_price_profiles(
    df: DataFrame,
    features: Sequence[str],
    value: str,
    approx: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per feature and value (as text, null a value): rows, priced rows and
    box-plot statistics of ``value``, for all features in one job."""
    long = unpivot_as_text(df, features, [value])
    counts = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.isnan(col(value)), col(value))).alias("n_priced"),
    )
    stats = box_stats(long, value, ["feature", "value"], approx=approx, accuracy=accuracy)
    sb = bounded_broadcast(stats.withColumnRenamed("feature", "sf").withColumnRenamed("value", "sv").drop("n"))
    j = counts.join(sb, (counts["feature"] == sb["sf"]) & counts["value"].eqNullSafe(sb["sv"]), "left")
    return j.select(
        counts["feature"],
        counts["value"],
        counts["n"].cast("bigint").alias("n"),
        counts["n_priced"].cast("bigint").alias("n_priced"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def histogram(df: DataFrame, value: str, max_bins: int = 50, approx: bool = False) -> DataFrame:
    """Equal-width density histogram with a Freedman-Diaconis bin count.

    Width w = 2 IQR n^(-1/3); k = min(max_bins, ceil(range / w)), or
    min(max_bins, floor(sqrt n)) when w is 0, or 1 when the range is 0.  The
    last bin includes the maximum.  Empty bins are reported with count 0;
    density = count / (n range / k).  Returns bin, lower, upper, count, density.
    """
    spark = df.sparkSession
    v = _finite(col(value).cast("double"))
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    schema = "bin int, lower double, upper double, count bigint, density double"
    if not n:
        return spark.createDataFrame([], schema)
    if approx:
        qrow = approx_quantiles(vals, F.col("v"), (), (0.25, 0.75), ("q1", "q3")).first()
    else:
        qrow = exact_quantiles(vals, F.col("v"), (), (0.25, 0.75), ("q1", "q3")).first()
    rng = hi - lo
    w = 2.0 * (qrow["q3"] - qrow["q1"]) * n ** (-1.0 / 3.0)
    if rng == 0:
        k = 1
    elif w == 0:
        k = min(max_bins, int(math.floor(math.sqrt(n))))
    else:
        k = min(max_bins, int(math.ceil(rng / w)))
    k = max(k, 1)
    if rng == 0:
        b = F.lit(1)
    else:
        b = F.least(F.lit(k), F.lit(1) + F.floor((F.col("v") - F.lit(lo)) * F.lit(k) / F.lit(rng)).cast("int"))
    counts = vals.select(b.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    j = bins.join(F.broadcast(counts), "bin", "left")
    width = rng / k
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    dens = F.lit(None).cast("double") if rng == 0 else cnt / F.lit(n * width)
    return j.select(
        F.col("bin"),
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        cnt.alias("count"),
        dens.cast("double").alias("density"),
    ).orderBy("bin")


def kernel_density(
    df: DataFrame,
    value: str,
    points: int = 200,
    approx: bool = False,
    bins_per_bandwidth: int = 1000,
) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` points.

    Bandwidth h = s n^(-1/5) (Scott), grid from min - 3h to max + 3h.  The
    rows are read once and summed per grid point before any shuffle.  With ``approx`` values are first rounded to bins of
    width h / ``bins_per_bandwidth`` and counted, which bounds the work by the
    number of occupied bins.  Empty when h is 0 or n < 2.
    """
    spark = df.sparkSession
    schema = "point int, x double, density double"
    v = _finite(col(value).cast("double"))
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    st = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).first()
    n = st["n"]
    if not n or n < 2 or st["s"] is None:
        return spark.createDataFrame([], schema)
    h = st["s"] * n ** (-0.2)
    if not h > 0:
        return spark.createDataFrame([], schema)
    start, stop = st["lo"] - 3 * h, st["hi"] + 3 * h
    grid = [start + (stop - start) * i / (points - 1) for i in range(points)]
    if approx:
        delta = h / bins_per_bandwidth
        weighted = (
            vals.select(F.round((F.col("v") - F.lit(st["lo"])) / F.lit(delta)).cast("bigint").alias("b"))
            .groupBy("b")
            .agg(F.count(F.lit(1)).alias("w"))
            .select((F.lit(st["lo"]) + F.col("b") * F.lit(delta)).alias("v"), F.col("w").cast("double").alias("w"))
        )
    else:
        weighted = vals.select("v", F.lit(1.0).alias("w"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    # Each value stands beside the whole grid; partial sums leave a row per point and task.
    placed = weighted.select("v", "w", F.posexplode(F.array(*[F.lit(g) for g in grid])).alias("point", "x"))
    near = F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / F.lit(h), 2))
    sums = placed.groupBy("point", "x").agg(F.sum(F.col("w") * near).alias("sum"))
    return sums.select("point", "x", (F.col("sum") * F.lit(norm)).alias("density"))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least-squares line y = intercept + slope x over rows with both
    values non-null; r2 is the squared Pearson correlation.  Returns one row:
    n, slope, intercept, r2 (null when n < 2 or x is constant)."""
    xd = _finite(col(x).cast("double"))
    yd = _finite(col(y).cast("double"))
    base = df.select(xd.alias("x"), yd.alias("y")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return base.agg(*line_aggregates(F.col("x"), F.col("y")))


def line_aggregates(x: Column, y: Column) -> list[Column]:
    sxx = F.regr_sxx(y, x)
    ok = (F.regr_count(y, x) >= 2) & (sxx > 0)
    r = guarded_corr(x, y)
    return [
        F.regr_count(y, x).cast("bigint").alias("n"),
        F.when(ok, F.regr_slope(y, x)).alias("slope"),
        F.when(ok, F.regr_intercept(y, x)).alias("intercept"),
        F.when(ok, r * r).alias("r2"),
    ]


def linear_fit_band(df: DataFrame, x: str, y: str, points: int = 100, z: float = 1.96) -> DataFrame:
    """The least-squares line and its 95% confidence band on ``points`` areas
    from the least to the greatest x, using the closed form
    fit +- z sigma sqrt(1/n + (x - xbar)^2 / Sxx), sigma^2 = SSE / (n - 2).
    Empty when n < 3 or x is constant."""
    spark = df.sparkSession
    xd = _finite(col(x).cast("double"))
    yd = _finite(col(y).cast("double"))
    base = df.select(xd.alias("x"), yd.alias("y")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    st = base.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("xbar"),
        F.avg("y").alias("ybar"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    ).first()
    schema = "point int, x double, fit double, lower double, upper double"
    n = st["n"]
    if not n or n < 3 or not st["sxx"] or st["sxx"] <= 0:
        return spark.createDataFrame([], schema)
    slope = st["sxy"] / st["sxx"]
    intercept = st["ybar"] - slope * st["xbar"]
    sse = max(st["syy"] - st["sxy"] * st["sxy"] / st["sxx"], 0.0)
    sigma = math.sqrt(sse / (n - 2))
    g = spark.range(points).select(F.col("id").cast("int").alias("point"))
    step = (st["hi"] - st["lo"]) / (points - 1)
    xs = F.when(F.col("point") == points - 1, F.lit(st["hi"])).otherwise(F.lit(st["lo"]) + F.col("point") * F.lit(step))
    g = g.withColumn("x", xs).withColumn("fit", F.lit(intercept) + F.lit(slope) * F.col("x"))
    half = F.lit(z * sigma) * F.sqrt(F.lit(1.0 / n) + F.pow(F.col("x") - F.lit(st["xbar"]), 2) / F.lit(st["sxx"]))
    return g.select("point", "x", "fit", (F.col("fit") - half).alias("lower"), (F.col("fit") + half).alias("upper"))


__all__ = [
    "box_outliers",
    "box_stats",
    "category_price_profiles",
    "exact_quantiles",
    "histogram",
    "kernel_density",
    "linear_fit",
    "linear_fit_band",
    "unpivot_as_text",
]
