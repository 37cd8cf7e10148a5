"""Pearson and Spearman correlations, and feature selection from them.

Pearson coefficients for all requested pairs come from one aggregate pass.
Spearman coefficients use average ranks from the distributed rank table, so
no column is ever sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proplens.functions.columns import col
from proplens.operators.ranks import rank_offsets, value_counts
from proplens.session import BROADCAST_ROW_LIMIT, cut_lineage, small_table


def _as_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns as doubles under positional names c0, c1, ..."""
    return df.select(*[col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])


def target_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Pearson r of each column with the label over rows where both are
    non-null, ranked ascending (ties by name, null last).  Returns feature,
    corr, rank."""
    cols = list(dict.fromkeys([*columns, label]))
    li = cols.index(label)
    pairs = [(cols.index(c), li) for c in columns]
    r = pair_correlations(_as_double(df, cols), pairs)
    names = F.array(*[F.lit(c) for c in cols])
    long = r.select(names[F.col("i")].alias("feature"), "corr")
    # One row per column: ordering this small table in one task is fine.
    w = Window.orderBy(F.col("corr").asc_nulls_last(), F.col("feature"))
    return long.select("feature", "corr", F.row_number().over(w).cast("int").alias("rank"))


def _pair_moment_rows(pairs: Sequence[tuple[int, int]], shift: Sequence[float]):
    """Per Arrow batch: for each pair, the count and the five centred sums
    over rows where both values are present, from four matrix products."""
    import numpy as np
    import pandas as pd

    ii = np.array([i for i, _ in pairs], dtype=np.int64)
    jj = np.array([j for _, j in pairs], dtype=np.int64)
    centre = np.asarray(shift, dtype=np.float64)

    def run(batches):
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan) - centre
            m = ~np.isnan(x)
            z = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            n = mf.T @ mf
            s1 = z.T @ mf
            s2 = (z * z).T @ mf
            sab = z.T @ z
            yield pd.DataFrame(
                {
                    "i": ii.astype(np.int32),
                    "j": jj.astype(np.int32),
                    "n": n[ii, jj],
                    "sa": s1[ii, jj],
                    "sb": s1[jj, ii],
                    "saa": s2[ii, jj],
                    "sbb": s2[jj, ii],
                    "sab": sab[ii, jj],
                }
            )

    return run


def pair_correlations(d: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Pearson r for index pairs of the double columns c0, c1, ... of ``d``,
    over rows where both sides are non-null and not NaN.

    A first narrow pass takes the column means; values are centred on them
    (r is shift invariant; centring keeps the sums well conditioned).  Each
    Arrow batch then yields, per pair, the count and five sums from four
    k-by-k matrix products, and a grouped sum over batches finishes the job.
    One pass, vectorised, with a shuffle of one row per pair and batch.
    Returns (i, j, corr).
    """
    k = len(d.columns)
    valid = [F.when(~F.isnan(F.col(f"c{i}")), F.col(f"c{i}")) for i in range(k)]
    means = d.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(valid)]).first()
    shift = [means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(k)]
    schema = "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double"
    parts = d.select(*[F.col(f"c{i}") for i in range(k)]).mapInPandas(_pair_moment_rows(pairs, shift), schema)
    sums = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])
    n = F.col("n")
    sxx = F.col("saa") - F.try_divide(F.col("sa") * F.col("sa"), n)
    syy = F.col("sbb") - F.try_divide(F.col("sb") * F.col("sb"), n)
    sxy = F.col("sab") - F.try_divide(F.col("sa") * F.col("sb"), n)
    # A constant side leaves only rounding noise in its centred sum of
    # squares; treat anything that small, relative to it, as zero.
    ok = (n >= 2) & (sxx > F.col("saa") * F.lit(1e-12)) & (syy > F.col("sbb") * F.lit(1e-12))
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx * syy)))))
    found = sums.select("i", "j", r.alias("corr"))
    every = d.sparkSession.createDataFrame([(i, j) for i, j in pairs], "i int, j int")
    return every.join(F.broadcast(found), ["i", "j"], "left")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns over rows where both are
    non-null (and not NaN).  Returns feature_a, feature_b, corr."""
    k = len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    r = pair_correlations(_as_double(df, columns), pairs)
    names = F.array(*[F.lit(c) for c in columns])
    # A column agrees with itself entirely, whatever rounding says.
    r = r.withColumn("corr", F.when((F.col("i") == F.col("j")) & F.col("corr").isNotNull(), 1.0).otherwise(F.col("corr")))
    upper = r.select(names[F.col("i")].alias("feature_a"), names[F.col("j")].alias("feature_b"), "corr")
    lower = r.filter(F.col("i") != F.col("j")).select(
        names[F.col("j")].alias("feature_a"), names[F.col("i")].alias("feature_b"), "corr"
    )
    return upper.unionByName(lower)


def _complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    d = _as_double(df, columns)
    cond = F.lit(True)
    for i in range(len(columns)):
        c = F.col(f"c{i}")
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return d.filter(cond)


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"c{i}").alias("v")) for i, c in enumerate(columns)]))
    )


def _materialise(df: DataFrame, name: str) -> DataFrame:
    """A local table when small, else a table written to the shared folder."""
    local = small_table(df, count_first=True)
    return local if local is not None else cut_lineage(df, name)


def _join_ranks(rows: DataFrame, rank_map: DataFrame, columns: Sequence[str], key_of) -> DataFrame:
    """Attach ``r_<c>`` to each row from the (feature, key, avg_rank) map.

    Small maps (binary flags, a few hundred distinct values) are broadcast;
    a large map is joined by shuffle, where adaptive execution splits a
    frequent value.
    """
    sizes = {r["feature"]: r["k"] for r in rank_map.groupBy("feature").agg(F.count(F.lit(1)).alias("k")).collect()}
    out = rows
    for i, c in enumerate(columns):
        m = rank_map.filter(F.col("feature") == c).select(F.col("key").alias(f"__k{i}"), F.col("avg_rank").alias(f"r_{i}"))
        if sizes.get(c, 0) <= BROADCAST_ROW_LIMIT:
            m = F.broadcast(m)
        out = out.join(m, key_of(c) == F.col(f"__k{i}"), "inner").drop(f"__k{i}")
    return out


def _rank_corr(ranked_rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    li = list(columns).index(label)
    ranks = ranked_rows.select(*[F.col(f"r_{i}").alias(f"c{i}") for i in range(len(columns))])
    r = pair_correlations(ranks, [(i, li) for i in range(len(columns))])
    names = F.array(*[F.lit(c) for c in columns])
    return r.select(names[F.col("i")].alias("feature"), "corr")


def spearman_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Spearman rank correlation of each column with the label.

    Rows with a null or NaN in any listed column are dropped first.  Each
    column is ranked 1..n ascending, ties sharing their average rank, through
    the distributed rank table; the coefficient is the Pearson r of the ranks.
    Returns feature, corr.
    """
    cols = list(dict.fromkeys([*columns, label]))
    rows = cut_lineage(_complete_rows(df, cols), "complete_rows")
    long = _unpivot(rows, cols)
    ranked = rank_offsets(value_counts(long, F.col("v"), [F.col("feature")]), 1)
    rank_map = ranked.select(
        F.col("g0").alias("feature"), F.col("v").alias("key"), (F.col("before") + (F.col("cnt") + 1) / 2.0).alias("avg_rank")
    )
    # Read once per column below: materialise it instead of recomputing.
    rank_map = _materialise(rank_map, "rank_map")
    idx = {c: i for i, c in enumerate(cols)}
    joined = _join_ranks(rows, rank_map, cols, lambda c: F.col(f"c{idx[c]}"))
    out = _rank_corr(joined, cols, label)
    return out.filter(F.col("feature").isin(list(columns)))


def approx_spearman_correlation(
    df: DataFrame, columns: Sequence[str], label: str, buckets: int = 256, accuracy: int = 10_000
) -> DataFrame:
    """Spearman correlation from approximate ranks.

    Each column is cut at ``buckets`` approximate quantiles (sketch based);
    rows sharing a bucket share its average rank, so a rank is off by at most
    about n / ``buckets``.  Every cut value has a bucket of its own, so a value
    that many rows share keeps its exact rank.  The bucket counts are a
    small table; each column's ranks become a literal array indexed by
    bucket, so ranking needs no join.
    """
    cols = list(dict.fromkeys([*columns, label]))
    rows = _complete_rows(df, cols)
    probs = [i / buckets for i in range(1, buckets)]
    qs = rows.agg(*[F.percentile_approx(f"c{i}", probs, accuracy).alias(f"q{i}") for i in range(len(cols))]).first()
    if qs["q0"] is None:
        return df.sparkSession.createDataFrame([(c, None) for c in columns], "feature string, corr double")
    splits = []
    for i in range(len(cols)):
        # A cut value has a bucket of its own, so rare values above a common one keep their rank.
        edges = sorted({e for q in qs[f"q{i}"] for e in (q, math.nextafter(q, math.inf))})
        splits.append([float("-inf"), *edges, float("inf")])
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=[f"c{i}" for i in range(len(cols))], outputCols=[f"b_{i}" for i in range(len(cols))]
    ).transform(rows)
    long = bucketed.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("col"), F.col(f"b_{i}").cast("int").alias("b")) for i in range(len(cols))]))
    )
    counts = {}
    for r in long.groupBy("col", "b").agg(F.count(F.lit(1)).alias("cnt")).collect():
        counts.setdefault(r["col"], {})[r["b"]] = r["cnt"]
    rank_cols = []
    for i in range(len(cols)):
        per = counts.get(i, {})
        ranks, seen = [], 0
        for b in range(len(splits[i]) - 1):
            c = per.get(b, 0)
            ranks.append(seen + (c + 1) / 2.0)
            seen += c
        lookup = F.array(*[F.lit(float(x)) for x in ranks])
        rank_cols.append(F.element_at(lookup, F.col(f"b_{i}").cast("int") + 1).alias(f"c{i}"))
    ranked = bucketed.select(*rank_cols)
    li = cols.index(label)
    r = pair_correlations(ranked, [(i, li) for i in range(len(cols))])
    names = F.array(*[F.lit(c) for c in cols])
    out = r.select(names[F.col("i")].alias("feature"), "corr")
    return out.filter(F.col("feature").isin(list(columns)))


def weak_features(df: DataFrame, features: Sequence[str], label: str, threshold: float = 0.05) -> DataFrame:
    """Features whose |Pearson r| with the label is below ``threshold`` (or
    undefined) are marked dropped.  Returns feature, corr, dropped."""
    tc = target_correlation(df, features, label)
    return tc.select(
        "feature", "corr", (F.col("corr").isNull() | (F.abs(F.col("corr")) < F.lit(threshold))).alias("dropped")
    )


def redundant_features(df: DataFrame, features: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Walk the features in order; drop one whose |r| with an earlier kept
    feature exceeds ``threshold`` (an undefined r never drops).  Returns
    feature, dropped, correlated_with (the first such kept feature)."""
    spark = df.sparkSession
    m = {(r["feature_a"], r["feature_b"]): r["corr"] for r in correlation_matrix(df, features).collect()}
    kept, rows = [], []
    for f in features:
        hit = next((k for k in kept if m.get((f, k)) is not None and abs(m[(f, k)]) > threshold), None)
        if hit is None:
            kept.append(f)
        rows.append((f, hit is not None, hit))
    return spark.createDataFrame(rows, "feature string, dropped boolean, correlated_with string")
