"""Exact order statistics without sending a whole group to one task.

Spark's ``percentile`` aggregate and a ``rank()`` window both hold every
distinct value of a group in one task, which fails when one group carries a
large share of the rows.  Here a group's values are first counted per distinct
value (partial aggregation collapses repeats before the shuffle), then range
partitioned, so a large group is spread over many tasks.  Each task reports
its per-group totals, a small table whose running sums give every partition's
starting rank, and one more pass turns these into ``before``: the number of
rows of the group holding a smaller value.

From ``before`` and the count, every exact rank statistic follows: the value
at any zero-based position, the average rank of a tie group, and so on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proplens.functions.columns import col
from proplens.schema import KEY
from proplens.session import bounded_broadcast, cut_lineage

GROUP_DUMMY = "__all"


def value_counts(df: DataFrame, value: Column, groups: Sequence[Column]) -> DataFrame:
    """``(g0.., v, cnt)``: rows per distinct (group, value), null values dropped."""
    cols = [g.alias(f"g{i}") for i, g in enumerate(groups)]
    base = df.select(*cols, value.alias("v")).filter(F.col("v").isNotNull())
    gnames = [f"g{i}" for i in range(len(groups))]
    return base.groupBy(*gnames, "v").agg(F.count(F.lit(1)).alias("cnt"))


def rank_offsets(counts: DataFrame, ngroups: int, partitions: int | None = None) -> DataFrame:
    """Adds ``before`` (rows of the group with a smaller value) and ``n``.

    ``counts`` has columns g0..g{ngroups-1}, v, cnt with one row per distinct
    (group, value).  The range-partitioned copy, with its partition number
    as a column, is written to the shared folder, so the offsets and the
    local running sums read the same partition numbers.
    """
    gnames = [f"g{i}" for i in range(ngroups)]
    # Without a fixed count, adaptive execution sizes the range partitions by
    # bytes; coalescing only merges neighbouring ranges, so partition numbers
    # still follow the value order.
    ranged = counts.repartitionByRange(partitions, *gnames, "v") if partitions else counts.repartitionByRange(*gnames, "v")
    ranged = ranged.withColumn("pid", F.spark_partition_id())
    ranged = cut_lineage(ranged, "rank_table")

    totals = ranged.groupBy("pid", *gnames).agg(F.sum("cnt").alias("t"))
    w_groups = Window.partitionBy(*gnames).orderBy("pid")
    offsets = totals.select(
        "pid",
        *gnames,
        F.coalesce(
            F.sum("t").over(w_groups.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("t").over(Window.partitionBy(*gnames)).alias("n"),
    )
    w_local = Window.partitionBy("pid", *gnames).orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("local_before", F.coalesce(F.sum("cnt").over(w_local), F.lit(0)))
    keys = ["pid"] + gnames
    off_b = bounded_broadcast(offsets.select(*[F.col(k).alias("o_" + k) for k in keys], "offset", "n"))
    cond = [F.col(k).eqNullSafe(F.col("o_" + k)) for k in keys]
    joined = local.join(off_b, cond, "inner")
    return joined.select(
        *gnames,
        "v",
        "cnt",
        (F.col("offset") + F.col("local_before")).alias("before"),
        "n",
    )


def ranked_values(df: DataFrame, value: Column, groups: Sequence[Column] = (), partitions: int | None = None) -> DataFrame:
    """``(g0.., v, cnt, before, n)`` for the non-null values of ``value``."""
    groups = list(groups) or [F.lit(GROUP_DUMMY)]
    return rank_offsets(value_counts(df, value, groups), len(groups), partitions)


def quantiles_from_ranks(
    ranked: DataFrame, ngroups: int, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Linear-interpolation quantiles (position (n - 1)p, zero-based) per group.

    Returns g0.., n and one column per name.  Only positions are joined to the
    ranked values, so the small side holds two rows per group and probability.
    """
    gnames = [f"g{i}" for i in range(ngroups)]
    groups_n = ranked.select(*gnames, "n").distinct()
    targets = groups_n.select(
        *gnames,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("qi"), ((F.col("n") - 1) * F.lit(float(p))).alias("pos"))
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("t"),
    ).select(*gnames, "n", F.col("t.qi").alias("qi"), F.col("t.pos").alias("pos"))
    targets = targets.select(
        *gnames,
        "n",
        "qi",
        "pos",
        F.explode(F.array(F.floor("pos").cast("bigint"), F.ceil("pos").cast("bigint"))).alias("k"),
    )
    tb = bounded_broadcast(targets.select(*[F.col(g).alias("t_" + g) for g in gnames], "n", "qi", "pos", "k"))
    cond = [F.col(g).eqNullSafe(F.col("t_" + g)) for g in gnames] + [
        F.col("before") <= F.col("k"),
        F.col("k") < F.col("before") + F.col("cnt"),
    ]
    hit = ranked.drop("n").join(tb, cond, "inner").select(
        *[F.col("t_" + g).alias(g) for g in gnames], "n", "qi", "pos", "k", "v"
    )
    per_q = hit.groupBy(*gnames, "n", "qi", "pos").agg(
        F.min_by("v", "k").alias("v_lo"), F.max_by("v", "k").alias("v_hi")
    )
    q = F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))
    per_q = per_q.select(*gnames, "n", "qi", q.alias("q"))
    wide = per_q.groupBy(*gnames, "n").pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    return wide.select(
        *gnames, "n", *[F.col(f"`{i}`").alias(name) for i, name in enumerate(names)]
    )


def exact_quantiles(
    df: DataFrame,
    value: Column,
    groups: Sequence[Column] = (),
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    partitions: int | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group (g0.., n, names...).

    Groups with no non-null value are absent.  With no groups a constant
    placeholder group is used and the result has one row.
    """
    glist = list(groups) or [F.lit(GROUP_DUMMY)]
    ranked = ranked_values(df, value, glist, partitions)
    return quantiles_from_ranks(ranked, len(glist), probs, names)


def approx_quantiles(
    df: DataFrame,
    value: Column,
    groups: Sequence[Column] = (),
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Sketch-based quantiles with rank error at most n / ``accuracy``.

    Each returned quantile is a value present in the group.  The sketches
    merge across partitions, so a large group costs one sketch per task.
    """
    glist = list(groups) or [F.lit(GROUP_DUMMY)]
    cols = [g.alias(f"g{i}") for i, g in enumerate(glist)]
    base = df.select(*cols, value.alias("v")).filter(F.col("v").isNotNull())
    gnames = [f"g{i}" for i in range(len(glist))]
    agg = base.groupBy(*gnames).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("qs"),
    )
    return agg.select(*gnames, "n", *[F.col("qs")[i].alias(name) for i, name in enumerate(names)])


def index_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Adds ``index`` 1..n in ascending key order, copies numbered
    consecutively, without a global sort in one task: each row gets a unique
    tag, and its rank comes from the distributed rank table."""
    tagged = df.withColumn("__tag", F.monotonically_increasing_id())
    order = F.struct(col(key).alias("k"), F.col("__tag").alias("t"))
    ranked = rank_offsets(value_counts(tagged, order, [F.lit(0)]), 1)
    pos = ranked.select(F.col("v.t").alias("__tag"), (F.col("before") + 1).alias("index"))
    # Both sides are keyed by the unique tag: a plain shuffle join.
    return tagged.join(pos, "__tag").drop("__tag")
