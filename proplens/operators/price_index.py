"""Price levels over time that don't move with the mix of homes on offer, and where they shift for good.

One least-squares fit explains log prices by a level for each group and month and by
features of the home, whose coefficients all groups share.  Every group's sums and
products are enough for that fit, so the rows are aggregated once and never sorted or
moved, however many of them one group has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proplens.functions.columns import col
from proplens.session import cut_lineage

#: Directions in which features vary less than this, as a share of the widest one, count as constant.
CONSTANT = 1e-10
#: Totals of two splits that differ by less than this share are equal but for rounding.
ROUNDING = 1e-12


@dataclass
class Levels:
    """``table`` has the groups' columns, n and level; ``variance`` is the mean squared residual of all rows."""

    table: DataFrame
    variance: float


def adjusted_levels(df: DataFrame, groups: Sequence[str], features: Sequence[str], label: str) -> Levels:
    """Least-squares level of ``label`` in each group, with coefficients for ``features`` that all groups share.

    If several fits are equally good, as when a feature never varies within a group, the
    coefficients with the least sum of squares count.  Rows with a null or NaN in
    ``label`` or a feature are left out.
    """
    names = [*features, label]
    values = [col(c).cast("double") for c in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    usable = [v.isNotNull() & ~F.isnan(v) for v in values]
    rows = df
    for condition in usable:
        rows = rows.where(condition)
    rows = rows.select(*[col(g) for g in groups], *[v.alias(f"_x{i}") for i, v in enumerate(values)])
    sums = [F.sum(f"_x{i}").alias(f"_s{i}") for i in range(len(names))]
    products = [F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_p{i}_{j}") for i, j in pairs]
    stats = cut_lineage(rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *sums, *products), "group_sums")

    within = [F.sum(F.col(f"_p{i}_{j}") - F.col(f"_s{i}") * F.col(f"_s{j}") / F.col("n")) for i, j in pairs]
    total, *found = stats.agg(F.sum("n"), *within).first()
    square = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, found):
        square[i, j] = square[j, i] = value or 0.0
    weights = np.linalg.pinv(square[:-1, :-1], rcond=CONSTANT, hermitian=True) @ square[:-1, -1]
    variance = max(0.0, float(square[-1, -1] - weights @ square[:-1, -1])) / total if total else 0.0
    explained = sum((F.lit(float(w)) * F.col(f"_s{i}") for i, w in enumerate(weights)), F.lit(0.0))
    level = (F.col(f"_s{len(features)}") - explained) / F.col("n")
    return Levels(stats.select(*groups, "n", level.alias("level")), variance)


def price_index(levels: DataFrame, group: str) -> DataFrame:
    """``levels`` with an index in place of the level: 100 where it equals the mean over all rows of its group."""
    own = Window.partitionBy(group)
    mean = F.sum(F.col("level") * F.col("n")).over(own) / F.sum("n").over(own)
    return levels.withColumn("index", 100 * F.exp(F.col("level") - mean)).drop("level")


def best_split(values: np.ndarray, weights: np.ndarray, price: float) -> list[int]:
    """Where the runs begin that leave the least weighted squared distance from their means plus ``price`` a run.

    Of equal totals, the one with the fewest runs counts, then the one whose runs start earliest.
    """
    values = values - np.average(values, weights=weights)
    mass, first, second = (np.concatenate([[0.0], np.cumsum(weights * values**power)]) for power in (0, 1, 2))
    equal = ROUNDING * (second[-1] + price + 1e-9 * mass[-1])
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, len(values) + 1):
        start = np.arange(end)
        apart = second[end] - second[start] - (first[end] - first[start]) ** 2 / (mass[end] - mass[start])
        totals = np.array([cost for cost, _ in best]) + np.maximum(apart, 0.0) + price
        least = float(totals.min())
        starts = [[*best[i][1], int(i)] for i in np.flatnonzero(totals <= least + equal)]
        best.append((least, min(starts, key=lambda s: (len(s), s))))
    return best[-1][1]


def change_points(index: DataFrame, group: str, month: str, variance: float) -> DataFrame:
    """Runs of months over which a group's index stays level: first_month, last_month, n and level.

    A new run must explain more than chance would: twice ``variance`` (of single prices)
    times the logarithm of the group's rows.  A group has one row a month, so its series
    fits any task, whatever number of listings it stands for.
    """

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(month)
        values, n = np.log(series["index"].to_numpy() / 100), series["n"].to_numpy()
        starts = best_split(values, n.astype(float), 2 * variance * math.log(n.sum()))
        found = []
        for a, b in zip(starts, [*starts[1:], len(n)]):
            level = 100 * math.exp(np.average(values[a:b], weights=n[a:b]))
            found.append((series[group].iloc[0], series[month].iloc[a], series[month].iloc[b - 1], int(n[a:b].sum()), level))
        return pd.DataFrame(found, columns=[group, "first_month", "last_month", "n", "level"])

    return index.groupBy(group).applyInPandas(runs, f"{group} string, first_month date, last_month date, n long, level double")
