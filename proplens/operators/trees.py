"""Forests and boosted trees grown from counts of binned rows.

A tree only asks on which side of a threshold a value lies.  So the rows are first
counted by the bins of all their features together.  Each such cell keeps how many rows
it has and the mean, spread and range of their labels.  Spark does this in three passes
over the rows, however many trees, levels and rounds follow: those work on the cells,
whose number is bounded by the bins.  Each tree of a forest is grown in one task of many,
the rounds of a boosted model, which build on each other, in one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
import math

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proplens.functions.columns import col

MAX_BINS = 32
# Steps of the equal-width grid from which bins of about equally many rows are made.
GRID = 8192
# Beyond this many cells, rows are not summed up but trained on where they are.
MAX_CELLS = 1_000_000
ROWS_PER_PARTITION = 20_000
MAX_DEPTH = 1 << 30  # deeper than any tree
NODE = np.dtype([("feature", "i1"), ("bin", "u1"), ("left", "<i4"), ("value", "<f4")])


def bin_limits(df: DataFrame, features: Sequence[str], max_bins: int = MAX_BINS) -> list[list[float]]:
    """Per feature, the ascending limits between its bins: between all values if they are
    few, else so that bins have about equally many rows."""
    values = df.select(*[col(c).cast("double").alias(c) for c in features])
    ends = values.agg(*[end(col(c)) for c in features for end in (F.min, F.max)]).first()

    def steps(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows, least and greatest value in each step, summed up by each task."""
        shape = len(features), GRID + 1
        counts, least, most = np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
        for part in parts:
            for i, name in enumerate(features):
                value = part[name].to_numpy(np.float64, na_value=np.nan)
                value, low, high = value[~np.isnan(value)], ends[2 * i], ends[2 * i + 1]
                step = np.zeros(len(value), np.int64)
                if low is not None and high > low:
                    with np.errstate(invalid="ignore"):
                        step = np.nan_to_num((value - low) / (high - low) * GRID).astype(np.int64)
                counts[i] += np.bincount(step, minlength=GRID + 1)
                np.minimum.at(least[i], step, value)
                np.maximum.at(most[i], step, value)
        feature, step = np.nonzero(counts)
        yield pd.DataFrame({"feature": feature, "step": step, "n": counts[feature, step], "low": least[feature, step], "high": most[feature, step]})

    counts = values.mapInPandas(steps, "feature long, step long, n long, low double, high double")
    counts = counts.groupBy("feature", "step").agg(F.sum("n"), F.min("low"), F.max("high"))
    found: list[list] = [[] for _ in features]
    for feature, *rest in sorted(map(tuple, counts.collect())):  # at most GRID + 1 rows a feature
        found[feature].append(rest)
    return [_limits(steps, max_bins) for steps in found]


def _limits(steps: list, max_bins: int) -> list[float]:
    rows, bins, held, limits = sum(n for _, n, _, _ in steps), max_bins, 0, []
    for (_, n, _, high), (_, _, low, _) in zip(steps, steps[1:]):
        held += n
        if len(steps) <= max_bins or (bins > 1 and held * bins >= rows):
            limits.append((high + low) / 2)
            rows, bins, held = rows - held, bins - 1, 0
    return limits


def cell_numbers(limits: list[list[float]], values: pd.DataFrame) -> np.ndarray:
    """The cell of each row: the bins of its features, read as the digits of one number."""
    cell = np.zeros(len(values), np.int64)
    for between, name in zip(limits, values):
        column = values[name].to_numpy(np.float64, na_value=np.nan)
        if np.isnan(column).any():
            raise ValueError(f"feature {name} has null or NaN values")
        cell = cell * (len(between) + 1) + np.searchsorted(between, column, side="right")
    return cell


def cell_bins(limits: list[list[float]], cells: np.ndarray) -> np.ndarray:
    """The bins of each cell, a column per feature."""
    bins = np.empty((len(cells), len(limits)), np.uint8)
    for i in reversed(range(len(limits))):
        cells, bins[:, i] = np.divmod(cells, len(limits[i]) + 1)
    return bins


def grow(bins: np.ndarray, weight: np.ndarray, label: np.ndarray, depth: int, tries: int, rng) -> tuple[np.ndarray, np.ndarray]:
    """One regression tree, level by level: its nodes and the value that each cell gets.

    Each node tries ``tries`` random features and takes the split that leaves the least
    squared error.  A leaf has feature -1; a right child follows the left one.
    """
    mean = np.average(label, weights=weight)
    total = weight * (label - mean)
    least = 1e-12 * (total @ (label - mean))  # below it, a gain is rounding
    given, rows, at = np.empty(len(label)), np.arange(len(label)), np.zeros(len(label), np.int64)
    every, bins = np.arange(bins.shape[1]), np.ascontiguousarray(bins.T)
    own_bins = lambda feature: bins.ravel().take(feature[at] * np.int64(len(at)) + np.arange(len(at)))
    levels, end, size = [], 1, 1
    for level in range(depth + 1):
        w, s = np.bincount(at, weight, size), np.bincount(at, total, size)
        nodes = np.zeros(size, NODE)
        nodes["feature"], nodes["value"] = -1, mean + s / w
        levels.append(nodes)
        best = s * s / w
        picks = rng.random((size, len(every))).argsort(1)[:, :tries].T if tries < len(every) else every
        for pick in picks if level < depth else ():
            own = own_bins(pick) if pick.ndim else bins[pick]
            width = int(own.max()) + 1
            if width == 1:
                continue
            place = at * width + own
            lw = np.bincount(place, weight, size * width).reshape(size, width)[:, :-1].cumsum(1)
            ls = np.bincount(place, total, size * width).reshape(size, width)[:, :-1].cumsum(1)
            rw, rs = w[:, None] - lw, s[:, None] - ls
            parted = (lw > 0) & (rw > 0)
            # In place, as these arrays are most of the work in deep levels.
            for side, rows_there in ((ls, lw), (rs, rw)):
                side *= side
                side /= np.maximum(rows_there, 1, out=rows_there)
            ls += rs
            ls *= parted
            cut = ls.argmax(1)
            top = ls[np.arange(size), cut]
            better = top > best + least
            best[better], nodes["feature"][better], nodes["bin"][better] = top[better], pick[better] if pick.ndim else pick, cut[better]
        inner = nodes["feature"] >= 0
        on = inner[at]
        given[rows[~on]] = nodes["value"][at[~on]]
        if not inner.any():
            break
        nodes["left"][inner] = end + 2 * np.arange(inner.sum())
        rows, at, bins, weight, total = rows[on], at[on], bins[:, on], weight[on], total[on]
        right = own_bins(nodes["feature"]) > nodes["bin"][at]
        at = nodes["left"][at] - np.int64(end) + right
        size = 2 * int(inner.sum())
        end += size
    return np.concatenate(levels), given


def _descent(nodes: np.ndarray, bins: np.ndarray) -> Iterator[np.ndarray]:
    """The node of each row of ``bins`` at every level, until all are leaves."""
    at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    yield at
    while (inner := (feature := nodes["feature"][at]) >= 0).any():
        at = np.where(inner, nodes["left"][at] + (bins[rows, feature] > nodes["bin"][at]), at)
        yield at


def tree_sum(trees: list[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """The sum of all trees' values for each row of ``bins``."""
    return tree_sums(trees, bins, [MAX_DEPTH])[0]


def tree_sums(trees: list[np.ndarray], bins: np.ndarray, depths: Sequence[int]) -> np.ndarray:
    """For each of ``depths``, the same sum if the trees end there."""
    totals = np.zeros((len(depths), len(bins)))
    for nodes in trees:
        for level, at in enumerate(_descent(nodes, bins)):
            for total, depth in zip(totals, depths):
                if level == depth:
                    total += nodes["value"][at]
        for total, depth in zip(totals, depths):
            if level < depth:
                total += nodes["value"][at]
    return totals


class _TreesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        rows = [(i, bytearray(nodes.tobytes())) for i, nodes in enumerate(self.instance.trees)]
        self.sparkSession.createDataFrame(rows, "tree int, nodes binary").write.parquet(f"{path}/trees")


class _TreesReader(DefaultParamsReader):
    def load(self, path: str) -> BinnedTreesModel:
        model = super().load(path)
        model.trees = _collected(self.sparkSession.read.parquet(f"{path}/trees"))
        return model


def _collected(trees: DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(r["nodes"], NODE) for r in sorted(trees.collect(), key=lambda r: r["tree"])]


class BinnedTreesModel(Model, HasInputCols, HasPredictionCol, MLReadable, MLWritable):
    """Trees over binned features; their mean (a forest) or sum (boosting) is the prediction."""

    limits = Param(Params._dummy(), "limits", "ascending limits between the bins of each feature")
    averaged = Param(Params._dummy(), "averaged", "whether trees are averaged, not summed", TypeConverters.toBoolean)
    trees: list[np.ndarray]

    def write(self) -> _TreesWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> _TreesReader:
        return _TreesReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        limits, share = self.getOrDefault("limits"), len(self.trees) if self.getOrDefault("averaged") else 1
        shared = df.sparkSession.sparkContext.broadcast(self.trees)

        def prediction(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            known, values = np.empty(0, np.int64), np.empty(0)  # a task asks the trees once for each cell
            for part in parts:
                cells = cell_numbers(limits, part)
                new = np.setdiff1d(cells, known)
                places = np.searchsorted(known, new)
                values = np.insert(values, places, tree_sum(shared.value, cell_bins(limits, new)) / share)
                known = np.insert(known, places, new)
                yield pd.Series(values[np.searchsorted(known, cells)])

        features = F.struct(*[col(c).cast("double").alias(c) for c in self.getInputCols()])
        return df.withColumn(self.getPredictionCol(), F.pandas_udf(prediction, "double")(features))


@dataclass
class Counts:
    """What trees of any depth grow from: the limits between bins and, unless there are too many, the cells.

    ``aside`` has the cells of rows that are kept aside to score models on.
    """

    limits: list[list[float]]
    cells: Broadcast | None = None
    aside: Broadcast | None = None


class BinnedTrees(Estimator, HasInputCols):
    """Fits a forest, or a boosted model if ``step`` is given.

    A forest's tree sees a bootstrap sample: a cell of n rows is drawn Poisson(n) times,
    with the mean label of as many draws from it.  ``otherwise`` gives the estimator, by
    depth, for rows in more than ``MAX_CELLS`` cells.
    """

    maxDepth = Param(Params._dummy(), "maxDepth", "levels below the root", TypeConverters.toInt)

    def __init__(self, features: Sequence[str], label: str, trees: int, seed: int, otherwise: Callable[[int], Estimator], step: float | None = None):
        super().__init__()
        self._set(inputCols=list(features))
        self._setDefault(maxDepth=5)
        self.label, self.trees, self.seed, self.step, self.otherwise = label, trees, seed, step, otherwise

    def _fit(self, df: DataFrame) -> Model:
        return self.grown(df, self.counted(df), self.getOrDefault("maxDepth"))

    def counted(self, df: DataFrame, aside: Column | None = None) -> Counts:
        """The counts of ``df``; rows where ``aside`` is true are counted apart and don't shape the bins."""
        limits = bin_limits(df if aside is None else df.filter(~aside), self.getInputCols())
        cells = self._cells(df, limits, aside) if math.prod(len(b) + 1 for b in limits) < 2**63 else None
        if cells is None:
            return Counts(limits)
        return Counts(limits, *[df.sparkSession.sparkContext.broadcast((cell_bins(limits, c[0].astype(np.int64)), *c[1:])) for c in cells])

    def scores(self, model: BinnedTreesModel, counts: Counts, depths: Sequence[int]) -> list[float]:
        """R-squared on the rows kept aside, for each of ``depths`` at which the model's trees may end.

        All rows of a cell get the same prediction, so the cells' figures give the exact errors.
        """
        sc, aside, averaged = SparkSession.active().sparkContext, counts.aside, model.getOrDefault("averaged")
        shared, pieces = sc.broadcast(model.trees), sc.defaultParallelism

        def errors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for piece in (i for part in parts for i in part["id"]):
                bins, n, mean, spread = (x[piece::pieces] for x in aside.value[:4])
                given = tree_sums(shared.value, bins, depths) / (len(shared.value) if averaged else 1)
                yield pd.DataFrame({"depth": depths, "error": ((mean - given) ** 2 + spread**2) @ n})

        found = SparkSession.active().range(0, pieces, 1, pieces).mapInPandas(errors, "depth int, error double").groupBy("depth").agg(F.sum("error")).collect()
        _, n, mean, spread, *_ = aside.value
        if not len(n):
            raise ValueError("no rows are kept aside to score models on")
        around = ((mean - np.average(mean, weights=n)) ** 2 + spread**2) @ n
        by_depth = dict(map(tuple, found))
        with np.errstate(divide="ignore", invalid="ignore"):
            return [float(1 - np.float64(by_depth[d]) / around) for d in depths]

    def grown(self, df: DataFrame, counts: Counts, depth: int) -> Model:
        """The model of ``depth`` for ``df``, from what ``counted`` gave for the same rows."""
        features, limits, shared = self.getInputCols(), counts.limits, counts.cells
        if shared is None:
            # Spark's trees draw their samples partition by partition, so partitions depend
            # on the rows alone: any cluster then fits the same model.
            parts = max(1, df.count() // ROWS_PER_PARTITION)
            return self.otherwise(depth).fit(df.repartition(parts, *features).sortWithinPartitions(*df.columns))
        spark = df.sparkSession
        seed, rounds, step = self.seed, self.trees, self.step

        def forest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            bins, n, mean, spread, low, high = shared.value
            tries = math.ceil(bins.shape[1] / 3) if rounds > 1 else bins.shape[1]
            for tree in (i for part in parts for i in part["id"]):
                rng = np.random.default_rng([seed, tree])
                drawn = rng.poisson(n).astype(float)
                drawn = drawn if drawn.any() else n
                label = np.clip(mean + spread * rng.standard_normal(len(n)) / np.sqrt(np.maximum(drawn, 1)), low, high)
                in_bag = drawn > 0
                nodes, _ = grow(bins[in_bag], drawn[in_bag], label[in_bag], depth, tries, rng)
                yield pd.DataFrame({"tree": [tree], "nodes": [nodes.tobytes()]})

        def boosted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            bins, n, mean, *_ = shared.value
            fitted = np.zeros(len(n))
            for tree in (i for part in parts for i in part["id"]):
                # The first tree is taken whole; later ones follow the gradient of the squared error.
                target, share = (2 * (mean - fitted), step) if tree else (mean, 1.0)
                nodes, given = grow(bins, n, target, depth, bins.shape[1], None)
                nodes["value"] *= share
                fitted += share * given
                yield pd.DataFrame({"tree": [tree], "nodes": [nodes.tobytes()]})

        tasks = 1 if step else min(rounds, spark.sparkContext.defaultParallelism)
        grown = spark.range(0, rounds, 1, tasks).mapInPandas(boosted if step else forest, "tree int, nodes binary")
        model = BinnedTreesModel()
        model._set(inputCols=features, limits=limits, averaged=not step)
        model.trees = _collected(grown)
        return model

    def _cells(self, df: DataFrame, limits: list[list[float]], aside: Column | None) -> list[list[np.ndarray]] | None:
        """Cell numbers, ascending, with their rows' count and their labels' mean, spread, least and greatest:
        those to grow from and, with ``aside``, those kept aside."""

        def cell(values: pd.DataFrame) -> pd.Series:
            return pd.Series(cell_numbers(limits, values))

        features = F.struct(*[col(c).cast("double").alias(c) for c in self.getInputCols()])
        y = col(self.label).cast("double")
        y = F.when(y.isNull() | F.isnan(y), F.raise_error(F.lit("a label is null or NaN"))).otherwise(y)
        held = F.lit(False) if aside is None else aside
        rows = df.filter(held.isNotNull()).select(F.pandas_udf(cell, "long")(features).alias("cell"), held.alias("aside"), y.alias("y"))
        figures = [F.count("y"), F.avg("y"), F.stddev_pop("y"), F.min("y"), F.max("y")]
        sides = 1 if aside is None else 2
        table = rows.groupBy("aside", "cell").agg(*[f.cast("double").alias(f"f{i}") for i, f in enumerate(figures)]).limit(sides * MAX_CELLS + 1).toArrow()
        parts = [table.filter(pc.equal(table["aside"], side == 1)).drop(["aside"]) for side in range(sides)]
        if table.num_rows > sides * MAX_CELLS or parts[0].num_rows > MAX_CELLS:
            return None
        return [[c.to_numpy() for c in part.sort_by("cell").columns] for part in parts]
