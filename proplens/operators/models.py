"""Splitting, training, tuning, scoring and evaluating the price models.

Rows are assigned to the test side and to cross-validation folds by hashing
their listing id with a seed, so copies of a listing always land together and
the assignment does not change with partitioning or between runs.  Tuning
scores every (fold, depth) pair of the grid, several at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
import gc
import logging
import time
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from proplens.functions.columns import col
from proplens.operators.trees import BinnedTrees
from proplens.schema import (
    DEPTH_GRID,
    GBT_ROUNDS,
    GBT_STEP,
    KEY,
    MODEL_FEATURES,
    MODEL_SEED,
    NUM_FOLDS,
    NUM_TREES,
    PRICE,
    TRAIN_FRACTION,
)

# Per-task memory for split statistics.  Deep trees then take more passes per
# level instead of larger buffers; the fitted trees are the same.
SPLIT_BUFFER_MB = 64
FOREST_BUFFER_MB = 256
# Concurrent fits of a depth search.
SEARCH_PARALLELISM = 6
SPLIT_SEED = 20_240_101
log = logging.getLogger("proplens.models")
FOLD_SEED = 77_001
_HASH_BUCKETS = 1_000_000


def hash_unit(key: str, seed: int):
    """A number in [0, 1) fixed by the key value and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), col(key)), F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))


def train_test_split(
    df: DataFrame, key: str = KEY, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED, out: str = "split"
) -> DataFrame:
    """Adds ``split`` = 'train' or 'test' from a hash of the key."""
    return df.withColumn(out, F.when(hash_unit(key, seed) < F.lit(train_fraction), "train").otherwise("test"))


def assign_folds(df: DataFrame, key: str = KEY, folds: int = NUM_FOLDS, seed: int = FOLD_SEED, out: str = "fold") -> DataFrame:
    """Adds an integer fold 0..folds-1 from a hash of the key."""
    return df.withColumn(out, F.pmod(F.xxhash64(F.lit(seed), col(key)), F.lit(folds)).cast("int"))


def assemble_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = PRICE, key: str = KEY
) -> DataFrame:
    """listing_id, features (array of doubles; a null becomes NaN, the row is
    kept) and label (double, null kept)."""
    asm = VectorAssembler(inputCols=list(features), outputCol="__vec", handleInvalid="keep")
    out = asm.transform(df.select(col(key), *[col(c).cast("double").alias(c) for c in features], col(label).cast("double").alias("__label")))
    return out.select(col(key), vector_to_array("__vec").alias("features"), F.col("__label").alias("label"))


def _regressor(kind: str, label: str, max_depth: int | None = None):
    if kind == "random_forest":
        m = RandomForestRegressor(
            featuresCol="features",
            labelCol=label,
            numTrees=NUM_TREES,
            seed=MODEL_SEED,
            maxMemoryInMB=FOREST_BUFFER_MB,
            # Rows remember their node, so each level needs no way down from the root: a third of the time at depth 15.
            cacheNodeIds=True,
        )
    elif kind == "gbt":
        m = GBTRegressor(
            featuresCol="features",
            labelCol=label,
            maxIter=GBT_ROUNDS,
            stepSize=GBT_STEP,
            lossType="squared",
            seed=MODEL_SEED,
            maxMemoryInMB=SPLIT_BUFFER_MB,
        )
    else:
        raise ValueError(kind)
    if max_depth is not None:
        m = m.setMaxDepth(max_depth)
    return m


def model_pipeline(kind: str, features: Sequence[str] = MODEL_FEATURES, label: str = PRICE, max_depth: int | None = None):
    """Trees over binned features; returns (pipeline, regressor stage).

    Rows whose features have too many combinations of bins train Spark's own trees."""

    def on_rows(depth: int) -> Pipeline:
        asm = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
        return Pipeline(stages=[asm, _regressor(kind, label, depth)])

    boosted = kind == "gbt"
    reg = BinnedTrees(features, label, GBT_ROUNDS if boosted else NUM_TREES, MODEL_SEED, on_rows, GBT_STEP if boosted else None)
    if max_depth is not None:
        reg.set(reg.maxDepth, max_depth)
    return Pipeline(stages=[reg]), reg


def fit_model(train: DataFrame, kind: str, features: Sequence[str] = MODEL_FEATURES, label: str = PRICE, max_depth: int | None = None) -> PipelineModel:
    pipe, _ = model_pipeline(kind, features, label, max_depth)
    return pipe.fit(train)


def _memory_mb(text: str) -> int:
    t = text.strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if t and t[-1] == "b":
        t = t[:-1]
    if t and t[-1] in units:
        return int(float(t[:-1]) * units[t[-1]])
    return int(int(t) / (1024 * 1024))


def search_parallelism(spark) -> int:
    """Concurrent fits of a search.  Fitted trees are held on the driver, so
    the count follows the driver's heap (one deep 100-tree fit per 256 MB),
    capped by the cores and ``SEARCH_PARALLELISM``."""
    heap = _memory_mb(spark.conf.get("spark.driver.memory", "1g"))
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(SEARCH_PARALLELISM, cores, heap // 256))


@dataclass
class TuneResult:
    model: PipelineModel
    depths: list[int]
    mean_r2: list[float]
    best_depth: int

    @property
    def best_r2(self) -> float:
        return self.mean_r2[self.depths.index(self.best_depth)]


def tune_depth(
    train: DataFrame,
    kind: str,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = PRICE,
    depths: Sequence[int] = DEPTH_GRID,
    fold_col: str = "fold",
    folds: int = NUM_FOLDS,
    parallelism: int | None = None,
    known: Mapping[tuple[int, int], float] | None = None,
    on_score: Callable[[int, int, float], None] | None = None,
) -> TuneResult:
    """k-fold search of the maximum depth by mean validation R-squared.

    All depths of a fold grow from one count of its rows.  A forest is grown to the
    greatest depth only: its trees, ended earlier, are those of smaller depths.
    Fits are independent of each other; they run from a thread pool so the
    cluster works on several at once.  The winner (ties to the smaller depth)
    is refitted on all training rows.

    ``on_score`` is called with (fold, depth, R-squared) after each fit, and
    pairs in ``known`` are not fitted again, so a stopped search can go on.
    """
    depths, known, spark = list(depths), known or {}, train.sparkSession
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="r2")
    _, reg = model_pipeline(kind, features, label)

    def on_rows(f: int, d: int) -> float:
        model = reg.grown(train.filter(col(fold_col) != f), counts[f], d)
        r2 = float(evaluator.evaluate(model.transform(train.filter(col(fold_col) == f))))
        # Spark's trees live on the driver: drop this fold's model before the next fit.
        del model
        gc.collect()
        return r2

    def one(task: tuple[int, list[int]]) -> list[tuple[int, int, float]]:
        f, ends = task
        t0, found = time.perf_counter(), []
        from_cells = counts[f].cells is not None
        scores = reg.scores(reg.grown(train, counts[f], max(ends)), counts[f], ends) if from_cells else (on_rows(f, d) for d in ends)
        for d, r2 in zip(ends, scores):
            log.info("%s depth %d fold %d: r2 %.4f, %.1fs after the fold's start", kind, d, f, r2, time.perf_counter() - t0)
            if on_score is not None:
                on_score(f, d, r2)
            found.append((f, d, r2))
        return found

    tasks = [(f, [d]) for d in sorted(depths, reverse=True) for f in range(folds) if (f, d) not in known]
    open_folds = sorted({f for f, _ in tasks})
    if reg.step is None:
        tasks = [(f, [d for g, (d,) in tasks if g == f]) for f in open_folds]
    in_threads = inheritable_thread_target(spark)
    workers = parallelism or search_parallelism(spark)
    with ThreadPool(workers) as pool:
        aside = {f: col(fold_col) == f for f in open_folds} | {None: None}  # none for the refit
        counts = dict(zip(aside, pool.map(in_threads(lambda x: reg.counted(train, x)), aside.values(), chunksize=1)))
    if parallelism is None and reg.step and all(c.cells for c in counts.values()):
        workers = spark.sparkContext.defaultParallelism  # each fit is one task
    log.info("depth search of %s: %d fits, %d at a time", kind, len(tasks), min(workers, len(tasks)))
    with ThreadPool(workers) as pool:
        results = [r for found in pool.map(in_threads(one), tasks, chunksize=1) for r in found]
    found = {**known, **{(f, d): r for f, d, r in results}}
    scores = {d: [found[f, d] for f in range(folds)] for d in depths}
    mean_r2 = [sum(scores[d]) / len(scores[d]) for d in depths]
    best = max(range(len(depths)), key=lambda i: (mean_r2[i], -depths[i]))
    model = PipelineModel([reg.grown(train, counts[None], depths[best])])
    return TuneResult(model=model, depths=depths, mean_r2=mean_r2, best_depth=depths[best])


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str] = MODEL_FEATURES, keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Scores rows; a row with a null feature gets a null prediction and is
    not passed to the model."""
    complete = F.lit(True)
    for c in features:
        complete = complete & col(c).isNotNull()
    flagged = df.withColumn("__complete", complete)
    scored = model.transform(flagged.filter("__complete")).select(*[col(k) for k in keep], "prediction")
    missing = flagged.filter(~F.col("__complete")).select(*[col(k) for k in keep], F.lit(None).cast("double").alias("prediction"))
    return scored.unionByName(missing)


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, mse, rmse and r2 = 1 - SSE/SST (null when SST is 0), one pass.

    ``n`` counts rows with a label; those without a prediction add no error.
    """
    err = col(label) - col(prediction)
    known = F.when(col(prediction).isNotNull(), col(label))
    agg = df.filter(col(label).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        F.regr_syy(known, known).alias("sst"),
    )
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
    )
