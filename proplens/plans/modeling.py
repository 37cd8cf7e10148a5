"""Model jobs: split, fit, tune, score and compare the price regressors.

Training rows are written once to the shared folder, so each of the many fits
of a search reads materialised rows instead of recomputing the feature table.  Tuned models are kept in a
:class:`ModelStore` under the shared folder and reused by the scoring jobs.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplens.operators import features as ft
from proplens.operators import models as M
from proplens.operators.model_store import ModelStore
from proplens.operators.ranks import index_rows
from proplens.plans.features import model_rows
from proplens.plans.inputs import enriched
from proplens.schema import (
    CITY_LISTS,
    DEFAULT_CAPS,
    DEPTH_GRID,
    GBT_ROUNDS,
    GBT_STEP,
    KEY,
    MODEL_FEATURES,
    MODEL_SEED,
    NUM_FOLDS,
    NUM_TREES,
    PRICE,
    REDUNDANT_FEATURES,
    TRAIN_FRACTION,
)
from proplens.session import cut_lineage, fingerprint, shared_dir
from proplens.sources.tables import table_path

MODELS = ("random_forest", "gbt")
STORE_VERSION = "v2"


def split_rows(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Model rows with their split and fold, materialised in the shared folder."""
    return cut_lineage(M.assign_folds(M.train_test_split(model_rows(spark, base_dir, table))), "training_rows")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """listing_id and 'train' or 'test' for every model row."""
    return M.train_test_split(model_rows(spark, base_dir)).select(KEY, "split")


def cross_validation_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """listing_id and fold 0..4 for every training row."""
    rows = M.train_test_split(model_rows(spark, base_dir)).filter(F.col("split") == "train")
    return M.assign_folds(rows).select(KEY, "fold")


def _scored(model, test: DataFrame) -> DataFrame:
    out = model.transform(test)
    return out.select(KEY, F.col(PRICE).cast("double").alias("label"), F.col("prediction").cast("double"))


def _fit_and_score(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    model = M.fit_model(rows.filter("split = 'train'"), kind)
    return _scored(model, rows.filter("split = 'test'"))


def random_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 100-tree forest at default depth, scored on the test rows."""
    return _fit_and_score(spark, base_dir, "random_forest")


def gbt_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 boosting rounds at default depth, scored on the test rows."""
    return _fit_and_score(spark, base_dir, "gbt")


def _store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, shared_dir(spark) + "/proplens/models")


def _input_paths(base_dir: str) -> list[str]:
    return [table_path(base_dir, "property_listings"), *[table_path(base_dir, t) for t in CITY_LISTS]]


def _search_key(spark: SparkSession, base_dir: str, kind: str, variant: str) -> str:
    fp = fingerprint(spark, _input_paths(base_dir))
    search = (kind, variant, DEPTH_GRID, NUM_FOLDS, NUM_TREES, GBT_ROUNDS, GBT_STEP, MODEL_SEED, STORE_VERSION)
    rows = (TRAIN_FRACTION, M.SPLIT_SEED, M.FOLD_SEED, MODEL_FEATURES, REDUNDANT_FEATURES, sorted(DEFAULT_CAPS.items()))
    settings = repr((search, rows))
    return f"{kind}-{variant}-{fp}-{hashlib.sha256(settings.encode()).hexdigest()[:10]}"


def _search(store: ModelStore, key: str, rows: DataFrame, kind: str) -> M.TuneResult:
    """Search on the training rows, going on from the scores that a stopped
    search under the same key has left, and store the result."""
    result = M.tune_depth(rows.filter("split = 'train'"), kind, known=store.scores(key), on_score=partial(store.save_score, key))
    store.save(key, result)
    return result


def tuned(spark: SparkSession, base_dir: str, kind: str, rows: DataFrame | None = None) -> M.TuneResult:
    """The depth search of ``kind`` on the training rows, from the store if
    an identical search was stored before."""
    store = _store(spark)
    key = _search_key(spark, base_dir, kind, "feature_table")
    hit = store.load(key)
    if hit is not None:
        return hit
    rows = rows if rows is not None else split_rows(spark, base_dir)
    return _search(store, key, rows, kind)


def _tune_and_score(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    result = tuned(spark, base_dir, kind, rows)
    return _scored(result.model, rows.filter("split = 'test'"))


def random_forest_tune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold depth search of the forest, refitted and scored on test rows."""
    return _tune_and_score(spark, base_dir, "random_forest")


def gbt_tune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold depth search of the boosted model, refitted and scored."""
    return _tune_and_score(spark, base_dir, "gbt")


def tuning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean validation R-squared of every depth of both searches."""
    rows = []
    for kind in MODELS:
        r = tuned(spark, base_dir, kind)
        for d, m in zip(r.depths, r.mean_r2):
            rows.append((kind, int(d), float(m), d == r.best_depth))
    return spark.createDataFrame(rows, "model string, max_depth int, mean_r2 double, is_best boolean")


def predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing scored by the tuned forest through the stored
    preprocessing state; null when a feature is null."""
    state = ft.fit_preprocessing_state(enriched(spark, base_dir))
    rows = ft.apply_preprocessing_state(enriched(spark, base_dir, clean=False), state)
    model = tuned(spark, base_dir, "random_forest").model
    return M.predict(model, rows, MODEL_FEATURES, [KEY])


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows of the tuned forest numbered by listing_id for a chart."""
    rows = cut_lineage(random_forest_tune(spark, base_dir), "scored_test_rows")
    out = index_rows(rows)
    return out.select(
        F.col("index").cast("bigint").alias("index"),
        KEY,
        F.col("label").alias("actual"),
        F.col("prediction").alias("predicted"),
    )


def _metrics_row(kind: str, result: M.TuneResult, scored: DataFrame) -> DataFrame:
    m = M.regression_metrics(scored)
    return m.select(
        F.lit(kind).alias("model"),
        F.lit(int(result.best_depth)).alias("best_depth"),
        F.lit(float(result.best_r2)).alias("cv_r2"),
        F.col("r2").alias("test_r2"),
        F.col("rmse").alias("test_rmse"),
        F.col("mse").alias("test_mse"),
    )


def model_comparison(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Both tuned models on one split of the feature table, side by side."""
    rows = split_rows(spark, base_dir, table)
    test = rows.filter("split = 'test'")
    out = None
    for kind in MODELS:
        r = tuned(spark, base_dir, kind, rows)
        part = _metrics_row(kind, r, _scored(r.model, test))
        out = part if out is None else out.unionByName(part)
    return out


def leak_free_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both tuned models with preprocessing fitted on training rows only."""
    rows = M.train_test_split(enriched(spark, base_dir))
    state = ft.fit_preprocessing_state(rows.filter(F.col("split") == "train"))
    feats = ft.apply_preprocessing_state(rows, state)
    feats = M.train_test_split(feats).drop(*REDUNDANT_FEATURES).dropna()
    feats = cut_lineage(M.assign_folds(feats), "training_rows")
    test = feats.filter("split = 'test'")
    store = _store(spark)
    out = None
    for kind in MODELS:
        key = _search_key(spark, base_dir, kind, "train_fitted")
        r = store.load(key)
        if r is None:
            r = _search(store, key, feats, kind)
        part = _metrics_row(kind, r, _scored(r.model, test))
        out = part if out is None else out.unionByName(part)
    return out

