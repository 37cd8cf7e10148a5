"""Model jobs: deterministic splits, the search against Spark's own
cross-validator, and held-out quality on the small data folder."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from proplens.operators import models as M
from proplens.operators.features import finalize_features
from proplens.operators.model_store import ModelStore
from proplens.plans import modeling
from proplens.plans.features import model_rows
from proplens.session import cut_lineage, new_run_dir


def test_split_and_folds_ignore_partitioning(spark):
    df = spark.range(20000).select(F.col("id").alias("listing_id"))
    a = M.assign_folds(M.train_test_split(df.repartition(3)))
    b = M.assign_folds(M.train_test_split(df.repartition(11)))
    def key(r):
        return r.listing_id

    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)
    share = a.filter("split = 'train'").count() / 20000
    assert 0.78 <= share <= 0.82
    folds = a.groupBy("fold").count().collect()
    assert len(folds) == 5 and all(0.18 <= r["count"] / 20000 <= 0.22 for r in folds)


def test_search_matches_cross_validator(spark, sf0001):
    rows = cut_lineage(M.assign_folds(M.train_test_split(model_rows(spark, sf0001))).filter("split = 'train'"))
    ours = M.tune_depth(rows, "random_forest", depths=[2, 4])
    pipe, reg = M.model_pipeline("random_forest")
    grid = ParamGridBuilder().addGrid(reg.maxDepth, [2, 4]).build()
    cv = CrossValidator(
        estimator=pipe,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="price_in_lacs", metricName="r2"),
        numFolds=5,
        foldCol="fold",
    ).fit(rows)
    assert ours.mean_r2 == pytest.approx(list(cv.avgMetrics), abs=1e-9)
    best = 2 if cv.avgMetrics[0] >= cv.avgMetrics[1] else 4
    assert ours.best_depth == best


@pytest.mark.parametrize("job", [modeling.random_forest_fit, modeling.gbt_fit])
def test_models_beat_the_mean(spark, sf0001, job):
    scored = job(spark, sf0001)
    m = M.regression_metrics(scored).first()
    assert m.r2 > 0.3
    rows = modeling.split_rows(spark, sf0001).filter("split = 'train'")
    lo, hi = rows.agg(F.min("price_in_lacs"), F.max("price_in_lacs")).first()
    if job is modeling.random_forest_fit:
        assert scored.filter((F.col("prediction") < lo - 1e-6) | (F.col("prediction") > hi + 1e-6)).count() == 0


def test_predict_nulls_rows_with_missing_features(spark):
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml import Pipeline

    train = spark.createDataFrame([(float(i % 7), float(i % 3), float(i % 7) * 2.0) for i in range(60)], "a double, b double, y double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), RandomForestRegressor(labelCol="y", numTrees=5, seed=1)]).fit(train)
    rows = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 1.0), (3, 1.0, 2.0)], "listing_id bigint, a double, b double")
    got = {r.listing_id: r.prediction for r in M.predict(model, rows, ["a", "b"]).collect()}
    assert got[2] is None and got[1] == got[3]


def test_stopped_search_goes_on_from_its_scores(spark):
    rows = [(i, float(i % 7), float(i % 7) * 2 + i % 3, i % 2) for i in range(80)]
    train = spark.createDataFrame(rows, "listing_id long, a double, y double, fold int")
    store, fitted = ModelStore(spark, new_run_dir(spark, "models")), []

    def search(stop_after=None):
        def keep(fold, depth, r2):
            if len(fitted) == stop_after:
                raise InterruptedError
            store.save_score("key", fold, depth, r2)
            fitted.append((fold, depth))

        return M.tune_depth(train, "random_forest", ["a"], "y", [1, 3], folds=2, parallelism=1, known=store.scores("key"), on_score=keep)

    assert store.scores("key") == {}
    with pytest.raises(InterruptedError):
        search(stop_after=1)
    assert list(store.scores("key")) == fitted and len(fitted) == 1
    result = search()
    assert sorted(fitted) == [(0, 1), (0, 3), (1, 1), (1, 3)]
    again = search()
    assert len(fitted) == 4 and again.mean_r2 == result.mean_r2 and again.best_depth == 3


def test_finalize_drops_the_baseline_and_puts_the_label_last(spark):
    rows = spark.createDataFrame([(7, 1.5, 1.0, 0.0, 2.0), (8, None, 0.0, 1.0, 3.0)], "listing_id long, price_in_lacs double, bhk double, rk double, area double")
    got = finalize_features(rows, "listing_id", "price_in_lacs", drop=["rk"])
    assert got.dtypes == [("listing_id", "bigint"), ("bhk", "float"), ("area", "float"), ("price_in_lacs", "float")]
    assert sorted(map(tuple, got.collect())) == [(7, 1.0, 2.0, 1.5), (8, 0.0, 3.0, None)]


def test_assembled_features_keep_rows_with_nulls(spark):
    rows = spark.createDataFrame([(1, 2.0, 3, 4.0), (2, None, 5, None)], "listing_id long, a double, b int, y double")
    first, second = sorted(M.assemble_features(rows, ["b", "a"], "y").collect())
    assert tuple(first) == (1, [3.0, 2.0], 4.0)
    assert second.features[0] == 5.0 and second.features[1] != second.features[1] and second.label is None


def test_training_rows_are_written_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(modeling, "cut_lineage", lambda df, name: written.append(name) or cut_lineage(df, name))
    table = spark.range(0, 300_000, 1, 1).withColumnRenamed("id", "listing_id")
    assert modeling.split_rows(spark, "", table).count() == 300_000
    assert written == ["training_rows"]
