"""Trees grown from counts of binned rows."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from proplens.operators import models as M
from proplens.operators import trees
from proplens.session import new_run_dir

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Few distinct features, so that cells hold several rows; labels differ within a cell."""
    number = F.xxhash64("id")
    values = spark.range(3000).select("id", *[(F.pmod(F.shiftright(number, 8 * i), F.lit(n)) / n).alias(c) for i, (c, n) in enumerate([("a", 2), ("b", 9), ("c", 20)])])
    noise = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 5000
    return values.withColumn("y", F.sin(6 * F.col("c")) * F.col("b") + F.col("a") / 3 + noise).localCheckpoint()


def _predictions(model, rows):
    return [r.prediction for r in model.transform(rows).orderBy("id").collect()]


def test_boosting_from_cells_equals_boosting_from_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(M, "GBT_ROUNDS", 8)
    ours = _predictions(M.fit_model(rows, "gbt", FEATURES, "y", 4), rows)
    monkeypatch.setattr(trees, "MAX_CELLS", 10)
    assert ours == pytest.approx(_predictions(M.fit_model(rows, "gbt", FEATURES, "y", 4), rows), abs=1e-5)


def test_forest_from_cells_is_as_good_as_from_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(M, "NUM_TREES", 40)
    r2 = lambda: M.regression_metrics(M.fit_model(rows.filter("id < 2000"), "random_forest", FEATURES, "y", 8).transform(rows.filter("id >= 2000")), "y").first().r2
    ours = r2()
    monkeypatch.setattr(trees, "MAX_CELLS", 10)
    assert ours > max(0.8, r2() - 0.02)


@pytest.mark.parametrize("kind", ["random_forest", "gbt"])
def test_a_fit_takes_few_jobs_whatever_its_trees_and_levels(spark, rows, kind):
    sc = spark.sparkContext
    group = f"fit-{kind}"
    sc.setJobGroup(group, "one fit")
    try:
        M.fit_model(rows, kind, FEATURES, "y", 12)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(group)) <= 12


def test_a_search_counts_each_fold_once_for_all_depths(spark, rows, monkeypatch):
    monkeypatch.setattr(M, "NUM_TREES", 3)
    counted, limits = [], trees.bin_limits
    monkeypatch.setattr(trees, "bin_limits", lambda *given: counted.append(given) or limits(*given))
    M.tune_depth(rows.withColumn("fold", F.col("id") % 2), "random_forest", FEATURES, "y", [2, 3, 4], folds=2)
    assert len(counted) == 3  # two folds, and all rows for the refit


@pytest.mark.parametrize("kind, fits", [("random_forest", 3), ("gbt", 5)])
def test_a_search_scores_from_cells_as_from_rows(spark, rows, monkeypatch, kind, fits):
    """A forest is grown once a fold for all depths; no fit of a search reads the rows again to score it."""
    monkeypatch.setattr(M, "NUM_TREES", 5)
    monkeypatch.setattr(M, "GBT_ROUNDS", 5)
    depths, grow = [], trees.BinnedTrees.grown
    monkeypatch.setattr(trees.BinnedTrees, "grown", lambda self, df, counts, depth: depths.append(depth) or grow(self, df, counts, depth))
    monkeypatch.setattr(M.RegressionEvaluator, "evaluate", lambda *_: pytest.fail("rows were read to score a fit"))
    halves = rows.withColumn("fold", F.col("id") % 2)
    found = M.tune_depth(halves, kind, FEATURES, "y", [2, 4], folds=2)
    assert len(depths) == fits
    monkeypatch.setattr(trees.BinnedTrees, "grown", grow)
    for depth, mean_r2 in zip(found.depths, found.mean_r2):
        models = [M.fit_model(halves.filter(F.col("fold") != f), kind, FEATURES, "y", depth) for f in (0, 1)]
        scored = [M.regression_metrics(m.transform(halves.filter(F.col("fold") == f)), "y").first().r2 for f, m in enumerate(models)]
        assert mean_r2 == pytest.approx(sum(scored) / 2, abs=1e-9)


def test_stored_trees_predict_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(M, "NUM_TREES", 5)
    model = M.fit_model(rows.repartition(7), "random_forest", FEATURES, "y", 6)
    path = new_run_dir(spark, "model")
    model.write().save(path)
    assert _predictions(PipelineModel.load(path), rows) == _predictions(model, rows)
    assert _predictions(model, rows) == pytest.approx(_predictions(M.fit_model(rows, "random_forest", FEATURES, "y", 6), rows), abs=1e-6)


def test_bins_keep_few_values_apart_and_share_out_many():
    few = [(i, 1 + 1000 * (i == 2), float(i), float(i)) for i in range(5)]
    assert trees._limits(few, 32) == [0.5, 1.5, 2.5, 3.5]
    many = [(i, 5000 if i == 50 else 10, float(i), float(i)) for i in range(100)]
    limits = trees._limits(many, 8)
    assert len(limits) == 7 and 50.5 in limits


def test_missing_features_are_an_error(spark, rows):
    with pytest.raises(Exception, match="feature b has null or NaN"):
        M.fit_model(rows.withColumn("b", F.when(F.col("id") > 5, F.col("b"))), "gbt", FEATURES, "y")
