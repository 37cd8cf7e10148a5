"""Shuffled features, the backtest and valuations on small data."""

import os

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from proplens.operators import models
from proplens.operators.importance import permutation_importance, shuffled_pairs
from proplens.plans import valuation
from proplens.session import new_run_dir
from proplens.sources.tables import table_path


def test_shuffling_keeps_every_value_as_often(spark):
    df = spark.range(2000).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id") % 11).alias("b"))
    got = shuffled_pairs(df, ["a", "b"])
    assert sorted(map(repr, got.select("a", "b").collect())) == sorted(map(repr, df.collect()))
    assert sorted(map(repr, got.select("other.a", "other.b").collect())) == sorted(map(repr, df.collect()))
    again = shuffled_pairs(df.repartition(5), ["a", "b"])
    assert sorted(map(repr, got.collect())) == sorted(map(repr, again.collect()))
    assert got.where("a = other.a").count() < 600  # about a seventh by chance, in runs of equal rows


def test_importance_of_a_known_line(spark):
    rows = spark.range(4000).select(F.rand(1).alias("x"), F.rand(2).alias("y"), F.lit(3.0).alias("still")).withColumn("label", 4 * F.col("x"))
    features = ["x", "y", "still"]
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), LinearRegression(labelCol="label")]).fit(rows)
    found = {r.feature: r for r in permutation_importance(model, rows, features, "label").collect()}
    assert found["x"].mse_increase == pytest.approx(2 * 16 / 12, rel=0.1)  # twice the variance of 4x
    assert abs(found["y"].mse_increase) < 1e-9 and abs(found["still"].mse_increase) < 1e-12
    assert permutation_importance(model, rows.limit(0), features, "label").count() == 0


@pytest.fixture
def small_forest(monkeypatch):
    monkeypatch.setattr(models, "NUM_TREES", 5)
    monkeypatch.setattr(valuation, "DEPTH", 5)


def _changed(spark, folder, change):
    """A copy of the tables in which some listings' prices are changed."""
    path = new_run_dir(spark, "changed")
    for name in ("city_states", "city_register", "city_gazetteer"):
        spark.read.parquet(table_path(folder, name)).write.parquet(f"{path}/{name}.parquet")
    rows = spark.read.parquet(table_path(folder, "property_listings"))
    rows.withColumn("price_in_lacs", change).write.parquet(f"{path}/property_listings.parquet")
    return path


def test_later_prices_never_reach_the_backtested_model(spark, sf0001, small_forest):
    before = {r.month: r for r in valuation.backtest_price_model(spark, sf0001).collect()}
    assert min(before).isoformat() == "2026-07-01" and all(r.r2 > 0 for r in before.values())
    last = F.col("received_at") >= F.to_timestamp(F.lit("2026-12-01"))
    after = valuation.backtest_price_model(spark, _changed(spark, sf0001, F.when(last, F.col("price_in_lacs") / 2).otherwise(F.col("price_in_lacs"))))
    for r in after.collect():
        same = r.rmse == pytest.approx(before[r.month].rmse, abs=1e-12)
        assert same == (r.month.month != 12) and r.n == before[r.month].n


def test_a_listings_own_price_never_changes_its_estimate(spark, sf0001, small_forest):
    before = {r.listing_id: r for r in valuation.value_listings(spark, sf0001).collect()}
    prices = [r.asking_price for r in before.values()]
    assert all(min(prices) <= r.estimated_price <= max(prices) for r in before.values())
    assert all(r.price_ratio == pytest.approx(r.asking_price / r.estimated_price) for r in before.values())
    one = sorted(before)[7]
    path = _changed(spark, sf0001, F.when(F.col("listing_id") == one, F.col("price_in_lacs") * 1.5).otherwise(F.col("price_in_lacs")))
    after = {r.listing_id: r for r in valuation.value_listings(spark, path).collect()}
    assert after[one].asking_price == pytest.approx(1.5 * before[one].asking_price)
    assert after[one].estimated_price == pytest.approx(before[one].estimated_price, rel=1e-9)
    assert any(after[i].estimated_price != pytest.approx(before[i].estimated_price, rel=1e-9) for i in before)


def test_no_listings_no_values(spark, sf0001):
    path = _changed(spark, sf0001, F.lit(None).cast("double"))
    assert valuation.value_listings(spark, path).count() == 0
    assert valuation.backtest_price_model(spark, path).count() == 0
    assert os.path.isdir(path)
