"""Jobs that use the price forest: what listings are worth, how a model ages, which features matter."""

from __future__ import annotations

from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from proplens.functions.columns import positive_log, unix_day
from proplens.operators import features as ft
from proplens.operators import models as M
from proplens.operators.importance import permutation_importance
from proplens.plans.inputs import enriched
from proplens.plans.modeling import split_rows, tuned
from proplens.schema import KEY, MODEL_FEATURES, NUM_FOLDS, PRICE, SCALED_COLUMNS
from proplens.session import cut_lineage

DEPTH = 15
VALUATION_SEED = 52_021
BACKTEST_START = date(2026, 7, 1)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the tuned forest loses on test rows when one feature's values are shuffled."""
    rows = split_rows(spark, base_dir)
    model = tuned(spark, base_dir, "random_forest", rows).model
    return permutation_importance(model, rows.filter("split = 'test'"), MODEL_FEATURES, PRICE)


def _priced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, enriched listings that have every feature and a price."""
    rows = enriched(spark, base_dir)
    known = [F.col(c).isNotNull() for c in ("under_construction", "rera", "resale")]
    for condition in known + [positive_log(c).isNotNull() for c in SCALED_COLUMNS]:
        rows = rows.filter(condition)
    return rows


def _encoded(rows: DataFrame, state: DataFrame, keep: list[str]) -> DataFrame:
    features = [F.col(c).cast("double").alias(c) for c in [*MODEL_FEATURES, PRICE]]
    return ft.encode_listings(rows, state, keep=keep).select(KEY, *keep, *features)


def _forest(train: DataFrame, state: DataFrame):
    """The forest of ``train``, whose encoded rows are written once."""
    return M.fit_model(cut_lineage(_encoded(train, state, []), "training_rows"), "random_forest", max_depth=DEPTH)


def backtest_price_model(spark: SparkSession, base_dir: str, start: date = BACKTEST_START) -> DataFrame:
    """Monthly accuracy, from ``start`` on, of a forest trained on listings received before it.

    Scaling and state means come from the training rows too, so nothing later reaches
    the model.  Months are UTC.  Without training rows the result is empty.
    """
    rows = cut_lineage(_priced(spark, base_dir).withColumn("month", F.trunc(unix_day("received_at"), "month")), "priced_listings")
    before = unix_day("received_at") < F.lit(start)
    train, later = rows.filter(before), rows.filter(~before)
    if train.isEmpty():
        return spark.createDataFrame([], "month date, n long, r2 double, rmse double")
    state = ft.fit_preprocessing_state(train)
    scored = _forest(train, state).transform(_encoded(later, state, ["month"]))
    square = (F.col(PRICE) - F.col("prediction")) ** 2
    months = scored.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum(square).alias("sse"), F.regr_syy(PRICE, PRICE).alias("sst"))
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
    return months.select("month", "n", r2.alias("r2"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


def value_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned listing's asking price beside the estimate of a forest that never saw it.

    A listing is valued by a forest trained on the other four of five folds, with
    scaling and state means fitted there too.  Listings in several rows, as copies or
    through a city in two states, get the geometric mean of their estimates.  If all
    listings fall in one fold, there is nothing to learn from and no row.
    """
    rows = _priced(spark, base_dir).withColumn("asking_price", F.col(PRICE))
    rows = cut_lineage(M.assign_folds(rows, seed=VALUATION_SEED), "priced_listings")

    def valued(fold: int) -> DataFrame | None:
        train = rows.filter(F.col("fold") != fold)
        low, high = train.agg(F.min("asking_price"), F.max("asking_price")).first()
        if low is None:
            return None
        state = ft.fit_preprocessing_state(train)
        ends = {r["step"]: r["value"] for r in state.filter(F.col("column_name") == PRICE).collect()}
        scored = _forest(train, state).transform(_encoded(rows.filter(F.col("fold") == fold), state, ["asking_price"]))
        log_price = F.col("prediction") * (ends["log_max"] - ends["log_min"]) + ends["log_min"]
        price = F.greatest(F.lit(low), F.least(F.lit(high), F.exp(log_price)))  # rounding must not lead beyond known prices
        return scored.select(KEY, "asking_price", price.alias("price"))

    with ThreadPool(min(NUM_FOLDS, M.search_parallelism(spark))) as pool:
        parts = [p for p in pool.map(inheritable_thread_target(spark)(valued), range(NUM_FOLDS), chunksize=1) if p is not None]
    if not parts:
        return spark.createDataFrame([], "listing_id long, asking_price double, estimated_price double, price_ratio double")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    mean = F.greatest(F.min("price"), F.least(F.max("price"), F.exp(F.avg(F.ln("price")))))
    each = every.groupBy(KEY).agg(F.min("asking_price").alias("asking_price"), mean.alias("estimated_price"))
    return each.withColumn("price_ratio", F.col("asking_price") / F.col("estimated_price"))
