"""Feature jobs: from cleaned, enriched listings to the numeric model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proplens.functions.columns import positive_log
from proplens.operators import features as ft
from proplens.operators.models import assemble_features as assemble
from proplens.plans.inputs import cleaned, enriched
from proplens.schema import (
    BHK_OR_RK_LEVELS,
    KEY,
    MODEL_FEATURES,
    POSTED_BY_LEVELS,
    PRICE,
    REDUNDANT_FEATURES,
    SCALED_COLUMNS,
)
from proplens.session import new_run_dir


def log_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural logs of bedrooms, area and price of cleaned listings."""
    df = cleaned(spark, base_dir).select(KEY, *SCALED_COLUMNS)
    return ft.log_transform(df, SCALED_COLUMNS)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logged columns scaled to [0, 1] over all cleaned rows."""
    return ft.minmax_scale(log_transform(spark, base_dir), SCALED_COLUMNS)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators of the documented poster and BHK/RK levels."""
    df = cleaned(spark, base_dir).select(KEY, "posted_by", "bhk_or_rk")
    df = ft.one_hot(df, "posted_by", POSTED_BY_LEVELS)
    return ft.one_hot(df, "bhk_or_rk", BHK_OR_RK_LEVELS)


def _scaled_price(df: DataFrame) -> DataFrame:
    logged = df.withColumn(PRICE, positive_log(PRICE))
    return ft.minmax_scale(logged, [PRICE])


def group_target_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean scaled log price per state: the fitted state of the encoding."""
    df = _scaled_price(enriched(spark, base_dir).select("state", PRICE))
    return ft.group_target_mean(df, "state", PRICE)


def target_mean_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each enriched row's state replaced by its state's mean scaled price."""
    df = _scaled_price(enriched(spark, base_dir).select(KEY, "state", PRICE))
    means = ft.group_target_mean(df, "state", PRICE)
    out = ft.target_mean_encode(df, means, "state", "state_mean_encoding")
    return out.select(KEY, "state_mean_encoding", PRICE)


def fitted_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preprocessing state fitted on cleaned, enriched listings (not stored)."""
    return ft.fit_preprocessing_state(enriched(spark, base_dir))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def preprocessing_state(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the preprocessing state and store it as a table."""
    path = out_path or new_run_dir(spark, "preprocessing_state")
    return write_table(fitted_state(spark, base_dir), path)


def apply_preprocessing_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """All listings, outliers included, turned into double features with the
    state fitted on the cleaned listings."""
    state = fitted_state(spark, base_dir)
    return ft.apply_preprocessing_state(enriched(spark, base_dir, clean=False), state)


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 32-bit numeric model table (not written)."""
    rows = enriched(spark, base_dir)
    state = ft.fit_preprocessing_state(rows)
    return ft.apply_preprocessing_state(rows, state, dtype="float")


def finalize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded listing rows made model-ready in one projection: the baseline
    BHK/RK indicator dropped, the label last, every column 32-bit."""
    rows = enriched(spark, base_dir)
    state = ft.fit_preprocessing_state(rows)
    return ft.finalize_features(ft.encode_listings(rows, state), KEY, PRICE, [ft.BASELINE_INDICATOR])


def prepare_feature_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw listings to the numeric model table, written as Parquet."""
    path = out_path or new_run_dir(spark, "feature_table")
    return write_table(feature_table(spark, base_dir), path)


def drop_redundant_features(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """The feature table, built unless given, without ready_to_move and posted_by_dealer."""
    table = feature_table(spark, base_dir) if table is None else table
    return table.drop(*REDUNDANT_FEATURES)


def model_rows(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Feature-table rows usable for training: no null in any column."""
    return drop_redundant_features(spark, base_dir, table).dropna()


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine model features of each feature-table row as one array."""
    return assemble(feature_table(spark, base_dir), MODEL_FEATURES, PRICE)
