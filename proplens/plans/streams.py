"""Streaming jobs over a data folder's listing feed.

Each function starts the stream on ``base_dir``'s listing table, writes its
output and checkpoint to a fresh folder under the shared checkpoint folder,
runs until the available data is consumed, and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proplens.operators import features as ft
from proplens.plans.inputs import city_pairs, enriched
from proplens.plans.modeling import tuned
from proplens.session import new_run_dir
from proplens.sources.tables import table_path
from proplens.streaming import jobs


def _feed(base_dir: str) -> str:
    return table_path(base_dir, "property_listings")


def stream_ingest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.ingest(spark, _feed(base_dir), new_run_dir(spark, "stream_ingest"))


def stream_state_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.state_enrichment(spark, _feed(base_dir), city_pairs(spark, base_dir), new_run_dir(spark, "stream_enrich"))


def stream_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.null_counts(spark, _feed(base_dir), new_run_dir(spark, "stream_nulls"))


def stream_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.category_counts(spark, _feed(base_dir), new_run_dir(spark, "stream_categories"))


def stream_describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.describe_columns(spark, _feed(base_dir), new_run_dir(spark, "stream_describe"))


def stream_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.quality_report(spark, _feed(base_dir), new_run_dir(spark, "stream_quality"))


def stream_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.linear_fit(spark, _feed(base_dir), new_run_dir(spark, "stream_fit"))


def stream_daily_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    daily, _late = jobs.daily_state_counts(
        spark, _feed(base_dir), city_pairs(spark, base_dir), new_run_dir(spark, "stream_daily")
    )
    return daily


def stream_state_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.state_price_quantiles(
        spark, _feed(base_dir), city_pairs(spark, base_dir), new_run_dir(spark, "stream_quantiles")
    )


def stream_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the feed as it arrives with the stored preprocessing state and
    the tuned forest."""
    out = new_run_dir(spark, "stream_predict")
    state_rows = ft.fit_preprocessing_state(enriched(spark, base_dir))
    state_rows.write.parquet(f"{out}/state")
    state = spark.read.parquet(f"{out}/state")
    model = tuned(spark, base_dir, "random_forest").model
    return jobs.score(spark, _feed(base_dir), city_pairs(spark, base_dir), state, model, out)
