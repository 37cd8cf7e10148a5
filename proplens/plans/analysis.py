"""Analysis jobs over the feature table: correlations and price segments.

Each builds the table from the data folder unless it is given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proplens.operators import correlation as corr
from proplens.operators import segments as seg
from proplens.plans.features import feature_table
from proplens.schema import FEATURE_TABLE_COLUMNS, FEATURES_NO_LABEL, KEY, MODEL_FEATURES, PRICE, REDUNDANT_FEATURES
from proplens.session import cut_lineage


def written_feature_table(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """The feature table written once to the shared folder, for analyses
    that read it in several passes."""
    return cut_lineage(feature_table(spark, base_dir), "feature_table") if table is None else table


def target_correlation(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Pearson r of each feature-table column with the price label, ranked."""
    return corr.target_correlation(written_feature_table(spark, base_dir, table), FEATURE_TABLE_COLUMNS, PRICE)


def spearman_correlation(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Spearman r of each feature-table column with the price label."""
    table = feature_table(spark, base_dir) if table is None else table
    return corr.spearman_correlation(table, FEATURE_TABLE_COLUMNS, PRICE)


def approx_spearman_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman r from sketch-based ranks, for very large tables."""
    return corr.approx_spearman_correlation(written_feature_table(spark, base_dir), FEATURE_TABLE_COLUMNS, PRICE)


def correlation_matrix(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Pearson r of every ordered pair of feature-table columns."""
    return corr.correlation_matrix(written_feature_table(spark, base_dir, table), FEATURE_TABLE_COLUMNS)


def drop_weak_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features whose correlation with price is below 0.05 in size."""
    table = written_feature_table(spark, base_dir).drop(*REDUNDANT_FEATURES)
    return corr.weak_features(table, MODEL_FEATURES, PRICE, 0.05)


def correlation_feature_pruning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redundant features chosen by a 0.9 correlation threshold."""
    return corr.redundant_features(written_feature_table(spark, base_dir), FEATURES_NO_LABEL, 0.9)


def _segmented(spark: SparkSession, base_dir: str, table: DataFrame | None) -> DataFrame:
    return seg.target_segments(feature_table(spark, base_dir) if table is None else table, PRICE)


def target_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low, standard or high price segment of each feature-table row."""
    return seg.target_segments(feature_table(spark, base_dir).select(KEY, PRICE), PRICE)


def segment_sizes(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Number of feature-table rows in each price segment."""
    return seg.segment_sizes(_segmented(spark, base_dir, table))


def segment_means(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Mean of each feature in each price segment."""
    return seg.segment_means(_segmented(spark, base_dir, table), FEATURES_NO_LABEL)


def segment_differences(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """How far the segments' feature means lie apart."""
    return seg.segment_differences(segment_means(spark, base_dir, table))
