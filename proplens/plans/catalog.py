"""Name -> job registry, used by the command line runner and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from proplens.plans import analysis, exploration, features, modeling, runs, streams, valuation

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "outlier_rows": exploration.outlier_rows,
    "drop_outliers": exploration.drop_outliers,
    "iqr_fences": exploration.iqr_fences,
    "approx_iqr_fences": exploration.approx_iqr_fences,
    "iqr_filter": exploration.iqr_filter,
    "approx_iqr_filter": exploration.approx_iqr_filter,
    "null_counts": exploration.null_counts,
    "describe_columns": exploration.describe_columns,
    "duplicate_listings": exploration.duplicate_listings,
    "category_counts": exploration.category_counts,
    "grouped_box_stats": exploration.grouped_box_stats,
    "grouped_box_outliers": exploration.grouped_box_outliers,
    "feature_price_profiles": exploration.feature_price_profiles,
    "approx_feature_price_profiles": exploration.approx_feature_price_profiles,
    "histogram": exploration.histogram,
    "kernel_density": exploration.kernel_density,
    "approx_kernel_density": exploration.approx_kernel_density,
    "linear_fit": exploration.linear_fit,
    "linear_fit_band": exploration.linear_fit_band,
    "regression_metrics": exploration.regression_metrics,
    "listing_quality_report": exploration.listing_quality_report,
    "lookup_union": exploration.lookup_union,
    "city_state_resolution": exploration.city_state_resolution,
    "address_token": exploration.address_token,
    "lookup_left_join": exploration.lookup_left_join,
    "fill_default": exploration.fill_default,
    "unmatched_cities": exploration.unmatched_cities,
    "ambiguous_cities": exploration.ambiguous_cities,
    "address_to_state": exploration.address_to_state,
    "state_listing_counts": exploration.state_listing_counts,
    "state_price_profile": exploration.state_price_profile,
    "approx_state_price_profile": exploration.approx_state_price_profile,
    "state_price_outliers": exploration.state_price_outliers,
    "distinct_categories": exploration.distinct_categories,
    "state_price_trend": exploration.state_price_trend,
    "swapped_coordinates": exploration.swapped_coordinates,
    "locate_unmatched_listings": exploration.locate_unmatched_listings,
    "misspelled_cities": exploration.misspelled_cities,
    "comparable_listings": exploration.comparable_listings,
    "state_price_index": exploration.state_price_index,
    "price_change_points": exploration.price_change_points,
    "listing_lag_profile": exploration.listing_lag_profile,
    "log_transform": features.log_transform,
    "minmax_scale": features.minmax_scale,
    "one_hot_encode": features.one_hot_encode,
    "group_target_mean": features.group_target_mean,
    "target_mean_encode": features.target_mean_encode,
    "preprocessing_state": features.preprocessing_state,
    "apply_preprocessing_state": features.apply_preprocessing_state,
    "prepare_feature_table": features.prepare_feature_table,
    "finalize_features": features.finalize_features,
    "drop_redundant_features": features.drop_redundant_features,
    "assemble_features": features.assemble_features,
    "target_correlation": analysis.target_correlation,
    "spearman_correlation": analysis.spearman_correlation,
    "approx_spearman_correlation": analysis.approx_spearman_correlation,
    "correlation_matrix": analysis.correlation_matrix,
    "drop_weak_features": analysis.drop_weak_features,
    "correlation_feature_pruning": analysis.correlation_feature_pruning,
    "target_segments": analysis.target_segments,
    "segment_sizes": analysis.segment_sizes,
    "segment_means": analysis.segment_means,
    "segment_differences": analysis.segment_differences,
    "train_test_split": modeling.train_test_split,
    "cross_validation_folds": modeling.cross_validation_folds,
    "random_forest_fit": modeling.random_forest_fit,
    "gbt_fit": modeling.gbt_fit,
    "random_forest_tune": modeling.random_forest_tune,
    "gbt_tune": modeling.gbt_tune,
    "tuning_report": modeling.tuning_report,
    "predict": modeling.predict,
    "actual_vs_predicted": modeling.actual_vs_predicted,
    "model_comparison": modeling.model_comparison,
    "leak_free_model_comparison": modeling.leak_free_model_comparison,
    "feature_importance": valuation.feature_importance,
    "backtest_price_model": valuation.backtest_price_model,
    "value_listings": valuation.value_listings,
    "stream_ingest_listings": streams.stream_ingest_listings,
    "stream_state_enrichment": streams.stream_state_enrichment,
    "stream_null_counts": streams.stream_null_counts,
    "stream_category_counts": streams.stream_category_counts,
    "stream_describe_columns": streams.stream_describe_columns,
    "stream_quality_report": streams.stream_quality_report,
    "stream_linear_fit": streams.stream_linear_fit,
    "stream_daily_state_counts": streams.stream_daily_state_counts,
    "stream_state_price_quantiles": streams.stream_state_price_quantiles,
    "stream_predict": streams.stream_predict,
    "ingest_listings": runs.ingest_listings,
    "explore_listings": runs.explore_listings,
    "analyse_feature_table": runs.analyse_feature_table,
    "listing_analysis_run": runs.listing_analysis_run,
}
