"""The project's multi-step runs: ingest, explore, analyse, and all of it.

Each run writes its tables under one output folder and returns a long
summary table (section, subject, metric, value) that a report or a
dashboard can read directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from proplens.operators import cleaning, distributions, profiling
from proplens.plans import analysis, features, modeling
from proplens.plans.inputs import cleaned
from proplens.schema import AREA, CATEGORY_FEATURES, DEFAULT_CAPS, LISTING_SCHEMA, PRICE, PROFILE_FEATURES
from proplens.session import new_run_dir
from proplens.sources.tables import read_listings

SUMMARY_SCHEMA = "section string, subject string, metric string, value double"


def ingest_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the feed with its declared schema and write it in one pass as two
    tables, ``listings/table=clean`` and, with the outlier rows,
    ``listings/table=quarantine``; write the input's null counts; return the
    clean table."""
    out = out_dir or new_run_dir(spark, "ingest")
    raw = read_listings(spark, base_dir, declared=True)
    profiling.null_counts(raw).write.parquet(f"{out}/null_counts")
    target = F.when(cleaning.is_over_cap(DEFAULT_CAPS), "quarantine").otherwise("clean")
    raw.withColumn("table", target).write.partitionBy("table").parquet(f"{out}/listings")
    return ingested(spark, out, "clean")


def ingested(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The 'clean' or 'quarantine' table of an ingest; empty if it got no rows."""
    schema = StructType([*LISTING_SCHEMA.fields, StructField("table", StringType())])
    rows = spark.read.schema(schema).parquet(f"{out_dir}/listings")
    return rows.filter(F.col("table") == name).drop("table")


def _long(df: DataFrame, section: str, subject, metrics: list[str]) -> DataFrame:
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(section).alias("section"),
                        subject.cast("string").alias("subject"),
                        F.lit(m).alias("metric"),
                        F.col(m).cast("double").alias("value"),
                    )
                    for m in metrics
                ]
            )
        )
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def explore_listings(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Null profile of the feed, then on cleaned listings (``clean`` if given):
    category counts, price box statistics per attribute, the area histogram,
    its density and the price-on-area line."""
    raw = read_listings(spark, base_dir)
    df = cleaned(spark, base_dir) if clean is None else clean
    nulls = profiling.null_counts(raw)
    counts = profiling.category_counts(df, CATEGORY_FEATURES)
    boxes = distributions.category_price_profiles(df, PROFILE_FEATURES, PRICE)
    hist = distributions.histogram(df, AREA)
    dens = distributions.kernel_density(df, AREA)
    fit = distributions.linear_fit(df, AREA, PRICE)
    subject = F.concat_ws("=", F.col("feature"), F.coalesce(F.col("value"), F.lit("null")))
    return _union(
        [
            _long(nulls, "null_profile", F.col("column_name"), ["null_count"]),
            _long(counts, "category_counts", subject, ["n"]),
            _long(boxes, "price_box", subject, ["n", "n_priced", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]),
            _long(hist, "area_histogram", F.col("bin"), ["lower", "upper", "count", "density"]),
            _long(dens, "area_density", F.col("point"), ["x", "density"]),
            _long(fit, "price_on_area", F.lit(AREA), ["n", "slope", "intercept", "r2"]),
        ]
    )


def analyse_feature_table(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Label correlations (Pearson and Spearman), the correlation matrix and
    the price-segment comparison of the feature table, which is built once
    unless given."""
    table = analysis.written_feature_table(spark, base_dir, table)
    tc = analysis.target_correlation(spark, base_dir, table)
    sp = analysis.spearman_correlation(spark, base_dir, table)
    cm = analysis.correlation_matrix(spark, base_dir, table)
    sizes = analysis.segment_sizes(spark, base_dir, table)
    means = analysis.segment_means(spark, base_dir, table)
    diffs = analysis.segment_differences(spark, base_dir, table)
    pair = F.concat_ws("~", F.col("feature_a"), F.col("feature_b"))
    return _union(
        [
            _long(tc, "pearson_with_price", F.col("feature"), ["corr", "rank"]),
            _long(sp, "spearman_with_price", F.col("feature"), ["corr"]),
            _long(cm, "correlation_matrix", pair, ["corr"]),
            _long(sizes, "segment_sizes", F.coalesce(F.col("segment"), F.lit("null")), ["n"]),
            _long(means, "segment_means", F.concat_ws("=", "segment", "feature"), ["mean"]),
            _long(diffs, "segment_differences", F.col("feature"), ["low_vs_standard", "low_vs_high", "standard_vs_high"]),
        ]
    )


def listing_analysis_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole project in one run: ingest and profile the feed, explore
    cleaned listings, write the feature table, analyse it, and train, tune
    and compare both price models.  Tables go under one run folder; the
    returned summary covers every step."""
    out = new_run_dir(spark, "analysis_run")
    clean = ingest_listings(spark, base_dir, f"{out}/ingest")
    ft_table = features.prepare_feature_table(spark, base_dir, f"{out}/feature_table")
    parts = [
        _long(clean.agg(F.count(F.lit(1)).alias("rows")), "ingest", F.lit("clean"), ["rows"]),
        _long(ft_table.agg(F.count(F.lit(1)).alias("rows")), "feature_table", F.lit("rows"), ["rows"]),
        explore_listings(spark, base_dir, clean),
        analyse_feature_table(spark, base_dir, ft_table),
        _long(
            modeling.model_comparison(spark, base_dir, ft_table),
            "model_comparison",
            F.col("model"),
            ["best_depth", "cv_r2", "test_r2", "test_rmse", "test_mse"],
        ),
    ]
    summary = _union(parts)
    summary.write.parquet(f"{out}/summary")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{out}/summary")
