"""Streaming versions of the listing jobs.

Every function takes the feed location and an output folder; the output
folder holds the result table(s) and the checkpoint, so running the same
call again after a stop resumes where the last committed batch ended.
Queries run with an available-now trigger: they consume what has arrived and
stop, which suits scheduled runs; a long-running deployment swaps the
trigger for a processing-time one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplens.functions.columns import col, is_over_cap, unix_day
from proplens.operators import features as ft
from proplens.operators import models as M
from proplens.operators.enrich import address_to_state
from proplens.operators.profiling import category_counts as category_counts_of
from proplens.operators.quality import quality_rules
from proplens.schema import AREA, CATEGORY_FEATURES, DEFAULT_CAPS, KEY, LISTING_COLUMNS, MODEL_FEATURES, PRICE
from proplens.streaming.feed import (
    append_parquet,
    complete_snapshots,
    latest_snapshot,
    read_listing_stream,
    run_to_end,
)

NUMERIC_COLUMNS = [
    "listing_id",
    "under_construction",
    "rera",
    "bhk_no",
    "square_ft",
    "ready_to_move",
    "resale",
    "longitude",
    "latitude",
    "price_in_lacs",
]
LATE_AFTER_DAYS = 7


def ingest(spark: SparkSession, feed: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route each record to ``out_dir/clean`` or ``out_dir/quarantine``.

    One pass over each micro-batch writes both tables; each batch writes its
    own folder in overwrite mode, so a batch re-run after a failure replaces
    its earlier partial output and no record is written twice.  Returns the
    clean table.
    """
    stream = read_listing_stream(spark, feed, max_files_per_trigger)

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("__out", is_over_cap(DEFAULT_CAPS)).persist()
        try:
            name = f"batch={batch_id:012d}"
            flagged.filter(~F.col("__out")).drop("__out").write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
            flagged.filter(F.col("__out")).drop("__out").write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        finally:
            flagged.unpersist()

    q = stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(route).trigger(
        availableNow=True
    ).start()
    run_to_end(q)
    return read_batches(spark, f"{out_dir}/clean")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch, without its batch folder column."""
    from proplens.schema import LISTING_SCHEMA
    from proplens.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], LISTING_SCHEMA)
    return spark.read.schema(LISTING_SCHEMA).parquet(path).select(*LISTING_COLUMNS)


def state_enrichment(spark: SparkSession, feed: str, pairs: DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned records with their state appended to ``out_dir/enriched``;
    the city pairs are a static broadcast side of a stream-static join."""
    stream = read_listing_stream(spark, feed, max_files_per_trigger)
    enriched = address_to_state(stream.filter(~is_over_cap(DEFAULT_CAPS)), pairs)
    run_to_end(append_parquet(enriched, f"{out_dir}/enriched", f"{out_dir}/_checkpoint"))
    return spark.read.schema(enriched.schema).parquet(f"{out_dir}/enriched")


def _unpivot(batch: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    rows = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{p}{i}").alias(out) for p, out in fields.items()])
        for i, n in enumerate(names)
    ]
    return batch.select(F.inline(F.array(*rows)))


def null_counts(spark: SparkSession, feed: str, out_dir: str) -> DataFrame:
    """Running null count of every column."""
    stream = read_listing_stream(spark, feed)
    agg = stream.agg(*[F.count_if(col(c).isNull()).alias(f"c{i}") for i, c in enumerate(LISTING_COLUMNS)])

    def shape(b: DataFrame) -> DataFrame:
        return _unpivot(b, LISTING_COLUMNS, {"c": "null_count"})

    run_to_end(complete_snapshots(agg, f"{out_dir}/result", f"{out_dir}/_checkpoint", shape))
    return latest_snapshot(spark, f"{out_dir}/result", "column_name string, null_count bigint")


def category_counts(spark: SparkSession, feed: str, out_dir: str) -> DataFrame:
    """Running counts per value of each categorical attribute, cleaned feed."""
    stream = read_listing_stream(spark, feed).filter(~is_over_cap(DEFAULT_CAPS))
    agg = category_counts_of(stream, CATEGORY_FEATURES)
    run_to_end(complete_snapshots(agg, f"{out_dir}/result", f"{out_dir}/_checkpoint"))
    return latest_snapshot(spark, f"{out_dir}/result", "feature string, value string, n bigint")


def describe_columns(spark: SparkSession, feed: str, out_dir: str) -> DataFrame:
    """Running count, mean, stddev, min and max of the numeric columns."""
    stream = read_listing_stream(spark, feed)
    aggs = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        v = col(c).cast("double")
        clean = F.when(~F.isnan(v), v)
        aggs += [
            F.count(col(c)).alias(f"n{i}"),
            F.avg(clean).alias(f"m{i}"),
            F.stddev_samp(clean).alias(f"s{i}"),
            F.min(clean).alias(f"lo{i}"),
            F.max(clean).alias(f"hi{i}"),
        ]
    agg = stream.agg(*aggs)

    def shape(b: DataFrame) -> DataFrame:
        return _unpivot(b, NUMERIC_COLUMNS, {"n": "count", "m": "mean", "s": "stddev", "lo": "min", "hi": "max"})

    run_to_end(complete_snapshots(agg, f"{out_dir}/result", f"{out_dir}/_checkpoint", shape))
    return latest_snapshot(
        spark, f"{out_dir}/result", "column_name string, count bigint, mean double, stddev double, min double, max double"
    )


def quality_report(spark: SparkSession, feed: str, out_dir: str) -> DataFrame:
    """Running count of records breaking each input rule."""
    stream = read_listing_stream(spark, feed)
    rules = quality_rules()
    agg = stream.agg(*[F.count_if(p).alias(f"r{i}") for i, p in enumerate(rules.values())])
    names = list(rules)

    def shape(b: DataFrame) -> DataFrame:
        out = _unpivot(b, names, {"r": "violations"})
        return out.withColumnRenamed("column_name", "rule")

    run_to_end(complete_snapshots(agg, f"{out_dir}/result", f"{out_dir}/_checkpoint", shape))
    return latest_snapshot(spark, f"{out_dir}/result", "rule string, violations bigint")


def linear_fit(spark: SparkSession, feed: str, out_dir: str) -> DataFrame:
    """Running least-squares line of price on area over the cleaned feed."""
    from proplens.operators.distributions import line_aggregates

    stream = read_listing_stream(spark, feed).filter(~is_over_cap(DEFAULT_CAPS))
    x, y = col(AREA), col(PRICE)
    base = stream.select(x.alias("x"), y.alias("y")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = base.agg(*line_aggregates(F.col("x"), F.col("y")))
    run_to_end(complete_snapshots(agg, f"{out_dir}/result", f"{out_dir}/_checkpoint"))
    return latest_snapshot(spark, f"{out_dir}/result", "n bigint, slope double, intercept double, r2 double")


def _enriched_stream(spark: SparkSession, feed: str, pairs: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_listing_stream(spark, feed, max_files_per_trigger)
    return address_to_state(stream.filter(~is_over_cap(DEFAULT_CAPS)), pairs)


def daily_state_counts(spark: SparkSession, feed: str, pairs: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """New listings and mean price per UTC day of listing and state.

    A record is late when listed_at is null or more than seven days before
    its received_at; late records are counted apart, in one row with a null
    day.  Lateness is a property of the record, so the result does not depend
    on arrival order.  The state is one row per (day, state), bounded by the
    calendar and the city lists.  Returns (daily counts, late count).
    """
    e = _enriched_stream(spark, feed, pairs)
    late = col("listed_at").isNull() | (
        col("listed_at") < col("received_at") - F.make_dt_interval(F.lit(LATE_AFTER_DAYS))
    )
    keyed = e.select(
        late.alias("late"),
        F.when(~late, unix_day("listed_at")).alias("day"),
        F.when(~late, col("state")).alias("state"),
        col(PRICE),
    )
    agg = keyed.groupBy("late", "day", "state").agg(
        F.count(F.lit(1)).alias("listings"), F.avg(col(PRICE)).alias("mean_price")
    )
    run_to_end(complete_snapshots(agg, f"{out_dir}/result", f"{out_dir}/_checkpoint"))
    snap = latest_snapshot(
        spark, f"{out_dir}/result", "late boolean, day date, state string, listings bigint, mean_price double"
    )
    daily = snap.filter(~F.col("late")).select("day", "state", "listings", "mean_price")
    late_rows = snap.filter(F.col("late")).select(F.col("listings").alias("late_records"))
    return daily, late_rows


def state_price_quantiles(spark: SparkSession, feed: str, pairs: DataFrame, out_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Running sketch-based price quartiles per state; n is exact."""
    e = _enriched_stream(spark, feed, pairs).filter(col(PRICE).isNotNull())
    agg = e.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col(PRICE), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("q"),
    )

    def shape(b: DataFrame) -> DataFrame:
        return b.select("state", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))

    run_to_end(complete_snapshots(agg, f"{out_dir}/result", f"{out_dir}/_checkpoint", shape))
    return latest_snapshot(spark, f"{out_dir}/result", "state string, n bigint, q1 double, median double, q3 double")


def score(
    spark: SparkSession,
    feed: str,
    pairs: DataFrame,
    state: DataFrame,
    model,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score arriving records with a fixed preprocessing state and model and
    append (listing_id, prediction) to ``out_dir/predictions``."""
    stream = read_listing_stream(spark, feed, max_files_per_trigger)
    rows = ft.apply_preprocessing_state(address_to_state(stream, pairs), state)
    scored = M.predict(model, rows, MODEL_FEATURES, [KEY])
    run_to_end(append_parquet(scored, f"{out_dir}/predictions", f"{out_dir}/_checkpoint"))
    return spark.read.schema("listing_id bigint, prediction double").parquet(f"{out_dir}/predictions")
