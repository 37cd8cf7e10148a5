"""Profiling, cleaning and exploration jobs over the listing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplens.functions.columns import city_token, positive_log, unix_day
from proplens.operators import cleaning, comparables, distributions, enrich, features, places, price_index, profiling, quality
from proplens.plans.inputs import city_pairs, cleaned, enriched, listings
from proplens.schema import AREA, BEDROOMS, BHK_OR_RK_LEVELS, CATEGORY_FEATURES, DEFAULT_STATE, KEY, POSTED_BY_LEVELS, PRICE, PROFILE_FEATURES
from proplens.sources.tables import read_city_lists, read_table


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings over the price or area cap."""
    return cleaning.outlier_rows(listings(spark, base_dir))


def drop_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings within both caps, copies and nulls kept."""
    return cleaned(spark, base_dir)


def iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartile fences of price and area on the unfiltered feed."""
    return cleaning.iqr_fences(listings(spark, base_dir), (PRICE, AREA))


def approx_iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quartile fences of price and area."""
    return cleaning.iqr_fences(listings(spark, base_dir), (PRICE, AREA), approx=True)


def iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings inside the exact interquartile fences of price and area."""
    return cleaning.iqr_filter(listings(spark, base_dir), (PRICE, AREA))


def approx_iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings inside sketch-based interquartile fences of price and area."""
    return cleaning.iqr_filter(listings(spark, base_dir), (PRICE, AREA), approx=True)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_counts(listings(spark, base_dir))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_columns(listings(spark, base_dir))


def duplicate_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing records delivered more than once, with their copy counts."""
    return profiling.duplicate_rows(listings(spark, base_dir), KEY)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.category_counts(cleaned(spark, base_dir), CATEGORY_FEATURES)


def grouped_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price box-plot statistics per bedroom count on cleaned listings."""
    s = distributions.box_stats(cleaned(spark, base_dir), PRICE, [BEDROOMS])
    return s.drop("n_outliers")


def grouped_box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned listings priced beyond their bedroom group's whiskers."""
    df = cleaned(spark, base_dir)
    stats = distributions.box_stats(df, PRICE, [BEDROOMS])
    return distributions.box_outliers(df, stats, PRICE, [BEDROOMS], [KEY, BEDROOMS, PRICE])


def feature_price_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.category_price_profiles(cleaned(spark, base_dir), PROFILE_FEATURES, PRICE)


def approx_feature_price_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.category_price_profiles(cleaned(spark, base_dir), PROFILE_FEATURES, PRICE, approx=True)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.histogram(cleaned(spark, base_dir), AREA)


def kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.kernel_density(cleaned(spark, base_dir), AREA)


def approx_kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.kernel_density(cleaned(spark, base_dir), AREA, approx=True)


def linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.linear_fit(cleaned(spark, base_dir), AREA, PRICE)


def linear_fit_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.linear_fit_band(cleaned(spark, base_dir), AREA, PRICE)


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the area-only least-squares price line: the baseline a
    model must beat."""
    from proplens.operators.models import regression_metrics as metrics

    df = cleaned(spark, base_dir).select(F.col(AREA).alias("x"), F.col(PRICE).alias("label"))
    df = df.filter(F.col("x").isNotNull() & F.col("label").isNotNull())
    line = distributions.linear_fit(df, "x", "label").first()
    if line["slope"] is None:
        pred = F.lit(None).cast("double")
    else:
        pred = F.lit(line["intercept"]) + F.lit(line["slope"]) * F.col("x")
    return metrics(df.withColumn("prediction", pred))


def listing_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from proplens.operators.quality import quality_report

    return quality_report(listings(spark, base_dir))


# -- enrichment --------------------------------------------------------------


def lookup_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_pairs(spark, base_dir)


def city_state_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.city_state_resolution(read_city_lists(spark, base_dir))


def address_token(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.listing_tokens(listings(spark, base_dir))


def lookup_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listings(spark, base_dir).select(KEY, city_token("address").alias("city_token"))
    return enrich.lookup_left_join(df, city_pairs(spark, base_dir)).select(KEY, "city_token", "city", "state")


def fill_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw listing row with its state, 'Other' when the lists give none."""
    return enriched(spark, base_dir, clean=False).select(KEY, "state")


def unmatched_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.unmatched_cities(listings(spark, base_dir), read_city_lists(spark, base_dir))


def ambiguous_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.ambiguous_cities(listings(spark, base_dir), city_pairs(spark, base_dir))


def address_to_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir)


def state_listing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir).groupBy("state").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def state_price_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price count, quartiles and whiskers per state on cleaned, enriched
    listings, in original units."""
    return distributions.box_stats(enriched(spark, base_dir), PRICE, ["state"]).drop("n_outliers")


def approx_state_price_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.box_stats(enriched(spark, base_dir), PRICE, ["state"], approx=True).drop("n_outliers")


def state_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    df = enriched(spark, base_dir)
    stats = distributions.box_stats(df, PRICE, ["state"])
    return distributions.box_outliers(df, stats, PRICE, ["state"], [KEY, "state", PRICE])


def state_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly price quartiles per state by UTC month of listing, on cleaned,
    enriched listings: how asking prices move over time in each state.
    Rows without a listing time or a price are left out."""
    df = enriched(spark, base_dir).withColumn("month", F.trunc(unix_day("listed_at"), "month"))
    stats = distributions.box_stats(df.filter(F.col("month").isNotNull()), PRICE, ["state", "month"])
    return stats.select("state", "month", "n", "q1", "median", "q3")


def distinct_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_categories(enriched(spark, base_dir), ["posted_by", "bhk_or_rk"])


def swapped_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings near their city only once latitude and longitude are exchanged."""
    return enrich.swapped_coordinates(listings(spark, base_dir), read_table(spark, base_dir, "city_register"))


def listing_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between listing and receipt per day, to size a stream's window for late rows."""
    return quality.lag_profile(listings(spark, base_dir), "listed_at", "received_at")


def locate_unmatched_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that the city lists leave without a state, with that of the nearest listed city."""
    known = city_pairs(spark, base_dir).where(F.col("state") != DEFAULT_STATE)
    unmatched = enrich.without_city(listings(spark, base_dir), known).select(KEY, "latitude", "longitude")
    register = read_table(spark, base_dir, "city_register").selectExpr("city", "state", "lat as latitude", "long as longitude")
    gazetteer = read_table(spark, base_dir, "city_gazetteer").selectExpr("city", "admin_name as state", "lat as latitude", "lng as longitude")
    return places.nearest_place(unmatched, register.unionByName(gazetteer), DEFAULT_STATE).select(KEY, "state", "city", "distance_km")


def misspelled_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed cities that unknown city names in addresses may misspell, with their states."""
    lists = read_city_lists(spark, base_dir)
    names = enrich.unmatched_cities(listings(spark, base_dir), lists)
    found = places.near_spellings(names, enrich.lookup_union(lists).select("city"))
    states = enrich.city_state_resolution(lists).select("city", "state")
    return found.join(states, "city", "left").select("city_token", "city", "state", "edits", "listings")


def comparable_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest listings of similar size for every cleaned listing, to judge its price by."""
    return comparables.comparable_listings(cleaned(spark, base_dir))


def _monthly_levels(spark: SparkSession, base_dir: str) -> price_index.Levels:
    df = enriched(spark, base_dir).withColumn("month", F.trunc(unix_day("listed_at"), "month")).where(F.col("month").isNotNull())
    df = features.one_hot(features.one_hot(df, "posted_by", POSTED_BY_LEVELS), "bhk_or_rk", BHK_OR_RK_LEVELS)
    df = df.withColumns({c: positive_log(c) for c in (BEDROOMS, AREA, PRICE)})
    home = [BEDROOMS, AREA, "under_construction", "rera", "resale", "posted_by_owner", "posted_by_builder", "bhk_or_rk_bhk"]
    return price_index.adjusted_levels(df, ["state", "month"], home, PRICE)


def state_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly asking-price index of each state, adjusted for what kind of homes were listed.

    100 is the state's mean level over all its listings.  Rows without a listing time, a
    positive price, area or number of bedrooms, or one of the other features are left out.
    """
    return price_index.price_index(_monthly_levels(spark, base_dir).table, "state").select("state", "month", "n", "index")


def price_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of months in which each state's price index stayed level; a new run is a lasting change."""
    levels = _monthly_levels(spark, base_dir)
    return price_index.change_points(price_index.price_index(levels.table, "state"), "state", "month", levels.variance)
