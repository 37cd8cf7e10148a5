"""The shared inputs of the listing jobs: cleaned and enriched listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proplens.operators.cleaning import drop_outliers
from proplens.operators.enrich import address_to_state, lookup_union
from proplens.sources.tables import read_city_lists, read_listings


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_listings(spark, base_dir)


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings without rows over the price or area cap."""
    return drop_outliers(read_listings(spark, base_dir))


def city_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_union(read_city_lists(spark, base_dir))


def enriched(spark: SparkSession, base_dir: str, clean: bool = True) -> DataFrame:
    """Listings (cleaned unless ``clean`` is false) with their state."""
    src = cleaned(spark, base_dir) if clean else read_listings(spark, base_dir)
    return address_to_state(src, city_pairs(spark, base_dir))
