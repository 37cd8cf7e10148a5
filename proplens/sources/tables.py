"""Parquet tables of a data folder.

Each table is one Parquet file or folder named ``<name>.parquet`` under a base
folder.  Reads are lazy: Catalyst pushes later filters and column selections
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplens.schema import CITY_LISTS, LISTING_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_listings(spark: SparkSession, base_dir: str, declared: bool = True) -> DataFrame:
    """The listing feed.  With ``declared`` the fifteen columns are read with
    their declared types and nothing is inferred."""
    reader = spark.read
    if declared:
        reader = reader.schema(LISTING_SCHEMA)
    return reader.parquet(table_path(base_dir, "property_listings"))


def read_city_lists(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three city lists, each projected to ``(city, state)`` text columns."""
    out = {}
    for name, (city_col, state_col) in CITY_LISTS.items():
        df = read_table(spark, base_dir, name)
        out[name] = df.select(
            F.col(city_col).cast("string").alias("city"),
            F.col(state_col).cast("string").alias("state"),
        )
    return out
