"""Column profiles: null counts, summary statistics and category counts.

Each profile is a single aggregate over the table, turned into one row per
column afterwards, so a wide table is scanned once instead of once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proplens.functions.columns import col
from proplens.operators.distributions import unpivot_as_text

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def null_counts(df: DataFrame, with_types: bool = True) -> DataFrame:
    """Name, Spark SQL type name and null count of every column.

    NaN and empty strings are values, not nulls.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = []
    for i, f in enumerate(fields):
        parts = [F.lit(f.name).alias("column_name")]
        if with_types:
            parts.append(F.lit(f.dataType.simpleString()).alias("data_type"))
        parts.append(F.col(f"c{i}").cast("bigint").alias("null_count"))
        rows.append(F.struct(*parts))
    return counts.select(F.inline(F.array(*rows)))


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every column.

    count: non-null values, NaN included.  mean and stddev: numeric columns
    only, over non-null, non-NaN values.  min_value and max_value: in the
    column's own ordering, NaN skipped, as text.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = col(f.name)
        numeric = isinstance(f.dataType, _NUMERIC)
        floating = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        clean = F.when(~F.isnan(c), c) if floating else c
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(clean.cast("double")) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(clean.cast("double")) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(clean).cast("string").alias(f"lo{i}"),
            F.max(clean).cast("string").alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*rows)))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count (non-null, NaN included), mean, stddev, min and max as doubles,
    the last four over non-null, non-NaN values, for numeric columns."""
    aggs = []
    for i, name in enumerate(columns):
        c = col(name).cast("double")
        clean = F.when(~F.isnan(c), c)
        aggs += [
            F.count(col(name)).alias(f"n{i}"),
            F.avg(clean).alias(f"m{i}"),
            F.stddev_samp(clean).alias(f"s{i}"),
            F.min(clean).alias(f"lo{i}"),
            F.max(clean).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, name in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def category_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows per value of each feature, values as text and null a value.

    The unpivot and the partial count run in the same stage, so only one row
    per (feature, value) and partition is shuffled.
    """
    long = unpivot_as_text(df, features)
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def distinct_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The distinct values of each feature, exact text, null a value."""
    return unpivot_as_text(df, features).distinct()


def row_fingerprint(df: DataFrame, columns: Sequence[str]):
    """A 64-bit hash of the listed columns that equal rows share.

    Each value is hashed with its null flag, so (1, null) and (null, 1)
    differ; -0.0 is folded into 0.0 and every NaN hashes alike, matching SQL
    equality for grouping.
    """
    parts = []
    for name in columns:
        c = col(name)
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            c = F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
        parts += [c, col(name).isNull()]
    return F.xxhash64(*parts)


def duplicate_rows(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows that occur two or more times, equal in every column (null equals
    null, NaN equals NaN), with how often each occurs.

    Rows are grouped by the key and a fingerprint of the whole row, so the
    shuffle carries two longs per distinct row and partition instead of the
    row's text; a row repeated many times costs one shuffled row per
    partition.
    """
    cols = list(columns or df.columns)
    keyed = df.select(col(key).alias("__key"), row_fingerprint(df, cols).alias("__fp"))
    counts = keyed.groupBy("__key", "__fp").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") >= 2).select(F.col("__key").alias(key), F.col("copies").cast("bigint").alias("copies"))
