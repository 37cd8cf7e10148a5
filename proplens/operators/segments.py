"""Price segments of the feature table and how features differ across them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.functions.columns import col
from proplens.schema import SEGMENT_CUTS, SEGMENTS


def target_segments(df: DataFrame, label: str, cuts: tuple[float, float] = SEGMENT_CUTS, out: str = "segment") -> DataFrame:
    """'low' for label <= cuts[0], 'standard' up to cuts[1], 'high' above,
    null for a null label.  The label is compared as stored, widened to
    double, so a 32-bit 0.3 (slightly above 0.3) is standard."""
    v = col(label).cast("double")
    seg = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v <= F.lit(cuts[0]), "low")
        .when(v <= F.lit(cuts[1]), "standard")
        .otherwise("high")
    )
    return df.withColumn(out, seg)


def _skeleton(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    spark = df.sparkSession
    if features is None:
        return spark.createDataFrame([(s,) for s in SEGMENTS], "segment string")
    return spark.createDataFrame([(s, f) for s in SEGMENTS for f in features], "segment string, feature string")


def segment_sizes(segmented: DataFrame, segment: str = "segment") -> DataFrame:
    """Rows per segment; all three named segments always appear, and a null
    segment appears when some row has one."""
    counts = segmented.groupBy(col(segment).alias("segment")).agg(F.count(F.lit(1)).alias("n"))
    sk = _skeleton(segmented)
    full = sk.join(F.broadcast(counts), "segment", "full_outer")
    return full.select("segment", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def segment_means(segmented: DataFrame, features: Sequence[str], segment: str = "segment") -> DataFrame:
    """Mean of each feature's non-null values per segment, widened to double,
    for all three segments (null for an empty one).  One aggregate pass.
    Returns segment, feature, mean."""
    wide = segmented.filter(col(segment).isNotNull()).groupBy(col(segment).alias("segment")).agg(
        *[F.avg(col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)]
    )
    long = wide.select(
        "segment",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean")) for i, f in enumerate(features)])),
    )
    sk = _skeleton(segmented, features)
    return sk.join(F.broadcast(long), ["segment", "feature"], "left").select("segment", "feature", "mean")


def segment_differences(means: DataFrame) -> DataFrame:
    """Relative differences of segment means per feature:
    (low - std)/std, (low - high)/high, (std - high)/high; null when a mean is
    null or a denominator is 0."""
    wide = means.groupBy("feature").pivot("segment", SEGMENTS).agg(F.first("mean"))
    low, std, high = F.col("low"), F.col("standard"), F.col("high")

    def rel(a, b):
        return F.when(b != 0, F.try_divide(a - b, b))

    return wide.select(
        "feature",
        rel(low, std).alias("low_vs_standard"),
        rel(low, high).alias("low_vs_high"),
        rel(std, high).alias("standard_vs_high"),
    )
