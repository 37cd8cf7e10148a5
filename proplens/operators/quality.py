"""Input rules the listing jobs depend on, counted in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proplens.functions.columns import col
from proplens.operators.ranks import exact_quantiles
from proplens.schema import AREA_CAP, BHK_OR_RK_LEVELS, POSTED_BY_LEVELS, PRICE_CAP


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def quality_rules() -> dict[str, Column]:
    """Rule name -> predicate that is true on a row breaking the rule.

    A null numeric value breaks none of the numeric rules; text rules compare
    exact text and count null as unknown.
    """
    price, area, beds = col("price_in_lacs"), col("square_ft"), col("bhk_no")
    addr = col("address")
    return {
        "price_over_cap": _true(price > F.lit(PRICE_CAP)),
        "area_over_cap": _true(area > F.lit(AREA_CAP)),
        "price_not_positive": _true(price <= 0),
        "area_not_positive": _true(area <= 0),
        "bedrooms_not_positive": _true(beds <= 0),
        "no_city_token": addr.isNull() | ~addr.contains(","),
        "unknown_posted_by": ~_true(col("posted_by").isin(POSTED_BY_LEVELS)),
        "unknown_bhk_or_rk": ~_true(col("bhk_or_rk").isin(BHK_OR_RK_LEVELS)),
    }


def quality_report(df: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it (copies counted)."""
    rules = quality_rules()
    wide = df.agg(*[F.count_if(p).alias(f"r{i}") for i, p in enumerate(rules.values())])
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
                    for i, name in enumerate(rules)
                ]
            )
        )
    )


def lag_profile(df: DataFrame, event: str, arrival: str, window_seconds: int = 604_800) -> DataFrame:
    """Seconds from ``event`` to ``arrival`` per UTC day of the event: quantiles, maximum and late rows."""
    micros = F.unix_micros(F.col(event))
    rows = df.select(
        F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")).alias("day"),
        ((F.unix_micros(F.col(arrival)) - micros) / 1e6).alias("lag"),
    ).filter("day is not null")
    found = exact_quantiles(rows, F.col("lag"), [F.col("day")], (0.5, 0.95, 0.99), ("median_lag", "p95_lag", "p99_lag"))
    whole = rows.groupBy("day").agg(F.count("*").alias("n"), F.max("lag").alias("max_lag"), F.count_if(F.col("lag") > window_seconds).alias("late"))
    found = found.select(F.col("g0").alias("day"), "median_lag", "p95_lag", "p99_lag")
    return whole.join(found, "day", "left").select("day", "n", "median_lag", "p95_lag", "p99_lag", "max_lag", "late")
