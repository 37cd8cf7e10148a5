"""Placing listings in a state from three city lists.

The lists are small and fixed in size while the feed grows, so every join
against them is a broadcast hash join after a size check: the listing side is
never shuffled, and a city holding a large share of the listings costs nothing
extra.  Beyond the size limit the join becomes a shuffle join, whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proplens.functions.columns import city_token, col
from proplens.schema import ADDRESS, DEFAULT_STATE, KEY
from proplens.session import bounded_broadcast


def lookup_union(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ``(city, state)`` pairs over all lists, compared as exact text.

    A null state is a value of its own.  Nothing is trimmed, so ``'X'`` and
    ``'X '`` stay apart.
    """
    frames = [df.select("city", "state") for df in lists.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def stripped(name: str) -> Column:
    """The column without white space of any kind at its ends."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "").alias(name)


def city_state_resolution(lists: Mapping[str, DataFrame]) -> DataFrame:
    """One state per city: trimmed text, the first list (in the mapping's
    order) that names the city wins, then the least state in code-point order.

    Rows with an empty trimmed city, or a null or empty trimmed state, are
    ignored.  Returns city, state and source (the winning list's name).
    """
    frames = []
    for priority, (name, df) in enumerate(lists.items(), start=1):
        frames.append(
            df.select(
                stripped("city"),
                stripped("state"),
                F.lit(priority).alias("priority"),
                F.lit(name).alias("source"),
            )
        )
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    allrows = allrows.filter(
        (F.col("city") != "") & F.col("state").isNotNull() & (F.col("state") != "")
    )
    # Collation-free ordering: compare states as binary (code-point order).
    best = allrows.groupBy("city").agg(
        F.min_by(
            F.struct("source", "state"),
            F.struct(F.col("priority"), F.col("state").cast("binary")),
        ).alias("w")
    )
    return best.select("city", F.col("w.state").alias("state"), F.col("w.source").alias("source"))


def with_city_token(df: DataFrame, address: str = ADDRESS, out: str = "city_token") -> DataFrame:
    """Adds the untrimmed second comma-separated part of the address."""
    return df.withColumn(out, city_token(address))


def lookup_left_join(
    df: DataFrame,
    pairs: DataFrame,
    token: str = "city_token",
) -> DataFrame:
    """Left outer equi-join of each row's city token to every matching pair.

    A city with two states yields two rows; a row without a match, or with a
    null token, yields one row with city and state null.
    """
    right = bounded_broadcast(pairs.select(F.col("city"), F.col("state")))
    return df.join(right, col(token) == right["city"], "left")


def address_to_state(
    df: DataFrame,
    pairs: DataFrame,
    address: str = ADDRESS,
    default: str = DEFAULT_STATE,
    drop: tuple[str, ...] = ("longitude", "latitude"),
) -> DataFrame:
    """Replaces the address with the state of its city.

    One row per matching (city, state) pair, so cities the lists place in two
    states double their listings; unmatched rows, and pairs with a null state,
    get ``default``.  The address and the ``drop`` columns are removed.
    """
    keep = [c for c in df.columns if c != address and c not in drop]
    tok = with_city_token(df, address, "__city_token")
    joined = lookup_left_join(tok, pairs, "__city_token")
    return joined.select(
        *[col(c) for c in keep],
        F.coalesce(F.col("state"), F.lit(default)).alias("state"),
    )


def fill_default(df: DataFrame, column: str = "state", default: str = DEFAULT_STATE) -> DataFrame:
    """A null value of ``column`` becomes ``default``."""
    return df.withColumn(column, F.coalesce(col(column), F.lit(default)))


def unmatched_cities(df: DataFrame, lists: Mapping[str, DataFrame], address: str = ADDRESS) -> DataFrame:
    """City tokens that no list knows, by exact text, with their row counts.

    The counts are partially aggregated before the shuffle, so a frequent
    token costs one row per partition; the known-city set is broadcast.
    """
    known = lookup_union(lists).select("city").distinct()
    tokens = df.select(city_token(address).alias("city_token")).filter(F.col("city_token").isNotNull())
    counts = tokens.groupBy("city_token").agg(F.count(F.lit(1)).alias("listings"))
    known_b = bounded_broadcast(known)
    return counts.join(known_b, counts["city_token"] == known_b["city"], "left_anti")


def without_city(df: DataFrame, pairs: DataFrame, address: str = ADDRESS) -> DataFrame:
    """Rows whose city token, by exact text, is in no row of ``pairs``; null tokens are in none."""
    known = bounded_broadcast(pairs.select(F.col("city").alias("__city")).distinct())
    return df.join(known, city_token(address) == F.col("__city"), "left_anti")


def ambiguous_cities(df: DataFrame, pairs: DataFrame, address: str = ADDRESS) -> DataFrame:
    """Cities with two or more pairs, their listing rows, and the extra rows
    the state join adds for them: ``listings * (n_pairs - 1)``."""
    multi = pairs.groupBy("city").agg(F.count(F.lit(1)).alias("n_pairs")).filter(F.col("n_pairs") >= 2)
    multi_b = bounded_broadcast(multi)
    tokens = df.select(city_token(address).alias("city_token"))
    hits = (
        tokens.join(multi_b.select("city"), tokens["city_token"] == multi_b["city"], "left_semi")
        .groupBy("city_token")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    out = multi_b.join(bounded_broadcast(hits), F.col("city") == F.col("city_token"), "left")
    listings = F.coalesce(F.col("listings"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("city"),
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        listings.alias("listings"),
        (listings * (F.col("n_pairs") - 1)).cast("bigint").alias("extra_rows"),
    )


def listing_tokens(df: DataFrame, address: str = ADDRESS) -> DataFrame:
    """listing_id and the city token of every row."""
    return df.select(col(KEY), city_token(address).alias("city_token"))


__all__ = [
    "address_to_state",
    "ambiguous_cities",
    "city_state_resolution",
    "fill_default",
    "listing_tokens",
    "lookup_left_join",
    "lookup_union",
    "stripped",
    "unmatched_cities",
    "with_city_token",
    "without_city",
]


def swapped_coordinates(df: DataFrame, register: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Rows whose point is near their city only with latitude and longitude exchanged.

    Near means at most ``degrees`` away in both directions from any of the city's
    register entries; null and NaN coordinates are near nothing.  Rows of other
    cities are left out.
    """
    places = register.groupBy("city").agg(F.collect_set(F.struct("lat", "long")).alias("places"))
    rows = df.select("listing_id", city_token(col(ADDRESS)).alias("city"), "latitude", "longitude").join(places, "city")

    def near(lat: str, long: str) -> Column:
        close = lambda p: (F.abs(F.col(lat) - p["lat"]) <= degrees) & (F.abs(F.col(long) - p["long"]) <= degrees)
        return F.exists("places", lambda p: F.coalesce(close(p), F.lit(False)))

    swapped = near("longitude", "latitude") & ~near("latitude", "longitude")
    return rows.filter(swapped).select("listing_id", "city", "latitude", "longitude")
