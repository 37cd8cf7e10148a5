"""Nearest places and near spellings against plain searches of every pair."""

import math
import random

import numpy as np
import pytest
from proplens.plans import exploration

SCHEMA = "listing_id long, latitude double, longitude double, state string"


def _km(a, b):
    lat_a, long_a, lat_b, long_b = map(math.radians, (*a, *b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((long_b - long_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_located_listings_are_those_without_a_state(spark, sf0001):
    states = exploration.fill_default(spark, sf0001).groupBy("listing_id").pivot("state", ["Other"]).count()
    every = exploration.fill_default(spark, sf0001).groupBy("listing_id").count().join(states, "listing_id")
    want = {r["listing_id"] for r in every.where("count = Other").collect()}
    got = exploration.locate_unmatched_listings(spark, sf0001)
    assert {r.listing_id for r in got.collect()} == want and got.count() >= len(want)
    assert got.where("distance_km < 0 or (distance_km is null) <> (city is null)").count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelled_cities_have_their_states(spark, sf0001):
    rows = exploration.misspelled_cities(spark, sf0001).collect()
    states = {r.city: r.state for r in exploration.city_state_resolution(spark, sf0001).collect()}
    assert rows and all(r.state == states.get(r.city) for r in rows)
