"""Distributed exact ranks and quantiles against brute force on the driver."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from proplens.operators.ranks import exact_quantiles, ranked_values
from proplens.plans.modeling import index_rows


def _brute_quantile(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo = int(np.floor(pos))
    hi = int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "a", "b", None]), st.one_of(st.none(), st.integers(-5, 40).map(float))),
        min_size=1,
        max_size=120,
    )
)
def test_exact_quantiles_match_brute_force(spark, rows):
    # Skewed on purpose: the "hot" group often holds most rows.
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g0: (r.n, r.q1, r.median, r.q3) for r in exact_quantiles(df, F.col("v"), [F.col("g")], partitions=5).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        n, q1, med, q3 = got[g]
        assert n == len(vals)
        assert q1 == pytest.approx(_brute_quantile(vals, 0.25))
        assert med == pytest.approx(_brute_quantile(vals, 0.5))
        assert q3 == pytest.approx(_brute_quantile(vals, 0.75))


def test_ranks_span_partitions(spark):
    # One group of 3,000 rows with heavy ties, spread over many partitions.
    vals = [float(i % 17) for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(7)
    ranked = ranked_values(df, F.col("v"), partitions=7).collect()
    for r in ranked:
        assert r.before == sum(1 for x in vals if x < r.v)
        assert r.cnt == vals.count(r.v)


def test_index_rows_numbers_copies_consecutively(spark):
    keys = [5, 3, 3, 9, 1, 3, 5]
    df = spark.createDataFrame([(k, float(i)) for i, k in enumerate(keys)], "listing_id bigint, x double").repartition(3)
    out = sorted((r["index"], r["listing_id"]) for r in index_rows(df).collect())
    assert [i for i, _ in out] == list(range(1, len(keys) + 1))
    assert [k for _, k in out] == sorted(keys)
