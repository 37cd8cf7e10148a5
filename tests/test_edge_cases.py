"""Small hand-built inputs with the awkward cases each operator must handle."""

import math

import pytest

from proplens.functions.columns import city_token
from proplens.operators import cleaning, correlation, distributions, features, profiling, segments
from proplens.operators.models import regression_metrics


def test_drop_and_select_outliers_split_the_input(spark):
    rows = [
        (1, 10.0, 100.0),
        (1, 10.0, 100.0),
        (2, 2000.0, 30000.0),
        (3, 2001.0, 1.0),
        (3, 2001.0, 1.0),
        (4, None, 1.0),
        (5, None, 40000.0),
        (6, float("nan"), 1.0),
        (7, None, None),
    ]
    df = spark.createDataFrame(rows, "id int, price double, area double")
    caps = {"price": 2000.0, "area": 30000.0}
    kept = sorted(r.id for r in cleaning.drop_outliers(df, caps).collect())
    out = sorted(r.id for r in cleaning.outlier_rows(df, caps).collect())
    assert kept == [1, 1, 2, 4, 7]
    assert out == [3, 3, 5, 6]


def test_drop_outliers_plan_has_no_shuffle(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0)], "id int, price_in_lacs double, square_ft double")
    plan = cleaning.drop_outliers(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_city_token_cases(spark):
    df = spark.createDataFrame([("a,b",), ("a,b,c",), ("a",), ("a, b",), ("a,",), (None,)], "address string")
    got = [r[0] for r in df.select(city_token("address")).collect()]
    assert got == ["b", "b", None, " b", "", None]


def test_log_of_non_positive_is_null(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (1.0,), (None,), (float("nan"),)], "x double")
    got = [r.x for r in features.log_transform(df, ["x"]).collect()]
    assert got == [None, None, 0.0, None, None]


CORR_ROWS = [(1.0, 1.0, 5.0), (2.0, 4.0, 5.0), (2.0, 9.0, 5.0), (4.0, 16.0, 5.0), (100.0, 25.0, 5.0)]


def test_pearson_and_spearman_with_a_constant_column(spark):
    df = spark.createDataFrame(CORR_ROWS, "x double, y double, c double")
    p = {r.feature: r.corr for r in correlation.target_correlation(df, ["x", "c", "y"], "y").collect()}
    s = {r.feature: r.corr for r in correlation.spearman_correlation(df, ["x", "c", "y"], "y").collect()}
    assert p["x"] == pytest.approx(0.823013, abs=1e-6)
    assert s["x"] == pytest.approx(0.974679, abs=1e-6)
    assert p["c"] is None and s["c"] is None
    assert p["y"] == pytest.approx(1.0) and s["y"] == pytest.approx(1.0)


def test_quartiles_and_line(spark):
    df = spark.createDataFrame(CORR_ROWS, "x double, y double, c double")
    box = distributions.box_stats(df, "x").first()
    assert (box.q1, box.median, box.q3) == (2.0, 2.0, 4.0)
    fit = distributions.linear_fit(df, "x", "y").first()
    assert fit.slope == pytest.approx(0.181989, abs=1e-6)
    assert fit.intercept == pytest.approx(7.032633, abs=1e-6)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 4.5)], "label double, prediction double")
    m = regression_metrics(df).first()
    assert m.mse == pytest.approx(0.375)
    assert m.rmse == pytest.approx(0.612372, abs=1e-6)
    assert m.r2 == pytest.approx(0.7)


def test_float_label_on_a_cut_is_standard(spark):
    df = spark.createDataFrame([(0.3,), (0.7,), (None,)], "label float")
    got = [r.segment for r in segments.target_segments(df, "label").collect()]
    assert got == ["standard", "standard", None]


def test_fences_keep_inside_rows(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (4.0,), (100.0,), (None,), (float("nan"),)], "x double")
    f = cleaning.iqr_fences(df, ["x"]).first()
    assert (f.lower_fence, f.upper_fence) == (-1.0, 7.0)
    kept = sorted((r.x is None, r.x) for r in cleaning.iqr_filter(df, ["x"]).collect())
    assert [x for _, x in kept] == [1.0, 2.0, 2.0, 4.0, None]
    box = distributions.box_stats(df, "x").first()
    assert box.n_outliers == 1 and box.whisker_high == 4.0


def test_minmax_constant_and_null(spark):
    df = spark.createDataFrame([(2.0, 5.0), (4.0, 5.0), (10.0, 5.0), (None, 5.0)], "x double, c double")
    got = [(r.x, r.c) for r in features.minmax_scale(df, ["x", "c"]).collect()]
    assert got == [(0.0, 0.0), (0.25, 0.0), (1.0, 0.0), (None, 0.0)]


def test_one_hot_other_spellings_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("A",)], "k string")
    got = [(r.k_a, r.k_b) for r in features.one_hot(df, "k", ["a", "b"]).collect()]
    assert got == [(0, 1), (1, 0), (0, 0), (0, 0)]


def test_target_mean_encoding_with_unseen_and_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0), (None, 6.0)], "k string, y double")
    means = features.group_target_mean(df.filter("k is not null"), "k", "y")
    other = spark.createDataFrame([("a",), ("b",), ("z",)], "k string")
    got = {r.k: r.k_mean_encoding for r in features.target_mean_encode(other, means, "k", default=5.0, drop=False).collect()}
    assert got == {"a": 2.0, "b": 10.0, "z": 5.0}


def test_segment_differences_null_and_zero(spark):
    df = spark.createDataFrame([(1.0, 0.1), (2.0, 0.5), (0.0, 0.9)], "f double, label double")
    seg = segments.target_segments(df, "label")
    d = segments.segment_differences(segments.segment_means(seg, ["f"])).first()
    assert d.low_vs_standard == pytest.approx(-0.5)
    assert d.low_vs_high is None and d.standard_vs_high is None


def test_segments_always_listed_even_empty(spark):
    df = spark.createDataFrame([(1.0, 0.1)], "f double, label double")
    seg = segments.target_segments(df, "label")
    sizes = {r.segment: r.n for r in segments.segment_sizes(seg).collect()}
    assert sizes == {"low": 1, "standard": 0, "high": 0}
    means = {(r.segment, r.feature): r.mean for r in segments.segment_means(seg, ["f"]).collect()}
    assert means[("high", "f")] is None and means[("low", "f")] == 1.0


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 7.0), (3.0, 5.0, 1.0)], "`a.b` double, `a b` double, `f(x)` double")
    m = correlation.correlation_matrix(df, ["a.b", "a b", "f(x)"]).collect()
    assert len(m) == 9
    nc = profiling.null_counts(df).collect()
    assert [r.column_name for r in nc] == ["a.b", "a b", "f(x)"]
    scaled = features.minmax_scale(df, ["a.b"]).collect()
    assert [r["a.b"] for r in scaled] == [0.0, 0.5, 1.0]
    assert distributions.box_stats(df, "f(x)", ["a b"]).count() == 3


def test_empty_table(spark):
    df = spark.createDataFrame([], "x double, y double, g string")
    assert distributions.box_stats(df, "x", ["g"]).count() == 0
    assert distributions.histogram(df, "x").count() == 0
    assert distributions.kernel_density(df, "x").count() == 0
    assert distributions.linear_fit(df, "x", "y").first().n == 0
    assert distributions.linear_fit_band(df, "x", "y").count() == 0
    assert profiling.category_counts(df, ["g"]).count() == 0
    assert correlation.target_correlation(df, ["x"], "y").first().corr is None


def test_histogram_last_bin_holds_max_and_counts_sum(spark):
    vals = [float(v) for v in [1, 2, 2, 3, 5, 8, 13, 21, 34, 55]]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = distributions.histogram(df, "x").collect()
    assert sum(r["count"] for r in h) == len(vals)
    assert h[-1].upper == pytest.approx(55.0)
    width = (55.0 - 1.0) / len(h)
    assert all(r.density == pytest.approx(r["count"] / (len(vals) * width)) for r in h)


def test_kernel_density_against_direct_sum(spark):
    vals = [1.0, 2.0, 2.5, 4.0, 7.0, 7.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = distributions.kernel_density(df, "x", points=5).collect()
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** -0.2
    for r in rows:
        want = sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want, rel=1e-12)
    approx = distributions.kernel_density(df, "x", points=5, approx=True).collect()
    peak = max(r.density for r in rows)
    for a, b in zip(sorted(approx), sorted(rows)):
        assert a.x == b.x
        assert abs(a.density - b.density) <= max(0.01 * b.density, 0.001 * peak)


def test_describe_skips_nan_for_mean_and_extremes(spark):
    df = spark.createDataFrame([(1.0, "b"), (float("nan"), "a"), (3.0, None)], "x double, s string")
    d = {r.column_name: r for r in profiling.describe_columns(df).collect()}
    assert d["x"]["count"] == 3 and d["x"].mean == 2.0 and d["x"].max_value == "3.0"
    assert d["s"]["count"] == 2 and d["s"].min_value == "a" and d["s"].mean is None


def test_duplicate_rows_treat_null_and_nan_as_equal(spark):
    rows = [(1, None, float("nan")), (1, None, float("nan")), (2, "x", 1.0), (3, "y", 2.0), (3, "y", 2.0), (3, "y", 2.0)]
    df = spark.createDataFrame(rows, "listing_id bigint, s string, v double")
    got = {r.listing_id: r.copies for r in profiling.duplicate_rows(df, "listing_id").collect()}
    assert got == {1: 2, 3: 3}


def test_weak_and_redundant_feature_choice(spark):
    rows = [(float(i), float(-i), float(i % 2), float(2 * i + (i % 3))) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    red = {r.feature: (r.dropped, r.correlated_with) for r in correlation.redundant_features(df, ["a", "b", "c"]).collect()}
    assert red == {"a": (False, None), "b": (True, "a"), "c": (False, None)}
    weak = {r.feature: r.dropped for r in correlation.weak_features(df, ["a", "c"], "y").collect()}
    assert weak["a"] is False


def test_quality_rules_count_nulls_as_unknown_text_only(spark):
    rows = [
        (None, None, None, None, None, None),
        ("Owner", "BHK", 10.0, 100.0, 1, "x,y"),
        ("owner", "RK ", 3000.0, float("nan"), 0, "nocomma"),
    ]
    df = spark.createDataFrame(rows, "posted_by string, bhk_or_rk string, price_in_lacs double, square_ft double, bhk_no int, address string")
    from proplens.operators.quality import quality_report

    got = {r.rule: r.violations for r in quality_report(df).collect()}
    assert got == {
        "price_over_cap": 1,
        "area_over_cap": 1,
        "price_not_positive": 0,
        "area_not_positive": 0,
        "bedrooms_not_positive": 1,
        "no_city_token": 2,
        "unknown_posted_by": 2,
        "unknown_bhk_or_rk": 2,
    }


def test_city_state_resolution_priority_and_trim(spark):
    from proplens.operators.enrich import city_state_resolution

    a = spark.createDataFrame([("X ", "S2"), ("X", "S1"), ("Y", None), ("", "Q")], "city string, state string")
    b = spark.createDataFrame([("Y", " T "), ("X", "A")], "city string, state string")
    got = {r.city: (r.state, r.source) for r in city_state_resolution({"first": a, "second": b}).collect()}
    assert got == {"X": ("S1", "first"), "Y": ("T", "second")}


def test_lookup_join_fans_out_and_keeps_unmatched(spark):
    from proplens.operators.enrich import address_to_state, lookup_union

    lst = spark.createDataFrame([(1, "a,P"), (2, "a,Q"), (3, "solo"), (4, None)], "listing_id bigint, address string")
    l1 = spark.createDataFrame([("P", "S1"), ("P", "S1 ")], "city string, state string")
    l2 = spark.createDataFrame([("P", "S1"), ("Q", None)], "city string, state string")
    pairs = lookup_union({"a": l1, "b": l2})
    got = sorted((r.listing_id, r.state) for r in address_to_state(lst, pairs, drop=()).collect())
    assert got == [(1, "S1"), (1, "S1 "), (2, "Other"), (3, "Other"), (4, "Other")]


def test_correlation_with_an_all_null_column(spark):
    df = spark.createDataFrame([(1.0, None, 2.0), (2.0, None, 3.0), (3.0, None, 5.0)], "a double, b double, y double")
    got = {(r.feature_a, r.feature_b): r.corr for r in correlation.correlation_matrix(df, ["a", "b", "y"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None
    assert got[("a", "y")] == pytest.approx(0.9819805, abs=1e-6)
