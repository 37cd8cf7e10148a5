"""Results that depend on rare values, odd white space or empty input."""

from proplens.operators import cleaning, enrich, models
from proplens.operators.correlation import approx_spearman_correlation, correlation_matrix, spearman_correlation


def test_rare_values_keep_their_rank(spark):
    rows = [(float(i % 1000 == 0), float(i % 1000 // 2 if i % 1000 < 8 else 0), float(i * 7919 % 4001 + 3000 * (i % 1000 == 0))) for i in range(4000)]
    df = spark.createDataFrame(rows, "rare double, few double, y double")
    exact = {r.feature: r["corr"] for r in spearman_correlation(df, ["rare", "few"], "y").collect()}
    approx = {r.feature: r["corr"] for r in approx_spearman_correlation(df, ["rare", "few"], "y").collect()}
    assert all(abs(exact[c] - approx[c]) < 0.02 for c in ("rare", "few")) and exact["rare"] > 0.01
    none = approx_spearman_correlation(df.limit(0), ["rare", "few"], "y").collect()
    assert [(r.feature, r["corr"]) for r in none] == [("rare", None), ("few", None)]


def test_a_column_correlates_fully_with_itself(spark):
    df = spark.createDataFrame([(0.1 * i, 0.3 * i * i, 1.0) for i in range(50)], "a double, b double, c double")
    same = {r.feature_a: r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect() if r.feature_a == r.feature_b}
    assert same == {"a": 1.0, "b": 1.0, "c": None}


def test_rows_without_prediction_count(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "label double, prediction double")
    r = models.regression_metrics(df).first()
    assert (r.n, r.mse, r.r2) == (2, None, None)


def test_cities_are_stripped_of_any_white_space(spark):
    lists = {"a": spark.createDataFrame([("\tGoa ", "\nX ")], "city string, state string")}
    assert [(r.city, r.state) for r in enrich.city_state_resolution(lists).collect()] == [("Goa", "X")]


def test_exact_fences_have_no_global_percentile(spark):
    df = spark.createDataFrame([(float(i), None) for i in range(5)] + [(float("nan"), None)], "x double, y double")
    fences = cleaning.iqr_fences(df, ["x", "y"])
    assert "percentile" not in fences._jdf.queryExecution().toString()
    assert {r.column_name: tuple(r)[1:] for r in fences.collect()} == {"x": (5, 1.0, 3.0, -2.0, 6.0), "y": (0, None, None, None, None)}


def test_swapped_coordinates(spark):
    register = spark.createDataFrame([("Goa", 15.0, 74.0), ("Goa", 15.0, 74.0), ("Pune", 18.0, None)], "city string, lat double, long double")
    rows = [(1, "a,Goa", 74.2, 15.1), (1, "a,Goa", 74.2, 15.1), (2, "a,Goa", 15.1, 74.2), (3, "a,Pune", 73.0, 18.0), (4, "a,Goa", float("nan"), 15.0), (5, "a,Goa", None, 15.0), (6, "a,Rome", 74.0, 15.0)]
    df = spark.createDataFrame([(i, a, y, x) for i, a, y, x in rows], "listing_id long, address string, latitude double, longitude double")
    assert [r.listing_id for r in enrich.swapped_coordinates(df, register).collect()] == [1, 1]
