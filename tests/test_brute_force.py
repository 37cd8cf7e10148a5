"""Jobs without a SQL statement, checked against numpy on the same rows."""

import math

import numpy as np
import pytest

from proplens.plans import exploration, runs
from proplens.plans.inputs import cleaned
from proplens.sources.tables import read_listings


def _areas(spark, folder):
    rows = cleaned(spark, folder).select("square_ft").collect()
    return np.array([r[0] for r in rows if r[0] is not None], dtype=float)


def test_histogram_against_numpy(spark, sf0001):
    x = _areas(spark, sf0001)
    n, lo, hi = len(x), x.min(), x.max()
    q1, q3 = np.percentile(x, [25, 75])
    w = 2 * (q3 - q1) * n ** (-1 / 3)
    k = min(50, math.ceil((hi - lo) / w)) if w > 0 else min(50, int(math.floor(math.sqrt(n))))
    bins = np.minimum(k, 1 + np.floor((x - lo) * k / (hi - lo)).astype(int))
    want = np.bincount(bins, minlength=k + 1)[1:]
    got = exploration.histogram(spark, sf0001).orderBy("bin").collect()
    assert [r["count"] for r in got] == list(want)
    width = (hi - lo) / k
    assert got[0].lower == pytest.approx(lo) and got[-1].upper == pytest.approx(hi)
    assert got[3].density == pytest.approx(want[3] / (n * width))


def test_kernel_density_against_numpy(spark, sf0001):
    x = _areas(spark, sf0001)
    n = len(x)
    h = x.std(ddof=1) * n ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = sorted(exploration.kernel_density(spark, sf0001).collect())
    assert [r.point for r in got] == list(range(200))
    assert np.allclose([r.x for r in got], grid, rtol=1e-12)
    assert np.allclose([r.density for r in got], want, rtol=1e-9, atol=1e-15)


def test_band_against_numpy(spark, sf0001):
    rows = cleaned(spark, sf0001).select("square_ft", "price_in_lacs").collect()
    pts = np.array([(a, p) for a, p in rows if a is not None and p is not None], dtype=float)
    x, y = pts[:, 0], pts[:, 1]
    n = len(x)
    slope, intercept = np.polyfit(x, y, 1)
    sxx = ((x - x.mean()) ** 2).sum()
    sigma = math.sqrt(((y - intercept - slope * x) ** 2).sum() / (n - 2))
    got = sorted(exploration.linear_fit_band(spark, sf0001).collect())
    g = np.linspace(x.min(), x.max(), 100)
    half = 1.96 * sigma * np.sqrt(1 / n + (g - x.mean()) ** 2 / sxx)
    assert np.allclose([r.fit for r in got], intercept + slope * g, rtol=1e-9)
    assert np.allclose([r.upper - r.fit for r in got], half, rtol=1e-7)


def test_describe_against_numpy(spark, sf0001):
    got = {r.column_name: r for r in exploration.describe_columns(spark, sf0001).collect()}
    raw = read_listings(spark, sf0001).select("square_ft", "bhk_no", "posted_by").collect()
    area = np.array([r[0] for r in raw if r[0] is not None], dtype=float)
    finite = area[~np.isnan(area)]
    assert got["square_ft"]["count"] == len(area)
    assert got["square_ft"].mean == pytest.approx(finite.mean())
    assert got["square_ft"].stddev == pytest.approx(finite.std(ddof=1))
    assert float(got["square_ft"].max_value) == finite.max()
    beds = [r[1] for r in raw if r[1] is not None]
    assert got["bhk_no"].min_value == str(min(beds))
    posters = [r[2] for r in raw if r[2] is not None]
    assert got["posted_by"].max_value == max(posters) and got["posted_by"].mean is None


def test_exploration_and_analysis_runs_cover_every_section(spark, sf0001):
    ex = {r.section for r in runs.explore_listings(spark, sf0001).select("section").distinct().collect()}
    assert ex == {"null_profile", "category_counts", "price_box", "area_histogram", "area_density", "price_on_area"}
    an = {r.section for r in runs.analyse_feature_table(spark, sf0001).select("section").distinct().collect()}
    assert an == {
        "pearson_with_price",
        "spearman_with_price",
        "correlation_matrix",
        "segment_sizes",
        "segment_means",
        "segment_differences",
    }
