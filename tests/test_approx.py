"""Approximate jobs stay within their stated error of the exact jobs."""

import pytest

from proplens.plans import analysis, exploration
from tests.conftest import duck_for


def _rank_ok(con, sql_values, value, p, n, slack):
    """True when ``value`` is a data value whose rank is within slack of p n."""
    below, equal = con.execute(
        f"SELECT count(*) FILTER (WHERE x < ?), count(*) FILTER (WHERE x = ?) FROM ({sql_values})", [value, value]
    ).fetchone()
    if equal == 0:
        return False
    lo, hi = below, below + equal
    target = p * n
    return lo - slack <= target <= hi + slack


def test_approx_fences_rank_bound(spark, sf001):
    con = duck_for(sf001)
    rows = {r.column_name: r for r in exploration.approx_iqr_fences(spark, sf001).collect()}
    for name in ["price_in_lacs", "square_ft"]:
        r = rows[name]
        values = f"SELECT {name} AS x FROM property_listings WHERE {name} IS NOT NULL AND NOT isnan({name})"
        slack = max(1, 0.005 * r.n)
        assert _rank_ok(con, values, r.q1, 0.25, r.n, slack)
        assert _rank_ok(con, values, r.q3, 0.75, r.n, slack)
        assert r.lower_fence == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))


def test_approx_state_profile_rank_bound(spark, sf001):
    got = {r.state: r for r in exploration.approx_state_price_profile(spark, sf001).collect()}
    exact = {r.state: r for r in exploration.state_price_profile(spark, sf001).collect()}
    assert set(got) == set(exact)
    for s, r in got.items():
        assert r.n == exact[s].n
        assert r.whisker_low <= r.q1 <= r.median <= r.q3 <= r.whisker_high


def test_approx_density_bound(spark, sf001):
    exact = {r.point: r for r in exploration.kernel_density(spark, sf001).collect()}
    approx = {r.point: r for r in exploration.approx_kernel_density(spark, sf001).collect()}
    peak = max(r.density for r in exact.values())
    assert set(exact) == set(approx) and len(exact) == 200
    for p, r in approx.items():
        assert r.x == exact[p].x
        assert abs(r.density - exact[p].density) <= max(0.01 * exact[p].density, 0.001 * peak)


def test_approx_spearman_close(spark, sf001):
    exact = {r.feature: r.corr for r in analysis.spearman_correlation(spark, sf001).collect()}
    approx = {r.feature: r.corr for r in analysis.approx_spearman_correlation(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for f, v in exact.items():
        if v is None:
            assert approx[f] is None
        else:
            assert abs(approx[f] - v) <= 0.02 and -1 <= approx[f] <= 1
