"""The price index against a direct least-squares solution, and change points against all splits."""

import datetime
import itertools
import math
import random

import numpy as np
import pytest

from proplens.operators.price_index import adjusted_levels, best_split, change_points, price_index
from proplens.plans import exploration

SCHEMA = "state string, month int, rooms double, area double, fixed double, price double"


def _rows(seed, n=300):
    """Made-up prices; a column that never varies, and one that only differs between groups' rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        state, month = rng.choice("aab"), rng.randint(1, 4)
        rooms, area = float(rng.randint(1, 4)), rng.gauss(6, 1)
        rows.append((state, month, rooms, area, 1.0, month * 0.1 + 0.3 * rooms + 0.9 * area + rng.gauss(0, 0.2)))
    return rows


def _direct(rows):
    """Levels and the mean squared residual from a fit with an indicator for every group."""
    groups = sorted({r[:2] for r in rows})
    x = np.array([[*r[2:5], *(float(r[:2] == g) for g in groups)] for r in rows])
    y = np.array([r[5] for r in rows])
    # Without the column that never varies: its least coefficient is 0.
    x = np.delete(x, 2, axis=1)
    found = np.linalg.lstsq(x, y, rcond=None)[0]
    return dict(zip(groups, found[2:])), float(np.mean((y - x @ found) ** 2))


@pytest.mark.parametrize("seed", [1, 2])
def test_index_equals_a_direct_fit(spark, seed):
    rows = _rows(seed)
    odd = [("a", 1, None, 1.0, 1.0, 1.0), ("a", 1, 1.0, float("nan"), 1.0, 1.0), ("c", 1, 1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    levels = adjusted_levels(df, ["state", "month"], ["rooms", "area", "fixed"], "price")
    want, variance = _direct(rows)
    got = {(r.state, r.month): r for r in price_index(levels.table, "state").collect()}
    assert set(got) == set(want) and levels.variance == pytest.approx(variance)
    for state in "ab":
        n = {k: sum(r[:2] == k for r in rows) for k in want if k[0] == state}
        mean = sum(want[k] * n[k] for k in n) / sum(n.values())
        for k in n:
            assert got[k].n == n[k] and got[k]["index"] == pytest.approx(100 * math.exp(want[k] - mean))


def test_index_of_no_rows(spark):
    levels = adjusted_levels(spark.createDataFrame([], SCHEMA), ["state", "month"], ["rooms"], "price")
    assert levels.table.count() == 0 and levels.variance == 0


def _all_splits(values, weights, price):
    found = []
    for k in range(len(values)):
        for cuts in itertools.combinations(range(1, len(values)), k):
            starts = [0, *cuts]
            total = 0.0
            for a, b in zip(starts, [*starts[1:], len(values)]):
                mean = np.average(values[a:b], weights=weights[a:b])
                total += float((weights[a:b] * (values[a:b] - mean) ** 2).sum()) + price
            found.append((round(total, 9), len(starts), starts))
    return min(found)[2]


def test_splits_equal_a_search_of_all(spark):
    rng = np.random.default_rng(4)
    for trial in range(60):
        n = int(rng.integers(1, 9))
        values, weights = rng.integers(0, 3, n) / 4, rng.integers(1, 5, n).astype(float)
        price = float(rng.choice([0.0, 0.05, 0.25, 2.0]))
        assert best_split(values, weights, price) == _all_splits(values, weights, price), (values, weights, price)


def test_runs_of_months(spark):
    month = [datetime.date(2025, m, 1) for m in (1, 2, 4, 5)]
    rows = [("a", m, 10, i) for m, i in zip(month, (90.0, 90.0, 120.0, 120.0))] + [("b", m, 5, 100.0) for m in month]
    got = change_points(spark.createDataFrame(rows, "state string, month date, n long, index double"), "state", "month", 0.01).orderBy("state", "first_month").collect()
    assert [tuple(r)[:4] for r in got] == [("a", month[0], month[1], 20), ("a", month[2], month[3], 20), ("b", month[0], month[3], 20)]
    assert [r.level for r in got] == pytest.approx([90, 120, 100])


def test_jobs_agree(spark, sf0001):
    index = exploration.state_price_index(spark, sf0001).collect()
    runs = exploration.price_change_points(spark, sf0001).collect()
    assert {r.state for r in index} == {r.state for r in runs} and len(index) == len({(r.state, r.month) for r in index})
    for r in runs:
        own = [i for i in index if i.state == r.state and r.first_month <= i.month <= r.last_month]
        assert r.n == sum(i.n for i in own)
        assert math.log(r.level / 100) == pytest.approx(sum(i.n * math.log(i["index"] / 100) for i in own) / r.n, abs=1e-9)
    assert sum(r.n for r in runs) == sum(r.n for r in index)
