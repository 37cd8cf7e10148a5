"""Plan checks: pushdown, pruning, no Python evaluation, broadcast lookups."""

from proplens.plans import exploration, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_filter_and_prunes_columns(spark, sf0001):
    df = exploration.drop_outliers(spark, sf0001).select("listing_id", "price_in_lacs")
    plan = _plan(df)
    assert "PushedFilters" in plan
    assert "Exchange" not in plan
    assert "ReadSchema: struct<listing_id:bigint,square_ft:double,price_in_lacs:double>" in plan


def test_state_join_broadcasts_city_pairs(spark, sf0001):
    plan = _plan(exploration.address_to_state(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_no_python_evaluation_in_feature_table(spark, sf0001):
    plan = _plan(features.feature_table(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
