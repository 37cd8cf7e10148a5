"""Streaming jobs: restarts lose nothing and final results equal batch jobs."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from proplens.operators import cleaning, distributions, profiling
from proplens.operators.enrich import address_to_state, lookup_union
from proplens.operators.quality import quality_report
from proplens.schema import CATEGORY_FEATURES
from proplens.sources.tables import read_city_lists, read_listings
from proplens.streaming import jobs


def _bag(df, cols=None):
    cols = cols or df.columns
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((x is None, repr(x)) for x in t))


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    """The small listing table cut into four Parquet files of a feed folder."""
    folder = tempfile.mkdtemp(prefix="feed-")
    df = read_listings(spark, sf0001).withColumn("__part", F.abs(F.xxhash64("listing_id")) % 4)
    parts = []
    for i in range(4):
        path = f"{folder}/part{i}"
        df.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _arrive(part_dir, feed_dir, name):
    """Copy the Parquet file this test wrote into the watched feed folder."""
    files = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
    for j, f in enumerate(files):
        shutil.copyfile(os.path.join(part_dir, f), os.path.join(feed_dir, f"{name}-{j}.parquet"))


def test_ingest_restart_is_exactly_once(spark, feed, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    src = tempfile.mkdtemp(prefix="src-")
    # First run sees two files, the restart sees all four.
    for i in range(2):
        _arrive(feed[i], src, f"f{i}")
    first = jobs.ingest(spark, src, out, max_files_per_trigger=1)
    assert first.count() > 0
    for i in range(2, 4):
        _arrive(feed[i], src, f"f{i}")
    clean = jobs.ingest(spark, src, out, max_files_per_trigger=1)
    allrows = read_listings(spark, sf0001)
    assert _bag(clean) == _bag(cleaning.drop_outliers(allrows))
    quarantine = jobs.read_batches(spark, f"{out}/quarantine")
    assert _bag(quarantine) == _bag(cleaning.outlier_rows(allrows))


def test_streaming_aggregates_equal_batch(spark, sf0001):
    feed = f"{sf0001}/property_listings.parquet"
    raw = read_listings(spark, sf0001)
    clean = cleaning.drop_outliers(raw)
    out = tempfile.mkdtemp(prefix="aggs-")
    assert _bag(jobs.null_counts(spark, feed, f"{out}/n")) == _bag(profiling.null_counts(raw, with_types=False))
    assert _bag(jobs.category_counts(spark, feed, f"{out}/c")) == _bag(profiling.category_counts(clean, CATEGORY_FEATURES))
    assert _bag(jobs.quality_report(spark, feed, f"{out}/q")) == _bag(quality_report(raw))
    fit = jobs.linear_fit(spark, feed, f"{out}/f").first()
    want = distributions.linear_fit(clean, "square_ft", "price_in_lacs").first()
    assert fit.n == want.n and fit.slope == pytest.approx(want.slope) and fit.r2 == pytest.approx(want.r2)
    desc = {r.column_name: r for r in jobs.describe_columns(spark, feed, f"{out}/d").collect()}
    assert desc["price_in_lacs"]["count"] == raw.filter(F.col("price_in_lacs").isNotNull()).count()


def test_enrichment_and_daily_counts(spark, sf0001):
    feed = f"{sf0001}/property_listings.parquet"
    pairs = lookup_union(read_city_lists(spark, sf0001))
    out = tempfile.mkdtemp(prefix="enrich-")
    streamed = jobs.state_enrichment(spark, feed, pairs, f"{out}/e")
    batch = address_to_state(cleaning.drop_outliers(read_listings(spark, sf0001)), pairs)
    assert _bag(streamed) == _bag(batch, streamed.columns)
    daily, late = jobs.daily_state_counts(spark, feed, pairs, f"{out}/d")
    total = daily.agg(F.sum("listings")).first()[0]
    n_late = late.first()[0] if late.count() else 0
    assert total + n_late == batch.count()
    quant = {r.state: r.n for r in jobs.state_price_quantiles(spark, feed, pairs, f"{out}/q").collect()}
    want = {r.state: r["count"] for r in batch.filter(F.col("price_in_lacs").isNotNull()).groupBy("state").count().collect()}
    assert quant == want


def test_enrichment_and_scoring_restart(spark, feed, sf0001):
    from pyspark.ml import Pipeline
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.feature import VectorAssembler

    from proplens.operators import features as ft
    from proplens.operators import models as M
    from proplens.schema import MODEL_FEATURES

    pairs = lookup_union(read_city_lists(spark, sf0001))
    src = tempfile.mkdtemp(prefix="src2-")
    out = tempfile.mkdtemp(prefix="enrich2-")
    enriched = address_to_state(cleaning.drop_outliers(read_listings(spark, sf0001)), pairs)
    state = ft.fit_preprocessing_state(enriched)
    train = ft.apply_preprocessing_state(enriched, state).dropna()
    model = Pipeline(
        stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), RandomForestRegressor(labelCol="price_in_lacs", numTrees=5, seed=3)]
    ).fit(train)
    for i in range(2):
        _arrive(feed[i], src, f"g{i}")
    jobs.state_enrichment(spark, src, pairs, f"{out}/e", max_files_per_trigger=1)
    jobs.score(spark, src, pairs, state, model, f"{out}/s", max_files_per_trigger=1)
    for i in range(2, 4):
        _arrive(feed[i], src, f"g{i}")
    streamed = jobs.state_enrichment(spark, src, pairs, f"{out}/e", max_files_per_trigger=1)
    assert _bag(streamed) == _bag(enriched, streamed.columns)
    scored = jobs.score(spark, src, pairs, state, model, f"{out}/s", max_files_per_trigger=1)
    allrows = ft.apply_preprocessing_state(address_to_state(read_listings(spark, sf0001), pairs), state)
    want = M.predict(model, allrows, MODEL_FEATURES)
    assert _bag(scored) == _bag(want)


def test_stream_describe_equals_batch_summary(spark, sf0001):
    feed = f"{sf0001}/property_listings.parquet"
    out = tempfile.mkdtemp(prefix="describe-")
    got = {r.column_name: r for r in jobs.describe_columns(spark, feed, out).collect()}
    want = {r.column_name: r for r in profiling.numeric_summary(read_listings(spark, sf0001), jobs.NUMERIC_COLUMNS).collect()}
    assert set(got) == set(want) == set(jobs.NUMERIC_COLUMNS)
    for name, w in want.items():
        g = got[name]
        assert g["count"] == w["count"]
        for field in ("mean", "stddev", "min", "max"):
            if w[field] is None:
                assert g[field] is None
            else:
                assert g[field] == pytest.approx(w[field], rel=1e-12)


def test_stream_quartiles_within_rank_bound(spark, sf0001):
    feed = f"{sf0001}/property_listings.parquet"
    pairs = lookup_union(read_city_lists(spark, sf0001))
    out = tempfile.mkdtemp(prefix="quart-")
    got = jobs.state_price_quantiles(spark, feed, pairs, out).collect()
    batch = address_to_state(cleaning.drop_outliers(read_listings(spark, sf0001)), pairs)
    prices = {}
    for r in batch.filter(F.col("price_in_lacs").isNotNull()).select("state", "price_in_lacs").collect():
        prices.setdefault(r.state, []).append(r.price_in_lacs)
    for r in got:
        vals = prices[r.state]
        n = len(vals)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below = sum(1 for v in vals if v < q)
            equal = sum(1 for v in vals if v == q)
            slack = max(1, 0.01 * n)
            assert equal > 0 and below - slack <= p * n <= below + equal + slack


def test_stream_daily_counts_equal_batch(spark, sf0001):
    feed = f"{sf0001}/property_listings.parquet"
    pairs = lookup_union(read_city_lists(spark, sf0001))
    out = tempfile.mkdtemp(prefix="daily-")
    daily, late = jobs.daily_state_counts(spark, feed, pairs, out)
    batch = address_to_state(cleaning.drop_outliers(read_listings(spark, sf0001)), pairs)
    on_time = batch.filter(
        F.col("listed_at").isNotNull() & (F.col("listed_at") >= F.col("received_at") - F.expr("INTERVAL 7 DAYS"))
    )
    want = on_time.groupBy(F.to_date(F.col("listed_at")).alias("day"), "state").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price_in_lacs").alias("mean_price")
    )
    g = {(r.day, r.state): (r.listings, r.mean_price) for r in daily.collect()}
    w = {(r.day, r.state): (r.listings, r.mean_price) for r in want.collect()}
    assert set(g) == set(w)
    for k, (n, m) in w.items():
        assert g[k][0] == n
        assert (g[k][1] is None and m is None) or g[k][1] == pytest.approx(m)
    assert late.first()[0] == batch.count() - on_time.count()
