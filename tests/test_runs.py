"""Multi-step runs: their tables, and that they hand on what they have built."""

import subprocess
import sys
import time

import pytest

from proplens.operators import cleaning
from proplens.operators import models as M
from proplens.plans import analysis, features, modeling, runs
from proplens.plans.inputs import enriched
from proplens.sources.tables import read_listings


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_ingest_splits_the_feed_in_two(spark, sf0001, tmp_path):
    clean = runs.ingest_listings(spark, sf0001, str(tmp_path / "out"))
    raw = read_listings(spark, sf0001)
    assert clean.columns == raw.columns
    assert _bag(clean) == _bag(cleaning.drop_outliers(raw))
    assert _bag(runs.ingested(spark, str(tmp_path / "out"), "quarantine")) == _bag(cleaning.outlier_rows(raw))


def test_finalized_rows_had_a_baseline_indicator(spark, sf0001):
    rows = enriched(spark, sf0001)
    encoded = features.ft.encode_listings(rows, features.ft.fit_preprocessing_state(rows))
    counts = encoded.groupBy("bhk_or_rk_bhk", "bhk_or_rk_rk").count().collect()
    assert {(1, 0), (0, 1)} <= {(r.bhk_or_rk_bhk, r.bhk_or_rk_rk) for r in counts}
    final = features.finalize_features(spark, sf0001)
    assert "bhk_or_rk_rk" not in final.columns and final.columns[-1] == "price_in_lacs"
    assert {t for _, t in final.dtypes[1:]} == {"float"}


@pytest.fixture
def quick_search(monkeypatch):
    """Searches over two shallow depths with a few trees, kept for the test alone."""
    monkeypatch.setattr(M, "GBT_ROUNDS", 2)
    monkeypatch.setattr(M, "NUM_TREES", 3)
    found = {}

    def search(store, key, rows, kind):
        if key not in found:
            found[key] = M.tune_depth(rows.filter("split = 'train'"), kind, depths=[2, 4])
        return found[key]

    monkeypatch.setattr(modeling, "_search", search)
    return found


def test_whole_run_builds_the_feature_table_once(spark, sf0001, quick_search, monkeypatch):
    built = []
    build = features.feature_table
    for module in (features, analysis):
        monkeypatch.setattr(module, "feature_table", lambda *a: built.append(a) or build(*a))
    rows = runs.listing_analysis_run(spark, sf0001).collect()
    assert len(built) == 1
    value = {(r.section, r.subject, r.metric): r.value for r in rows}
    assert value["ingest", "clean", "rows"] == cleaning.drop_outliers(read_listings(spark, sf0001)).count()

    compared = {r.model: r for r in modeling.model_comparison(spark, sf0001).collect()}
    report = modeling.tuning_report(spark, sf0001).collect()
    assert len(report) == 4
    for kind in modeling.MODELS:
        best = next(r for r in report if r.model == kind and r.is_best)
        assert best.mean_r2 == max(r.mean_r2 for r in report if r.model == kind) == compared[kind].cv_r2
        assert value["model_comparison", kind, "best_depth"] == best.max_depth == compared[kind].best_depth
        assert value["model_comparison", kind, "test_r2"] == pytest.approx(compared[kind].test_r2)


WRITES_ONE = """
import sys
from pyspark.sql import SparkSession
from proplens.session import cut_lineage
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
assert cut_lineage(spark.range(3), "numbers").count() == 3
"""


def test_intermediate_tables_go_with_the_application(tmp_path):
    subprocess.run([sys.executable, "-c", WRITES_ONE, str(tmp_path)], check=True, timeout=300)
    folder = tmp_path / "proplens"
    assert folder.exists()
    for _ in range(60):  # the JVM ends after the Python process
        if not list(folder.iterdir()):
            return
        time.sleep(1)
    raise AssertionError("the table is still there")
