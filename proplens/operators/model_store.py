"""A folder of fitted models and their search scores, keyed by input.

A tuned model is expensive (a k-fold search over a depth grid), and several
jobs score with the same one.  The store keeps each refitted model with its
cross-validated scores under a key built from the input files' fingerprint
and the search settings, so a later job loads it instead of searching again.
A search's single scores are kept as soon as each is known, so a stopped
search goes on where it was.  Models go to a unique folder first and are renamed into place, so readers
never see a half-written model.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from proplens.operators.models import TuneResult
from proplens.session import delete_path, path_exists, rename


# One loaded copy of each stored model per process: loading again would keep
# several copies of the same trees on the driver.
_LOADED: dict[str, TuneResult] = {}


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, key: str) -> str:
        return f"{self.root}/{key}"

    def load(self, key: str) -> TuneResult | None:
        d = self._dir(key)
        if d in _LOADED:
            return _LOADED[d]
        if not path_exists(self.spark, d + "/_DONE"):
            return None
        meta = json.loads(self.spark.read.text(d + "/meta.json").first()[0])
        model = PipelineModel.load(d + "/model")
        result = TuneResult(model=model, depths=meta["depths"], mean_r2=meta["mean_r2"], best_depth=meta["best_depth"])
        _LOADED[d] = result
        return result

    def scores(self, key: str) -> dict[tuple[int, int], float]:
        """R-squared by (fold, depth), as far as a search under ``key`` has come."""
        path = f"{self.root}/scores/{key}"
        if not path_exists(self.spark, path):
            return {}
        rows = self.spark.read.schema("fold int, depth int, r2 double").option("recursiveFileLookup", "true").json(path)
        return {(r.fold, r.depth): r.r2 for r in rows.dropna().collect()}

    def save_score(self, key: str, fold: int, depth: int, r2: float) -> None:
        row = self.spark.createDataFrame([(fold, depth, r2)], "fold int, depth int, r2 double")
        row.coalesce(1).write.mode("overwrite").json(f"{self.root}/scores/{key}/{fold}-{depth}")

    def save(self, key: str, result: TuneResult) -> None:
        tmp = f"{self.root}/.tmp-{uuid.uuid4().hex}"
        result.model.write().save(tmp + "/model")
        meta = {"depths": result.depths, "mean_r2": result.mean_r2, "best_depth": result.best_depth}
        self.spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(tmp + "/meta.json")
        self.spark.createDataFrame([("ok",)], "value string").coalesce(1).write.text(tmp + "/_DONE")
        _LOADED[self._dir(key)] = result
        if path_exists(self.spark, self._dir(key)) or not rename(self.spark, tmp, self._dir(key)):
            # Another run stored the same key first; its model is equivalent,
            # so the copy this run wrote is removed.
            delete_path(self.spark, tmp)
