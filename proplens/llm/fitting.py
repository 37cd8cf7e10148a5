"""Small fits on bounded samples: labelled rows to take, and a logistic curve."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for rows whose id, as text, falls into the given of ``folds`` equal parts."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % folds == fold


def labelled_sample(labels: DataFrame, label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and 0/1 labels of at most ``most`` labelled documents, taken by hash of their id.

    Null ids, null labels and ids whose rows disagree are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    agreed = known.agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low = high")
    rows = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "low").toArrow()
    order = np.argsort(rows["doc_id"].to_numpy())
    return rows["doc_id"].to_numpy()[order], rows["low"].to_numpy()[order].astype(np.int8)


def lookup(ids: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float | np.ndarray) -> np.ndarray:
    """The value of each wanted id, or ``default``; ``ids`` ascend."""
    if not len(ids):
        return np.full(len(wanted), default, dtype=values.dtype)
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return np.where(ids[at] == wanted, values[at], default)


class Logistic:
    """A logistic curve over a few features, with a light ridge; a constant where there is only one class."""

    def __init__(self, features: np.ndarray, label: np.ndarray, ridge: float = 1e-3):
        self.mean = features.mean(axis=0) if len(features) else np.zeros(features.shape[1])
        self.scale = features.std(axis=0) + 1e-9 if len(features) else np.ones(features.shape[1])
        x = np.column_stack([(features - self.mean) / self.scale, np.ones(len(features))])
        self.weights = np.zeros(x.shape[1])
        share = (label.sum() + 0.5) / (len(label) + 1)
        self.weights[-1] = np.log(share / (1 - share))
        if 0 < label.sum() < len(label):
            keep = np.full(x.shape[1], ridge * len(x) ** 0.5)
            keep[-1] = 1e-6
            for _ in range(50):
                p = self._sigmoid(x @ self.weights)
                slope = x.T @ (p - label) + keep * self.weights
                curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep + 1e-6)
                step = np.linalg.solve(curve, slope)
                self.weights -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
                if np.abs(step).max() < 1e-8:
                    break

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -500, 500)))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self._sigmoid((features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1])
