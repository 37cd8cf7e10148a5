"""Text quality learned from trusted documents and unlabelled ones.

Good documents are labelled; bad ones are only known to be somewhere among the rest.
With the share of good ones (the class prior), the risk of a classifier on bad ones is
its risk on all documents less the good ones' part.  A flexible model can push that
difference below zero by memorising; the non-negative estimate stops at zero and then
steps back.  The classifier is a small network over what a text looks like: its
characters, words and repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.llm.fitting import Logistic, labelled_sample, lookup
from proplens.llm.words import AS_IS, NOT_SPACE, mix, phrases, words

MOST_LABELLED = 30_000
MOST_UNLABELLED = 30_000
THRESHOLD = 0.7
HIDDEN = 24
STEPS = 3000

_KINDS = np.full(256, 10)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".,", b"!?", b"|", b"#$%&*@^~=+_\\/", b"<>[]{}"]):
    _KINDS[list(_bytes)] = _kind
_KINDS[0x80:] = 11
N_KINDS = 12
N_FEATURES = N_KINDS + 9


def _distinct(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Different hashes of each text."""
    own = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    return np.bincount(text[np.unique(own, return_index=True)[1]], minlength=texts)


def features(column: pa.Array) -> np.ndarray:
    """What each text looks like, in numbers that don't depend on its language or topic."""
    result = np.zeros((len(column), N_FEATURES))
    for part in words(column, NOT_SPACE, AS_IS):
        n, rows, text = part.texts, slice(part.row, part.row + part.texts), part.text_of_word()
        size, count = np.diff(part.offsets), part.counts()
        kinds = np.bincount(np.repeat(np.arange(n) * N_KINDS, size) + _KINDS[part.data], minlength=n * N_KINDS).reshape(n, N_KINDS)
        some = np.maximum(count, 1)
        result[rows, :N_KINDS] = kinds / np.maximum(size, 1)[:, None]
        shape = [np.log1p(count), (size - kinds[:, 3]) / some, kinds[:, 4] / some, _distinct(text, part.hash, n) / some]
        for length in (2, 5):
            found, at = phrases(part, length)
            shape.append(1 - _distinct(text[at], found, n) / np.maximum(np.bincount(text[at], minlength=n), 1))
        again = np.flatnonzero((part.hash[1:] == part.hash[:-1]) & (text[1:] == text[:-1]))
        capital = (part.data[part.start] >= 0x41) & (part.data[part.start] <= 0x5A)
        shape += [np.bincount(text[again], minlength=n) / some, np.bincount(text, capital, n) / some, count == 0]
        result[rows, N_KINDS:] = np.stack(shape, axis=1)
    return result


class Network:
    """One hidden layer, fitted by the non-negative risk with the sigmoid loss."""

    def __init__(self, good: np.ndarray, every: np.ndarray, prior: float, seed: int = 0):
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-3
        rng = np.random.default_rng(seed)
        self.layers = [rng.standard_normal((every.shape[1], HIDDEN)) / every.shape[1] ** 0.5, np.zeros(HIDDEN), rng.standard_normal(HIDDEN) / HIDDEN**0.5, np.zeros(1)]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.layers]
        good, every = self._scaled(good), self._scaled(every)
        for step in range(1, STEPS + 1):
            p, u = good[rng.integers(len(good), size=512)], every[rng.integers(len(every), size=1024)]
            hidden, out = self._forward(np.concatenate([p, u]))
            loss = 1 / (1 + np.exp(np.clip(out, -50, 50)))  # of calling it good; the loss of calling it bad is 1 less this
            slope = -loss * (1 - loss)
            bad_risk = (1 - loss[512:]).mean() - prior * (1 - loss[:512]).mean()
            as_bad = np.concatenate([prior * slope[:512] / 512, -slope[512:] / 1024])
            if bad_risk >= 0:
                as_bad[:512] += prior * slope[:512] / 512
            else:
                as_bad = -as_bad
            self._step(np.concatenate([p, u]), hidden, as_bad, moments, step)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.layers[0] + self.layers[1])
        return hidden, hidden @ self.layers[2] + self.layers[3]

    def _step(self, x: np.ndarray, hidden: np.ndarray, slope: np.ndarray, moments: list, step: int, rate: float = 3e-3) -> None:
        inner = slope[:, None] * self.layers[2] * (1 - hidden**2)
        for w, g, (m, v) in zip(self.layers, [x.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)], moments):
            g = g + 1e-5 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._forward(self._scaled(x))[1]


class Quality:
    """A fitted scorer."""

    def __init__(self, network: Network | None, curve: Logistic):
        self.network, self.curve = network, curve

    def __call__(self, column: pa.Array) -> np.ndarray:
        return self.curve(self._evidence(features(column)))

    def _evidence(self, x: np.ndarray) -> np.ndarray:
        return self.network(x)[:, None] if self.network else np.zeros((len(x), 1))


def _sampler(known, share: float):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = known.value
        for batch in batches:
            doc = batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
            label = lookup(ids, labels, doc, -1)
            drawn = mix(doc.astype(np.uint64) + np.uint64(99)) < np.uint64(min(share, 1) * (2**64 - 2**12))
            keep = (label >= 0) | drawn
            if keep.any():
                found = features(batch.column(1).filter(pa.array(keep)))
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64())), pa.array(label[keep].astype(np.int32)), pa.array(drawn[keep])], ["features", "label", "drawn"])

    return sample


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_labelled: int = MOST_LABELLED, most_unlabelled: int = MOST_UNLABELLED) -> Quality:
    """Fit on at most so many labelled documents and, whatever their label, about so many of all.

    The class prior is the share of good ones among labelled documents.  Bad documents'
    labels serve only for that share and for the curve that makes the network's output
    a probability.
    """
    context = docs.sparkSession.sparkContext
    ids, known = labelled_sample(labels, label, most_labelled)
    share = most_unlabelled / max(docs.count(), 1)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    got = texts.mapInArrow(_sampler(context.broadcast((ids, known)), share), "features array<double>, label int, drawn boolean").toArrow()
    x = got["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES) if got.num_rows else np.zeros((0, N_FEATURES))
    y, drawn = got["label"].to_numpy(), got["drawn"].to_numpy()
    network = None
    if (y == 1).any() and drawn.any():
        network = Network(x[y == 1], x[drawn], float((y == 1).sum() / (y >= 0).sum()))
    fitted = Quality(network, None)
    fitted.curve = Logistic(fitted._evidence(x[y >= 0]), y[y >= 0])
    return fitted


def quality_scores(docs: DataFrame, scorer: Quality) -> DataFrame:
    """doc_id, score (0 to 1, higher: more likely good) and predicted (1 from 0.7 on), one row per row of ``docs``.

    Null and empty texts are scored as texts without words.  Repeated rows score
    alike.  Only doc_id and text are read; a null doc_id stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double, predicted int")
