"""Toxicity by two Kneser-Ney language models that share their backoff.

Words are spelled by models over eight-byte sequences within a word, so an unseen
form of a known insult is still recognised.  The toxic and the ordinary model each
count sequences in labelled documents.  What neither has seen often is smoothed by
the same lower orders, whose Kneser-Ney counts (in how many different longer
sequences does a shorter one occur?) come from every document of the corpus.

A text is judged by the difference of both log-likelihoods for each of its words:
over all words, and over those that one model finds clearly likelier, which a few
insults in a long ordinary text raise too.  A logistic curve makes that a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proplens.llm.fitting import Logistic, labelled_sample, lookup
from proplens.llm.tables import stored
from proplens.llm.words import ALPHANUMERIC, LOWER, Words, words

MOST_LABELLED = 60_000
THRESHOLD = 0.7
SHARED_DISCOUNT = 0.75
DISCOUNT = 3  # of labelled counts: what occurs up to three times is left to the shared backoff
ORDER = 8
MARGINS = (2, 4)  # words count as clearly toxic from these log-likelihood ratios on


def _spelled(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of each word's distinct form, eight-byte sequences of all forms, the form of each sequence)."""
    _, first, form = np.unique(part.hash, return_index=True, return_inverse=True)
    start, length = part.start[first], part.end[first] - part.start[first]
    padded = length + ORDER  # seven zeros before a form and an end mark after it
    at = np.cumsum(padded) - padded
    line = np.zeros(int(padded.sum()) if len(padded) else 0, dtype=np.uint64)
    inner = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    line[np.repeat(at + ORDER - 1, length) + inner] = LOWER[part.data[np.repeat(start, length) + inner]]
    line[at + padded - 1] = 1
    grams = np.zeros(len(line), dtype=np.uint64)
    for back in range(ORDER):
        grams[back:] |= line[: len(line) - back] << np.uint64(8 * back)
    owner = np.repeat(np.arange(len(first)), padded)
    real = line > 0
    return form, grams[real], owner[real]


def _merge(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    grams, at = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
    return grams, *(np.bincount(at, np.concatenate([x[i] for x in found]), len(grams)) for i in (1, 2))


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = shared.value
        found = []
        for batch in batches:
            known = lookup(ids, labels, batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), -1)
            for part in words(batch.column(1), ALPHANUMERIC, LOWER):
                if not len(part.hash):
                    continue
                form, grams, owner = _spelled(part)
                of = np.repeat(known[part.row : part.row + part.texts], part.counts())
                seen = [np.bincount(form, of == label, int(form.max()) + 1)[owner] for label in (1, 0)]
                found.append(_merge([(grams, *seen)]))
                if len(found) >= 24:
                    found = [_merge(found)]
        if found:
            grams, toxic, ordinary = _merge(found)
            for i in range(0, len(grams), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[i : i + 50_000].astype(np.int64)) for x in (grams, toxic, ordinary)], ["gram", "toxic", "ordinary"])

    return count


def _spelling_counts(counts: DataFrame) -> DataFrame:
    """What tells the models apart: sequence, whether it is a context, and the log-likelihood ratio of the byte after it or its last.

    Both models share their backoff, so it cancels out wherever neither has a count above
    its discount.  What is left are the sequences with such a count, and for any other
    byte after one of their contexts the shares that the two discounts leave to the backoff.
    """
    middle = counts.groupBy(F.col("gram").bitwiseAND(0xFFFFFFFF).alias("middle")).agg(F.count("*").alias("n"))
    low = middle.groupBy(F.col("middle").bitwiseAND(0xFFFF).alias("low")).agg(F.count("*").alias("n_low"))
    # At most 256 sequences share all but their last byte, so these windows stay small.
    low = low.select("low", ((F.col("n_low") + 0.01) / (F.sum("n_low").over(Window.partitionBy(F.shiftrightunsigned("low", 8))) + 2.56)).alias("likely"))
    alike = Window.partitionBy(F.shiftrightunsigned("middle", 8))
    middle = middle.withColumn("total", F.sum("n").over(alike)).withColumn("left", SHARED_DISCOUNT * F.count("*").over(alike))

    context = F.shiftrightunsigned("gram", 8)
    seen = counts.where("toxic + ordinary > 0").withColumn("most", F.max(F.greatest("toxic", "ordinary")).over(Window.partitionBy(context)))
    for side in ("toxic", "ordinary"):
        total, left = (F.sum(x).over(Window.partitionBy(context)) for x in (F.col(side), F.least(side, F.lit(DISCOUNT))))
        seen = seen.withColumn(f"{side}_total", total).withColumn(f"{side}_left", F.when(total > 0, left / total).otherwise(1.0))
    seen = stored(seen.where(F.col("most") > DISCOUNT), "spelling")
    contexts = seen.select(context.alias("gram"), F.lit(True).alias("context"), F.log(F.col("toxic_left") / F.col("ordinary_left")).alias("ratio")).distinct()

    own = seen.where(F.greatest("toxic", "ordinary") > DISCOUNT).withColumn("middle", F.col("gram").bitwiseAND(0xFFFFFFFF))
    own = own.join(middle, "middle").withColumn("low", F.col("middle").bitwiseAND(0xFFFF)).join(low, "low")
    shared = (F.col("n") - SHARED_DISCOUNT + F.col("left") * F.col("likely")) / F.col("total")
    toxic, ordinary = (F.greatest(F.col(side) - DISCOUNT, F.lit(0)) / F.greatest(f"{side}_total", F.lit(1)) + F.col(f"{side}_left") * shared for side in ("toxic", "ordinary"))
    return own.select("gram", F.lit(False).alias("context"), F.log(toxic / ordinary).alias("ratio")).unionByName(contexts)


class Spelling:
    """Log-likelihood ratio of a sequence's last byte: toxic against ordinary.

    Its size follows the text of the labelled documents, whose number is bounded.
    """

    def __init__(self, counts: DataFrame):
        got = _spelling_counts(counts).toArrow()
        grams, context, ratio = got["gram"].to_numpy().view(np.uint64), got["context"].to_numpy(), got["ratio"].to_numpy()
        self.own, self.contexts = (self._sorted(grams[x], ratio[x]) for x in (~context, context))

    @staticmethod
    def _sorted(grams: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(grams)
        return grams[order], ratio[order]

    def ratios(self, grams: np.ndarray) -> np.ndarray:
        other = lookup(*self.contexts, grams >> np.uint64(8), 0)
        return lookup(*self.own, grams, other)

    def features(self, column: pa.Array) -> np.ndarray:
        """What a text's score depends on, all in proportion to its length but for the last: the length."""
        result = np.zeros((len(column), 2 + 2 * len(MARGINS)))
        for part in words(column, ALPHANUMERIC, LOWER):
            if not len(part.hash):
                continue
            form, grams, owner = _spelled(part)
            each, text = np.bincount(owner, self.ratios(grams))[form], part.text_of_word()
            n, rows = np.maximum(part.counts(), 1), slice(part.row, part.row + part.texts)
            result[rows, 0] = np.bincount(text, each, part.texts) / n
            for i, margin in enumerate(MARGINS):
                clear = np.bincount(text, np.maximum(each - margin, 0), part.texts)
                result[rows, 1 + 2 * i] = clear / n
                result[rows, 2 + 2 * i] = clear / np.sqrt(n)
            result[rows, -1] = np.log1p(part.counts())
        return result


def _measurer(shared, known):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = known.value
        for batch in batches:
            label = lookup(ids, labels, batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), -1)
            keep = label >= 0
            if keep.any():
                found = shared.value.features(batch.column(1).filter(pa.array(keep)))
                yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array(label[keep].astype(np.int32))], ["features", "label"])

    return measure


class Toxicity:
    """A fitted scorer: both models and the curve, shared with the executors."""

    def __init__(self, spelling, curve: Logistic):
        self.spelling, self.curve = spelling, curve

    def __call__(self, column: pa.Array) -> np.ndarray:
        return self.curve(self.spelling.value.features(column))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_labelled: int = MOST_LABELLED) -> Toxicity:
    """Fit on all texts of ``docs`` and at most ``most_labelled`` rows of ``labels`` (doc_id and a 0/1 column)."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = context.broadcast(labelled_sample(labels, label, most_labelled))
    counted = texts.mapInArrow(_counter(known), "gram long, toxic long, ordinary long")
    counts = stored(counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "sequences")
    spelling = context.broadcast(Spelling(counts))
    measured = texts.mapInArrow(_measurer(spelling, known), "features array<double>, label int").toArrow()
    known.destroy()
    features = np.array(measured["features"].to_pylist()).reshape(-1, 2 + 2 * len(MARGINS))
    return Toxicity(spelling, Logistic(features, measured["label"].to_numpy()))


def toxicity_scores(docs: DataFrame, scorer: Toxicity) -> DataFrame:
    """doc_id, score (0 to 1, higher: more likely toxic) and predicted (1 from 0.7 on), one row per row of ``docs``.

    Null and empty texts get the score of a text without evidence.  Repeated rows
    score alike.  Only doc_id and text are read; a null doc_id stays null.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scorer(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, scorer: Toxicity) -> DataFrame:
    """``docs`` without the rows predicted toxic; all columns stay as they are."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch.column(at)) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
