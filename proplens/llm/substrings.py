"""Removing passages that an earlier document already has, by doubling.

Phrases of ``SEED`` words are looked up in the whole corpus first.  Only where two of
them that repeat adjoin is the run of about twice their length looked up, and so on
until ``WINDOW`` words are reached or no candidates are left.  Most text is in one
place only and drops out at the first length, which needs four bytes a phrase.

Documents travel in pages of about two megabytes, compressed.  A lookup sends, for each
page and each range of hashes, one sorted list of the page's different phrases, and
gets back one bit for each: so a phrase that a third of all documents share counts
once a page, and the answers are small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.llm.tables import stored
from proplens.llm.words import AS_IS, NOT_SPACE, SLICE_BYTES, Words, phrases, slices, words

WINDOW = 13
SEED = 7
PAGE_BYTES = SLICE_BYTES
RANGE_BYTES = 1 << 23  # of text for each range of hashes, so a lookup task has a bounded share of the corpus

PAGES = "page long, doc_ids array<long>, ends array<long>, texts binary"
ASKED = "part int, page long, hashes binary, docs binary"
ANSWERED = "page long, part int, bits binary"


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = 0
    for batch in batches:
        ids = batch.column(0).fill_null(np.iinfo(np.int64).min)
        for row, data, offsets in slices(batch.column(1), PAGE_BYTES):
            own = ids.slice(row, len(offsets) - 1).to_pylist()
            texts = pa.compress(data.tobytes(), codec="zstd", asbytes=True)
            columns = [[(TaskContext.get().partitionId() << 32) + n], [own], [offsets[1:].tolist()], [texts]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary()])], ["page", "doc_ids", "ends", "texts"])
            n += 1


class _Page:
    """A page's words, and its runs of words that may repeat."""

    def __init__(self, ids, ends, texts, parts: int):
        self.ids, self.parts = ids.values.to_numpy(), parts
        offsets = np.concatenate([[0], ends.values.to_numpy()]).astype(np.int32)
        body = pa.decompress(texts.as_py(), decompressed_size=int(offsets[-1]), codec="zstd") if offsets[-1] else pa.py_buffer(b"")
        column = pa.Array.from_buffers(pa.binary(), len(self.ids), [None, pa.py_buffer(offsets), body]).view(pa.string())
        self.words: Words = next(words_of_page(column))
        self.text = self.words.text_of_word()

    def runs(self, length: int, among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the page's runs of ``length`` words, only ``among`` some starts."""
        found, at = phrases(self.words, length)
        if among is not None:
            keep = np.isin(at, among, assume_unique=True)
            found, at = found[keep], at[keep]
        return found, at

    def part(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(40)) % np.uint64(self.parts)

    def distinct(self, length: int, among: np.ndarray | None):
        """Different runs by part and hash; of each the smallest document and whether the page has it twice.  Then each start's run."""
        found, at = self.runs(length, among)
        if length < WINDOW:
            found = found & np.uint64(0xFFFFFFFF) | self.part(found) << np.uint64(32)
            order, first, run = np.unique(found, return_index=True, return_inverse=True)
            part = order >> np.uint64(32)
        else:
            order, first, run = np.unique(found, return_index=True, return_inverse=True)
            part = self.part(order)
            by = np.lexsort((order, part))
            place = np.empty_like(by)
            place[by] = np.arange(len(by))
            order, run, part = order[by], place[run], part[by]
        least = np.full(len(order), np.iinfo(np.int64).max)
        doc = self.ids[self.text[at]]
        np.minimum.at(least, run, doc)
        return order, part, least, np.bincount(run, minlength=len(order)) > 1, run, at

    def repeated(self, answers: dict[int, list]) -> tuple[np.ndarray | None, np.ndarray]:
        """Starts of the runs that all lengths looked up so far have found again, and of those the ones in a smaller document."""
        among, removed = None, np.zeros(0, dtype=np.int64)
        for length in sorted(answers):
            _, part, least, twice, run, at = self.distinct(length, among)
            bits = np.zeros(len(part), dtype=bool)
            starts = np.searchsorted(part, np.arange(self.parts + 1))
            for p, packed in answers[length]:
                a, b = starts[p], starts[p + 1]
                bits[a:b] = np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=b - a)
            if length == WINDOW:
                removed = at[bits[run] | (least[run] < self.ids[self.text[at]])]
            else:
                among = at[(bits | twice)[run]]
                step = _longer(length) - length
                among = among[np.isin(among + step, among, assume_unique=True)]
        return among, removed


def words_of_page(column: pa.Array) -> Iterator[Words]:
    return words(column, NOT_SPACE, AS_IS, most=1 << 40)


def _longer(length: int) -> int:
    return min(2 * length, WINDOW)


def _smallest(values: np.ndarray) -> bytes:
    """Document ids as their distance from the smallest, in as few bytes as hold it."""
    low = int(values.min())
    span = int(values.max()) - low
    kind = next(k for k in (np.uint16, np.uint32, np.uint64) if span <= np.iinfo(k).max)
    return np.int64(low).tobytes() + (values - low).astype(kind).tobytes()


def _ids(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, np.int64, 1) + np.frombuffer(packed, f"<u{(len(packed) - 8) // n}", n, 8).astype(np.int64)


def _asker(length: int, parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, ids, ends, texts, answers in zip(*batch.columns):
                own = _Page(ids, ends, texts, parts)
                among, _ = own.repeated(_by_length(answers.as_py()))
                order, part, least, _, _, _ = own.distinct(length, among)
                starts = np.searchsorted(part, np.arange(parts + 1))
                rows = [(p, a, b) for p, (a, b) in enumerate(zip(starts, starts[1:])) if a < b]
                kind = np.uint32 if length < WINDOW else np.uint64
                hashes = [order[a:b].astype(kind).tobytes() for _, a, b in rows]
                docs = [_smallest(least[a:b]) if length == WINDOW else None for _, a, b in rows]
                columns = [pa.array([p for p, _, _ in rows], pa.int32()), pa.array([page.as_py()] * len(rows), pa.int64()), pa.array(hashes, pa.binary()), pa.array(docs, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "page", "hashes", "docs"])

    return ask


def _answerer(length: int):
    def answer(asked: pa.Table) -> pa.Table:
        kind = np.uint32 if length < WINDOW else np.uint64
        lists = [np.frombuffer(x, dtype=kind) for x in asked["hashes"].to_pylist()]
        every, run = np.unique(np.concatenate(lists), return_inverse=True)
        if length < WINDOW:
            known = np.bincount(run)[run] > 1
        else:
            docs = np.concatenate([_ids(x, len(h)) for x, h in zip(asked["docs"].to_pylist(), lists)])
            least = np.full(len(every), np.iinfo(np.int64).max)
            np.minimum.at(least, run, docs)
            known = least[run] < docs
        ends = np.cumsum([len(x) for x in lists])
        bits = [np.packbits(x).tobytes() for x in np.split(known, ends[:-1])]
        return pa.table({"page": asked["page"], "part": asked["part"], "bits": pa.array(bits, pa.binary())})

    return answer


def _by_length(answers: list[dict] | None) -> dict[int, list]:
    found: dict[int, list] = {}
    for a in answers or ():
        found.setdefault(a["length"], []).append((a["part"], a["bits"]))
    return found


def _reporter(parts: int, lengths: list[int]):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, ends, texts, answers in zip(*batch.columns):
                page = _Page(ids, ends, texts, parts)
                known = _by_length(answers.as_py())
                removed = page.repeated({n: known.get(n, []) for n in lengths})[1]
                w = page.words
                cover = np.zeros(len(w.hash) + 1, dtype=np.int64)
                np.add.at(cover, removed, 1)
                np.subtract.at(cover, np.minimum(removed + WINDOW, len(w.hash)), 1)
                gone = np.cumsum(cover)[:-1] > 0
                body, texts, counts = w.data.tobytes(), [], []
                for a, b in zip(w.first, w.first[1:]):
                    keep = np.flatnonzero(~gone[a:b]) + a
                    counts.append(b - a - len(keep))
                    texts.append(b" ".join([body[i:j] for i, j in zip(w.start[keep].tolist(), w.end[keep].tolist())]))
                own = pa.array(page.ids, mask=page.ids == np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_arrays([own, pa.array(w.counts()), pa.array(counts, pa.int64()), pa.array(texts, pa.binary()).view(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return report


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and kept_text.

    Words are cut at white space and compared as they are.  A word is removed if any
    run of 13 words around it also stands in a document with a smaller doc_id; runs
    are judged on the texts given, not on what is left of them.  ``kept_text`` has the
    other words, joined by single spaces.

    Null and empty texts have no words, and an empty text is kept of them.  Rows that repeat a doc_id don't remove each
    other's text.  A null doc_id counts as the smallest.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    pages = stored(texts.mapInArrow(_pages, PAGES), "pages")
    none = F.lit(None).cast("array<struct<length int, part int, bits binary>>")
    known, answers, length, lengths = pages.withColumn("answers", none), None, SEED, []
    while True:
        lengths.append(length)
        asked = known.mapInArrow(_asker(length, parts), ASKED)
        new = stored(asked.groupBy("part").applyInArrow(_answerer(length), ANSWERED), "answers").withColumn("length", F.lit(length))
        answers = new if answers is None else answers.unionByName(new)
        by_page = answers.groupBy("page").agg(F.collect_list(F.struct("length", "part", "bits")).alias("answers"))
        known = pages.join(by_page, "page", "left").select(*pages.columns, "answers")
        if length == WINDOW or new.isEmpty():
            break
        length = _longer(length)
    return known.mapInArrow(_reporter(parts, lengths), "doc_id long, n_words long, n_removed long, kept_text string")
