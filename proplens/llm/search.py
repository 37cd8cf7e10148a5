"""Ranked word search over a corpus, with terms split among owners that items visit in turn.

Documents are read once into pages of some thousands, each with its own postings.  A
bundle of items goes through every page with a sparse score for each item and document
it has met.  At each stage it meets the postings of the terms that one owner holds and
adds their part; the last stage gives the best documents of the page.  Rare terms come
first, so scores stay sparse until the frequent ones are added, after which they are
not passed on.  All sums are of integers, so their order doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proplens.llm.tables import stored
from proplens.llm.words import ALPHANUMERIC, LOWER, words
from proplens.session import bounded_broadcast

BEST = 10
PAGE_DOCS = 8192
PAGE_BYTES = 1 << 25
BUNDLE = 128  # items, on average
# Each owner but the last holds the terms that at most one document in so many has, and no earlier owner holds.
OWNERS = (2000, 50)
FILTER_BITS = 24

PAGES = "page long, doc_ids array<long>, lengths array<long>, term long, places array<int>, times array<int>"
SCORES = "page long, bundle int, doc_ids array<long>, lengths array<long>, items array<int>, places array<int>, scores array<long>"
FOUND = "bundle int, item int, doc_id long, score long"
_NULL = np.iinfo(np.int64).min


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def _terms_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words(batch.column(1), ALPHANUMERIC, LOWER):
            rows = pa.array(part.row + part.text_of_word())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(part.hash.view(np.int64))], ["item_id", "term"])


def _bundled(items: DataFrame) -> DataFrame:
    """item_id, its different terms, and its place in a bundle."""
    terms = items.select("item_id", F.col("text").cast("string")).mapInArrow(_terms_of_items, f"item_id {items.schema['item_id'].dataType.simpleString()}, term long")
    items = stored(terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")), "search-items")
    bundles = 1 + items.count() // BUNDLE
    items = items.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int"))
    return stored(items.withColumn("item", F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1), "search-bundles")


def _filter(terms: DataFrame) -> np.ndarray:
    """One bit for each value of a term's highest ``FILTER_BITS`` bits: 2 MB, however many terms there are."""
    bit = F.shiftrightunsigned("term", 64 - FILTER_BITS) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    for bucket, bits in parts.collect():
        found[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


def _pager(wanted):
    def page(number: int, ids: list, lengths: list, terms: list, texts: list) -> Iterator[pa.RecordBatch]:
        """A page's documents, then its postings: each term with the places and numbers of times it occurs."""
        number += TaskContext.get().partitionId() << 32
        one = np.array([sum(map(len, ids))])
        none = pa.nulls(1, pa.list_(pa.int32()))
        head = [pa.array([number]), _lists(np.concatenate(ids), one), _lists(np.concatenate(lengths), one), pa.nulls(1, pa.int64()), none, none]
        names = ["page", "doc_ids", "lengths", "term", "places", "times"]
        yield pa.RecordBatch.from_arrays(head, names)
        term, form = np.unique(np.concatenate(terms), return_inverse=True)
        if len(term):
            pairs, times = np.unique(form.astype(np.uint64) << np.uint64(32) | np.concatenate(texts), return_counts=True)
            ends = np.searchsorted(pairs, np.arange(1, len(term) + 1, dtype=np.uint64) << np.uint64(32))
            none = pa.nulls(len(term), pa.list_(pa.int64()))
            own = [_lists((pairs & np.uint64(0xFFFFFFFF)).astype(np.int32), ends), _lists(times.astype(np.int32), ends)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(term), number)), none, none, pa.array(term.view(np.int64)), *own], names)

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        number, held, size, parts = 0, 0, 0, ([], [], [], [])
        for batch in batches:
            ids = batch.column(0).fill_null(_NULL).to_numpy(zero_copy_only=False)
            for part in words(batch.column(1), ALPHANUMERIC, LOWER):
                bit = part.hash >> np.uint64(64 - FILTER_BITS)
                known = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).view(bool)
                own = ids[part.row : part.row + part.texts], part.counts(), part.hash[known], (part.text_of_word()[known] + held).astype(np.uint64)
                for all_, new in zip(parts, own):
                    all_.append(new)
                held, size = held + part.texts, size + len(part.data)
                if held >= PAGE_DOCS or size >= PAGE_BYTES:
                    yield from page(number, *parts)
                    number, held, size, parts = number + 1, 0, 0, ([], [], [], [])
        if held:
            yield from page(number, *parts)

    return pages


def _add(scores: np.ndarray, lengths: np.ndarray, postings: pa.Table, n_docs: int, n_terms: int) -> None:
    """Add what the postings' terms give each document to the scores of the items that have them."""
    bulk = 10 + 90 * lengths * n_docs // n_terms
    for batch in postings.to_batches():
        weights = batch["weight"].to_numpy()
        for weight, items, places, times in zip(weights, batch["items"], batch["places"], batch["times"]):
            places, times = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
            part = weight * (1_000_000_000 * times // (1000 * times + 8 * bulk[places]))
            scores[items.values.to_numpy()[:, None], places] += part


def _stage(n_docs: int, n_terms: int, best: int | None):
    """The work of an owner on one page and bundle; with ``best``, the last one, which gives the best documents only."""

    def visit(state: pa.Table, postings: pa.Table) -> pa.Table:
        row = state.slice(0, 1).combine_chunks()
        ids, lengths, items, places, known = (row[c][0].values.to_numpy() for c in ("doc_ids", "lengths", "items", "places", "scores"))
        most = max([0, *items[-1:], *(int(x.values.to_numpy().max()) for x in postings["items"])])
        scores = np.zeros((most + 1, len(ids)), dtype=np.int64)
        scores[items, places] = known
        _add(scores, lengths, postings, n_docs, n_terms)
        if best is None:
            items, places = np.nonzero(scores)
            one = lambda values: _lists(values, np.array([len(values)]))
            columns = [one(items.astype(np.int32)), one(places.astype(np.int32)), one(scores[items, places])]
            return pa.table([row["page"], row["bundle"], row["doc_ids"], row["lengths"], *columns], [c.split()[0] for c in SCORES.split(", ")])
        found = []
        for item, own in enumerate(scores):
            least = np.partition(own, -best)[-best] if len(own) > best else 0
            at = np.flatnonzero(own >= max(least, 1))
            at = at[np.lexsort((ids[at], -own[at]))][:best]
            found.append((np.full(len(at), item), ids[at], own[at]))
        items, ids, scores = (np.concatenate(x) for x in zip(*found))
        return pa.table([pa.array(np.full(len(items), row["bundle"][0].as_py()), pa.int32()), pa.array(items, pa.int32()), pa.array(ids, mask=ids == _NULL), pa.array(scores)], ["bundle", "item", "doc_id", "score"])

    return visit


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents for the words of each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Documents with a rare term, or with many occurrences of one for their length, score
    higher.  Equal scores come in the order of doc_id; only scores above 0 are listed.

    Null and empty texts have no terms: such documents are never found and don't count,
    and such items find nothing.  Rows of items that share an item_id, or have none, are
    one item.  Repeated documents are ranked one after another; a null doc_id comes
    first among equal scores.  Other columns are ignored.
    """
    spark = docs.sparkSession
    bundled = _bundled(items)
    wanted = spark.sparkContext.broadcast(_filter(bundled.select(F.explode("terms").alias("term"))))
    pages = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pager(wanted), PAGES), "search-pages")
    heads, postings = pages.where("term is null"), pages.where("term is not null").select("page", "term", "places", "times")
    held = heads.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("n").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()

    known = postings.groupBy("term").agg(F.sum(F.size("places")).alias("n"))
    terms = bundled.select("bundle", "item", F.explode("terms").alias("term")).groupBy("bundle", "term").agg(F.collect_list("item").alias("items"))
    weight = F.floor(1000 * F.ln((2.0 * held.docs + 2) / (2.0 * F.col("n") + 1)))
    owner = sum((F.col("n") * rarity > held.docs).cast("int") for rarity in OWNERS)
    terms = stored(terms.join(known, "term").select("bundle", "term", "items", weight.alias("weight"), owner.alias("owner")), "search-terms")

    bundles = F.array(*map(F.lit, sorted(r[0] for r in bundled.select("bundle").distinct().collect()))).cast("array<int>")
    none = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("items", "int"), ("places", "int"), ("scores", "long"))]
    state = heads.select(F.col("page").alias("page"), F.explode(bundles).alias("bundle"), "doc_ids", "lengths", *none)
    for stage in range(len(OWNERS) + 1):
        last = stage == len(OWNERS)
        own = postings.join(bounded_broadcast(terms.where(F.col("owner") == stage).drop("owner")), "term")
        meet = state.groupBy("page", "bundle").cogroup(own.groupBy("page", "bundle"))
        state = meet.applyInArrow(_stage(held.docs, held.terms, best if last else None), FOUND if last else SCORES)

    order = Window.partitionBy("bundle", "item").orderBy(F.desc("score"), "doc_id")
    ranked = state.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(bundled.select("bundle", "item", "item_id"), ["bundle", "item"]).select("item_id", "rank", "doc_id", "score")
