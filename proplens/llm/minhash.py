"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct five-word shingles.  Documents with the
same set form one class, and everything after that works on classes, so exact
copies cost nothing however many there are.

Each tree of the forest keeps the classes sorted by its own sequence of MinHash
values.  Classes that agree on a tree's first ``ROOT`` values share a region;
within a region, the sort puts those with the longest common prefix next to each
other.  Regions are read in runs of at most ``RUN`` neighbours: a small region is
one run at the root's depth, a crowded one is cut where prefixes are longer, so
the depth adapts to how crowded a region is.  Within a run, 1-bit MinHash
sketches estimate all similarities with one matrix product.

Linking goes in two passes.  The first keeps, for every class, its link to the
most central neighbour and the one to its nearest neighbour.  They are confirmed
on the full shingle sets and joined to components.  The second pass takes what can
still join two components: the classes of a run that have a candidate in another
component are compared in full, as one group.  A product of the group's shingle table
with itself counts what all its pairs share, so no pairs are listed, however many
members of a large group are almost similar enough.

A region of more than ``RUN`` classes, such as thousands of texts on one template, is
too crowded for runs to bring all its pairs together.  There the second pass looks
shingles up instead.  With all shingles in one order, rare ones first, the first one
that two similar sets share stands in the first seventh of the smaller set and in the
first quarter of the larger.  So classes are compared if they share a shingle there,
which a template's own shingles, being frequent, seldom are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proplens.llm.graph import connected_components
from proplens.llm.tables import stored
from proplens.llm.words import LOWER, NOT_SPACE, phrases, words

SHINGLE = 5
TREES = 24
ROOT = 3  # values that a region shares: a pair of similarity 0.75 meets in one of 24 trees but for 2 in a million
DEEPER = 8  # further values that order a region
BITS = 512  # of a sketch; its estimate has a standard error of 0.03 at a similarity of 0.75
LEAST_ESTIMATE = 0.6  # pairs estimated below are not confirmed: of those at 0.75, fewer than one in a million
RUN = 1024
CELL = RUN // 2  # classes with a common shingle are compared in blocks of about so many
RANKS = 1 << 18  # counters that put shingles in order; sharing one costs time only
GROUP_SHINGLES = 1 << 20  # a group compared in full has twice as many at most, or two texts
FILTER_BITS = 1 << 26  # 8 MB; the more ids are wanted, the more other texts pass it
NUMERATOR, DENOMINATOR = 75, 100

_rng = np.random.default_rng(20250101)
_FACTORS = (_rng.integers(0, 1 << 32, BITS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _rng.integers(0, 1 << 32, BITS, dtype=np.uint64).astype(np.uint32)
_BIT = np.uint32(0x9E3779B1)

SIGNATURES = "doc_id long, n_shingles long, node long, regions array<long>, orders array<long>, sketch binary"


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``BITS`` hash functions over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BITS, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 256):
        part = short[None, i : i + 256] * _FACTORS[:, None]
        part += _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text in order."""
    for part in words(column, NOT_SPACE, LOWER):
        found, at = phrases(part, SHINGLE)
        bounds = np.searchsorted(at, part.first)
        short = {int(i): n for i, n in enumerate(part.counts()) if 0 < n < SHINGLE}
        for i in range(part.texts):
            if i in short:
                whole = part.hash[part.first[i] : part.first[i + 1]]
                total = np.uint64(short[i])
                for h in whole:
                    total = np.bitwise_xor(np.multiply(total, np.uint64(0xC2B2AE3D27D4EB4F)), h)
                yield np.array([total], dtype=np.uint64)
            else:
                yield np.unique(found[bounds[i] : bounds[i + 1]])


@np.errstate(over="ignore")
def _node(shingles: np.ndarray) -> int:
    """One number for a whole set: the id of its class."""
    return int(np.bitwise_xor.reduce(shingles * np.uint64(0xFF51AFD7ED558CCD)) + shingles.sum(dtype=np.uint64)) & 0x7FFFFFFFFFFFFFFF


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = _rng_weights()
    with np.errstate(over="ignore"):
        for batch in batches:
            ids = batch.column(0)
            size, nodes, trees, sketches = [], [], [], []
            for s in _shingle_sets(batch.column(1)):
                size.append(len(s))
                if not len(s):
                    nodes.append(None)
                    trees.append(None)
                    sketches.append(None)
                    continue
                least = _signature(s)
                nodes.append(_node(s))
                trees.append(least[: TREES * (ROOT + DEEPER)].reshape(TREES, -1))
                sketches.append(np.packbits((least * _BIT) >> np.uint32(31) != 0).tobytes())
            regions, orders = [], []
            for t in trees:
                if t is None:
                    regions.append(None)
                    orders.append(None)
                else:
                    regions.append(((t[:, :ROOT].astype(np.uint64) + np.uint64(1)) * weights).sum(axis=1).view(np.int64))
                    orders.append((((t[:, ROOT:] * _BIT) >> np.uint32(24)).astype(np.uint8)).view(">i8")[:, 0].astype(np.int64))
            longs = pa.list_(pa.int64())
            columns = [ids.cast(pa.int64()), pa.array(size, pa.int64()), pa.array(nodes, pa.int64()), pa.array(regions, longs), pa.array(orders, longs), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "regions", "orders", "sketch"])


def _rng_weights() -> np.ndarray:
    """Odd numbers that turn a tree's root values into one region id, other ones for each tree."""
    return np.random.default_rng(7).integers(0, 1 << 63, (TREES, ROOT), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_signatures, SIGNATURES)


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbours of one region, at most ``most`` at a time; a cut region's last run keeps half of the run before."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        new.append(np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=np.uint8).reshape(-1, BITS // 8))
        held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        cuts = [0, *(np.flatnonzero(np.diff(held[0])) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield from _cut(held, a, b, most)
        held = [x[cuts[-1] :] for x in held]
        while len(held[0]) > 2 * most:
            yield tuple(x[:most] for x in held[1:])
            held = [x[most // 2 :] for x in held]
    if held is not None:
        yield from _cut(held, 0, len(held[0]), most)


def _cut(held: list[np.ndarray], a: int, b: int, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    while b - a > most:
        yield tuple(x[a : a + most] for x in held[1:])
        a += most // 2
    if b - a > 1:
        yield tuple(x[a:b] for x in held[1:])


def _estimates(size: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs; -1 where the sizes rule out a link."""
    signs = np.unpackbits(sketch, axis=1).astype(np.float32)
    signs *= 2
    signs -= 1
    found = signs @ signs.T
    found /= BITS
    found[DENOMINATOR * size[:, None] < NUMERATOR * size[None, :]] = -1
    found[DENOMINATOR * size[None, :] < NUMERATOR * size[:, None]] = -1
    np.fill_diagonal(found, -1)
    return found


def _pairs(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    x = np.stack([np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)])])
    x = np.unique(np.sort(x, axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(x[0]), pa.array(x[1])], ["a", "b"])


def _central_pairs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    a, b = [], []
    for node, _, size, sketch in _runs(batches, most):
        like = _estimates(size, sketch)
        near = like >= LEAST_ESTIMATE
        degree = near.sum(axis=1)
        linked = np.flatnonzero(degree)
        if not len(linked):
            continue
        centre = np.where(near[linked], degree[None, :] + like[linked], -1).argmax(axis=1)
        for to in (centre, like[linked].argmax(axis=1)):
            a.append(node[linked])
            b.append(node[to])
        if len(a) > 2000:
            yield _pairs(a, b)
            a, b = [], []
    yield _pairs(a, b)


def _open_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Classes of a region with candidates in other components, in groups of bounded size that together hold every such pair."""
    for node, component, size, sketch in _runs(batches, 1 << 62):
        if (component == component[0]).all():
            continue
        near = (_estimates(size, sketch) >= LEAST_ESTIMATE) & (component[:, None] != component[None, :])
        found = np.flatnonzero(near.any(axis=1))
        parts = np.split(found, np.flatnonzero(np.diff(np.cumsum(size[found]) // GROUP_SHINGLES)) + 1)
        for i, x in enumerate(parts):
            for y in parts[i:]:
                pairs = near[np.ix_(x, y)]
                if pairs.any():
                    members = np.union1d(x[pairs.any(axis=1)], y[pairs.any(axis=0)])
                    number = _node(node[members].astype(np.uint64))  # the same for the same members in another tree
                    columns = np.full(len(members), number), node[members], component[members]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "node", "component"])


def _sorted_regions(rows: DataFrame) -> DataFrame:
    """Rows of a region next to each other, in the tree's order; a crowded region may span partitions."""
    return rows.repartitionByRange("region", "order").sortWithinPartitions("region", "order").select("region", "node", "component", "n_shingles", "sketch")


def _whole_regions(rows: DataFrame) -> DataFrame:
    """Rows of a region next to each other in one partition, for regions of bounded size."""
    return rows.repartition("region").sortWithinPartitions("region").select("region", "node", "component", "n_shingles", "sketch")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            nodes, sets = [], []
            for s in _shingle_sets(batch.column(0)):
                if len(s):
                    nodes.append(_node(s))
                    sets.append(s.tobytes())
                if len(sets) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])
                    nodes, sets = [], []
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(DENOMINATOR * both >= NUMERATOR * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(group: pa.Table) -> pa.Table:
    """Links that join a group's components: each member with the first one it can reach, if that is in another component."""
    node, component = group["node"].to_numpy(), group["component"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group["shingles"]]
    size = np.array([len(x) for x in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[shingle] > 1
    shingle, member = (np.cumsum(times > 1) - 1)[shingle[common]], np.repeat(np.arange(len(sets)), size)[common]
    order = np.argsort(shingle)
    shingle, member = shingle[order], member[order]
    both = np.zeros((len(sets), len(sets)))
    for first in range(0, int((times > 1).sum()), 4096):
        a, b = np.searchsorted(shingle, (first, first + 4096))
        table = np.zeros((len(sets), 4096), dtype=np.float32)
        table[member[a:b], shingle[a:b] - first] = 1
        both += table @ table.T
    linked = DENOMINATOR * both >= NUMERATOR * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(linked, True)
    reached, before = np.arange(len(sets)), None
    while before is None or (reached != before).any():
        reached, before = np.where(linked, reached, len(sets)).min(axis=1), reached
    more = component != component[reached]
    return pa.table({"a": node[reached[more]], "b": node[more]})


def _filter(ids: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits, one of them set for each doc_id."""
    words = ids.select(_place().alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))


def _shingles_of(nodes: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle set of each class in ``nodes``, taken from one of its documents.

    A filter finds those documents where they are read, so no texts are shuffled.  It lets
    a few others pass, whose classes come along.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_filter(classes.join(nodes.distinct(), "node", "left_semi")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            yield from _sets(iter([batch.filter(pa.array((wanted.value[place >> 6] >> (place & 63)) & 1 == 1))]))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    return stored(texts.select("text", _place().alias("place")).mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"]), "shingles")


def _confirmed_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, written to the shared folder."""
    pairs = stored(pairs, "pairs")
    sets = _shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), classes, docs)
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a")), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b")), "b")
    return stored(both.select("a", "b", "in_a", "in_b").mapInArrow(_confirm, "a long, b long"), "links")


def _confirmed_groups(groups: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links within groups of classes, by their full shingle sets, written to the shared folder."""
    groups = stored(groups, "groups")
    members = groups.join(_shingles_of(groups.select("node"), classes, docs), "node")
    return stored(members.groupBy("number").applyInArrow(_linked, "a long, b long"), "links")


def _rank(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(RANKS)).astype(np.int64)


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    times = np.zeros(RANKS, dtype=np.int64)
    for batch in batches:
        for x in batch.column(0):
            times += np.bincount(_rank(np.frombuffer(x.as_buffer(), dtype=np.uint64)), minlength=RANKS)
    found = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times[found])], ["rank", "times"])


def _rarest(shared):
    """Each set's rarest shingles: those that it may share first with a smaller set, marked if also with a larger one."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x in batch.column(2):
                x = np.frombuffer(x.as_buffer(), dtype=np.uint64)
                found.append(x[np.lexsort((x, shared.value[_rank(x)]))][: len(x) * (DENOMINATOR - NUMERATOR) // DENOMINATOR + 1])
            if not found:
                continue
            size = np.array([len(x.as_buffer()) // 8 for x in batch.column(2)])
            taken = np.array([len(x) for x in found])
            place = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
            early = place <= np.repeat(size * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR), taken)
            node, component = (np.repeat(batch.column(i).to_numpy(), taken) for i in (0, 1))
            columns = np.concatenate(found).view(np.int64), node, component, early.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "node", "component", "early"])

    return rarest


def _crowded_groups(crowded: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Groups, as of ``_open_groups``, that hold every pair of similar classes in different components.

    A pair needs a shingle that is early in one of its sets, and two components.  So
    of the classes with a shingle, either those where it is early or those outside the
    largest component, whichever are fewer, are compared with all others.  Both sides
    are cut into blocks, and each pair of blocks is a region of its own.
    """
    sets = _shingles_of(crowded.select("node"), classes, docs)
    counted = sets.select("shingles").mapInArrow(_ranked, "rank long, times long").groupBy("rank").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(RANKS, dtype=np.int64)
    times[counted["rank"].to_numpy()] = counted["times"].to_numpy()
    order = docs.sparkSession.sparkContext.broadcast(times)
    placed = sets.join(crowded.select("node", "component"), "node").select("node", "component", "shingles")
    rare = stored(placed.mapInArrow(_rarest(order), "shingle long, node long, component long, early long"), "rare-shingles")

    parts = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.sum("early").alias("early"), F.bit_xor(F.xxhash64("node")).alias("members"))
    lists = parts.groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("early").alias("n_early"), F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.bit_xor("members").alias("members"))
    lists = lists.where("parts > 1 and n_early > 0").withColumn("by_early", F.expr("n_early <= n - main.n"))
    # Shingles with the same classes need one comparison, by the one that takes least.
    lists = lists.withColumn("few", F.expr("if(by_early, n_early, n - main.n)")).groupBy("n", "members").agg(F.min(F.struct("few", "shingle", "by_early", "main")).alias("x"))
    lists = lists.select("n", "x.few", "x.shingle", "x.by_early", F.col("x.main.component").alias("main"))
    lists = lists.withColumn("left", F.expr(f"if(n <= {CELL}, 1, cast(ceil(few / {CELL}) as int))")).withColumn("right", F.expr(f"if(n <= {CELL}, 0, cast(ceil((n - few) / {CELL}) as int))"))

    at = rare.join(stored(lists, "lists"), "shingle").withColumn("on_left", F.expr("right = 0 or if(by_early, early = 1, component <> main)"))
    at = at.withColumn("block", F.expr("if(on_left, pmod(xxhash64(node), left), left + pmod(xxhash64(node), greatest(right, 1)))"))
    cells = "transform(sequence(0, if(on_left, left + right, left) - 1), i -> xxhash64(shingle, least(i, block), greatest(i, block)))"
    at = at.select("node", "component", F.explode(F.expr(cells)).alias("region")).join(crowded.select("node", "n_shingles", "sketch"), "node")
    return _whole_regions(at).mapInArrow(_open_groups, "number long, node long, component long")


def near_duplicates(docs: DataFrame, run: int = RUN) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Texts are lower-cased (A-Z only) and cut at white space.  Documents are
    linked when their sets of five-word shingles have a similarity of 0.75 or
    more; a text of fewer words is one shingle.  ``component_id`` is the
    smallest doc_id reachable by links, ``kept`` marks that document.

    Null, empty and blank texts have no shingles and link with nothing.  Rows
    that repeat a doc_id each give a row; with equal texts they are alike.  A
    row with a null doc_id is kept on its own.  Other columns are ignored.

    ``run`` is the number of neighbours compared at a time; it changes the cost, not
    the result.
    """
    signed = stored(signatures(docs), "signatures")
    classes = signed.where("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    classes = stored(classes, "classes")
    first = signed.join(classes.select("node", "doc_id"), ["node", "doc_id"], "left_semi").dropDuplicates(["node"])
    first = stored(first, "first")
    trees = first.select("node", F.explode(F.arrays_zip("regions", "orders")).alias("t")).select("node", F.col("t.regions").alias("region"), F.col("t.orders").alias("order"))
    shared = trees.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(trees.join(shared, "region").join(first.select("node", "n_shingles", "sketch"), "node"), "regions")

    pairs = _sorted_regions(met.withColumn("component", F.col("node"))).mapInArrow(lambda batches: _central_pairs(batches, run), "a long, b long").distinct()
    links = _confirmed_pairs(pairs, classes, docs)
    found = stored(connected_components(links), "components")

    rest = met.join(found, "node", "left").withColumn("component", F.coalesce("root", "node")).where("size > 2")
    groups = _whole_regions(rest.where(F.col("size") <= run)).mapInArrow(_open_groups, "number long, node long, component long")
    crowds = rest.where(F.col("size") > run)
    mixed = crowds.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    crowded = stored(crowds.join(mixed, "region", "left_semi").select("node", "component", "n_shingles", "sketch").dropDuplicates(["node"]), "crowded")
    if not crowded.isEmpty():
        groups = groups.unionByName(_crowded_groups(crowded, classes, docs))
    links = links.unionByName(_confirmed_groups(groups.distinct(), classes, docs))
    found = connected_components(links)

    named = stored(classes.select("node", "doc_id").join(found, "node", "left").withColumn("root", F.coalesce("root", "node")), "named")
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(named.join(stored(smallest, "smallest"), "root").select("node", "component_id"), "named")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest doc_id."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone.distinct(), docs["doc_id"] == F.col("_gone"), "left_anti")
