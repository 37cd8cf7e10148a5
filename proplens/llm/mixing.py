"""Mixing sources to target weights by fair halving.

Every source's documents, in a random but fixed order, are cut into blocks of
``BLOCK`` characters.  The sources are the leaves of a binary tree that joins the two
lightest ones again and again.  At each fork, of the first m slots the left branch
gets its exact share of m, rounded to the nearest whole number, and the right branch
the others.  So a source is half a block off for the fork above it, and for each fork
further up by a share of half a block that at least halves with every second one.
After any number of slots, each source is less than two blocks away from its target
weight, however many sources there are.

A block's slot follows from its number and its source's forks alone, so there is no
schedule to compute or to repeat, and all documents are placed independently.

Every document is placed exactly once.  A source that has run out leaves its slots
to the others, which go on in the same proportions.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proplens.llm.tables import stored

BLOCK = 100_000
WHOLE = 1 << 32  # parts in which weights are counted: rounding them moves a source by a block after eight billion slots
GROUP = 1024  # documents that are put in order together

_NO_SOURCE = "\0"

FORK = pa.struct([("both", pa.int64()), ("own", pa.int64()), ("left", pa.int64())])

# From a block's number in its source to its slot: at each fork, from its place in a branch to that in both.
_SLOT = """
aggregate(_forks, _block, (at, fork) ->
  (cast(2 * at + 1 as decimal(20, 0)) * cast(fork.both as decimal(18, 0)) - fork.left) div cast(2 * fork.own as decimal(18, 0)))
"""


def _forks(weights: list[float]) -> list[list[dict[str, int]]]:
    """For each weight the forks from its leaf up to the root: the weight of both branches, of its own, and 1 if that is the left."""
    total = math.fsum(weights) or 1.0
    parts = [max(round(w / total * WHOLE), 1) for w in weights]
    heap = [(part, i) for i, part in enumerate(parts)]
    heapq.heapify(heap)
    above: dict[int, tuple[int, dict[str, int]]] = {}
    for joined in range(len(parts), 2 * len(parts) - 1):
        (light, i), (heavy, j) = heapq.heappop(heap), heapq.heappop(heap)
        above[i] = joined, {"both": light + heavy, "own": light, "left": 0}
        above[j] = joined, {"both": light + heavy, "own": heavy, "left": 1}
        heapq.heappush(heap, (light + heavy, joined))
    found = []
    for node in range(len(parts)):
        path = []
        while node in above:
            node, fork = above[node]
            path.append(fork)
        found.append(path)
    return found


def _placing(sizes: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """(_source, _forks) for every source."""
    rows = sizes.orderBy("_source").collect()
    paths = _forks([weights.get(r["_source"], 0.0) if weights else math.sqrt(r["_chars"] + 1) for r in rows])
    table = pa.table({"_source": pa.array([r["_source"] for r in rows], pa.string()), "_forks": pa.array(paths, pa.list_(FORK))})
    return sizes.sparkSession.createDataFrame(table)


def scheduled(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with _slot, the place of its block in the mix, and _offset, its place in the source.

    Ordered by both, documents form the mix.  ``weights`` gives each source's share
    of the characters, in any unit; a source without one follows the others.  Left
    out, a source weighs as the square root of its size, which lifts small sources.

    Documents of a null source are a source of their own.  Null and empty texts take
    no room and stand with their neighbours.  Repeated rows are placed one by one.
    """
    size = F.coalesce(F.length(F.col("text")), F.lit(0)).cast("long")
    rows = docs.withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit(_NO_SOURCE))).withColumn("_chars", size)
    groups = max(1, docs.count() // GROUP)
    rows = rows.withColumn("_at", F.xxhash64("doc_id")).withColumn("_group", F.pmod("_at", F.lit(groups)))
    totals = stored(rows.groupBy("_source", "_group").agg(F.sum("_chars").alias("_chars")), "group-sizes")
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_group", F.coalesce(F.sum("_chars").over(before), F.lit(0)).alias("_start"))
    placing = _placing(totals.groupBy("_source").agg(F.sum("_chars").alias("_chars")), weights)
    starts = stored(starts.join(placing, "_source"), "group-starts")

    inside = Window.partitionBy("_source", "_group").orderBy("_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_chars").over(inside), F.lit(0))).join(starts, ["_source", "_group"])
    rows = rows.withColumn("_offset", F.col("_start") + F.col("_inside")).withColumn("_block", F.floor(F.col("_offset") / BLOCK))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns), F.expr(_SLOT).alias("_slot"), "_offset")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """All of ``docs``, sorted into the mix; written as files, their order is the mix's."""
    return scheduled(docs, weights).orderBy("_slot", "_offset", "doc_id").drop("_slot", "_offset")
