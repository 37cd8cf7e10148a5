"""Near-duplicate vectors by random hyperplanes.

A vector's side of ``k`` random hyperplanes is its bucket in a table; with enough
tables, two vectors whose cosine is ``COSINE`` share a bucket in one of them but
once in a million.  More vectors get more hyperplanes, so buckets stay as small.

Vectors crowd: thousands can be copies of one.  So they are first gathered into
balls, so narrow that all members of one are linked for certain.  Tables then hold
balls, not vectors.  For most pairs of balls the distance of their centres tells
whether all or none of their members are linked.  Only for the rest are members
compared, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.llm.graph import connected_components
from proplens.llm.tables import stored

COSINE = 0.9
MISSED = 1e-6
BUCKET = 512
ANGLE = math.acos(COSINE)
ROUNDING = 1e-5  # of single-precision centres; pairs closer to a limit are compared exactly
CHUNK = 2048

VECTORS = "vec_id long, near long, vector binary"
MEMBERS = "vec_id long, ball long, away double, vector binary"


def hyperplanes(count: int) -> tuple[int, int]:
    """Hyperplanes of a table, and the number of tables, for so many vectors."""
    planes = max(6, math.ceil(math.log2(max(count, 1) / BUCKET)))
    both = (1 - ANGLE / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log(1 - both))


def _units(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(rows: dict[str, list]) -> Iterator[np.ndarray]:
    """Positions of the vectors of each length; those of different lengths never link."""
    length = np.array([len(v) for v in rows["vector"]])
    for n in np.unique(length):
        yield np.flatnonzero(length == n)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, near, vectors = [], [], []
        for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = v.values
            if values is None or not len(values) or values.null_count:
                continue
            x = values.to_numpy().astype(np.float64)
            with np.errstate(over="ignore"):
                norm = np.linalg.norm(x / (np.abs(x).max() or 1))
            if not np.isfinite(norm) or norm == 0:
                continue
            x = x / np.abs(x).max()
            planes = np.random.default_rng(len(x)).standard_normal((len(x), 62))
            ids.append(i)
            near.append(int.from_bytes(np.packbits(np.concatenate([[False, False], x @ planes > 0])).tobytes(), "big"))
            vectors.append(x.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(near, pa.int64()), pa.array(vectors, pa.binary())], ["vec_id", "near", "vector"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Balls among neighbours in the order of one long signature; a vector alone is a ball."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            rows = batch.slice(start, CHUNK).to_pydict()
            ids = np.array(rows["vec_id"])
            ball, away = ids.copy(), np.zeros(len(ids))
            for own in _by_length(rows):
                x = _units([rows["vector"][i] for i in own])
                cosine = np.clip(x @ x.T, -1, 1)
                close = cosine >= math.cos(ANGLE / 2 - ROUNDING)
                free = np.ones(len(own), dtype=bool)
                for centre in np.argsort(-close.sum(axis=1), kind="stable"):
                    if free[centre]:
                        inside = np.flatnonzero(close[centre] & free)
                        free[inside] = False
                        ball[own[inside]] = ids[own[centre]]
                        away[own[inside]] = np.arccos(cosine[centre, inside])
            away[ball == ids] = 0
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ball), pa.array(away), pa.array(rows["vector"], pa.binary())], ["vec_id", "ball", "away", "vector"])


def _bucketer(planes: int, tables: int):
    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            for own in _by_length(rows) if batch.num_rows else ():
                x = _units([rows["vector"][i] for i in own])
                normals = np.random.default_rng([x.shape[1], planes]).standard_normal((x.shape[1], tables * planes))
                sides = (x @ normals > 0).reshape(len(x), tables, planes)
                keys = sides @ (1 << np.arange(planes, dtype=np.int64)) + (np.arange(tables, dtype=np.int64) << 44) + (x.shape[1] % 256 << 54)
                found = np.unique(np.stack([keys.ravel(), np.repeat(np.array(rows["ball"])[own], tables)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["bucket", "ball"])

    return bucket


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of balls of a bucket that are linked (sure) or may be; rows come sorted by bucket."""
    held: list = []

    def pairs(rows: list) -> Iterator[pa.RecordBatch]:
        ball, radius = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        centre = np.frombuffer(b"".join(r[3] for r in rows), dtype=np.float32).reshape(len(rows), -1)
        for i in range(0, len(rows), CHUNK):
            for j in range(i, len(rows), CHUNK):
                cosine = centre[i : i + CHUNK] @ centre[j : j + CHUNK].T
                # Only what is close enough for the widest balls is worth an arc cosine.
                a, b = np.nonzero(cosine >= math.cos(min(ANGLE + 2 * radius.max() + 2 * ROUNDING, math.pi)))
                angle = np.arccos(np.clip(cosine[a, b].astype(np.float64), -1, 1))
                a, b = a + i, b + j
                wide = radius[a] + radius[b]
                keep = (ball[a] < ball[b]) if i == j else ball[a] != ball[b]
                keep &= angle - wide <= ANGLE + 100 * ROUNDING
                x, y = np.minimum(ball[a], ball[b])[keep], np.maximum(ball[a], ball[b])[keep]
                yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array((angle + wide)[keep] <= ANGLE - 100 * ROUNDING)], ["a", "b", "sure"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[-1][0] != row[0]:
                if len(held) > 1:
                    yield from pairs(held)
                held = []
            held.append(row)
    if len(held) > 1:
        yield from pairs(held)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        ball = np.array(rows["ball"], dtype=np.int64)
        for b in np.unique(ball):
            own = np.flatnonzero(ball == b)
            for i in range(0, len(own), CHUNK):
                at = own[i : i + CHUNK]
                yield pa.RecordBatch.from_arrays([pa.array([int(b)]), pa.array([[rows["vec_id"][k] for k in at]], pa.list_(pa.int64())), pa.array([b"".join(rows["vector"][k] for k in at)])], ["ball", "ids", "vectors"])


def _exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of links between the members of two balls, for each member that has any."""
    for batch in batches:
        rows = batch.to_pydict()
        for a, b, in_a, in_b, x, y in zip(*(rows[c] for c in ("a", "b", "in_a", "in_b", "x", "y"))):
            x, y = (np.frombuffer(v, dtype=np.float64).reshape(len(n), -1) for v, n in ((x, in_a), (y, in_b)))
            linked = x @ y.T / (np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(y, axis=1)) >= COSINE
            n = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
            ids, has = np.array(in_a + in_b), n > 0
            k = int(has.sum())
            yield pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(n[has]), pa.array([a] * k, pa.int64()), pa.array([b] * k, pa.int64())], ["vec_id", "n", "a", "b"])


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vec_id: n_links, component_id and kept.

    Vectors link if their cosine is 0.9 or more.  ``n_links`` counts the others that a
    vector is linked with, ``component_id`` is the smallest vec_id reachable by links
    and ``kept`` marks that vector.

    A vector that is null, empty, zero, or holds a null or non-finite component links
    with nothing; nor do vectors of different lengths.  Rows that repeat a vec_id
    count as one vector, the smallest of them.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    usable = stored(rows.where("vec_id is not null and embedding is not null").mapInArrow(_usable, VECTORS), "vectors")
    planes, tables = hyperplanes(usable.count())
    members = stored(usable.repartitionByRange("near").sortWithinPartitions("near", "vec_id").mapInArrow(_gather, MEMBERS), "members")
    balls = stored(members.groupBy("ball").agg(F.count("*").alias("size"), F.max("away").alias("radius")), "balls")

    centres = members.where("vec_id = ball").select("ball", "vector").mapInArrow(_centres, "ball long, centre binary").join(balls, "ball")
    placed = members.select("ball", "vector").mapInArrow(_bucketer(planes, tables), "bucket long, ball long").distinct()
    placed = placed.join(stored(centres, "centres"), "ball").select("bucket", "ball", "radius", "centre")
    close = placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare, "a long, b long, sure boolean")
    close = stored(close.groupBy("a", "b").agg(F.max("sure").alias("sure")), "close")

    sizes = balls.select("ball", "size")
    whole = close.where("sure")
    whole = whole.select("a", "b").unionByName(whole.select(F.col("b").alias("a"), F.col("a").alias("b")))
    whole = whole.join(sizes.withColumnRenamed("ball", "b"), "b").groupBy(F.col("a").alias("ball")).agg(F.sum("size").alias("others"))
    blocks = stored(members.select("vec_id", "ball", "vector").join(close.where("not sure").select(F.explode(F.array("a", "b")).alias("ball")).distinct(), "ball", "left_semi").select("vec_id", "ball", "vector").mapInArrow(_blocks, "ball long, ids array<long>, vectors binary"), "blocks")
    partly = close.where("not sure").select("a", "b")
    partly = partly.join(blocks.toDF("a", "in_a", "x"), "a").join(blocks.toDF("b", "in_b", "y"), "b")
    partly = stored(partly.mapInArrow(_exactly, "vec_id long, n long, a long, b long"), "exact")

    links = close.where("sure").select("a", "b").unionByName(partly.select("a", "b").distinct())
    found = members.select("vec_id", "ball").join(connected_components(links), F.col("ball") == F.col("node"), "left").select("vec_id", "ball", F.coalesce("root", "ball").alias("root"))
    found = stored(found, "found")
    smallest = stored(found.groupBy("root").agg(F.min("vec_id").alias("component_id")), "smallest")
    extra = partly.groupBy("vec_id").agg(F.sum("n").alias("extra"))
    found = found.join(smallest, "root").join(stored(sizes.join(whole, "ball", "left"), "whole"), "ball").join(extra, "vec_id", "left")
    n_links = F.col("size") - 1 + F.coalesce("others", F.lit(0)) + F.coalesce("extra", F.lit(0))
    found = found.select("vec_id", n_links.alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def _centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [_units([v])[0].astype(np.float32).tobytes() for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["ball", "centre"])
