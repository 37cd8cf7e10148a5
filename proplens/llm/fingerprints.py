"""Fingerprints of whole texts by winnowing.

A text's grams are its runs of ``GRAM`` bytes, each with a rolling hash.  Of every
``WINDOW`` neighbouring grams the one with the smallest hash is marked, the rightmost
of equal ones.  A fingerprint has the hash and the place of each marked gram.

Two texts that share any run of ``GRAM + WINDOW - 1`` bytes share a whole window, and
so a mark; one gram in about ``(WINDOW + 1) / 2`` is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from proplens.llm.words import slices

GRAM = 16
WINDOW = 48

MARKS = "array<struct<hash: bigint, position: bigint>>"
_SPAN = GRAM + WINDOW - 1
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 18  # bytes at a time: places then fit in the lower bits of a key, and its arrays in a core's cache
_PLACE = np.uint64((1 << 24) - 1)


def _keys(values: np.ndarray) -> np.ndarray:
    """For the ``GRAM`` values from each place on, 40 bits of hash above its place, counted down so that the rightmost of equal hashes is least.

    ``GRAM`` is a power of two: hashes are built from those of their halves.
    """
    power, length = _BASE, 1
    while length < GRAM:
        values = values[:-length] * np.uint64(power) + values[length:]
        power, length = power * power % (1 << 64), 2 * length
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return (values & ~_PLACE) | (_PLACE - np.arange(len(values), dtype=np.uint64))


def _minima(keys: np.ndarray) -> np.ndarray:
    """The least of the ``WINDOW`` keys from each place on."""
    length = 1
    while length < WINDOW:
        step = min(length, WINDOW - length)
        keys, length = np.minimum(keys[:-step], keys[step:]), length + step
    return keys


def _inside(first: np.ndarray, stop: np.ndarray, n: int) -> np.ndarray:
    """True from each ``first`` to before its ``stop``, runs that don't overlap."""
    edge = np.zeros(n + 1, dtype=np.int8)
    edge[first] += 1
    edge[stop] -= 1
    return np.cumsum(edge[:-1], dtype=np.int8).view(bool)


def _marks(data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of marks of each text, and their hashes and places, for texts of ``size`` bytes, none empty.

    A text with fewer bytes than a gram is one gram, and one with fewer grams than a
    window is one window.  Room after each text keeps it apart from the next.
    """
    ends = np.cumsum(size + _SPAN)
    first = ends - size - _SPAN
    values = np.zeros(ends[-1] + _SPAN, dtype=np.uint64)
    values[_inside(first, first + size, len(values))] = data.astype(np.uint64) + np.uint64(1)
    keys = _keys(values)
    keys[~_inside(first, first + np.maximum(size - GRAM + 1, 1), len(keys))] = ~np.uint64(0)
    least = _minima(keys)
    stop = first + np.maximum(size - _SPAN + 1, 1)
    found = least[_inside(first, stop, len(least))]
    # Neighbouring windows mostly have the same mark.
    found = found[np.concatenate([[True], found[1:] != found[:-1]])]
    place = (_PLACE - (found & _PLACE)).astype(np.int64)
    count = np.diff(np.searchsorted(place, np.append(first, ends[-1])))
    return count, (found >> np.uint64(24)).astype(np.int64), place - np.repeat(first, count)


def _long_marks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_marks`` of a single long text, from pieces that overlap so that no window is cut."""
    parts = [(start, data[start : start + _SLICE + _SPAN - 1]) for start in range(0, len(data) - _SPAN + 1, _SLICE)]
    found = [(hashes, places + start) for start, piece in parts for _, hashes, places in [_marks(piece, np.array([len(piece)]))]]
    place, at = np.unique(np.concatenate([places for _, places in found]), return_index=True)
    return np.array([len(place)]), np.concatenate([hashes for hashes, _ in found])[at], place


def winnow(column: pa.Array) -> pa.Array:
    """The fingerprint of each text of an Arrow column, marks in the order of their places."""
    counts, hashes, places = np.zeros(len(column), dtype=np.int64), [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for row, data, offsets in slices(column, _SLICE):
        size = np.diff(offsets)
        held = np.flatnonzero(size)
        if len(held):
            count, own, at = _long_marks(data) if len(data) > _SLICE else _marks(data, size[held])
            counts[row + held] = count
            hashes.append(own)
            places.append(at)
    ends = np.concatenate([[0], np.cumsum(counts)])
    marks = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places))], ["hash", "position"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), marks)


def fingerprint(text: Column) -> Column:
    """The marks of a text: an array of (hash, position), positions in bytes of its UTF-8 form and ascending.

    Hashes have 40 bits.  Equal texts have equal fingerprints.  Null and empty texts have no marks; any other has one at least.
    """

    @F.arrow_udf(MARKS)
    def marks(column: pa.Array) -> pa.Array:
        return winnow(column)

    return marks(text.cast("string"))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of the different hashes of two fingerprints, 0 to 1; 1 if neither has any."""
    a, b = (F.array_distinct(x["hash"]) for x in (a, b))
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, 1.0).otherwise(shared / F.greatest(every, F.lit(1)))


def as_text(marks: Column) -> Column:
    """A fingerprint as text: hash in hexadecimal, '@' and position for each mark, separated by spaces."""
    return F.array_join(F.transform(marks, lambda m: F.concat(F.lower(F.hex(m["hash"])), F.lit("@"), m["position"])), " ")
