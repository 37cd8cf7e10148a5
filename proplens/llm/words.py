"""Words of whole texts as numpy arrays, straight from Arrow's UTF-8 buffers.

Separators are ASCII, so words can be cut on bytes without decoding.  A word
is identified by a 64-bit hash of its bytes; a phrase by a hash of its words'
hashes in order.  Texts are taken a few megabytes at a time, which bounds the
memory of a task whatever the number of rows in a batch; only a single text
longer than that needs more, about 40 bytes for each of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_PHRASE_BASE = np.uint64(0xD6E8FEB86659FD93)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Bytes that belong to a word, before and after lower-casing A-Z.
NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, SLICE_BYTES + 65536), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if length <= SLICE_BYTES + 65536:
            _powers[base] = table
    return table


@dataclass
class Words:
    """Words of consecutive texts; ``first[i]`` to ``first[i + 1]`` are text i's."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts())


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about ``most`` bytes.  Nulls are empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, body = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def _edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    before = np.zeros(len(inside) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return start, end


def words(column: pa.Array, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = LOWER, most: int = SLICE_BYTES) -> Iterator[Words]:
    """Cut every text of ``column`` into words of the bytes ``inside``, hashed after ``fold``."""
    for row, data, offsets in slices(column, most):
        start, end = _edges(inside[data], offsets)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values()[fold][data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
        back = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
        hashed = mix((sums[end] - sums[start]) * back[start])
        yield Words(row, data, offsets, start, end, np.searchsorted(start, offsets), hashed)


def phrases(part: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and their first words' positions."""
    n = len(part.hash) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = part.hash[:n].copy()
    for i in range(1, length):
        total *= _PHRASE_BASE
        total += part.hash[i : i + n]
    text = part.text_of_word()
    at = np.flatnonzero(text[:n] == text[length - 1 :])
    return mix(total[at]), at
