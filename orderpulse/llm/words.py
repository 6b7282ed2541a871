"""Words of whole Arrow text columns as numpy arrays, without a Python string per word.

A word is a longest run of bytes other than space and U+0009 to U+000D. Texts are worked
through in slices of bounded size, so memory does not follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked through in slices of about this many bytes (one longer text is a slice).
SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: ASCII bytes that are neither letters nor digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Maps the bytes A to Z to a to z, and every other byte to itself.
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: Odd 64-bit multipliers: of bytes within a word, and of words within a window.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each of one row or at most about ``size`` bytes of text."""
    if not batch.num_rows:
        return
    lengths = np.diff(utf8(batch.column(column))[1])
    part = np.cumsum(lengths + 16) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(edges, edges[1:]):
        yield batch.slice(start, stop - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of consecutive texts: byte spans, and ``bounds[d]:bounds[d + 1]`` as the words of text d."""

    data: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split(column: pa.Array, gaps: np.ndarray = SPACE) -> Words:
    """The words between ``gaps``, a flag per byte value; white space by default."""
    data, texts = utf8(column)
    if not len(data):
        return Words(data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64))
    inside = ~gaps[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts[1:-1][(texts[1:-1] > 0) & (texts[1:-1] < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(opens)
    return Words(data, first, np.flatnonzero(closes) + 1, np.searchsorted(first, texts))


@lru_cache(4)
def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and their inverses."""
    found = []
    for step in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, step, np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps))
    return found[0], found[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: Words, limit: int | None = None, table: np.ndarray | None = None, base: int = BYTE_BASE) -> np.ndarray:
    """A 64-bit hash per word; ``limit`` hashes only so many leading bytes, ``table`` maps bytes first."""
    if not len(words.first):
        return np.zeros(0, np.uint64)
    size = 1 << max(16, int(len(words.data) - 1).bit_length())
    up, down = powers(base, size)
    values = (words.data if table is None else table[words.data]).astype(np.uint64) + np.uint64(1)
    values *= up[:len(values)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    stop = words.stop if limit is None else np.minimum(words.stop, words.first + limit)
    return mix((sums[stop] - sums[words.first]) * down[words.first])


def windows(hashed: np.ndarray, length: int, base: int = WORD_BASE) -> np.ndarray:
    """The hash of ``length`` words from each word on, joined from halves; the last ones are cut short."""
    if length == 1:
        return hashed
    half = windows(hashed, length // 2, base)
    rest = windows(hashed, length - length // 2, base) if length % 2 else half
    joined = half * np.uint64(pow(base, length - length // 2, 1 << 64))
    joined[:max(0, len(half) - length // 2)] += rest[length // 2:]
    return joined


def sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each value and the ``length - 1`` after it."""
    reach, out = 1, values.copy()
    while reach < length:
        step = min(reach, length - reach)
        if step < len(out):
            out[:-step] = pick(out[:-step], out[step:])
        reach += step
    return out
