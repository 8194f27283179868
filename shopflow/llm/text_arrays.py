"""Vectorised words, hashes and shingles over Arrow text columns.

A column of texts is one UTF-8 buffer with row offsets.  Words are found and
hashed for the whole buffer at once with numpy, so the cost per word is some
tens of nanoseconds and no Python loop runs over words.  Texts are taken in
pieces of about a megabyte, which bounds the memory whatever the batch holds.

Hashes have 64 bits; equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def byte_values(lower: bool = True) -> np.ndarray:
    """A random 64-bit value per byte; with ``lower``, A-Z have the values of a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        table[65:91] = table[97:123]
    return table


def byte_mask(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes in the given inclusive ranges."""
    mask = np.zeros(256, bool)
    for first, last in ranges:
        mask[first : last + 1] = True
    return mask


NOT_SPACE = ~byte_mask((0x20, 0x20), (0x09, 0x0D))
LOWERED = byte_values()
_powers = np.ones((2, 1), np.uint64)


def _power_tables(size: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, kept between calls."""
    global _powers
    if _powers.shape[1] < size:
        length = max(size, 2 * PIECE_BYTES)
        tables = np.empty((2, length), np.uint64)
        for row, base in zip(tables, (_BASE, _INVERSE), strict=True):
            row[:] = base
            row[0] = 1
            np.multiply.accumulate(row, out=row)
        if length > 8 * PIECE_BYTES:
            return tables
        _powers = tables
    return _powers


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: their row slice, bytes and offsets."""
    data, offsets = text_buffer(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words(NamedTuple):
    """Words of some rows: byte spans, and for each row the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of the bytes marked in ``inside``, never across a row boundary."""
    held = np.zeros(len(data) + 2, bool)
    held[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(held[1:-1] & (~held[:-2] | edge[:-1]))
    ends = np.flatnonzero(held[1:-1] & (~held[2:] | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWERED) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are sorted and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + 2 * PIECE_BYTES, "right")))
        high = ends[last - 1]
        powers, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers[: high - low], out=sums[1:])
        at = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[at]) * inverse[at]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


class SpanHashes:
    """Hashes of any byte spans of one buffer, overlapping or not, by prefix sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = LOWERED):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the inclusive ranges, and the range that each comes from."""
    sizes = last - first + 1
    source = np.repeat(np.arange(len(first)), sizes)
    return first[source] + np.arange(len(source)) - (np.cumsum(sizes) - sizes)[source], source


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each row the index of its first run.

    A row with fewer words, but not none, has its whole word sequence as its one run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    start = np.repeat(first[:-1], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = length.astype(np.uint64)
    for step in range(size):
        out = out * np.uint64(_BASE) + np.where(step < length, padded[start + step], np.uint64(0))
    return mix(out), np.concatenate([[0], np.cumsum(runs)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int, inside: np.ndarray = NOT_SPACE) -> list[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``size`` words."""
    words = find_words(data, offsets, inside)
    runs, first = shingle_hashes(span_hashes(data, words.starts, words.ends), words.first, size)
    return [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
