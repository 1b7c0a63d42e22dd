"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes, without a loop over words.

A word is a run of bytes other than space and 0x09-0x0D.  Hashes are polynomials modulo 2**64
over random byte values, taken from running sums, so the hash of any stretch costs one
subtraction; a last mixing step spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batches`` in pieces of at most ``rows`` rows and about ``limit`` bytes of ``column``; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(np.asarray(pc.binary_length(text).fill_null(0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + limit, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed permutation)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def running(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit values, one longer than the input."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end) of the values behind ``sums``."""
    return mixed((sums[end] - sums[start]) * _power(_BASE_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def text_hashes(column: pa.Array, rows: int = 1 << 14) -> np.ndarray:
    """A hash of each text of ``column``, taken ``rows`` texts at a time."""
    found = [np.zeros(0, np.uint64)]
    for start in range(0, len(column), rows):
        data, offsets = utf8(column.slice(start, rows))
        found.append(stretch_hash(running(_BYTE_VALUES[data]), offsets[:-1], offsets[1:]))
    return np.concatenate(found)


@dataclass
class Words:
    """Words of a batch of texts: their row, byte range and hash, and for each row its first word's index."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text of ``column``; ``lower`` reads A-Z as a-z."""
    data, offsets = utf8(column)
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = running((_LOWER_VALUES if lower else _BYTE_VALUES)[data])
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(row, start, end, stretch_hash(sums, start, end), first)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``size`` consecutive words of one text."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(w.row[:n] == w.row[size - 1 :])
    return at, stretch_hash(running(w.hash), at, at + size)
