"""Whole Arrow text columns as numpy arrays: words, rolling hashes of word and byte windows.

Tasks handle a column of texts at once instead of one text at a time.  A word
is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Hashes are polynomials modulo 2^64 over random per-byte values,
followed by a bit mixer, so n distinct strings give about n^2 / 2^65 collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose arrays are held at once; a single longer text is taken whole.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLAIN = np.random.default_rng(20260109).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] = _PLAIN[97:123]

#: Each byte, A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of consecutive texts: the text each is in, its byte range and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    if _powers[0].size < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; much faster for 64-bit keys than numpy.unique, which hashes them."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: keys.size]]


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("").cast(column.type))
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most `limit` bytes, or one text."""
    first, n = 0, offsets.size - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values times powers of the base, from the start to each place."""
    sums = np.zeros(values.size + 1, np.uint64)
    np.cumsum(values * powers(values.size)[0], out=sums[1:])
    return sums


def in_words(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a word."""
    return ~_SPACE[data]


def words(data: np.ndarray, offsets: np.ndarray, fold: bool) -> Words:
    """Words of the texts; `fold` takes A-Z as a-z in the hashes."""
    if data.size == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    cut = np.zeros(data.size + 1, bool)
    cut[offsets] = True
    gap = np.ones(data.size + 2, bool)
    gap[1:-1] = _SPACE[data]
    inside = ~gap[1:-1]
    start = np.flatnonzero(inside & (gap[:-2] | cut[:-1]))
    end = np.flatnonzero(inside & (gap[2:] | cut[1:])) + 1
    sums = prefix_sums((_FOLDED if fold else _PLAIN)[data])
    key = mix((sums[end] - sums[start]) * powers(data.size)[1][start])
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, key)


def windows(keys: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First places and hashes of all runs of `length` consecutive words within one text."""
    if keys.size < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(rows[: rows.size - length + 1] == rows[length - 1 :])
    sums = prefix_sums(keys)
    return at, mix((sums[at + length] - sums[at]) * powers(keys.size)[1][at])


def byte_windows(sums: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the `length` bytes from each of the places `at`, from prefix_sums(byte_values(...))."""
    return mix((sums[at + length] - sums[at]) * powers(sums.size)[1][at])


def byte_values(data: np.ndarray) -> np.ndarray:
    """The random value of each byte, as the hashes use it."""
    return _PLAIN[data]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` places lie in a window of `length` that begins at one of `starts`."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + length, minlength=size + 1)
    return np.cumsum(change)[:size] > 0
