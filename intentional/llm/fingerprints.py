"""Bottom-k sketches of word-shingle hashes as fingerprints of texts.

A sketch keeps the K smallest distinct 48-bit hashes of a text's five-word
shingles, written as base64.  Sketches of parts merge into the sketch of the
whole, and estimate resemblance, containment and the number of distinct shingles.
`fingerprint` and `likeness` apply them to columns, a batch of rows at a time.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intentional.llm import text_arrays as ta

K = 128
SHINGLE = 5
HASH_BITS = 48


def encode(hashes: np.ndarray) -> str:
    """A sketch as text: ascending hashes, six bytes each."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(sketch: str) -> np.ndarray:
    """The ascending hashes of a sketch."""
    parts = np.frombuffer(base64.b64decode(sketch), np.uint8).reshape(-1, 6)
    return np.pad(parts, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated Jaccard similarity of two shingle sets: 1 for two empty ones."""
    if a.size == b.size and (a == b).all():
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    last = both[np.flatnonzero(np.append(True, ~twice))[:k][-1]]
    union = int(np.searchsorted(both, last, "right"))
    shared = int(np.count_nonzero(twice[: union - 1]))
    return shared / (union - shared)


def distinct(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(a.size) if a.size < k else (k - 1) * 2.0**HASH_BITS / float(a[k - 1])


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    if not a.size:
        return 1.0
    shared = resemblance(a, b, k) * distinct(merge(a, b, k), k)
    return min(1.0, shared / distinct(a, k))


def sketches(texts: pa.Array | pa.ChunkedArray, k: int = K) -> list[np.ndarray]:
    """The k smallest distinct shingle hashes of each text; a text below five words is one shingle."""
    data, offsets = ta.text_bytes(texts)
    found = []
    for first, last in ta.slices(offsets):
        w = ta.words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], fold=True)
        rows, keys = shingles(w, last - first)
        edges = np.searchsorted(rows, np.arange(last - first + 1))
        keys >>= np.uint64(64 - HASH_BITS)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own = np.sort(keys[a:b])
            found.append(own[np.append(True, own[1:] != own[:-1])][:k] if b > a else own)
    return found


def shingles(w: ta.Words, texts: int, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle, in text order; all words are one shingle where a text has fewer."""
    at, keys = ta.windows(w.key, w.row, length)
    rows = w.row[at]
    sizes = np.bincount(w.row, minlength=texts)
    few = np.flatnonzero((sizes > 0) & (sizes < length))
    if not few.size:
        return rows, keys
    ends = np.cumsum(sizes)[few]
    sums = ta.prefix_sums(w.key)
    begins = ends - sizes[few]
    short = ta.mix((sums[ends] - sums[begins]) * ta.powers(w.key.size)[1][begins])
    rows, keys = np.concatenate([rows, few]), np.concatenate([keys, short])
    order = np.argsort(rows, kind="stable")
    return rows[order], keys[order]


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The sketch of each text as a column; null and empty texts have an empty one."""
    return pa.array([encode(s) for s in sketches(texts)], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity of two texts from their `fingerprint` columns, exact for texts of few shingles.

    An empty fingerprint is like other empty ones only; null if either is null.
    """
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([None if x is None or y is None else resemblance(decode(x), decode(y)) for x, y in pairs], pa.float64())
