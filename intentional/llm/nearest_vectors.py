"""Nearest vectors by inner product, found through one-bit codes.

A vector's difference from its block's mean is rotated at random and reduced to one
bit for each component: its sign.  Packed bits and two numbers for each vector then
estimate an inner product with a known error, so that only vectors which could still
be among the nearest have their product worked out in full.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentional.llm.vector_blocks import Vectors, meet_in_blocks, ranked, usable

#: Bits of each component of a rotated query.
QUERY_BITS = 6
#: Estimates held at once.
ESTIMATES = 1 << 21


@lru_cache(maxsize=2)
def rotation(width: int, seed: int) -> np.ndarray:
    """A random rotation of `width` dimensions."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


class BitCodes:
    """One-bit codes of the rows of a matrix.

    For a query q and a row x, with the mean c and r = |x - c|::

        <q, x> = <q, c> + r * <q, u>,  u = (x - c) / r
        <q, u> = <Rq, signs(Ru)> / (|Ru|_1) +- error * |q| * sqrt(1 / g^2 - 1) / sqrt(width - 1)

    R is the rotation and g = |Ru|_1 / sqrt(width) tells how well the signs match u.
    """

    def __init__(self, values: np.ndarray, error: float, seed: int):
        self.values, self.mean = values, values.mean(axis=0)
        self.width = max(64, -(-values.shape[1] // 64) * 64)
        self.rotation = rotation(self.width, seed)[: values.shape[1]]
        rest = values - self.mean
        self.radius = np.sqrt((rest * rest).sum(axis=1))
        turned = (rest / np.where(self.radius > 0, self.radius, 1)[:, None]) @ self.rotation
        self.codes = np.packbits(turned > 0, axis=1).view(np.uint64)
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        size = np.maximum(np.abs(turned).sum(axis=1), 1e-300)
        self.scale = np.where(self.radius > 0, self.radius / size, 0)
        match = np.minimum(size / np.sqrt(self.width), 1)
        self.error = np.where(self.radius > 0, error * self.radius * np.sqrt(1 / match**2 - 1) / np.sqrt(self.width - 1), 0)

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with all rows, and their errors."""
        turned = queries @ self.rotation
        low = turned.min(axis=1)
        step = np.maximum(turned.max(axis=1) - low, 1e-300) / (2**QUERY_BITS - 1)
        levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
        sums = np.zeros((len(queries), len(self.codes)), np.int32)
        for bit in range(QUERY_BITS):
            planes = np.packbits(levels >> bit & 1, axis=1).view(np.uint64)
            for word in range(planes.shape[1]):
                sums += np.bitwise_count(planes[:, word, None] & self.codes[:, word]).astype(np.int32) << bit
        # Sum of the query's components at the ones, twice, less the sum of all of them: the product with the signs.
        product = 2 * (low[:, None] * self.ones + step[:, None] * sums) - turned.sum(axis=1)[:, None]
        length = np.sqrt((queries * queries).sum(axis=1))
        return (queries @ self.mean)[:, None] + product * self.scale, length[:, None] * self.error

    def nearest(self, query: np.ndarray, estimate: np.ndarray, error: np.ndarray, k: int, left_out: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the k highest products with one query and the products; ties go to the earlier row."""
        if left_out >= 0:
            estimate[left_out] = -np.inf
        rows = np.arange(len(estimate))
        if len(rows) > k:
            first = np.argpartition(estimate, -k)[-k:]
            # The k-th highest product is at least the least of these.
            rows = np.flatnonzero(estimate + error >= (self.values[first] * query).sum(axis=1).min() - 1e-9)
        rows = rows[rows != left_out]
        products = (self.values[rows] * query).sum(axis=1)
        order = np.lexsort((rows, -products))[:k]
        return rows[order], products[order]


def nearest_vectors(
    rows: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    error: float = 2.5,
    seed: int = 0,
) -> DataFrame:
    """The k rows with the highest inner product for each query row, the query itself left out.

    `error` is how many standard deviations an estimate may be off before a near
    vector is missed; a higher value finds more and takes longer.  Returns query_id,
    rank (from 1), `id_col` and score, the product in double precision; other columns
    of `rows` are left out.  Ties go to the smaller id.

    Rows with a null id, vectors that are null or all zero, and vectors with a null or
    non-finite component take no part.  A missing component counts as 0.  Repeated ids
    count as one row.  With fewer than k other rows all are returned; an empty table
    gives an empty result.
    """
    plain = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    plain = plain.where(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    def search(asked: Vectors, given: Vectors) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(given.ids):
            codes = BitCodes(given.values, error, seed)
            own = np.searchsorted(given.ids, asked.ids)
            own = np.where(given.ids[np.minimum(own, len(given.ids) - 1)] == asked.ids, own, -1)
            step = max(1, ESTIMATES // len(given.ids))
            for i in range(0, len(asked.ids), step):
                estimates, errors = codes.estimates(asked.values[i : i + step])
                for j, (estimate, off) in enumerate(zip(estimates, errors), i):
                    near, products = codes.nearest(asked.values[j], estimate, off, k, own[j])
                    found.append((np.full(near.size, asked.ids[j]), given.ids[near], products))
        query, other, score = (np.concatenate(parts) for parts in zip(*found))
        return pa.table({"query_id": query, "other": other, "score": score})

    near = meet_in_blocks(plain.where("is_query").drop("is_query"), plain.drop("is_query"), search,
                          "query_id long, other long, score double")
    return ranked(near, ["query_id"], "score", "other", k).select("query_id", "rank", F.col("other").alias(id_col), "score")
