"""Comparison of some vectors with all others, in blocks of bounded size.

Query vectors are dealt into chunks and all vectors into blocks.  Every chunk
meets every block in a group of its own, so no task holds more than one of each,
and no vector is broadcast or collected.  Each group returns a few results for
each query, which a ranking by Spark then merges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of vectors (as doubles) in a block, and of queries in a chunk.
BLOCK_BYTES = 32 << 20
CHUNK_BYTES = 4 << 20
#: Blocks that even a small table is cut into, so that several tasks work on it.
LEAST_BLOCKS = 8


class Vectors(NamedTuple):
    """Vectors with ascending ids; `table` holds the other columns of the same rows."""

    ids: np.ndarray
    values: np.ndarray
    table: pa.Table


def usable(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def meet_in_blocks(queries: DataFrame, rows: DataFrame, compare: Callable[[Vectors, Vectors], pa.Table], schema: str) -> DataFrame:
    """All results of `compare(chunk of queries, block of rows)`; both frames have columns `id` and `vector`.

    Of rows that share an id, the one whose vector and other columns sort first
    takes part.  Vectors of different lengths are filled up with zeros.
    """
    chunks, blocks = (
        max(least, math.ceil((frame.agg(F.sum(F.size("vector"))).first()[0] or 0) * 8 / size))
        for frame, size, least in ((queries, CHUNK_BYTES, 1), (rows, BLOCK_BYTES, LEAST_BLOCKS)))
    all_chunks, all_blocks = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (chunks, blocks))
    asked = queries.withColumn("block", all_blocks).withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    given = rows.withColumn("chunk", all_chunks).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    both = asked.withColumn("asked", F.lit(True)).unionByName(given.withColumn("asked", F.lit(False)), allowMissingColumns=True)
    cell = (F.col("chunk") * blocks + F.col("block")).cast("int")

    def meet(table: pa.Table) -> pa.Table:
        sides = [_vectors(table.filter(pc.equal(table["asked"], side))) for side in (True, False)]
        width = max(side.values.shape[1] for side in sides)
        return compare(*(side._replace(values=np.pad(side.values, ((0, 0), (0, width - side.values.shape[1])))) for side in sides))

    dealt = both.withColumn("cell", cell).drop("chunk", "block").repartitionById(chunks * blocks, "cell")
    return dealt.groupBy("cell").applyInArrow(meet, schema)


def _vectors(table: pa.Table) -> Vectors:
    table = table.sort_by("id").combine_chunks()
    ids = table["id"].to_numpy()
    column = table["vector"].combine_chunks() if len(ids) else pa.array([], table.schema.field("vector").type)
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0))
    values = np.zeros((len(ids), width))
    values[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    again = np.flatnonzero(ids[1:] == ids[:-1]) + 1
    if again.size:
        others = [table[name].to_pylist() for name in table.column_names if name not in ("id", "vector", "cell", "asked")]
        best = {}
        for i in np.union1d(again, again - 1):
            order = (values[i].tolist(), [(x[i] is None, x[i]) for x in others])
            if ids[i] not in best or order < best[ids[i]][0]:
                best[ids[i]] = (order, i)
        keep = np.ones(len(ids), bool)
        keep[np.union1d(again, again - 1)] = False
        keep[[i for _, i in best.values()]] = True
        ids, values, table = ids[keep], values[keep], table.filter(pa.array(keep))
    return Vectors(ids, values, table)


def top_of_each_row(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the k highest allowed scores of each row, best first, ties to the earlier column."""
    least = np.iinfo(scores.dtype).min if scores.dtype.kind == "i" else -np.inf
    scores = np.where(allowed, scores, least)
    if scores.shape[1] > k:
        allowed = allowed & (scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(row.size) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def ranked(found: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
    """The k best results for each value of `by`, with their `rank`; ties go to the smaller `other`."""
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
