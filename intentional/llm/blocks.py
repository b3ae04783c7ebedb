"""Document blocks that ask each other which keys they share.

Documents are dealt into blocks of a few megabytes, each a range of ids.  A block
sends its distinct 64-bit keys, packed, to buckets of the key space; each bucket
answers how many blocks hold a key and whether an earlier block does.  A key that
a third of all documents share is sent once per block, so no task collects a hot
group, and no key, link or answer passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentional.llm import text_arrays as ta

#: Name of the column that holds a row's block; an input column of this name is dropped.
BLOCK = "__block"
BLOCK_BYTES = 8 << 20
#: Ranges whose bounds are measured; more blocks than these divide the ranges evenly.
RANGES = 256
#: Keys that a bucket gets on average.
BUCKET_KEYS = 1 << 20
ANSWERS = "block long, part int, bucket int, answer binary"


@dataclass(frozen=True)
class Blocks:
    """Documents with their block, partitioned by it, and the sizes that plans need."""

    frame: DataFrame
    partitions: int
    text_bytes: int

    def meet(self, rows: DataFrame) -> DataFrame:
        """Partition rows with a column `block` as the documents are."""
        return rows.repartition(self.partitions, "block")


def id_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int | None = None) -> Blocks:
    """Deal documents into ranges of ids with about `block_bytes` (BLOCK_BYTES unless given) of text each.

    Rows of equal id share a block and a smaller id never has a later block.
    A null id counts as smaller than any other.
    """
    docs = docs.drop(BLOCK)
    shares = [i / RANGES for i in range(1, RANGES)]
    n_bytes, low, high, cuts = docs.agg(
        F.sum(F.octet_length(text_col)), F.min(id_col), F.max(id_col), F.percentile_approx(id_col, shares, 10_000)
    ).first()
    blocks = max(1, math.ceil((n_bytes or 0) / (block_bytes or BLOCK_BYTES)))
    ranges = min(blocks, RANGES)
    cuts = sorted({cuts[i * RANGES // ranges - 1] for i in range(1, ranges)} - {low}) if cuts else []
    partitions = 2 * blocks  # few partitions get more than one or two blocks
    block = _range_of(F.col(id_col), cuts, low or 0, high or 0, math.ceil(blocks / ranges))
    return Blocks(docs.withColumn(BLOCK, block).repartition(partitions, BLOCK), partitions, n_bytes or 0)


def _range_of(key: Column, cuts: list[int], low: int, high: int, parts: int) -> Column:
    literal = F.array(*(F.lit(x).cast("long") for x in cuts)) if cuts else F.array().cast("array<long>")
    index = F.size(F.filter(literal, lambda cut: cut <= key)).cast("long")
    if parts > 1:
        begins = F.element_at(F.array(*(F.lit(x).cast("long") for x in [low, *cuts])), (index + 1).cast("int"))
        ends = F.element_at(F.array(*(F.lit(x).cast("long") for x in [*cuts, high + 1])), (index + 1).cast("int"))
        index = index * parts + F.least(F.lit(parts - 1), F.floor((key - begins) / (ends - begins) * parts))
    return F.when(key.isNull(), 0).otherwise(index).cast("long")


def bucket_bits(keys: float) -> int:
    """Leading key bits that name a bucket, for an expected number of keys."""
    return max(1, math.ceil(math.log2(max(2.0, keys / BUCKET_KEYS))))


def packed(block: int, part: int, keys: np.ndarray, bits: int, short: bool) -> pa.Table:
    """Sorted distinct keys of a block, one row for each bucket that gets some.

    `short` sends 32 bits of each key below the bucket's: enough to rule keys
    out, not to tell that two are equal.
    """
    of = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.searchsorted(of, np.arange((1 << bits) + 1))
    full = np.flatnonzero(np.diff(edges))
    if short:
        keys = (keys >> np.uint64(32 - bits)).astype(np.uint32)
    return pa.table(
        {
            "block": pa.array(np.full(full.size, block), pa.int64()),
            "part": pa.array(np.full(full.size, part), pa.int32()),
            "bucket": pa.array(full, pa.int32()),
            "answer": pa.array([keys[edges[b] : edges[b + 1]].tobytes() for b in full], pa.binary()),
        }
    )


def exchanged(sent: DataFrame, short: bool) -> DataFrame:
    """Answer each row of packed keys with one byte per key.

    The byte is twice the number of blocks that hold the key, 127 at most, plus
    one if a smaller block holds it.
    """

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        lists = [np.frombuffer(x.as_buffer(), np.uint32 if short else np.uint64) for x in table["answer"]]
        sizes = np.array([x.size for x in lists])
        keys = np.concatenate(lists)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        count = np.diff(np.append(first, keys.size))
        found = np.repeat(np.minimum(count, 127) * 2 + 1, count).astype(np.uint8)
        found[first] -= 1
        answer = np.empty_like(found)
        answer[order] = found
        ends = np.cumsum(sizes)
        answers = [answer[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)]
        return table.set_column(3, "answer", pa.array(answers, pa.binary())).select(["block", "part", "bucket", "answer"])

    return sent.groupBy("part", "bucket").applyInArrow(meet, ANSWERS)


def answers(table: pa.Table, part: int) -> np.ndarray:
    """The answers to a block's sorted keys, in the order of the keys."""
    table = table.filter(pa.compute.equal(table["part"], part)).sort_by("bucket")
    return np.frombuffer(b"".join(x.as_py() for x in table["answer"]), np.uint8)


def ask(
    blocks: Blocks, keys_of: Callable[..., np.ndarray], keys: float, short: bool, part: int = 0, found: DataFrame | None = None
) -> DataFrame:
    """Answers to the keys that `keys_of` finds in each block, labelled `part`.

    With earlier answers in `found`, `keys_of` gets a block's answers as well.
    `keys` is about how many keys all blocks hold.
    """
    bits = bucket_bits(keys)

    def send(key: tuple, table: pa.Table, *more: pa.Table) -> pa.Table:
        return packed(key[0].as_py(), part, ta.distinct(keys_of(table, *more)), bits, short)

    if found is None:
        sent = blocks.frame.groupBy(BLOCK).applyInArrow(lambda key, table: send(key, table), ANSWERS)
    else:
        sides = blocks.frame.groupBy(BLOCK).cogroup(blocks.meet(found).groupBy("block"))
        sent = sides.applyInArrow(lambda key, table, other: send(key, table, other), ANSWERS)
    return exchanged(sent, short)
