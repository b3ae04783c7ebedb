"""Hard negatives: vectors of another label that are almost as near to an anchor as one of its own.

Scores are exact integers.  Vectors are scaled and rounded down to integers, whose
inner products come from float32 matrix products modulo several small primes: each
product stays below 2^24, where float32 is exact, and Chinese remaindering puts the
signed score together.  So the same rows give the same ranking on any machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentional.llm.vector_blocks import Vectors, meet_in_blocks, ranked, top_of_each_row, usable

#: float32 holds every integer below 2^24; room is left to add a residue.
EXACT = (1 << 24) - (1 << 13)
#: Components multiplied at once; more are added up modulo the prime.
COMPONENTS = 4096
#: Scores held at once.
SCORES = 1 << 22
#: Squared length of a scaled vector from which scores could leave 64 bits.
LONGEST = 2.0**62


def moduli(components: int, bound: int) -> list[int]:
    """Primes whose products of `components` residues stay exact, enough to tell scores up to ±`bound` apart."""
    p, found, product = 2 * math.isqrt(EXACT // max(1, components)) + 1, [], 1
    while product <= 4 * bound:
        if all(p % d for d in range(3, math.isqrt(p) + 1, 2)):
            found.append(p)
            product *= p
        p -= 2
    return found


def residues(values: np.ndarray, p: int) -> np.ndarray:
    """Integers (as doubles) modulo p, as float32 between -p/2 and p/2."""
    left = np.fmod(values, p)
    return (left - p * np.rint(left / p)).astype(np.float32)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of `a` with all rows of `b`, both integers held as doubles."""
    bound = math.ceil(math.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0)) * 1.001) + 1
    primes = moduli(min(a.shape[1], COMPONENTS), bound)
    kind = np.int32 if 4 * bound * primes[-1] < 2**31 else np.int64
    digits = []
    for p in primes:
        digit = np.zeros((len(a), len(b)), np.float32)
        for i in range(0, a.shape[1], COMPONENTS):
            digit += residues(a[:, i : i + COMPONENTS], p) @ residues(b[:, i : i + COMPONENTS], p).T
            digit -= p * np.rint(digit * np.float32(1 / p))
        # The score is d0 + p0 * (d1 + p1 * (d2 + ...)); earlier digits fix the next one.
        digit = digit.astype(kind)
        for before, q in zip(digits, primes):
            digit = (digit - before) * pow(q, -1, p) % p
        digits.append(digit - p * (digit > p // 2) if digits else digit)
    score = digits.pop()
    while digits:
        score = score * primes[len(digits) - 1] + digits.pop()
    return score


def _pieces(anchors: Vectors, rows: Vectors) -> Iterator[slice]:
    step = max(1, SCORES // max(1, len(rows.ids)))
    return (slice(i, i + step) for i in range(0, len(anchors.ids), step))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: float = 256.0,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a window.

    Nearness is the inner product of vectors scaled and rounded down to integers.
    An anchor's positives are its `n_positives` nearest other rows of its label.
    Its hard negatives for a positive score between `window` per cent of that
    positive's score; the `n_negatives` nearest of them are returned.  Ties go to
    the smaller id.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; other columns of `rows` are left out.

    Rows with a null id or label, a null vector, or a null or non-finite component
    take no part, nor do vectors of scaled length 2^31 or more, whose scores could
    leave 64 bits.  A missing component counts as 0.  Repeated ids count as one row.
    An anchor without positives, or without rows in the window, gives no rows, and so
    does an empty table.
    """
    low, high = window
    plain = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"),
                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    length = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2)))
    plain = plain.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    plain = plain.where(length < LONGEST)
    anchors, plain = plain.where("is_anchor").drop("is_anchor"), plain.drop("is_anchor")

    def positives(asked: Vectors, given: Vectors) -> pa.Table:
        labels = [side.table["label"].to_numpy() for side in (asked, given)]
        own, others, scores = [], [], []
        for label in np.intersect1d(*labels):
            mine, theirs = (np.flatnonzero(of == label) for of in labels)
            b = np.floor(given.values[theirs] * scale)
            step = max(1, SCORES // theirs.size)
            for part in (mine[i : i + step] for i in range(0, mine.size, step)):
                score = inner_products(np.floor(asked.values[part] * scale), b)
                row, column = top_of_each_row(score, asked.ids[part][:, None] != given.ids[theirs], n_positives)
                own.append(asked.ids[part][row])
                others.append(given.ids[theirs][column])
                scores.append(score[row, column])
        return _table(anchor_id=own, positive_id=others, positive_score=scores)

    near = meet_in_blocks(anchors, plain, positives, "anchor_id long, positive_id long, positive_score long")
    near = ranked(near, ["anchor_id"], "positive_score", "positive_id", n_positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(  # a few for each anchor
        F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("near")).checkpoint()
    anchors = anchors.join(near, "id").select("*", "near.positive_score", "near.positive_id").drop("near")

    def negatives(asked: Vectors, given: Vectors) -> pa.Table:
        found = {name: [] for name in ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")}
        labels = [side.table["label"].to_numpy() for side in (asked, given)]
        near_ids, near_scores = (_matrix(asked.table[name], n_positives) for name in ("positive_id", "positive_score"))
        counts = pc.list_value_length(asked.table["positive_id"]).to_numpy()
        b = np.floor(given.values * scale)
        for part in _pieces(asked, given):
            score = inner_products(np.floor(asked.values[part] * scale), b)
            other = labels[0][part][:, None] != labels[1]
            for i in range(n_positives):
                aim = near_scores[part, i]
                # Per cent of the score without leaving 64 bits, rounded towards the inside of the window.
                least = -(-aim // 100 * low + -aim % 100 * low // 100)
                most = aim // 100 * high + aim % 100 * high // 100
                inside = other & (score >= least[:, None]) & (score <= most[:, None]) & (i < counts[part])[:, None]
                row, column = top_of_each_row(score, inside, n_negatives)
                for name, values in zip(found, (asked.ids[part][row], near_ids[part, i][row], given.ids[column], aim[row],
                                                score[row, column])):
                    found[name].append(values)
        return _table(**found)

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = ranked(meet_in_blocks(anchors, plain, negatives, schema), ["anchor_id", "positive_id"], "negative_score",
                  "negative_id", n_negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of at most `width` integers as rows, filled up with 0."""
    sizes = pc.list_value_length(lists).to_numpy()
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = pc.list_flatten(lists).to_numpy()
    return rows


def _table(**columns: list[np.ndarray]) -> pa.Table:
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64) for name, parts in columns.items()})
