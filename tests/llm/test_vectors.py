"""Hard negatives and nearest vectors against plain versions; all vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from intentional.llm import vector_blocks
from intentional.llm.hard_negatives import inner_products, mine_hard_negatives
from intentional.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, cell int, block int, score int, rank int"


def usable_rows(rows):
    return {i: (np.array(v, np.float64), label) for i, v, label in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


def plain_negatives(rows, anchor_step):
    """Hard negatives by definition, from (id, vector, label) rows of equal length."""
    live = {i: (np.floor(256 * v).astype(np.int64), label) for i, (v, label) in usable_rows(rows).items() if label is not None}
    ids, matrix = sorted(live), np.array([live[i][0] for i in sorted(live)])
    labels = np.array([live[i][1] for i in ids])
    found = []
    for a in (i for i in ids if i % anchor_step == 0):
        scores = matrix @ live[a][0]
        order = [(int(scores[j]), ids[j], labels[j]) for j in np.lexsort((ids, -scores)) if ids[j] != a]
        for p, positive, _ in [x for x in order if x[2] == live[a][1]][:5]:
            window = [x for x in order if x[2] != live[a][1] and 50 * p <= 100 * x[0] <= 95 * p][:3]
            found += [(a, positive, rank, n, p, s) for rank, (s, n, _) in enumerate(window, 1)]
    return sorted(found)


def plain_nearest(rows, query_step, k=20):
    live = {i: v for i, (v, _) in usable_rows(rows).items() if np.any(v)}
    ids, matrix = np.array(sorted(live)), np.array([live[i] for i in sorted(live)])
    found = {}
    for q in ids[ids % query_step == 0]:
        scores = (matrix * live[q]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        found[int(q)] = [(int(ids[j]), float(scores[j])) for j in order if ids[j] != q][:k]
    return found


def with_clashes(spark, rows):
    """Rows with more columns, named like those that the library uses itself."""
    return spark.createDataFrame([(*r, "x", "y", 1, 2, 3, 4) for r in rows], SCHEMA)


def table_rows(spark, scale):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, monkeypatch):
    if request.param == "many blocks":
        monkeypatch.setattr(vector_blocks, "BLOCK_BYTES", 20_000)
        monkeypatch.setattr(vector_blocks, "CHUNK_BYTES", 4_000)


@pytest.mark.parametrize("size, high", [(1, 10), (64, 300), (64, 2**20), (700, 2**24), (5000, 2**12), (9, 2**28)])
def test_inner_products_modulo_primes_are_exact(size, high):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-high, high + 1, (n, size)) for n in (7, 11))
    a[0], b[0], b[1] = high, high, -high
    assert (inner_products(a.astype(float), b.astype(float)) == a @ b.T).all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hard_negatives_equal_plain_search(spark, scale, blocks):
    rows = table_rows(spark, scale)
    got = mine_hard_negatives(with_clashes(spark, rows), F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 50)


def test_hard_negatives_of_ties_repeats_and_odd_rows(spark):
    near, far = [1.0, 0.5, 0.0], [0.75, 0.25, 0.0]
    rows = [(i, near, i % 2) for i in range(0, 40)] + [(i, far, i % 3) for i in range(40, 90)]
    rows += [(100, None, 1), (101, near, None), (102, [1.0, None, 0.0], 1), (103, [1.0, float("nan"), 0.0], 1),
             (104, [0.0, 0.0, 0.0], 1), (105, [float("inf"), 0.0, 0.0], 0), (None, near, 1)]
    want = plain_negatives(rows, 10)
    assert len(want) > 50
    got = mine_hard_negatives(with_clashes(spark, rows + rows[:30]), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want
    short = mine_hard_negatives(with_clashes(spark, [(0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.75, 3.0], 2)]), F.col("vec_id") == 0)
    assert [tuple(r) for r in short.collect()] == [(0, 1, 1, 2, 65536, 49152)]


@pytest.mark.parametrize("search", [mine_hard_negatives, nearest_vectors])
def test_vector_searches_of_an_empty_table(spark, search):
    assert search(with_clashes(spark, []), F.col("vec_id") % 2 == 0).collect() == []
    assert search(with_clashes(spark, [(1, None, None), (2, [], 1)]), F.lit(True)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_vectors_find_what_plain_search_finds(spark, scale, blocks):
    rows = table_rows(spark, scale)
    want = plain_nearest(rows, 20)
    found = {}
    for query, rank, other, score in nearest_vectors(with_clashes(spark, rows), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(query, []).append((other, score))
        assert rank == len(found[query])
    assert {q: len(near) for q, near in found.items()} == {q: len(near) for q, near in want.items()}
    exact = {i: v for i, (v, _) in usable_rows(rows).items()}
    for q, near in found.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(float(exact[q] @ exact[i]), abs=1e-12) for i, score in near)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.98 * sum(map(len, want.values()))


def test_nearest_vectors_of_equal_rows_come_by_id(spark):
    rows = [(i, [0.3, 0.4, 0.1], 0) for i in range(60)] + [(70, [0.0, 0.0, 0.0], 0), (71, [0.1], 0)]
    got = nearest_vectors(with_clashes(spark, rows + rows), F.col("vec_id") == 20, k=25).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [i for i in range(26) if i != 20]
    few = nearest_vectors(with_clashes(spark, rows[-3:]), F.lit(True)).orderBy("query_id").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in few] == [(59, 1, 71), (71, 1, 59)]
