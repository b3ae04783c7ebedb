"""Approximate profiles against exact brute-force values."""

from __future__ import annotations

import math
from collections import defaultdict

from conftest import data_dir
from intentional.functions.text import add_ngrams, add_tokens
from intentional.operators import corpus
from intentional.operators.prepare import prepare_corpus


def _prepared_tokens(spark, scale):
    p = prepare_corpus(spark.read.parquet(f"{data_dir(scale)}/utterances.parquet"))
    rows = add_ngrams(add_tokens(p.select("label", "message"), "message", "tok"), "tok", "bi").collect()
    return p, rows


def test_distinct_bigram_estimates_within_five_percent(spark):
    p, rows = _prepared_tokens(spark, "sf0.01")
    exact = defaultdict(set)
    n_rows = defaultdict(int)
    for r in rows:
        exact[r["label"]].update(r["bi"])
        n_rows[r["label"]] += 1
    for r in corpus.approx_distinct_bigrams_per_intent(p).collect():
        assert r["n_rows"] == n_rows[r["label"]]
        want = len(exact[r["label"]])
        assert abs(r["approx_distinct_bigrams"] - want) <= 0.05 * want


def test_length_quantiles_rank_within_one_percent(spark):
    p, rows = _prepared_tokens(spark, "sf0.01")
    counts = defaultdict(list)
    for r in rows:
        counts[r["label"]].append(len(r["tok"]))
    for r in corpus.approx_message_length_quantiles(p).collect():
        values = sorted(counts[r["label"]])
        n = len(values)
        assert r["n_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
