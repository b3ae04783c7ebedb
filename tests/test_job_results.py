"""Jobs on the smallest tables against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_dir, rows_of
from intentional.plans import corpus_jobs, holdout, model_jobs, request_jobs

BUCKETS = 1 << 18


def murmur3(data: bytes, seed: int = 42) -> int:
    """The 32-bit x86 variant of MurmurHash3, as a signed integer."""
    def mixed(k):
        k = k * 0xCC9E2D51 & 0xFFFFFFFF
        return (k << 15 | k >> 17) * 0x1B873593 & 0xFFFFFFFF

    h, whole = seed, len(data) // 4 * 4
    for i in range(0, whole, 4):
        h ^= mixed(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13 | h >> 19) & 0xFFFFFFFF) * 5 + 0xE6546B64 & 0xFFFFFFFF
    if len(data) > whole:
        h ^= mixed(int.from_bytes(data[whole:], "little"))
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & 0xFFFFFFFF
    h = (h ^ h >> 13) * 0xC2B2AE35 & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >> 31 else h


def bigrams(text: str) -> list[str]:
    tokens = re.split(r"[\t-\r ]", text.lower())
    while tokens and not tokens[-1]:
        tokens.pop()
    return [" ".join(pair) for pair in zip(tokens, tokens[1:])]


def buckets(text: str) -> Counter:
    return Counter(murmur3(b.encode()) % BUCKETS for b in bigrams(text))


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def prepared(spark, base):
    corpus = holdout.split_utterances(spark.read.parquet(f"{base}/utterances.parquet")).prepared
    return corpus.select("utterance_id", "workspace_id", "locale", "message", "label", "is_test").collect()


@pytest.fixture(scope="module")
def labelled(spark, base):
    """Every distinct request with its predicted intent."""
    requests = {r["request_id"]: r for r in spark.read.parquet(f"{base}/requests.parquet").collect()}
    return [(requests[r["request_id"]], r) for r in request_jobs.label_requests_nb(spark, base).collect()]


def test_vocabulary_and_collisions(spark, base):
    texts = [r[0] for r in spark.read.parquet(f"{base}/utterances.parquet").select("message").collect() if r[0] is not None]
    found = Counter(b for t in texts for b in bigrams(t))
    held = defaultdict(list)
    for b in found:
        held[murmur3(b.encode()) % BUCKETS].append(b)
    shared = [(k, len(v), sorted(v)) for k, v in held.items() if len(v) > 1]
    assert rows_of(corpus_jobs.bucket_collisions(spark, base).collect()) == rows_of(shared)
    want = (sum(found.values()), len(found), len(held), len(shared))
    assert tuple(corpus_jobs.vocabulary_size(spark, base).first()) == want


def test_request_features(spark, base, labelled):
    want = [(q["request_id"], b, n) for q, _ in labelled if q["value"] is not None for b, n in buckets(q["value"]).items()]
    assert rows_of(request_jobs.request_features(spark, base).collect()) == rows_of(want)


def test_tfidf_features(spark, base, prepared):
    counts = {r["utterance_id"]: buckets(r["message"]) for r in prepared}
    train = [counts[r["utterance_id"]] for r in prepared if not r["is_test"]]
    rows_with = Counter(b for c in train for b in c)
    want = [(i, b, n * math.log((len(train) + 1) / (rows_with[b] + 1))) for i, c in counts.items() for b, n in c.items()]
    assert rows_of(corpus_jobs.tfidf_features(spark, base).collect(), 6) == rows_of(want, 6)


def test_top_bigrams_per_intent(spark, base, prepared):
    found = defaultdict(Counter)
    for r in prepared:
        found[r["label"]].update(bigrams(r["message"]))
    want = [(label, rank, b, n) for label, c in found.items()
            for rank, (b, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:10], 1)]
    assert rows_of(corpus_jobs.top_bigrams_per_intent(spark, base).collect()) == rows_of(want)


def test_request_summaries_follow_the_labels(spark, base, labelled):
    assert len({q["request_id"] for q, _ in labelled}) == len(labelled)
    days = Counter((q["received_at"].date(), r["intent"]) for q, r in labelled)
    assert rows_of(request_jobs.intent_volume_by_day(spark, base).collect()) == rows_of((*k, n) for k, n in days.items())
    spaces = Counter(q["workspace_id"] for q, _ in labelled)
    volume = Counter((q["workspace_id"], r["intent"]) for q, r in labelled)
    want = [(w, intent, n, n / spaces[w]) for (w, intent), n in volume.items()]
    assert rows_of(request_jobs.intent_volume_by_workspace(spark, base).collect()) == rows_of(want)
    unsure = [(r["request_id"], r["probability"]) for q, r in labelled if q["value"] is not None and r["probability"] < 0.5]
    got = request_jobs.low_confidence_requests(spark, base).select("request_id", "probability").collect()
    assert rows_of(got, 6) == rows_of(unsure, 6)


def test_misclassified_rows_and_groups_follow_the_scores(spark, base, prepared):
    scored = {r["utterance_id"]: r for r in model_jobs.nb_holdout_scores(spark, base).collect()}
    test = [r for r in prepared if r["is_test"]]
    assert scored.keys() == {r["utterance_id"] for r in test}
    wrong = [(r["utterance_id"], r["message"]) for r in test if scored[r["utterance_id"]]["prediction"] != r["label"]]
    got = model_jobs.holdout_misclassified(spark, base).select("utterance_id", "message").collect()
    assert rows_of(got) == rows_of(wrong)
    for job, column in ((model_jobs.per_workspace_holdout_metrics, "workspace_id"), (model_jobs.per_locale_holdout_metrics, "locale")):
        right = defaultdict(list)
        for r in test:
            right[r[column]].append(scored[r["utterance_id"]]["prediction"] == r["label"])
        want = [(k, len(v), sum(v) / len(v)) for k, v in right.items()]
        assert rows_of(job(spark, base).select(column, "n_test", "accuracy").collect()) == rows_of(want)
