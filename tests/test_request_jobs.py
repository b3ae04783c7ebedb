"""Request-side jobs on the smallest tables: keys, merges, decoding and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from intentional.plans import labelling, model_jobs, request_jobs


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def test_labels_are_keyed_and_decoded(spark, base, scratch_dir):
    out = request_jobs.label_requests_nb(spark, base, out_dir=f"{scratch_dir}/labels")
    n_requests = spark.read.parquet(f"{base}/requests.parquet").select("request_id").distinct().count()
    assert out.count() == out.select("request_id").distinct().count() == n_requests
    names = {r["label"]: r["name"] for r in spark.read.parquet(f"{base}/intents.parquet").collect()}
    for r in out.where(F.col("prediction").isNotNull()).limit(200).collect():
        assert r["intent"] == names.get(int(r["prediction"]))
        assert 0.0 < r["probability"] <= 1.0
    nulls = out.where(F.col("prediction").isNull())
    assert nulls.where(F.col("intent").isNotNull() | F.col("probability").isNotNull()).count() == 0


def test_probabilities_agree_with_labels(spark, base):
    probs = request_jobs.request_probabilities(spark, base)
    sums = probs.groupBy("request_id").agg(F.sum("probability").alias("s"), F.max("probability").alias("m"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    labels = request_jobs._nb_labelled(spark, base).where(F.col("prediction").isNotNull())
    j = labels.join(sums, "request_id")
    assert j.where(F.abs(F.col("m") - F.col("probability")) > 1e-12).count() == 0


def test_upsert_is_idempotent(spark, base, scratch_dir):
    path = f"{scratch_dir}/merged"
    table = request_jobs.upsert_request_labels(spark, base, table_dir=path)
    requests = spark.read.parquet(f"{base}/requests.parquet")
    first = requests.groupBy("request_id").agg(F.min("ingested_at").alias("m"))
    assert table.count() == table.select("request_id").distinct().count() == first.count()
    assert table.join(first, "request_id").where(F.col("m") != F.col("first_ingested_at")).count() == 0
    model = labelling.train_naive_bayes(spark.read.parquet(f"{base}/utterances.parquet"))
    added = labelling.upsert_request_labels(spark, path, model, requests,
                                            spark.read.parquet(f"{base}/intents.parquet"))
    assert added == 0


def test_conversation_turns_take_the_smallest_user_text(spark, base):
    conv = spark.read.parquet(f"{base}/conversations.parquet")
    out = request_jobs.label_conversation_turns(spark, base)
    assert out.count() == out.select("conv_id", "turn").distinct().count()
    users = conv.where(F.lower(F.trim(F.col("role"))) == "user").select("conv_id", "turn").distinct()
    assert out.count() == users.count()


def test_request_batch_positions(spark, base):
    b = request_jobs.request_batch(spark, base)
    per_session = b.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("p"),
                                              F.countDistinct("position").alias("d"))
    assert per_session.where((F.col("n") != F.col("p")) | (F.col("n") != F.col("d"))).count() == 0


def test_model_round_trips(spark, scratch_dir):
    base = data_dir("sf0.001")
    nb = model_jobs.model_roundtrip_nb(spark, base, model_dir=f"{scratch_dir}/nb")
    assert nb.count() > 0 and nb.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    svm = model_jobs.model_roundtrip_svm(spark, base, model_dir=f"{scratch_dir}/svm")
    assert svm.count() > 0 and svm.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_live_metrics_count_reviewed_requests(spark, base):
    m = request_jobs.live_metrics(spark, base).first()
    cm = request_jobs.live_confusion_matrix(spark, base)
    assert m["n_reviewed"] == cm.agg(F.sum("n")).first()[0]
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])


def test_intent_share_drift_matches_brute_force(spark):
    from collections import Counter
    from datetime import date, datetime, timedelta

    # Made-up labelled requests: a Sunday and the Monday after it fall in different
    # weeks, one request has no send time, one has no text, one class is absent
    # from the corpus.
    labelled_rows = [
        (1, datetime(2026, 3, 1, 23, 59), 0.0, "a"),
        (2, datetime(2026, 3, 2, 0, 0), 0.0, "a"),
        (3, datetime(2026, 3, 3, 8, 0), 1.0, "b"),
        (4, datetime(2026, 3, 4, 8, 0), 1.0, "b"),
        (5, datetime(2026, 3, 4, 9, 0), 7.0, None),
        (6, None, 1.0, "b"),
        (7, datetime(2026, 3, 5, 9, 0), None, None),
    ]
    labelled = spark.createDataFrame(
        labelled_rows, "request_id long, received_at timestamp_ntz, prediction double, intent string"
    )
    corpus_labels = [0.0, 0.0, 0.0, 1.0, 2.0, 2.0]
    corpus = spark.createDataFrame([(f"m{i}", x) for i, x in enumerate(corpus_labels)], "message string, label double")
    got = {(r["week"], r["label"]): r for r in labelling.intent_share_drift(labelled, corpus).collect()}

    def week_of(ts):
        return None if ts is None else (ts.date() - timedelta(days=ts.weekday()))

    counts = Counter((week_of(ts), p) for _, ts, p, _ in labelled_rows if p is not None)
    totals = Counter()
    for (w, _), n in counts.items():
        totals[w] += n
    corpus_share = {k: v / len(corpus_labels) for k, v in Counter(corpus_labels).items()}
    assert set(got) == set(counts)
    assert (date(2026, 2, 23), 0.0) in got and (date(2026, 3, 2), 0.0) in got
    for key, n in counts.items():
        r = got[key]
        assert r["n_requests"] == n
        assert r["week_share"] == pytest.approx(n / totals[key[0]])
        assert r["corpus_share"] == pytest.approx(corpus_share.get(key[1], 0.0))
        assert r["share_gap"] == pytest.approx(n / totals[key[0]] - corpus_share.get(key[1], 0.0))


def test_model_agreement_matches_brute_force(spark):
    # Made-up labels of two models: a request without text, a request only one
    # model saw, and a request with no channel.
    first_rows = [(1, "web", 0.0), (2, "web", 1.0), (3, "chat", 2.0), (4, None, 2.0), (5, "web", None), (6, "chat", 3.0)]
    second_rows = [(1, 0.0), (2, 2.0), (3, 2.0), (4, 2.0), (5, None)]
    first = spark.createDataFrame(first_rows, "request_id long, channel string, prediction double")
    second = spark.createDataFrame(second_rows, "request_id long, prediction double")
    got = {r["channel"]: (r["n_requests"], r["n_agree"], r["agreement"])
           for r in labelling.model_agreement(first, second).collect()}
    other = {k: p for k, p in second_rows if p is not None}
    want = {}
    for k, ch, p in first_rows:
        if p is None or k not in other:
            continue
        n, a = want.get(ch, (0, 0))
        want[ch] = (n + 1, a + int(p == other[k]))
    assert {ch: (n, a) for ch, (n, a, _) in got.items()} == want
    for ch, (n, a, share) in got.items():
        assert share == pytest.approx(a / n)
