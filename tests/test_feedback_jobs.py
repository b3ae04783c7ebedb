"""Texts for annotators, new intents and label roll-outs, against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from intentional.operators.prepare import prepare_corpus
from intentional.plans import feedback_jobs, label_rollout, labelling
from intentional.sources import files


def tables(spark, scale, *names):
    return [spark.read.parquet(f"{data_dir(scale)}/{n}.parquet") for n in names]


def normal(text):
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", text.lower()).strip(" ")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("size", [7, 100000])
def test_texts_to_label_match_plain_python(spark, scale, size):
    utterances, requests, reviews, intents = tables(spark, scale, "utterances", "requests", "request_reviews", "intents")
    got = feedback_jobs.next_texts_to_label(spark, data_dir(scale), size).collect()
    model = labelling.train_naive_bayes(utterances)
    probability = {r["request_id"]: r["probability"] for r in labelling.label_requests_nb(model, requests, intents).collect()}
    latest = {}
    for r in reviews.collect():
        latest[r["request_id"]] = max(latest.get(r["request_id"], ()), (r["reviewed_at"], r["review_id"], r["label"] is not None))
    done = {normal(r["message"]) for r in prepare_corpus(utterances).collect()}
    texts = defaultdict(dict)
    for r in requests.where("value is not null").collect():
        texts[normal(r["value"])][r["request_id"]] = 1 - probability[r["request_id"]]
        if r["request_id"] in latest and latest[r["request_id"]][2]:
            done.add(normal(r["value"]))
    want = {m: (len(ids), sum(ids.values())) for m, ids in texts.items() if m not in done}
    assert len(got) == min(size, len(want)) and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert r["n_requests"] == want[r["message"]][0]
        assert r["expected_errors"] == pytest.approx(want[r["message"]][1], abs=2e-6)
    assert [(r["expected_errors"], r["message"]) for r in got] == sorted(
        ((r["expected_errors"], r["message"]) for r in got), key=lambda x: (-x[0], x[1]))
    chosen = {r["message"] for r in got}
    assert all(want[m][1] <= got[-1]["expected_errors"] + 2e-6 for m in want if m not in chosen)


def new_intents_in_python(corpus, requests, limit):
    """{phrase: (requests, workspaces, example)} for requests {id: (workspace, text)}."""
    def pairs(text):
        words = normal(text).split(" ")
        return {f"{a} {b}" for a, b in zip(words, words[1:])}

    known = set().union(*(pairs(t) for t in corpus))
    found = {i: pairs(t) for i, (_, t) in requests.items()}
    holders = defaultdict(list)
    for i, p in found.items():
        for g in p - known:
            holders[g].append(len(p & known) / len(p))
    new = {g for g, shares in holders.items() if sum(shares) / len(shares) <= limit}
    groups = defaultdict(list)
    for i, p in found.items():
        if len(p & new) > len(p & known):
            groups[max(((len(holders[g]), g) for g in p & new if len(holders[g]) > 1), default=(0, None))[1]].append(i)
    return {g: (len(ids), len({requests[i][0] for i in ids}), min((len(normal(requests[i][1])), normal(requests[i][1])) for i in ids)[1])
            for g, ids in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_new_intents_match_plain_python(spark, scale):
    utterances, requests = tables(spark, scale, "utterances", "requests")
    got = feedback_jobs.discover_new_intents(spark, data_dir(scale)).collect()
    texts = {r["request_id"]: (r["workspace_id"], r["value"]) for r in requests.where("value is not null").collect()}
    want = new_intents_in_python([r["message"] for r in prepare_corpus(utterances).collect()], texts, feedback_jobs.NEW_WORDING)
    assert want and {r["phrase"]: (r["n_requests"], r["n_workspaces"], r["example"]) for r in got} == want


def test_a_new_intent_is_found_behind_a_greeting(spark):
    # Requests made up for the test.
    corpus = spark.createDataFrame([("show my meetings today",), ("cancel the standup at noon",)], "message string")
    rows = [(1, 1, "order a pizza for Ada"), (2, 1, "Please order a pizza"), (2, 1, "Please order a pizza"), (3, 2, "order a  PIZZA now"),
            (4, 2, "good morning show my meetings today"), (5, 2, "good morning cancel the standup at noon"),
            (6, 3, "xyzzy plugh"), (7, 3, "hello"), (8, 3, ""), (9, 3, None)]
    requests = spark.createDataFrame(rows, "request_id long, workspace_id long, value string")
    got = feedback_jobs.new_intents(corpus, requests).collect()
    assert rows_of(got) == rows_of([("order a", 3, 2, "order a pizza now"), (None, 1, 1, "xyzzy plugh")])
    assert feedback_jobs.new_intents(corpus, requests.limit(0)).collect() == []


def test_a_rollout_changes_only_what_the_model_changes(spark, scratch_dir):
    utterances, requests, intents = tables(spark, "odd", "utterances", "requests", "intents")
    path = f"{scratch_dir}/labels"
    model = labelling.train_naive_bayes(utterances)
    labels = labelling.label_requests_nb(model, requests, intents).select("request_id", "prediction", "intent")
    want = {r["request_id"]: (r["prediction"], r["intent"]) for r in labels.collect()}
    wrong, missing = sorted(i for i in want if want[i][0] is not None)[:2]
    # The table's labels: one changed, one left out, and one of a request that the feed no longer holds.
    table = labels.where(F.col("request_id") != missing).withColumn(
        "prediction", F.when(F.col("request_id") == wrong, 99.0).otherwise(F.col("prediction")))
    label_rollout.write_labels(spark, path, table.unionByName(
        spark.createDataFrame([(-1, 1.0, "gone")], "request_id long, prediction double, intent string")))

    changes = label_rollout.relabel_requests(spark, path, model, requests, intents).collect()
    assert rows_of(changes) == rows_of([(wrong, 99.0, want[wrong][1], *want[wrong]), (missing, None, None, *want[missing])])
    after = label_rollout.read_labels(spark, path).collect()
    assert rows_of(after) == rows_of([(i, *v) for i, v in want.items()] + [(-1, 1.0, "gone")])

    versions = files.list_names(spark, path)
    assert label_rollout.relabel_requests(spark, path, model, requests, intents).collect() == []
    assert files.list_names(spark, path) == versions
