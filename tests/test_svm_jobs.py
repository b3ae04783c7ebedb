"""The SVM jobs on the smallest tables, against plain Python over their weights and rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from conftest import data_dir, rows_of
from intentional.plans import holdout, model_jobs, request_jobs
from test_job_results import buckets

#: Sums of doubles in another order may turn a near tie between two classes.
NEAR_TIES = 0.02


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def prepared(spark, base):
    return holdout.split_utterances(spark.read.parquet(f"{base}/utterances.parquet")).prepared.collect()


@pytest.fixture(scope="module")
def predicted(spark, base):
    return {r["utterance_id"]: r["prediction"] for r in model_jobs.ovr_svm_predict(spark, base).collect()}


def test_predictions_are_the_largest_margin_of_the_exported_weights(spark, base, prepared, predicted):
    intercept, weight = {}, defaultdict(dict)
    for r in model_jobs.ovr_svm_weights(spark, base).collect():
        intercept[r["label"]] = r["intercept"]
        weight[r["label"]][r["bucket"]] = r["weight"]
        assert r["weight"] != 0
    test = [r for r in prepared if r["is_test"]]
    assert predicted.keys() == {r["utterance_id"] for r in test}
    assert intercept.keys() == {r["label"] for r in prepared if not r["is_test"]}

    def margin(label, counts):
        return intercept[label] + sum(n * weight[label].get(b, 0.0) for b, n in counts.items())

    best = {r["utterance_id"]: max(sorted(intercept), key=lambda label: margin(label, buckets(r["message"]))) for r in test}
    assert sum(best[i] != p for i, p in predicted.items()) <= NEAR_TIES * len(best)


def test_reports_count_the_predictions(spark, base, prepared, predicted):
    test = {r["utterance_id"]: r["label"] for r in prepared if r["is_test"]}
    cells = {(r["label"], r["prediction"]): r["n"] for r in model_jobs.svm_confusion_matrix(spark, base).collect()}
    want = Counter((test[i], p) for i, p in predicted.items())
    assert sum(abs(cells.get(k, 0) - want[k]) for k in cells.keys() | want.keys()) <= 2 * NEAR_TIES * len(test)
    support = Counter()
    for (label, _), n in cells.items():
        support[label] += n
    assert support == Counter(test.values())
    report = model_jobs.svm_holdout_report(spark, base).first()
    assert (report["n_clean"], report["n_test"]) == (len(prepared), len(test))
    assert report["accuracy"] == pytest.approx(sum(test[i] == p for i, p in predicted.items()) / len(test), abs=NEAR_TIES)


def test_each_class_is_fitted_against_all_others(spark, base, prepared):
    labels = Counter(r["label"] for r in prepared if not r["is_test"])
    got = model_jobs.ovr_svm_fit(spark, base).collect()
    assert rows_of(r[:3] for r in got) == rows_of((k, n, labels.total() - n) for k, n in labels.items())
    for r in got:  # better than calling every row negative
        assert r["n_negative"] / labels.total() < r["train_accuracy"] <= 1


def test_request_labels_and_their_agreement_with_naive_bayes(spark, base, scratch_dir):
    requests = {r["request_id"]: r for r in spark.read.parquet(f"{base}/requests.parquet").collect()}
    names = {r["label"]: r["name"] for r in spark.read.parquet(f"{base}/intents.parquet").collect()}
    saved = f"{scratch_dir}/svm"
    svm = {r["request_id"]: r for r in request_jobs.svm_train_save_score(spark, base, saved).collect()}
    assert svm.keys() == requests.keys()
    for i, r in svm.items():
        assert (r["prediction"] is None) == (requests[i]["value"] is None)
        assert r["intent"] == (None if r["prediction"] is None else names[int(r["prediction"])])
    again = request_jobs.label_requests_svm(spark, base, saved).collect()  # the saved model, not a new one
    assert rows_of(again) == rows_of(svm.values())
    both = defaultdict(list)
    for r in request_jobs.label_requests_nb(spark, base).collect():
        if r["intent"] is not None:
            both[requests[r["request_id"]]["channel"]].append(r["intent"] == svm[r["request_id"]]["intent"])
    got = {r["channel"]: r for r in request_jobs.svm_vs_nb_agreement(spark, base).collect()}
    assert {k: r["n_requests"] for k, r in got.items()} == {k: len(v) for k, v in both.items()}
    for k, r in got.items():
        assert r["agreement"] == pytest.approx(sum(both[k]) / len(both[k]), abs=NEAR_TIES)
