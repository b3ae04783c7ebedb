"""Naive Bayes, one-vs-rest SVM and metrics against hand-computed values and brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from intentional.functions.text import NUM_FEATURES, FeatureSettings, add_features, sparse_terms
from intentional.operators import metrics, svm
from intentional.operators.model_store import NotAModelFolder
from intentional.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from intentional.operators.svm import OneVsRestSvm, binary_svm, fit_one_vs_rest_svm
from intentional.plans import holdout, model_jobs

# Two made-up calendar requests per intent class 0..5.
LABELLED = [
    ("when is my next meeting", 0.0), ("what was my previous meeting", 0.0),
    ("find a free slot", 1.0), ("any free slot tomorrow", 1.0),
    ("move my call to friday", 2.0), ("please move my review", 2.0),
    ("what is on today", 3.0), ("what is on my calendar", 3.0),
    ("list upcoming events", 4.0), ("show upcoming events please", 4.0),
    ("delete the reminder", 5.0), ("please delete the call", 5.0),
]
REQUESTS = [("move my lunch", 2.0), ("delete the invite", 5.0), ("what is on tonight", 3.0)]


def _nb_small(spark, relabel=None):
    rows = [("book a room", 0.0), ("book a table", 0.0), ("cancel a room", 1.0)]
    if relabel:
        rows = [(m, relabel.get(l, l)) for m, l in rows]
    return fit_naive_bayes(spark.createDataFrame(rows, "message string, label double"))


def test_naive_bayes_by_hand(spark):
    m = _nb_small(spark)
    assert [round(math.exp(p), 6) for p in m.log_priors] == [0.6, 0.4]
    lik = {(r["label"], r["bucket"]): r["log_likelihood"] for r in m.likelihoods.collect()}
    assert lik[(0.0, 63535)] == pytest.approx(math.log(3 / (4 + NUM_FEATURES)))
    test = spark.createDataFrame([(1, "book a room"), (2, "cancel a"), (3, "hello"), (4, None)],
                                 "id int, message string")
    got = {r["id"]: r for r in m.predict(test, ["id"], "message", with_probabilities=True).collect()}
    assert [round(p, 4) for p in got[1]["probabilities"]] == [0.8182, 0.1818]
    assert got[1]["prediction"] == 0.0
    assert [round(p, 4) for p in got[2]["probabilities"]] == [0.4286, 0.5714]
    assert got[2]["prediction"] == 1.0
    assert [round(p, 4) for p in got[3]["probabilities"]] == [0.6, 0.4]
    assert got[4]["prediction"] is None and got[4]["probability"] is None


def test_label_gap_predicts_label_values(spark):
    m = _nb_small(spark, relabel={1.0: 5.0})
    test = spark.createDataFrame([(1, "cancel a")], "id int, message string")
    assert m.predict(test, ["id"], "message").first()["prediction"] == 5.0


def test_idf_weights_by_hand(spark):
    from intentional.operators.features import idf_weights

    train = spark.createDataFrame([("book a room",), ("book a table",), ("cancel a room",)], "message string")
    table, n = idf_weights(train)
    assert n == 3
    got = {r["bucket"]: (r["df"], r["idf"]) for r in table.collect()}
    assert got[63535] == (2, pytest.approx(math.log(4 / 3)))


def test_metrics_example(spark):
    pairs = [(0.0, 0.0)] * 3 + [(0.0, 1.0), (1.0, 1.0), (1.0, 3.0)] + [(2.0, 0.0)] * 2
    df = spark.createDataFrame(pairs, "label double, prediction double")
    cm = metrics.confusion_long(df)
    assert sorted(tuple(r) for r in cm.collect()) == [
        (0.0, 0.0, 3), (0.0, 1.0, 1), (1.0, 1.0, 1), (1.0, 3.0, 1), (2.0, 0.0, 2)]
    w = metrics.weighted_from_confusion(cm).first()
    assert w["n_test"] == 8
    assert w["accuracy"] == pytest.approx(0.5)
    assert w["weighted_precision"] == pytest.approx(0.425)
    assert w["weighted_recall"] == pytest.approx(0.5)
    assert w["weighted_f1"] == pytest.approx(0.458333, abs=1e-6)
    per = {r["label"]: r for r in metrics.per_class(cm).collect()}
    assert per[3.0]["support"] == 0 and per[3.0]["predicted"] == 1 and per[3.0]["precision"] == 0.0
    wide = {r["label"]: r for r in metrics.confusion_wide(cm, [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]).collect()}
    assert wide[1.0]["n_3"] == 1 and wide[2.0]["n_0"] == 2 and wide[0.0]["n_other"] == 0


def test_metrics_of_no_rows(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    w = metrics.weighted_metrics(df).first()
    assert w["n_test"] == 0 and w["accuracy"] == 0.0


def _brute_force_nb(train_rows, test_rows, v=NUM_FEATURES):
    """Plain-Python multinomial Naive Bayes over (label, {bucket: count}) rows."""
    n_c = Counter(l for l, _ in train_rows)
    labels = sorted(n_c)
    t_cj = defaultdict(Counter)
    for l, f in train_rows:
        t_cj[l].update(f)
    t_c = {l: sum(t_cj[l].values()) for l in labels}
    n, k = len(train_rows), len(labels)
    out = []
    for key, f in test_rows:
        scores = []
        for l in labels:
            s = math.log((n_c[l] + 1) / (n + k))
            for j, x in f.items():
                s += x * math.log((t_cj[l][j] + 1) / (t_c[l] + v))
            scores.append(s)
        top = max(scores)
        z = sum(math.exp(s - top) for s in scores)
        out.append((key, labels[scores.index(top)], 1.0 / z))
    return out


def test_naive_bayes_matches_brute_force(spark):
    for scale in ("sf0.001", "odd"):
        u = spark.read.parquet(f"{data_dir(scale)}/utterances.parquet")
        split = holdout.split_utterances(u)
        feats = add_features(split.prepared, "message").select(
            "utterance_id", "label", "is_test", sparse_terms("features").alias("f")).collect()
        train = [(r["label"], {t["bucket"]: t["x"] for t in r["f"]}) for r in feats if not r["is_test"]]
        test = [(r["utterance_id"], {t["bucket"]: t["x"] for t in r["f"]}) for r in feats if r["is_test"]]
        want = {k: (p, q) for k, p, q in _brute_force_nb(train, test)}
        got = holdout.nb_holdout(u).scored.collect()
        assert len(got) == len(want)
        for r in got:
            p, q = want[r["utterance_id"]]
            assert r["prediction"] == p
            assert r["probability"] == pytest.approx(q, rel=1e-9, abs=1e-12)


def test_probabilities_sum_to_one(spark):
    m = _nb_small(spark)
    test = spark.createDataFrame([(1, "book a room"), (2, "a room please")], "id int, message string")
    for r in m.predict(test, ["id"], "message", with_probabilities=True).collect():
        assert sum(r["probabilities"]) == pytest.approx(1.0)
        assert max(r["probabilities"]) == pytest.approx(r["probability"])


def test_naive_bayes_save_load_and_refusals(spark, scratch_dir):
    m = _nb_small(spark)
    path = f"{scratch_dir}/model"
    m.save(spark, path)
    m.save(spark, path)  # saving again adds a version, deleting nothing
    back = NaiveBayesModel.load(spark, path)
    test = spark.createDataFrame([(1, "book a room"), (2, "cancel a")], "id int, message string")
    a = sorted(tuple(r) for r in m.predict(test, ["id"], "message").collect())
    b = sorted(tuple(r) for r in back.predict(test, ["id"], "message").collect())
    assert a == b
    data_folder = f"{scratch_dir}/data"
    spark.createDataFrame([("x", 1)], "message string, label int").write.csv(data_folder)
    with pytest.raises(NotAModelFolder):
        m.save(spark, data_folder)


def test_idf_weighted_fit_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def watched(text):
        read.add(1)
        return text

    rows = [("a b c", 0.0), ("b c d", 1.0), ("c d", 0.0)]
    train = spark.createDataFrame(rows, "message string, label double").withColumn("message", watched("message"))
    fit_naive_bayes(train, settings=FeatureSettings(idf=True))
    assert read.value == len(rows)


def test_idf_weighted_model_matches_brute_force(spark):
    rows = [("book a room", 0.0), ("book a table", 0.0), ("cancel a room", 1.0)]
    m = fit_naive_bayes(spark.createDataFrame(rows, "message string, label double"),
                        settings=FeatureSettings(idf=True))
    assert m.n_idf_rows == 3
    feats = {r["message"]: {t["bucket"]: t["x"] for t in r["f"]} for r in add_features(
        spark.createDataFrame([(x,) for x, _ in rows] + [("cancel a room now",)], "message string"), "message"
    ).select("message", sparse_terms("features").alias("f")).collect()}
    df = Counter(j for msg, _ in rows for j in feats[msg])
    idf = defaultdict(lambda: math.log(4), {j: math.log(4 / (d + 1)) for j, d in df.items()})

    def weigh(f):
        return {j: x * idf[j] for j, x in f.items()}

    train = [(l, weigh(feats[msg])) for msg, l in rows]
    (_, want_label, want_p), = _brute_force_nb(train, [(1, weigh(feats["cancel a room now"]))])
    test = spark.createDataFrame([(1, "cancel a room now")], "id int, message string")
    got = m.predict(test, ["id"], "message").first()
    assert got["prediction"] == want_label
    assert got["probability"] == pytest.approx(want_p, rel=1e-9)


def test_svm_labels_requests(spark, scratch_dir):
    train = spark.createDataFrame(LABELLED, "message string, label double")
    model = fit_one_vs_rest_svm(train, max_iter=10)
    req = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(REQUESTS)] + [(9, None)],
                                "id int, message string")
    got = {r["id"]: r["prediction"] for r in model.predict(req, ["id"], "message").collect()}
    assert [got[i] for i in range(3)] == [l for _, l in REQUESTS]
    assert got[9] is None
    path = f"{scratch_dir}/svm"
    model.save(spark, path)
    back = OneVsRestSvm.load(spark, path)
    again = {r["id"]: r["prediction"] for r in back.predict(req, ["id"], "message").collect()}
    assert again == got


def test_svm_scores_rows_where_they_are_read(spark):
    model = fit_one_vs_rest_svm(spark.createDataFrame(LABELLED, "message string, label double"), max_iter=5)
    buckets, weights = model._buckets(), model.coefficient_matrix()
    texts = ["", LABELLED[0][0], "one", None, LABELLED[-1][0] + " " + LABELLED[0][0], "never seen before"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, message string").coalesce(1)
    scored = model.margins(rows, ["id"], "message")
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    got = {r["id"]: r["margins"] for r in scored.collect()}
    counts = {r["id"]: r["features"] for r in add_features(rows.where("message is not null"), "message").collect()}
    assert got.keys() == set(range(len(texts))) and got[3] is None
    for i, x in counts.items():
        want = [m.intercept + sum(w[buckets.index(b)] * n for b, n in zip(x.indices, x.values) if b in buckets)
                for m, w in zip(model.ovr.models, weights)]
        assert got[i] == pytest.approx(want)


def test_sliced_vectors_equal_those_of_the_slicer(spark):
    from pyspark.ml.feature import VectorSlicer

    rows = add_features(spark.createDataFrame([(m,) for m, _ in LABELLED] + [("one",)], "message string"), "message")
    buckets = sorted({b for r in rows.collect() for b in r["features"].indices.tolist()})
    both = VectorSlicer(inputCol="features", outputCol="want", indices=buckets).transform(rows).withColumn(
        "got", svm.sliced(F.col("features"), buckets, NUM_FEATURES))
    assert all(r["got"] == r["want"] and r["got"].size == len(buckets) for r in both.collect())


def test_classes_with_many_rows_are_fitted_one_after_another(spark, monkeypatch):
    running, most = [], []

    class Watched(svm.LinearSVC):
        def fit(self, *args):
            running.append(1)
            most.append(len(running))
            try:
                return super().fit(*args)
            finally:
                running.pop()

    monkeypatch.setattr(svm, "LinearSVC", Watched)
    train = spark.createDataFrame(LABELLED, "message string, label double")
    together = fit_one_vs_rest_svm(train, max_iter=3).coefficient_matrix()
    assert max(most) > 1
    most.clear()
    monkeypatch.setattr(svm, "CONCURRENT_BYTES", 1)
    assert fit_one_vs_rest_svm(train, max_iter=3).coefficient_matrix() == pytest.approx(together, abs=1e-9)
    assert most == [1] * 6


def test_binary_svm_matches_the_solver_own_predictions(spark):
    from pyspark.ml.classification import LinearSVC

    rows = holdout.quality_corpus(*(spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("documents", "labels")))
    train, test = rows.where(~F.col("is_test")).coalesce(1), rows.where(F.col("is_test"))
    got = {r["doc_id"]: r["prediction"] for r in binary_svm(train, max_iter=30).predict(test, ["doc_id"], "message").collect()}
    solver = LinearSVC(maxIter=30, regParam=0.1).fit(add_features(train, "message"))
    want = {r["doc_id"]: r["prediction"] for r in solver.transform(add_features(test, "message")).collect()}
    assert got == want
    report = model_jobs.binary_svm_quality(spark, data_dir("sf0.001")).first()
    labels = {r["doc_id"]: r["label"] for r in test.collect()}
    assert report["n_test"] == len(want)
    assert report["accuracy"] == pytest.approx(sum(labels[i] == p for i, p in want.items()) / len(want), abs=0.06)


def test_svm_label_gap(spark):
    rows = [(m, 7.0 if l == 5.0 else l) for m, l in LABELLED]
    model = fit_one_vs_rest_svm(spark.createDataFrame(rows, "message string, label double"), max_iter=10)
    req = spark.createDataFrame([(1, "delete the invite")], "id int, message string")
    assert model.predict(req, ["id"], "message").first()["prediction"] == 7.0


def test_label_a_list_of_messages(spark):
    from intentional.plans.labelling import label_messages

    train = spark.createDataFrame(LABELLED, "message string, label double")
    intents = spark.createDataFrame(
        [(0, "show_schedule_next_previous", "d"), (1, "show_schedule_free_slot", "d"), (2, "Move_activities", "d"),
         (3, "show_schedule", "d"), (4, "show_schedule_upcoming", "d"), (5, "Delete_activities", "d")],
        "label int, name string, description string")
    model = fit_naive_bayes(train)
    rows = label_messages(spark, model, [m for m, _ in REQUESTS], intents).collect()
    assert [r["prediction"] for r in rows] == [l for _, l in REQUESTS]
    assert [r["intent"] for r in rows] == ["Move_activities", "Delete_activities", "show_schedule"]


def test_word_count_and_length_bands_match_python(spark):
    from intentional.plans.model_jobs import LENGTH_BAND_STARTS, length_band, word_count

    texts = ["", "   ", "one", " two  words ", "tab\tand\nnewline here", "a b c d e f g h i j k",
             " ".join(["w"] * 25), "x y z"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, message string")
    got = {r["i"]: (r["n"], r["band"]) for r in df.select(
        "i", word_count(F.col("message")).alias("n"), length_band(word_count(F.col("message"))).alias("band")
    ).collect()}
    for i, t in enumerate(texts):
        n = len(t.split())
        band = max([s for s in LENGTH_BAND_STARTS if n >= s], default=0)
        assert got[i] == (n, band), t


def test_per_length_metrics_add_up_to_the_holdout(spark):
    from intentional.plans import model_jobs

    base = data_dir("odd")
    bands = model_jobs.per_length_holdout_metrics(spark, base).collect()
    whole = model_jobs.holdout_accuracy(spark, base).collect()[0]
    assert sum(r["n_test"] for r in bands) == whole["n_test"]
    correct = sum(r["accuracy"] * r["n_test"] for r in bands)
    assert correct / whole["n_test"] == pytest.approx(whole["accuracy"])


def test_confidence_bands_match_scored_rows(spark):
    base = data_dir("sf0.001")
    rows = model_jobs.nb_holdout_scores(spark, base).collect()
    bands = {}
    for r in rows:
        bands.setdefault(min(9, int(r["probability"] * 10)), []).append(r["prediction"] == r["label"])
    got = {r["band"]: r for r in model_jobs.nb_confidence_bands(spark, base).collect()}
    assert got.keys() == bands.keys()
    for band, right in bands.items():
        kept = [x for b, own in bands.items() if b >= band for x in own]
        assert (got[band]["n_test"], got[band]["n_kept"]) == (len(right), len(kept))
        assert got[band]["accuracy"] == pytest.approx(sum(right) / len(right))
        assert got[band]["accuracy_kept"] == pytest.approx(sum(kept) / len(kept))


def test_few_svm_iterations_come_close_to_a_converged_fit(spark):
    split = holdout.split_utterances(spark.read.parquet(f"{data_dir('sf0.001')}/utterances.parquet"))
    train, test = split.train.coalesce(2).cache(), split.test.coalesce(1).cache()
    narrow = FeatureSettings(num_features=1 << 10)

    def labels(max_iter):
        model = fit_one_vs_rest_svm(train, max_iter=max_iter, settings=narrow)
        scored = model.predict(test, ["utterance_id"], "message", carry_cols=["label"]).collect()
        return {r["utterance_id"]: (r["prediction"], r["label"]) for r in scored}

    best = labels(150)
    accuracy = sum(p == c for p, c in best.values()) / len(best)
    for max_iter, agreed in ((10, 0.9), (30, 0.95)):
        found = labels(max_iter)
        assert sum(found[k][0] == best[k][0] for k in best) >= agreed * len(best)
        assert sum(p == c for p, c in found.values()) / len(found) == pytest.approx(accuracy, rel=0.05)
