"""Jobs that fit models from count tables, against plain-Python Naive Bayes on the same rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from intentional.functions.text import NUM_FEATURES, add_features, sparse_terms
from intentional.operators.count_tables import (
    ROWS, TERMS, best_label, bucket_counts, model_of, model_table, score_by_group)
from intentional.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from intentional.operators.prepare import prepare_corpus
from intentional.plans import model_jobs, training_jobs
from intentional.sources import files


class PlainBayes:
    """Naive Bayes over rows with "label" and "f" ({bucket: count})."""

    def __init__(self, rows, smoothing=1.0, use_idf=False):
        self.s = smoothing
        df = Counter(j for r in rows for j in r["f"])
        self.weight = (lambda j: math.log((len(rows) + 1) / (df[j] + 1))) if use_idf else (lambda j: 1.0)
        self.rows = Counter(r["label"] for r in rows)
        self.sums = defaultdict(Counter)
        for r in rows:
            for j, x in r["f"].items():
                self.sums[r["label"]][j] += x * self.weight(j)
        self.totals = {c: sum(self.sums[c].values()) for c in self.rows}

    def probabilities(self, f):
        n, scores = sum(self.rows.values()), {}
        for c in sorted(self.rows):
            scores[c] = math.log((self.rows[c] + self.s) / (n + len(self.rows) * self.s)) + sum(
                x * self.weight(j) * math.log((self.sums[c][j] + self.s) / (self.totals[c] + NUM_FEATURES * self.s))
                for j, x in f.items())
        top = max(scores.values())
        total = sum(math.exp(v - top) for v in scores.values())
        return {c: math.exp(v - top) / total for c, v in scores.items()}

    def predict(self, f):
        p = self.probabilities(f)
        return next(c for c in sorted(p) if p[c] >= max(p.values()) * (1 - 1e-9))


def accuracy_and_f1(pairs):
    """Accuracy and support-weighted F1 of (label, prediction) pairs."""
    support, predicted = Counter(c for c, _ in pairs), Counter(p for _, p in pairs)
    right = Counter(c for c, p in pairs if c == p)
    f1 = sum(n * 2 * right[c] / (n + predicted[c]) for c, n in support.items()) / len(pairs)
    return sum(right.values()) / len(pairs), f1


def first_byte(text):
    return hashlib.md5(text.encode()).digest()[0]


def featured(df, *columns):
    """Plain rows with their columns and "f", the bucket counts of the message."""
    rows = add_features(df, "message").select(*columns, "message", "label", sparse_terms("features").alias("f")).collect()
    return [r.asDict() | {"f": {t["bucket"]: t["x"] for t in r["f"]}} for r in rows]


def utterances(spark, scale):
    return prepare_corpus(spark.read.parquet(f"{data_dir(scale)}/utterances.parquet"))


def model_tables(model):
    """Everything a model holds, for comparing two of them."""
    return (model.labels, model.class_counts, model.term_totals,
            sorted((r["label"], r["bucket"], r["count"]) for r in model.likelihoods.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_versions_equal_fresh_fits(spark, scratch_dir, scale):
    path = f"{scratch_dir}/monthly"
    got = training_jobs.nb_monthly_update(spark, data_dir(scale), path).orderBy("month").collect()
    rows = featured(utterances(spark, scale), "created_at")
    months = sorted({r["created_at"].date().replace(day=1) for r in rows})
    assert [r["month"] for r in got] == months
    for i, (month, r) in enumerate(zip(months, got)):
        before = [x for x in rows if x["created_at"].date() < month]
        now = [x for x in rows if x["created_at"].date().replace(day=1) == month]
        assert (r["n_train"], r["n_test"]) == (len(before), len(now))
        if i == 0:
            assert r["accuracy"] is None and r["weighted_f1"] is None
        else:
            model = PlainBayes(before)
            want = accuracy_and_f1([(x["label"], model.predict(x["f"])) for x in now])
            assert (r["accuracy"], r["weighted_f1"]) == pytest.approx(want)
    assert len([v for v in files.list_names(spark, path) if v.startswith("v-")]) == len(months)
    assert model_tables(NaiveBayesModel.load(spark, path)) == model_tables(fit_naive_bayes(utterances(spark, scale)))


def test_months_share_one_reading_of_the_table(spark, scratch_dir, monkeypatch):
    # Made-up rows: a repeated id, an empty and a missing text, and times at both ends of a month.
    rows = [(1, "book a room", "0", "2026-01-31 23:59:59"), (2, "move it now", "1", "2026-01-01 00:00:00"),
            (3, "book a room", "0", "2026-02-01 00:00:00"), (3, "book a room", "0", "2026-02-01 00:00:00"),
            (4, "", "1", "2026-02-28 12:00:00"), (5, None, "1", "2026-03-01 00:00:00"), (6, "move it", "x", "2026-03-02 00:00:00")]
    table = spark.createDataFrame(rows, "utterance_id long, message string, label string, created_at string")
    table.withColumn("created_at", F.col("created_at").cast("timestamp_ntz")).write.parquet(f"{scratch_dir}/utterances.parquet")
    plans, score_and_add = [], training_jobs.score_and_add

    def recorded(session, new_rows, *others):
        plans.append(new_rows._jdf.queryExecution().executedPlan().toString())
        return score_and_add(session, new_rows, *others)

    monkeypatch.setattr(training_jobs, "score_and_add", recorded)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    got = training_jobs.nb_monthly_update(spark, scratch_dir, f"{scratch_dir}/monthly").orderBy("month").collect()
    # Rows that share an id are scored as one and counted each.
    assert [(str(r["month"]), r["n_train"], r["n_test"], r["accuracy"]) for r in got] == [
        ("2026-01-01", 0, 2, None), ("2026-02-01", 2, 3, 0.5)]
    assert len(plans) == 2 and all("InMemoryTableScan" in p for p in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_rows_are_added_to_a_saved_model_without_the_old_rows(spark, scratch_dir):
    old = [("book a room", 0.0), ("book a table", 0.0), ("hello", 3.0)]
    new = [("cancel a room", 1.0), ("book a room", 1.0)]
    path = f"{scratch_dir}/model"
    fit_naive_bayes(spark.createDataFrame(old, "message string, label double")).save(spark, path)
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(new)], "utterance_id long, message string, label double")
    model, figures = training_jobs.score_and_add(spark, rows, path, NaiveBayesModel.load(spark, path))
    assert figures == {"n_train": 3, "n_test": 2, "accuracy": 0.0, "weighted_f1": 0.0, "weighted_precision": 0.0,
                       "weighted_recall": 0.0}
    fresh = fit_naive_bayes(spark.createDataFrame(old + new, "message string, label double"))
    assert model_tables(model) == model_tables(NaiveBayesModel.load(spark, path)) == model_tables(fresh)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cross_validation_matches_plain_python(spark, scratch_dir, scale):
    got = training_jobs.nb_select_and_train(spark, data_dir(scale), f"{scratch_dir}/model").collect()
    rows = featured(utterances(spark, scale))
    assert {(r["use_idf"], r["smoothing"]) for r in got} == set(training_jobs.CANDIDATES) and len(got) == 4
    want = {}
    for r in got:
        pairs = []
        for fold in range(3):
            model = PlainBayes([x for x in rows if first_byte(x["message"]) % 3 != fold], r["smoothing"], r["use_idf"])
            pairs += [(x["label"], model.predict(x["f"])) for x in rows if first_byte(x["message"]) % 3 == fold]
        want[r["use_idf"], r["smoothing"]] = accuracy_and_f1(pairs)
        assert r["n_scored"] == len(rows)
        assert (r["accuracy"], r["weighted_f1"]) == pytest.approx(want[r["use_idf"], r["smoothing"]])
    best = max(training_jobs.CANDIDATES, key=lambda c: (round(want[c][1], 6), not c[0], c[1]))
    assert [(r["use_idf"], r["smoothing"]) for r in got if r["selected"]] == [best]
    saved = NaiveBayesModel.load(spark, f"{scratch_dir}/model")
    assert (saved.settings.idf, saved.smoothing, sum(saved.class_counts)) == (*best, len(rows))


def test_folds_are_scored_with_one_shuffle_which_carries_texts(spark):
    # Made-up rows: one id comes twice, one text is empty, and two rows are not fit for training.
    rows = [(1, "book a room", "1"), (1, "book a room", "1"), (2, None, "1"), (3, "", "0"), (4, "move it now", "x"),
            (5, "move it now", "0")]
    texts = spark.createDataFrame(rows, "utterance_id long, message string, label string")
    counts = bucket_counts(prepare_corpus(texts).withColumn("fold", training_jobs.fold_of(F.col("message"))), ["fold"])
    functions = [(fold, bucket, [f]) for fold in range(3) for bucket, f in ((ROWS, 1.0), (TERMS, 10.0))]
    table = F.broadcast(spark.createDataFrame(functions, "fold int, bucket int, f array<double>"))
    scored = training_jobs.fold_scores(texts, counts, table, 1)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange hashpartitioning(utterance_id") == 1
    assert sorted((r["utterance_id"], r["label"], r["scores"]) for r in scored.collect()) == [
        (1, 1.0, [42.0]), (3, 0.0, [1.0]), (5, 0.0, [21.0])]


def test_weighted_model_from_counts_equals_a_fit(spark):
    from intentional.functions.text import FeatureSettings

    rows = utterances(spark, "odd")
    settings = FeatureSettings(idf=True)
    ours, theirs = model_of(bucket_counts(rows, ["locale"]), settings), fit_naive_bayes(rows, settings=settings)
    assert (ours.labels, ours.class_counts, ours.n_idf_rows) == (theirs.labels, theirs.class_counts, theirs.n_idf_rows)
    assert ours.term_totals == pytest.approx(theirs.term_totals)
    a, b = ({(r["label"], r["bucket"]): r["log_likelihood"] for r in m.likelihoods.collect()} for m in (ours, theirs))
    assert a == pytest.approx(b)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_workspace_models_match_plain_python(spark, scale):
    got = {r["workspace_id"]: r for r in training_jobs.nb_workspace_models(spark, data_dir(scale)).collect()}
    rows = featured(utterances(spark, scale), "workspace_id")
    train, test = ([r for r in rows if (first_byte(r["message"]) < 51) == side] for side in (False, True))
    assert got.keys() == {r["workspace_id"] for r in test}
    for w, r in got.items():
        own_train, own_test = ([x for x in part if x["workspace_id"] == w] for part in (train, test))
        assert (r["n_train"], r["n_test"]) == (len(own_train), len(own_test))
        if not own_train:
            assert r["own_accuracy"] is None and r["own_is_better"] is False
            continue
        model = PlainBayes(own_train)
        assert r["own_accuracy"] == pytest.approx(sum(model.predict(x["f"]) == x["label"] for x in own_test) / len(own_test))
        assert r["own_is_better"] == (r["own_accuracy"] > r["global_accuracy"])
    shared = {r["workspace_id"]: r["accuracy"] for r in model_jobs.per_workspace_holdout_metrics(spark, data_dir(scale)).collect()}
    assert {w: r["global_accuracy"] for w, r in got.items()} == pytest.approx(shared)


def test_group_models_of_one_group_equal_the_global_model(spark):
    rows = utterances(spark, "sf0.001").withColumn("workspace_id", F.lit(7))
    counts = bucket_counts(rows, ["workspace_id"])
    model = model_of(counts)
    scored = score_by_group(rows, ["utterance_id"], ["workspace_id"], model_table(counts, ["workspace_id"], model.labels),
                            len(model.labels))
    own = {r[0]: r[1] for r in scored.select("utterance_id", best_label(F.col("scores"), model.labels)).collect()}
    assert own == {r["utterance_id"]: r["prediction"] for r in model.predict(rows, ["utterance_id"], "message").collect()}


def plain_reviewed(spark, base):
    """Reviewed requests by plain Python: (id, text, label) of the latest review of each request with text."""
    latest = {}
    for r in spark.read.parquet(f"{base}/request_reviews.parquet").collect():
        latest[r["request_id"]] = max(latest.get(r["request_id"], ()), (r["reviewed_at"], r["review_id"], r["label"]),
                                      key=lambda x: x[:2])
    texts = {r["request_id"]: r["value"] for r in spark.read.parquet(f"{base}/requests.parquet").collect()}
    return [(i, texts[i], float(v[2])) for i, v in latest.items() if texts.get(i) is not None and v[2] is not None and v[2] >= 0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reviews_replace_the_model_only_if_better(spark, scratch_dir, scale):
    base = data_dir(scale)
    got = {r["model"]: r for r in training_jobs.nb_retrain_with_reviews(spark, base, f"{scratch_dir}/model").collect()}
    corpus = featured(utterances(spark, scale))
    reviewed = featured(spark.createDataFrame(plain_reviewed(spark, base), "id long, message string, label double"))
    old, new = ([x for x in part if first_byte(x["message"]) >= 51] for part in (corpus, reviewed))
    test = [x for x in corpus + reviewed if first_byte(x["message"]) < 51]
    f1 = {}
    for name, train in (("current", old), ("retrained", old + new)):
        model = PlainBayes(train)
        want = accuracy_and_f1([(x["label"], model.predict(x["f"])) for x in test])
        assert (got[name]["n_train"], got[name]["n_test"]) == (len(train), len(test))
        assert (got[name]["accuracy"], got[name]["weighted_f1"]) == pytest.approx(want)
        f1[name] = round(want[1], 6)
    winner = "retrained" if f1["retrained"] > f1["current"] else "current"
    assert [m for m, r in got.items() if r["promoted"]] == [winner]
    assert sum(NaiveBayesModel.load(spark, f"{scratch_dir}/model").class_counts) == got[winner]["n_train"]


def test_a_better_challenger_is_promoted_and_an_equal_one_is_not(spark, scratch_dir):
    rows = [(1, "book a room", 0.0), (2, "cancel a room", 1.0)]
    test = spark.createDataFrame(rows, "id long, message string, label double")
    good = fit_naive_bayes(test)
    bad = fit_naive_bayes(test.withColumn("label", 1 - F.col("label")))
    for name, current, challenger, want in (("up", bad, good, "new"), ("same", good, good, "old"), ("down", good, bad, "old")):
        report = training_jobs.promote_better(spark, ("old", current), ("new", challenger), test, ["id"], f"{scratch_dir}/{name}")
        assert [r["model"] for r in report.collect() if r["promoted"]] == [want]
        assert len([v for v in files.list_names(spark, f"{scratch_dir}/{name}") if v.startswith("v-")]) == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suspect_labels_match_plain_python(spark, scratch_dir, scale):
    got = {r["model"]: r for r in training_jobs.nb_train_cleaned(
        spark, data_dir(scale), f"{scratch_dir}/suspects", f"{scratch_dir}/model").collect()}
    rows = featured(utterances(spark, scale), "utterance_id")
    train, test = ([r for r in rows if (first_byte(r["message"]) < 51) == side] for side in (False, True))
    models = [PlainBayes([x for x in train if first_byte(x["message"]) % 3 != fold]) for fold in range(3)]
    suspects = set()
    for x in train:
        model = models[first_byte(x["message"]) % 3]
        if model.predict(x["f"]) != x["label"] and max(model.probabilities(x["f"]).values()) >= 0.9:
            suspects.add(x["utterance_id"])
    assert {r["utterance_id"] for r in spark.read.parquet(f"{scratch_dir}/suspects").collect()} == suspects
    for name, part in (("all", train), ("cleaned", [x for x in train if x["utterance_id"] not in suspects])):
        model = PlainBayes(part)
        want = accuracy_and_f1([(x["label"], model.predict(x["f"])) for x in test])
        assert (got[name]["n_train"], got[name]["n_test"]) == (len(part), len(test))
        assert (got[name]["accuracy"], got[name]["weighted_f1"]) == pytest.approx(want)
    assert got["cleaned"]["promoted"] == (round(got["cleaned"]["weighted_f1"], 6) > round(got["all"]["weighted_f1"], 6))


def test_votes_of_all_sources_give_one_label_for_each_text(spark):
    # Votes made up for this test.
    votes = [("utterances", "Book  a room", 0.0), ("uploads", "book a\troom ", 0.0), ("reviews", "book a room", 1.0),
             ("utterances", "tie", 2.0), ("reviews", "TIE", 3.0), ("uploads", "", 4.0), ("uploads", "  ", 4.0)]
    df = spark.createDataFrame(votes, "source string, message string, label double")
    got = sorted(tuple(r) for r in training_jobs.merge_votes(df, ["utterances", "uploads", "reviews"]).collect())
    assert got == [("", 4.0, 2, 0, 2, 0), ("book a room", 0.0, 2, 1, 1, 1), ("tie", None, 1, 1, 0, 1)]


def test_the_merged_corpus_holds_every_vote_and_trains_the_model(spark, scratch_dir):
    base = data_dir("odd")
    rows = training_jobs.nb_train_all_sources(spark, base, f"{scratch_dir}/merged").collect()
    assert len({r["message"] for r in rows}) == len(rows)
    assert sum(r["n_utterances"] for r in rows) == utterances(spark, "odd").count()
    assert sum(r["n_reviews"] for r in rows) == len(plain_reviewed(spark, base))
    assert sum(NaiveBayesModel.load(spark, f"{scratch_dir}/merged/model").class_counts) == sum(r["label"] is not None for r in rows)
