"""Training jobs that keep Naive Bayes models current, chosen and safe to replace.

All of them fit models from count tables (``operators/count_tables.py``): the
training rows are read once, and the models of months, folds, workspaces or
sources follow by adding and subtracting counts.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentional.functions.labels import is_class_label
from intentional.functions.text import FeatureSettings, normal_form
from intentional.operators import metrics
from intentional.operators.count_tables import (
    ROWS, TERMS, best_label, bucket_counts, count_columns, log_priors, model_of, model_table, score_by_group)
from intentional.operators.linear import bounded_broadcast
from intentional.operators.naive_bayes import NaiveBayesModel
from intentional.operators.prepare import is_test_row, prepare_corpus
from intentional.plans import holdout, ingest
from intentional.session import new_output_dir
from intentional.sources.requests import distinct_requests, latest_reviews
from intentional.sources.tables import read_table

FOLDS = 3

#: Settings tried by cross-validation, the preferred one first: (weight by inverse document frequency, smoothing).
CANDIDATES = [(False, 1.0), (False, 0.1), (True, 1.0), (True, 0.1)]

#: Utterances that one task scores by all candidates; it holds their sums in memory.
SCORED_PER_TASK = 100_000

#: Predictions at least this sure of another label make a training row a suspect.
SUSPECT_PROBABILITY = 0.9


def fold_of(message: Column, folds: int = FOLDS) -> Column:
    """Fold of a text, the same for all its copies: first byte of its MD5, modulo ``folds``."""
    return F.conv(F.substring(F.md5(message), 1, 2), 16, 10).cast("int") % folds


def _with_fold(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fold", fold_of(F.col("message")))


def _labels(counts: DataFrame) -> list[float]:
    return [r["label"] for r in counts.select("label").distinct().orderBy("label").collect()]


def _other_folds(counts: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Counts keyed by the fold that they leave out: each row goes to every fold but its own."""
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    return counts.select(F.explode(others).alias("fold"), "label", "bucket", "t", "df")


# -- monthly updates ----------------------------------------------------

def score_and_add(spark: SparkSession, new_rows: DataFrame, model_dir: str,
                  model: NaiveBayesModel | None) -> tuple[NaiveBayesModel, dict]:
    """Score newly labelled rows with ``model``, add them to it and save the result as a new version.

    Returns the new model and the figures of the old one on these rows (null
    without a model).  No older row is read: the model's own counts stand for them.
    """
    figures = {"n_train": 0, "accuracy": None, "weighted_f1": None}
    if model:
        scored = model.predict(new_rows, ["utterance_id"], "message", carry_cols=["label"])
        figures = metrics.weighted_metrics(scored).first().asDict() | {"n_train": sum(model.class_counts)}
    counts = bucket_counts(new_rows, [])
    updated = model_of(counts.unionByName(model_counts(spark, model)) if model else counts)
    updated.save(spark, model_dir)
    return updated, figures | {"n_test": sum(updated.class_counts) - figures["n_train"]}


def model_counts(spark: SparkSession, model: NaiveBayesModel) -> DataFrame:
    """The counts that an unweighted model was made of, as a count table without document frequencies."""
    if model.settings.idf:
        raise ValueError("counts weighted by document frequency cannot be added to")
    rows = spark.createDataFrame([(lab, ROWS, float(n)) for lab, n in zip(model.labels, model.class_counts)],
                                 "label double, bucket int, t double")
    terms = model.likelihoods.select("label", "bucket", F.col("count").alias("t"))
    return rows.unionByName(terms).withColumn("df", F.lit(0).cast("bigint"))


def nb_monthly_update(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Walk through the labelled months: score each with the model of all earlier ones, add it, save a version.

    A running service calls :func:`score_and_add` with the rows of the month just ended.
    """
    rows = prepare_corpus(read_table(spark, base_dir, "utterances"))
    # Every month is filtered from these rows twice.  Kept on disk, they are read and prepared once and take no memory.
    rows = rows.select("utterance_id", "message", "label", "created_at").persist(StorageLevel.DISK_ONLY)
    months = rows.select(F.trunc("created_at", "month").alias("m")).distinct().orderBy("m").collect()
    path, model, report = model_dir or new_output_dir(spark, "nb_monthly"), None, []
    for (month,) in months:
        start = F.lit(month)
        new = rows.where((F.col("created_at") >= start.cast("timestamp_ntz"))
                         & (F.col("created_at") < F.add_months(start, 1).cast("timestamp_ntz")))
        model, got = score_and_add(spark, new, path, model)
        report.append((month, got["n_train"], got["n_test"], got["accuracy"], got["weighted_f1"]))
    rows.unpersist()
    return spark.createDataFrame(report, "month date, n_train bigint, n_test bigint, accuracy double, weighted_f1 double")


# -- cross-validation ---------------------------------------------------

def candidate_table(counts: DataFrame, labels: list[float], candidates: list[tuple[bool, float]],
                    settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """(fold, bucket, f): the functions of every candidate, fitted on all folds but this one.

    ``f`` holds one function for each candidate and label, in this order.
    """
    wide = count_columns(_other_folds(counts), ["fold"], labels).checkpoint(eager=True)
    n_rows = wide.where(F.col("bucket") == ROWS).select("fold", F.col("df").alias("n"))
    idf = F.log((F.col("n") + 1) / (F.col("df") + 1))
    wide = wide.join(F.broadcast(n_rows), "fold").withColumn("idf", idf)  # one row for each fold
    totals = wide.groupBy("fold").agg(
        *[F.array(*[F.coalesce(F.sum(F.when(F.col("bucket") >= 0, w * F.col("t")[i])), F.lit(0.0))
                    for i in range(len(labels))]).alias(name)
          for name, w in (("weighted_total", F.col("idf")), ("total", F.lit(1.0)))])

    functions = []
    for use_idf, smoothing in candidates:
        weight, unseen_weight = (F.col("idf"), F.log(F.col("n") + 1)) if use_idf else (F.lit(1.0), F.lit(1.0))
        for i in range(len(labels)):
            size = F.log(F.col("weighted_total" if use_idf else "total")[i] + settings.num_features * smoothing)
            unseen = unseen_weight * (F.log(F.lit(smoothing)) - size)
            seen = weight * (F.log(weight * F.coalesce(F.col("t")[i], F.lit(0.0)) + smoothing) - size)
            functions.append(F.when(F.col("bucket") == ROWS, log_priors(F.col("t"), smoothing)[i])
                             .when(F.col("bucket") == TERMS, unseen).otherwise(seen - unseen))
    return wide.join(F.broadcast(totals), "fold").select("fold", "bucket", F.array(*functions).alias("f"))


def fold_scores(utterances: DataFrame, counts: DataFrame, table: DataFrame, n_functions: int) -> DataFrame:
    """(utterance_id, label, fold, scores) of all prepared rows, scored by the functions of their fold.

    Scores are summed by utterance.  The rows are partitioned by it before they are
    scored, so the shuffle carries their text and not a sum for each function.
    """
    n_rows = counts.where(F.col("bucket") == ROWS).agg(F.sum("df")).first()[0] or 0
    n_tasks = max(2 * utterances.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / SCORED_PER_TASK))
    rows = _with_fold(prepare_corpus(utterances.repartition(n_tasks, "utterance_id")))
    return score_by_group(rows, ["utterance_id", "label"], ["fold"], table, n_functions)


def nb_select_and_train(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Compare the candidates by cross-validation, then train the best one on all prepared rows and save it.

    The counts of the folds are made once.  They serve every candidate, and their sum is the final model.
    """
    utterances = read_table(spark, base_dir, "utterances")
    counts = bucket_counts(_with_fold(prepare_corpus(utterances)), ["fold"])
    labels = _labels(counts)
    n_functions = len(CANDIDATES) * len(labels)
    table = bounded_broadcast(candidate_table(counts, labels, CANDIDATES), FOLDS * FeatureSettings().num_features,
                              8 * n_functions + 32)
    scored = fold_scores(utterances, counts, table, n_functions)
    predictions = [
        F.struct(F.lit(i).alias("candidate"),
                 best_label(F.slice("scores", i * len(labels) + 1, len(labels)), labels).alias("prediction"))
        for i in range(len(CANDIDATES))]
    pairs = scored.select("label", F.inline(F.array(*predictions)))
    cm = metrics.confusion_long(pairs, group_cols=["candidate"])
    figures = {r["candidate"]: r for r in metrics.weighted_from_confusion(cm, ["candidate"]).collect()}
    best = max(figures, key=lambda i: (round(figures[i]["weighted_f1"], 6), -i))
    use_idf, smoothing = CANDIDATES[best]
    model_of(counts, FeatureSettings(idf=use_idf), smoothing).save(spark, model_dir or new_output_dir(spark, "nb_selected"))
    return spark.createDataFrame(
        [(*CANDIDATES[i], r["n_test"], r["accuracy"], r["weighted_f1"], i == best) for i, r in sorted(figures.items())],
        "use_idf boolean, smoothing double, n_scored bigint, accuracy double, weighted_f1 double, selected boolean")


# -- models of workspaces -------------------------------------------------

def nb_workspace_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workspace's own model against the global one, on the workspace's test rows."""
    split = holdout.split_utterances(read_table(spark, base_dir, "utterances"))
    counts = bucket_counts(split.train, ["workspace_id"])
    shared = model_of(counts)
    right = F.count_if(F.col("prediction") == F.col("label"))
    by_shared = shared.predict(split.test, ["utterance_id"], "message", carry_cols=["label", "workspace_id"])
    by_own = score_by_group(split.test, ["utterance_id", "label"], ["workspace_id"],
                            model_table(counts, ["workspace_id"], shared.labels), len(shared.labels))
    by_own = by_own.withColumn("prediction", best_label(F.col("scores"), shared.labels))
    n_train = counts.where(F.col("bucket") == ROWS).groupBy("workspace_id").agg(F.sum("df").alias("n_train"))
    joined = (
        by_shared.groupBy("workspace_id").agg(F.count("*").alias("n_test"), right.alias("shared"))
        .join(by_own.groupBy("workspace_id").agg(right.alias("own")), "workspace_id")
        .join(n_train, "workspace_id", "left"))
    trained = F.col("n_train").isNotNull()
    return joined.select(
        "workspace_id", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "n_test",
        (F.col("shared") / F.col("n_test")).alias("global_accuracy"),
        F.when(trained, F.col("own") / F.col("n_test")).alias("own_accuracy"),
        (trained & (F.col("own") > F.col("shared"))).alias("own_is_better"))


# -- replacing a model only by a better one -------------------------------

def promote_better(spark: SparkSession, current: tuple[str, NaiveBayesModel], challenger: tuple[str, NaiveBayesModel],
                   test: DataFrame, key_cols: list[str], model_dir: str) -> DataFrame:
    """Score both models on ``test`` and save the better one; the current one stays unless the other has a higher weighted F1.

    F1 is compared at six decimals.  Returns one row for each model: model, n_train, n_test, accuracy, weighted_f1, promoted.
    """
    figures = [metrics.weighted_metrics(m.predict(test, key_cols, "message", carry_cols=["label"])).first()
               for _, m in (current, challenger)]
    better = round(figures[1]["weighted_f1"], 6) > round(figures[0]["weighted_f1"], 6)
    (challenger if better else current)[1].save(spark, model_dir)
    return spark.createDataFrame(
        [(name, sum(m.class_counts), f["n_test"], f["accuracy"], f["weighted_f1"], wins)
         for (name, m), f, wins in zip((current, challenger), figures, (not better, better))],
        "model string, n_train bigint, n_test bigint, accuracy double, weighted_f1 double, promoted boolean")


def reviewed_requests(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """request_id, message, label: each request with text once, with the label of its latest review if that is a class."""
    latest = latest_reviews(reviews).select("request_id", F.col("label").cast("double").alias("label"))
    texts = distinct_requests(requests.where(F.col("value").isNotNull())).select("request_id", F.col("value").alias("message"))
    return texts.join(latest.where(is_class_label(F.col("label"))), "request_id")


def nb_retrain_with_reviews(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Add reviewed requests to the training corpus; the model trained on both replaces the current one only if better."""
    corpus = prepare_corpus(read_table(spark, base_dir, "utterances"))
    reviewed = reviewed_requests(read_table(spark, base_dir, "requests"), read_table(spark, base_dir, "request_reviews"))
    rows = corpus.select(F.lit("corpus").alias("source"), F.col("utterance_id").alias("id"), "message", "label").unionByName(
        reviewed.select(F.lit("reviews").alias("source"), F.col("request_id").alias("id"), "message", "label"))
    is_test = is_test_row(F.col("message"))
    counts = bucket_counts(rows.where(~is_test), ["source"])
    return promote_better(spark, ("current", model_of(counts.where("source = 'corpus'"))), ("retrained", model_of(counts)),
                          rows.where(is_test), ["source", "id"], model_dir or new_output_dir(spark, "nb_retrained"))


def suspect_labels(train: DataFrame, counts: DataFrame, probability: float = SUSPECT_PROBABILITY) -> DataFrame:
    """Rows of ``train`` (utterance_id, message, label, fold) whose label a model of the other folds firmly rejects.

    ``counts`` are the rows' counts by fold.  Adds prediction and probability.
    """
    labels = _labels(counts)
    table = bounded_broadcast(model_table(_other_folds(counts), ["fold"], labels), FOLDS * FeatureSettings().num_features,
                              8 * len(labels) + 32)
    scored = score_by_group(train, ["utterance_id", "label"], ["fold"], table, len(labels))
    top = F.array_max("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - top))
    found = scored.select("utterance_id", best_label(F.col("scores"), labels).alias("prediction"),
                          (1 / total).alias("probability"), F.col("label").alias("_label"))
    found = found.where((F.col("prediction") != F.col("_label")) & (F.col("probability") >= probability)).drop("_label")
    return train.join(found, "utterance_id")


def nb_train_cleaned(spark: SparkSession, base_dir: str, suspects_dir: str | None = None,
                     model_dir: str | None = None) -> DataFrame:
    """Leave out training rows that are probably mislabelled, and keep the cleaned model only if it does better.

    The suspects are written as a table for correction.  Their counts are subtracted, so nothing is fitted again.
    """
    split = holdout.split_utterances(read_table(spark, base_dir, "utterances"))
    train = split.train.select("utterance_id", "message", "label", fold_of(F.col("message")).alias("fold"))
    counts = bucket_counts(train, ["fold"])
    path = suspects_dir or new_output_dir(spark, "suspect_labels")
    suspect_labels(train, counts).drop("fold").write.parquet(path)
    removed = bucket_counts(spark.read.parquet(path), []).select("label", "bucket", (-F.col("t")).alias("t"), (-F.col("df")).alias("df"))
    left = counts.drop("fold").unionByName(removed).groupBy("label", "bucket").agg(F.sum("t").alias("t"), F.sum("df").alias("df"))
    return promote_better(spark, ("all", model_of(counts)), ("cleaned", model_of(left.where("df > 0"))), split.test,
                          ["utterance_id"], model_dir or new_output_dir(spark, "nb_cleaned"))


# -- one corpus from all sources ------------------------------------------

def merge_votes(votes: DataFrame, sources: list[str]) -> DataFrame:
    """One row for each text from votes (source, message, label), which count every copy.

    Texts that differ in case or white space only are one text.  Its label is
    the one with most votes, null if several share the lead; ``n_agreeing`` are
    the votes of a leading label and ``n_<source>`` those of each source.
    """
    counted = votes.groupBy(normal_form(F.col("message")).alias("message"), "label").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("source") == s).alias(f"n_{s}") for s in sources])
    # One row for each label of a text, so nothing here grows with a text's copies.
    texts = counted.groupBy("message").agg(
        F.max("n").alias("n_agreeing"), F.collect_list(F.struct("n", "label")).alias("ballot"),
        *[F.sum(f"n_{s}").alias(f"n_{s}") for s in sources])
    leading = F.filter("ballot", lambda b: b["n"] == F.col("n_agreeing"))
    return texts.select("message", F.when(F.size(leading) == 1, leading[0]["label"]).alias("label"), "n_agreeing",
                        *[f"n_{s}" for s in sources])


def nb_train_all_sources(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge utterances, uploads and reviews into one written corpus, train on its labelled texts and save the model.

    The corpus goes to ``<out_dir>/corpus`` and the model to ``<out_dir>/model``.
    """
    root = out_dir or new_output_dir(spark, "nb_all_sources")
    uploads = ingest.read_uploads(spark, f"{base_dir.rstrip('/')}/csv_uploads.parquet")
    sources = {
        "utterances": prepare_corpus(read_table(spark, base_dir, "utterances")),
        "uploads": ingest.accepted(ingest.validated_records(uploads)),
        "reviews": reviewed_requests(read_table(spark, base_dir, "requests"), read_table(spark, base_dir, "request_reviews")),
    }
    votes = None
    for name, rows in sources.items():
        own = rows.select(F.lit(name).alias("source"), "message", "label")
        votes = own if votes is None else votes.unionByName(own)
    merge_votes(votes, list(sources)).write.parquet(f"{root}/corpus")
    corpus = spark.read.parquet(f"{root}/corpus")
    model_of(bucket_counts(corpus.where(F.col("label").isNotNull()), [])).save(spark, f"{root}/model")
    return corpus
