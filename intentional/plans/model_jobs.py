"""Model jobs: holdout reports, model tables, training with save, round trips.

The Naive Bayes holdout jobs share one recipe (prepare, MD5 split, fit on
training rows, score test rows); every metric comes from one confusion
matrix of the scored test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intentional.functions.text import FeatureSettings
from intentional.operators import metrics
from intentional.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from intentional.operators.svm import OneVsRestSvm, binary_svm, fit_one_vs_rest_svm
from intentional.plans import holdout
from intentional.plans.ingest import read_labelled_csv
from intentional.plans.labelling import train_naive_bayes
from intentional.session import new_output_dir
from intentional.sources.tables import read_table

# Solver iterations: the holdout reports use 30, the train-and-serve job 10.
SVM_REPORT_ITERATIONS = 30
SVM_SERVE_ITERATIONS = 10

WIDE_CLASSES = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def _utterances(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "utterances")


def _nb_run(spark: SparkSession, base_dir: str) -> holdout.NaiveBayesHoldout:
    return holdout.nb_holdout(_utterances(spark, base_dir))


# -- Naive Bayes holdout ------------------------------------------------

def nb_holdout_report(spark: SparkSession, base_dir: str, preview_dir: str | None = None) -> DataFrame:
    """Counts and weighted metrics of the Naive Bayes holdout; the first 20 scored
    test rows by utterance_id are written as a preview table."""
    u = _utterances(spark, base_dir)
    # The scored test rows are narrow; materialize them once for the preview and the metrics.
    scored = holdout.nb_holdout(u).scored.checkpoint(eager=True)
    scored.orderBy("utterance_id").limit(20).write.parquet(preview_dir or new_output_dir(spark, "nb_holdout_preview"))
    return holdout.report_row(u, scored)


def nb_holdout_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _utterances(spark, base_dir)
    return holdout.report_row(u, holdout.nb_holdout(u, FeatureSettings(remove_stop_words=True)).scored)


def nb_holdout_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _utterances(spark, base_dir)
    return holdout.report_row(u, holdout.nb_holdout(u, FeatureSettings(idf=True)).scored)


def nb_holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nb_run(spark, base_dir).scored.select("utterance_id", "label", "prediction", "probability")


def nb_confidence_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of test rows per tenth of predicted probability, to choose the threshold for human review.

    ``n_kept`` and ``accuracy_kept`` cover the rows of a band and all higher
    ones: what stays automatic when every lower band goes to review.
    """
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    right = (F.col("prediction") == F.col("label")).cast("long")
    bands = _nb_run(spark, base_dir).scored.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_test"), F.avg("probability").alias("mean_probability"), F.sum(right).alias("n_right"))
    higher = Window.orderBy(F.col("band").desc())  # ten rows at most
    kept = F.sum("n_test").over(higher)
    return bands.select("band", "n_test", "mean_probability", (F.col("n_right") / F.col("n_test")).alias("accuracy"),
                        kept.alias("n_kept"), (F.sum("n_right").over(higher) / kept).alias("accuracy_kept"))


def holdout_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.weighted_from_confusion(_nb_run(spark, base_dir).confusion).select("n_test", "accuracy")


def weighted_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.weighted_from_confusion(_nb_run(spark, base_dir).confusion).select("weighted_precision")


def weighted_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.weighted_from_confusion(_nb_run(spark, base_dir).confusion).select("weighted_recall")


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.weighted_from_confusion(_nb_run(spark, base_dir).confusion).select("weighted_f1")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nb_run(spark, base_dir).confusion


def confusion_matrix_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_wide(_nb_run(spark, base_dir).confusion, WIDE_CLASSES)


def per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.per_class(_nb_run(spark, base_dir).confusion)


def metrics_from_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four metrics computed from the long-form confusion matrix alone."""
    cm = _nb_run(spark, base_dir).confusion.checkpoint(eager=True)
    return metrics.weighted_from_confusion(cm)


def holdout_misclassified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrong test predictions with their text; only the wrong rows are joined to texts."""
    run = _nb_run(spark, base_dir)
    wrong = run.scored.where(F.col("prediction") != F.col("label")).select(
        "utterance_id", "label", "prediction", "probability"
    )
    texts = run.split.test.select("utterance_id", "message")
    return wrong.join(texts, "utterance_id").select(
        "utterance_id", "message", "label", "prediction", "probability"
    )


def per_workspace_holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _nb_run(spark, base_dir)
    cm = metrics.confusion_long(run.scored, group_cols=["workspace_id"])
    return metrics.weighted_from_confusion(cm, ["workspace_id"]).select(
        "workspace_id", "n_test", "accuracy", "weighted_f1"
    )


def per_locale_holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy and weighted F1 per writer locale, with one global model."""
    run = _nb_run(spark, base_dir)
    cm = metrics.confusion_long(run.scored, group_cols=["locale"])
    return metrics.weighted_from_confusion(cm, ["locale"]).select("locale", "n_test", "accuracy", "weighted_f1")


# Lower bounds (in words) of the message length bands of the per-length report.
LENGTH_BAND_STARTS = [1, 4, 7, 11, 21]


def word_count(message: F.Column) -> F.Column:
    """Number of whitespace-separated words in a message (0 for blank text)."""
    return F.size(F.filter(F.split(message, r"\s+"), lambda w: w != F.lit("")))


def length_band(words: F.Column, starts: list[int] = LENGTH_BAND_STARTS) -> F.Column:
    """Lower bound of the band a word count falls in; 0 below the first band."""
    band = F.lit(0)
    for start in starts:
        band = F.when(words >= F.lit(start), F.lit(start)).otherwise(band)
    return band


def per_length_holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy and weighted F1 per message length band, with one global model.

    Bands start at ``LENGTH_BAND_STARTS`` words and run to the next start
    (the last is open); the band is a row-local expression computed before
    scoring, so the metrics come from one grouped confusion matrix.
    """
    split = holdout.split_utterances(_utterances(spark, base_dir))
    model = fit_naive_bayes(split.train, "message", "label")
    test = split.test.withColumn("min_words", length_band(word_count(F.col("message"))))
    scored = model.predict(test, ["utterance_id"], "message", carry_cols=["label", "min_words"])
    cm = metrics.confusion_long(scored, group_cols=["min_words"])
    return metrics.weighted_from_confusion(cm, ["min_words"]).select("min_words", "n_test", "accuracy", "weighted_f1")


# -- Naive Bayes model tables -------------------------------------------

def _train_split_model(spark: SparkSession, base_dir: str) -> NaiveBayesModel:
    split = holdout.split_utterances(_utterances(spark, base_dir))
    return fit_naive_bayes(split.train, "message", "label")


def nb_class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_split_model(spark, base_dir).priors(spark).select("label", "n_rows", "log_prior")


def nb_log_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _train_split_model(spark, base_dir)
    return m.likelihoods.select("label", "bucket", F.col("count").cast("bigint").alias("count"), "log_likelihood")


def nb_top_buckets_per_class(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-k buckets per class by log likelihood; a rank filter Spark limits per task."""
    lik = _train_split_model(spark, base_dir).likelihoods
    w = Window.partitionBy("label").orderBy(F.col("log_likelihood").desc(), F.col("bucket").asc())
    return lik.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int"), "bucket", "log_likelihood"
    )


def nb_train_save(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on all prepared utterances, save, and return the saved class table."""
    return _train_and_save(_utterances(spark, base_dir), model_dir or new_output_dir(spark, "nb_model"))


def nb_train_from_csv(spark: SparkSession, csv_path: str, schema: T.StructType | str,
                      model_dir: str | None = None) -> DataFrame:
    """Train on a labelled corpus in plain CSV files, save, and return the saved class table.

    The files need a header line with the columns of ``schema``, ``message``
    and ``label`` among them.  A model folder that holds other files, such as
    the CSV files, is refused.
    """
    return _train_and_save(read_labelled_csv(spark, csv_path, schema), model_dir or new_output_dir(spark, "nb_model"))


def _train_and_save(corpus: DataFrame, path: str) -> DataFrame:
    spark = corpus.sparkSession
    counts = holdout.stage_counts(corpus).first()
    model = train_naive_bayes(corpus)
    model.save(spark, path)
    saved = NaiveBayesModel.load(spark, path)
    if sum(saved.class_counts) != counts["n_clean"]:
        raise RuntimeError("saved model does not cover every prepared row")
    return saved.priors(spark).select(
        "label", "n_rows", "log_prior", F.col("term_total").cast("bigint").alias("term_total")
    )


def model_roundtrip_nb(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    split = holdout.split_utterances(_utterances(spark, base_dir))
    fresh = fit_naive_bayes(split.train, "message", "label")
    path = model_dir or new_output_dir(spark, "nb_roundtrip")
    fresh.save(spark, path)
    loaded = NaiveBayesModel.load(spark, path)
    before = fresh.predict(split.test, ["utterance_id"], "message").select(
        "utterance_id", F.col("prediction").alias("prediction_before")
    )
    after = loaded.predict(split.test, ["utterance_id"], "message").select(
        "utterance_id", F.col("prediction").alias("prediction_after")
    )
    return before.join(after, "utterance_id")


# -- documents ----------------------------------------------------------

def nb_language_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes predicts a document's language; metrics on doc_id mod 5 = 0."""
    corpus = holdout.language_corpus(read_table(spark, base_dir, "documents"))
    return holdout.nb_keyed_holdout(corpus, "doc_id")


def nb_quality_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus = holdout.quality_corpus(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return holdout.nb_keyed_holdout(corpus, "doc_id")


def svm_language_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus = holdout.language_corpus(read_table(spark, base_dir, "documents"))
    return holdout.keyed_holdout_metrics(
        corpus, "doc_id",
        lambda train: fit_one_vs_rest_svm(train, max_iter=SVM_REPORT_ITERATIONS),
        lambda m, test: m.predict(test, ["doc_id"], "message", carry_cols=["label"]),
    )


def binary_svm_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A binary linear SVM predicts the document quality flag; holdout metrics."""
    corpus = holdout.quality_corpus(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    model = binary_svm(corpus.where(~F.col("is_test")), max_iter=SVM_REPORT_ITERATIONS)
    scored = model.predict(corpus.where(F.col("is_test")), ["doc_id"], "message", carry_cols=["label"])
    return metrics.weighted_from_confusion(metrics.confusion_long(scored))


# -- one-vs-rest SVM on utterances ----------------------------------------

def _svm_split(spark: SparkSession, base_dir: str, max_iter: int) -> tuple[holdout.SplitCorpus, OneVsRestSvm]:
    split = holdout.split_utterances(_utterances(spark, base_dir))
    return split, fit_one_vs_rest_svm(split.train, max_iter=max_iter)


def svm_holdout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    u = _utterances(spark, base_dir)
    split, model = _svm_split(spark, base_dir, SVM_REPORT_ITERATIONS)
    scored = model.predict(split.test, ["utterance_id"], "message", carry_cols=["label"])
    return holdout.report_row(u, scored)


def svm_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    split, model = _svm_split(spark, base_dir, SVM_REPORT_ITERATIONS)
    return metrics.confusion_long(model.predict(split.test, ["utterance_id"], "message", carry_cols=["label"]))


def ovr_svm_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    split, model = _svm_split(spark, base_dir, SVM_REPORT_ITERATIONS)
    return model.predict(split.test, ["utterance_id"], "message")


def ovr_svm_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class: positives, negatives and the binary model's training accuracy."""
    split, model = _svm_split(spark, base_dir, SVM_REPORT_ITERATIONS)
    m = model.margins(split.train, ["utterance_id"], "message", carry_cols=["label"])
    cols = []
    for i, lab in enumerate(model.labels):
        pos = F.col("label") == F.lit(lab)
        right = pos == (F.col("margins")[i] > 0)
        cols += [
            F.count_if(pos).alias(f"p{i}"),
            F.count_if(~pos).alias(f"n{i}"),
            F.avg(right.cast("double")).alias(f"a{i}"),
        ]
    row = m.agg(*cols)
    per_class = F.array(*[
        F.struct(F.lit(lab).alias("label"), F.col(f"p{i}").alias("n_positive"),
                 F.col(f"n{i}").alias("n_negative"), F.col(f"a{i}").alias("train_accuracy"))
        for i, lab in enumerate(model.labels)
    ])
    return row.select(F.inline(per_class))


def ovr_svm_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and nonzero bucket weights of each class model (training split)."""
    _, model = _svm_split(spark, base_dir, SVM_REPORT_ITERATIONS)
    return model.weights(spark)


def model_roundtrip_svm(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    split, fresh = _svm_split(spark, base_dir, SVM_SERVE_ITERATIONS)
    path = model_dir or new_output_dir(spark, "svm_roundtrip")
    fresh.save(spark, path)
    loaded = OneVsRestSvm.load(spark, path)
    before = fresh.predict(split.test, ["utterance_id"], "message").select(
        "utterance_id", F.col("prediction").alias("prediction_before")
    )
    after = loaded.predict(split.test, ["utterance_id"], "message").select(
        "utterance_id", F.col("prediction").alias("prediction_after")
    )
    return before.join(after, "utterance_id")
