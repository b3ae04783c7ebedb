"""Jobs over the request feed: batches, reviews, labels and their evaluation.

Jobs whose result is a table keyed by request write it below the shared
folder (``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentional.functions.intents import decode_labels
from intentional.functions.labels import parse_label
from intentional.operators import features
from intentional.operators.prepare import prepare_corpus
from intentional.operators.svm import OneVsRestSvm
from intentional.plans import labelling
from intentional.plans.holdout import stage_counts
from intentional.plans.model_jobs import SVM_SERVE_ITERATIONS
from intentional.session import new_output_dir
from intentional.sources import files
from intentional.sources import requests as feed
from intentional.sources.tables import read_table

# Run 1 of the label merge takes requests ingested before this instant.
FIRST_MERGE_CUTOFF = "2026-05-01 00:00:00"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def request_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.request_batch(_t(spark, base_dir, "requests"))


def latest_review_per_request(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest review per request, written as a table keyed by request_id."""
    path = out_dir or new_output_dir(spark, "latest_reviews")
    labelling.write_keyed(feed.latest_reviews(_t(spark, base_dir, "request_reviews")), path, ["request_id"])
    return spark.read.parquet(path)


def late_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.late_request_counts(_t(spark, base_dir, "requests"))


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    d = feed.distinct_requests(_t(spark, base_dir, "requests")).select("request_id", "value")
    return features.counts_long(d, ["request_id"], "value")


def decode_intents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct parsed label of the corpus (NaN kept once) with its intent name."""
    labels = _t(spark, base_dir, "utterances").select(parse_label(F.col("label")).alias("label")).where(
        F.col("label").isNotNull()
    ).distinct()
    return decode_labels(labels, _t(spark, base_dir, "intents")).select("label", "intent")


def _nb_labelled(spark: SparkSession, base_dir: str, carry: list[str] | tuple = (),
                 with_probabilities: bool = False) -> DataFrame:
    model = labelling.train_naive_bayes(_t(spark, base_dir, "utterances"))
    return labelling.label_requests_nb(
        model, _t(spark, base_dir, "requests"), _t(spark, base_dir, "intents"), carry, with_probabilities
    )


def label_requests_nb(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Naive Bayes labels of every distinct request, written keyed by request_id."""
    path = out_dir or new_output_dir(spark, "request_labels_nb")
    labelling.write_keyed(_nb_labelled(spark, base_dir), path, ["request_id"])
    return spark.read.parquet(path)


def request_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    model = labelling.train_naive_bayes(_t(spark, base_dir, "utterances"))
    return labelling.request_probabilities(model, _t(spark, base_dir, "requests"))


def low_confidence_requests(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    return labelling.low_confidence_requests(_nb_labelled(spark, base_dir), threshold)


def intent_volume_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelling.intent_volume_by_day(_nb_labelled(spark, base_dir, ["received_at"]))


def intent_volume_by_workspace(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelling.intent_volume_by_workspace(_nb_labelled(spark, base_dir, ["workspace_id"]))


def _nb_labelled_reviewed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes labels of the requests that have a review; the others are not scored."""
    model = labelling.train_naive_bayes(_t(spark, base_dir, "utterances"))
    reviewed = _t(spark, base_dir, "request_reviews").select("request_id")
    requests = _t(spark, base_dir, "requests").join(reviewed, "request_id", "left_semi")
    return labelling.label_requests_nb(model, requests, _t(spark, base_dir, "intents"))


def live_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = _nb_labelled_reviewed(spark, base_dir)
    return labelling.live_confusion(labelled, _t(spark, base_dir, "request_reviews"))


def live_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = _nb_labelled_reviewed(spark, base_dir)
    return labelling.live_metrics(labelled, _t(spark, base_dir, "request_reviews"))


def label_conversation_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    model = labelling.train_naive_bayes(_t(spark, base_dir, "utterances"))
    return labelling.label_conversation_turns(model, _t(spark, base_dir, "conversations"), _t(spark, base_dir, "intents"))


def upsert_request_labels(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Three merges into one keyed table: early requests, all requests, all again."""
    path = table_dir or new_output_dir(spark, "request_labels")
    model = labelling.train_naive_bayes(_t(spark, base_dir, "utterances"))
    requests = _t(spark, base_dir, "requests")
    intents = _t(spark, base_dir, "intents")
    early = requests.where(F.col("ingested_at") < F.lit(FIRST_MERGE_CUTOFF).cast("timestamp_ntz"))
    labelling.upsert_request_labels(spark, path, model, early, intents)
    labelling.upsert_request_labels(spark, path, model, requests, intents)
    labelling.upsert_request_labels(spark, path, model, requests, intents)
    return spark.read.parquet(path)


def svm_train_save_score(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the SVM on all prepared utterances, save, reload, label every request."""
    path = model_dir or new_output_dir(spark, "svm_model")
    utterances = _t(spark, base_dir, "utterances")
    counts = stage_counts(utterances)
    model = labelling.train_svm(utterances, SVM_SERVE_ITERATIONS)
    vdir = model.save(spark, path)
    counts.select("n_raw", "n_clean").write.parquet(f"{vdir}/row_counts")
    loaded = OneVsRestSvm.load(spark, path)
    out = new_output_dir(spark, "request_labels_svm")
    labelled = labelling.label_requests_svm(loaded, _t(spark, base_dir, "requests"), _t(spark, base_dir, "intents"))
    labelling.write_keyed(labelled, out, ["request_id"])
    return spark.read.parquet(out)


def label_requests_svm(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Label every distinct request with a saved SVM model (trained and saved first if absent)."""
    path = model_dir or new_output_dir(spark, "svm_model")
    if not files.exists(spark, path):
        labelling.train_svm(_t(spark, base_dir, "utterances"), SVM_SERVE_ITERATIONS).save(spark, path)
    model = OneVsRestSvm.load(spark, path)
    out = new_output_dir(spark, "request_labels_svm")
    labelled = labelling.label_requests_svm(model, _t(spark, base_dir, "requests"), _t(spark, base_dir, "intents"))
    labelling.write_keyed(labelled, out, ["request_id"])
    return spark.read.parquet(out)


def channel_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How certain the Naive Bayes labels are per request channel."""
    return labelling.channel_confidence(_nb_labelled(spark, base_dir, ["channel"]))


def reviewer_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each reviewer's labels agree with the final review of the same request."""
    return labelling.reviewer_agreement(_t(spark, base_dir, "request_reviews"))


def intent_share_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly share of each Naive Bayes intent among distinct requests against its corpus share."""
    utterances = _t(spark, base_dir, "utterances")
    model = labelling.train_naive_bayes(utterances)
    labelled = labelling.label_requests_nb(
        model, _t(spark, base_dir, "requests"), _t(spark, base_dir, "intents"), ["received_at"]
    )
    return labelling.intent_share_drift(labelled, prepare_corpus(utterances))


def svm_vs_nb_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often Naive Bayes and the SVM give a request the same label, per request channel."""
    utterances = _t(spark, base_dir, "utterances")
    requests = _t(spark, base_dir, "requests")
    intents = _t(spark, base_dir, "intents")
    nb = labelling.label_requests_nb(labelling.train_naive_bayes(utterances), requests, intents, ["channel"])
    svm = labelling.label_requests_svm(labelling.train_svm(utterances, SVM_SERVE_ITERATIONS), requests, intents)
    return labelling.model_agreement(nb, svm, "channel")
