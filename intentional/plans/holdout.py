"""Holdout evaluation jobs: prepare, split, fit on training rows, score test rows.

The Naive Bayes and SVM reports share the corpus preparation, the split and
the one-row output ``(n_raw, n_clean, n_test, accuracy, weighted_precision,
weighted_recall, weighted_f1)``.  Every metric derives from one confusion
matrix, so scoring the test rows is a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentional.functions.text import FeatureSettings
from intentional.operators import metrics
from intentional.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from intentional.operators.prepare import is_test_row, preparation_flags, prepare_corpus

LANGUAGE_CLASSES = {"de": 0.0, "en": 1.0, "es": 2.0, "fr": 3.0}


@dataclass
class SplitCorpus:
    """A prepared corpus with its ``is_test`` flag."""

    prepared: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.prepared.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.prepared.where(F.col("is_test"))


def split_utterances(utterances: DataFrame) -> SplitCorpus:
    """Prepared utterances with the MD5 hash split (copies stay on one side)."""
    prepared = prepare_corpus(utterances).withColumn("is_test", is_test_row(F.col("message")))
    return SplitCorpus(prepared)


def stage_counts(utterances: DataFrame) -> DataFrame:
    """n_raw, n_with_message, n_clean, n_train, n_test from one scan."""
    flagged = preparation_flags(utterances).withColumn("_test", is_test_row(F.col("message")))
    return flagged.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(F.col("_has_message")).alias("n_with_message"),
        F.count_if(F.col("_prepared")).alias("n_clean"),
        F.count_if(F.col("_prepared") & ~F.col("_test")).alias("n_train"),
        F.count_if(F.col("_prepared") & F.col("_test")).alias("n_test"),
    )


@dataclass
class NaiveBayesHoldout:
    split: SplitCorpus
    model: NaiveBayesModel
    scored: DataFrame  # utterance_id, label, workspace_id, locale, prediction, probability

    @property
    def confusion(self) -> DataFrame:
        return metrics.confusion_long(self.scored)

    def preview(self, n: int = 20) -> DataFrame:
        """The first ``n`` scored test rows by utterance id (a top-n, not a scan)."""
        return self.scored.orderBy("utterance_id").limit(n)


def nb_holdout(utterances: DataFrame, settings: FeatureSettings = FeatureSettings()) -> NaiveBayesHoldout:
    split = split_utterances(utterances)
    model = fit_naive_bayes(split.train, "message", "label", settings)
    scored = model.predict(split.test, ["utterance_id"], "message", carry_cols=["label", "workspace_id", "locale"])
    return NaiveBayesHoldout(split, model, scored)


def report_row(utterances: DataFrame, scored: DataFrame) -> DataFrame:
    """The one-row holdout report: stage counts next to the test metrics."""
    counts = stage_counts(utterances).first()
    weighted = metrics.weighted_from_confusion(metrics.confusion_long(scored))
    return weighted.select(
        F.lit(counts["n_raw"]).cast("bigint").alias("n_raw"),
        F.lit(counts["n_clean"]).cast("bigint").alias("n_clean"),
        *metrics.WEIGHTED_COLUMNS,
    )


def nb_holdout_report(utterances: DataFrame, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Naive Bayes holdout report over the prepared corpus."""
    run = nb_holdout(utterances, settings)
    return report_row(utterances, run.scored)


# -- documents: language and quality targets -----------------------------

def language_corpus(documents: DataFrame) -> DataFrame:
    """doc_id, message, label (de 0, en 1, es 2, fr 3), is_test (doc_id mod 5 = 0)."""
    mapping = F.create_map(*[x for k, v in LANGUAGE_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    return documents.select(
        "doc_id", F.col("text").alias("message"), mapping[F.col("lang")].alias("label")
    ).where(F.col("message").isNotNull() & F.col("label").isNotNull()).withColumn(
        "is_test", F.pmod(F.col("doc_id"), F.lit(5)) == 0
    )


def quality_corpus(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents joined to their quality flag as a 0/1 label, split by doc_id mod 5."""
    joined = documents.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    return joined.select(
        "doc_id", F.col("text").alias("message"), F.col("quality").cast("double").alias("label")
    ).where(F.col("message").isNotNull() & F.col("label").isin(0.0, 1.0)).withColumn(
        "is_test", F.pmod(F.col("doc_id"), F.lit(5)) == 0
    )


def keyed_holdout_metrics(corpus: DataFrame, key: str,
                          fit: Callable[[DataFrame], object],
                          predict: Callable[[object, DataFrame], DataFrame]) -> DataFrame:
    """Fit on ``~is_test`` rows, score ``is_test`` rows, return the weighted metrics row."""
    model = fit(corpus.where(~F.col("is_test")))
    scored = predict(model, corpus.where(F.col("is_test")))
    return metrics.weighted_from_confusion(metrics.confusion_long(scored))


def nb_keyed_holdout(corpus: DataFrame, key: str, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    return keyed_holdout_metrics(
        corpus, key,
        lambda train: fit_naive_bayes(train, "message", "label", settings),
        lambda m, test: m.predict(test, [key], "message", carry_cols=["label"]),
    )
