"""Jobs over the labelled corpus (``utterances``): cleaning, profiles and features.

Each job takes a session and the folder holding the tables, and returns a
DataFrame.  The corpus is prepared as for training unless a job says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentional.functions.labels import parse_label
from intentional.functions.text import FeatureSettings
from intentional.operators import corpus, features, prepare
from intentional.plans.holdout import split_utterances, stage_counts
from intentional.sources.tables import read_table


def _utterances(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "utterances")


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.prepare_corpus(_utterances(spark, base_dir))


def drop_null_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Utterances whose message is not null, all six columns unchanged."""
    return prepare.drop_null_messages(_utterances(spark, base_dir))


def cast_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """utterance_id, the stored label text, and its value as a double (null if malformed)."""
    u = _utterances(spark, base_dir)
    return u.select("utterance_id", F.col("label").alias("label_text"), parse_label(F.col("label")).alias("label"))


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Utterances with no null in any column and a non-NaN label after the cast."""
    return prepare.drop_incomplete_rows(prepare.cast_labels(_utterances(spark, base_dir)))


def label_cast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.label_cast_summary(_utterances(spark, base_dir))


def message_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.message_validation_report(_utterances(spark, base_dir))


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows at each preparation stage, counted in one scan."""
    return stage_counts(_utterances(spark, base_dir))


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """utterance_id and is_test of every prepared row (MD5 split on the text)."""
    return split_utterances(_utterances(spark, base_dir)).prepared.select("utterance_id", "is_test")


def seeded_random_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """utterance_id and is_test from a seeded per-row draw (independent of partitioning)."""
    p = prepare.seeded_random_split(_prepared(spark, base_dir), seed)
    return p.select("utterance_id", "is_test")


def preview_clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.preview_rows(_prepared(spark, base_dir), 20)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.class_distribution(split_utterances(_utterances(spark, base_dir)).prepared)


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.duplicate_messages(_prepared(spark, base_dir))


def conflicting_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.conflicting_labels(_prepared(spark, base_dir))


def split_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.split_leakage(split_utterances(_utterances(spark, base_dir)).prepared)


def message_length_by_intent(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.message_length_by_intent(_prepared(spark, base_dir))


def approx_message_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.approx_message_length_quantiles(_prepared(spark, base_dir))


def approx_distinct_bigrams_per_intent(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.approx_distinct_bigrams_per_intent(_prepared(spark, base_dir))


def empty_feature_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.empty_feature_messages(_prepared(spark, base_dir))


def top_bigrams_per_intent(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus.top_bigrams_per_intent(_prepared(spark, base_dir), 10)


def tokenize_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(utterance_id, pos, token) for every utterance with a message."""
    return features.tokens_long(_utterances(spark, base_dir), "utterance_id").select(
        "utterance_id", F.col("pos").cast("int"), "token"
    )


def remove_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens left after English stop-word removal, positions renumbered."""
    return features.tokens_long(_utterances(spark, base_dir), "utterance_id", remove_stop_words=True).select(
        "utterance_id", F.col("pos").cast("int"), "token"
    )


def message_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.bigrams_long(_utterances(spark, base_dir), "utterance_id").select(
        "utterance_id", F.col("pos").cast("int"), "bigram"
    )


def hashed_bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.counts_long(_utterances(spark, base_dir), ["utterance_id"])


def bucket_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.bucket_collisions(_utterances(spark, base_dir))


def vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.vocabulary_size(_utterances(spark, base_dir))


def idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverse document frequency per bucket, fitted on the training split."""
    split = split_utterances(_utterances(spark, base_dir))
    table, _ = features.idf_weights(split.train)
    return table


def tfidf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-fitted idf applied to the counts of every prepared row."""
    split = split_utterances(_utterances(spark, base_dir))
    table, n = features.idf_weights(split.train)
    return features.tfidf_long(split.prepared, "utterance_id", table, n, settings=FeatureSettings())
