"""Labelling jobs: train on the prepared corpus, label requests and conversation turns.

Every job keys its output by the request (or turn) and can write it as a
table.  Redelivered request rows are exact copies, so each request_id is
scored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from intentional.functions.intents import decode, names_for
from intentional.functions.labels import trim_ascii_whitespace
from intentional.functions.text import FeatureSettings
from intentional.operators import metrics
from intentional.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from intentional.operators.prepare import prepare_corpus
from intentional.operators.svm import OneVsRestSvm, fit_one_vs_rest_svm
from intentional.sources import files
from intentional.sources.requests import distinct_requests, latest_reviews


def messages_table(spark: SparkSession, messages: list[str]) -> DataFrame:
    """A request table from a list of messages: ``request_id`` is the position, ``value`` the text.

    For labelling a handful of messages from code; tables of requests are read
    from storage instead.
    """
    return spark.createDataFrame(list(enumerate(messages)), "request_id long, value string")


def label_messages(spark: SparkSession, model: NaiveBayesModel | OneVsRestSvm, messages: list[str],
                   intents: DataFrame) -> DataFrame:
    """Label a list of messages with either model; rows keep the list order by ``request_id``."""
    table = messages_table(spark, messages)
    if isinstance(model, NaiveBayesModel):
        out = label_requests_nb(model, table, intents)
    else:
        out = label_requests_svm(model, table, intents)
    return out.orderBy("request_id")


def train_naive_bayes(utterances: DataFrame, settings: FeatureSettings = FeatureSettings()) -> NaiveBayesModel:
    """Naive Bayes fitted on every prepared utterance."""
    return fit_naive_bayes(prepare_corpus(utterances), "message", "label", settings)


def train_svm(utterances: DataFrame, max_iter: int = 10, reg_param: float = 0.1) -> OneVsRestSvm:
    """One-vs-rest SVM fitted on every prepared utterance."""
    return fit_one_vs_rest_svm(prepare_corpus(utterances), "message", "label", max_iter, reg_param)


def label_requests_nb(model: NaiveBayesModel, requests: DataFrame, intents: DataFrame,
                      carry_cols: list[str] | tuple = (), with_probabilities: bool = False) -> DataFrame:
    """request_id, [carry...], prediction, intent, probability for each distinct request."""
    d = distinct_requests(requests).select("request_id", "value", *carry_cols)
    p = model.predict(d, ["request_id"], "value", carry_cols, with_probabilities)
    names = names_for(intents, model.labels)
    extra = ["probabilities"] if with_probabilities else []
    return p.select("request_id", *carry_cols, "prediction", decode(F.col("prediction"), names).alias("intent"),
                    "probability", *extra)


def label_requests_svm(model: OneVsRestSvm, requests: DataFrame, intents: DataFrame) -> DataFrame:
    """request_id, prediction, intent for each distinct request (null value gives null)."""
    d = distinct_requests(requests).select("request_id", "value")
    p = model.predict(d, ["request_id"], "value")
    names = names_for(intents, model.labels)
    return p.select("request_id", "prediction", decode(F.col("prediction"), names).alias("intent"))


def request_probabilities(model: NaiveBayesModel, requests: DataFrame) -> DataFrame:
    """(request_id, label, probability) for every training label of every request with text."""
    d = distinct_requests(requests).where(F.col("value").isNotNull()).select("request_id", "value")
    p = model.predict(d, ["request_id"], "value", with_probabilities=True)
    labels = F.array(*[F.lit(float(x)) for x in model.labels])
    z = p.select("request_id", F.explode(F.arrays_zip(labels.alias("label"), F.col("probabilities").alias("p"))).alias("z"))
    return z.select("request_id", F.col("z.label").alias("label"), F.col("z.p").alias("probability"))


def low_confidence_requests(labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Labelled requests with text whose top probability is strictly below ``threshold``."""
    return labelled.where(F.col("probability").isNotNull() & (F.col("probability") < F.lit(threshold)))


def intent_volume_by_day(labelled: DataFrame) -> DataFrame:
    """Distinct requests per send day and predicted intent (input carries received_at)."""
    return labelled.groupBy(F.to_date("received_at").alias("day"), "intent").agg(
        F.count(F.lit(1)).alias("n_requests")
    )


def intent_volume_by_workspace(labelled: DataFrame) -> DataFrame:
    """Distinct requests per workspace and intent, with the share of the workspace."""
    g = labelled.groupBy("workspace_id", "intent").agg(F.count(F.lit(1)).alias("n_requests"))
    per_ws = g.groupBy("workspace_id").agg(F.sum("n_requests").alias("_ws"))
    return g.join(per_ws, "workspace_id").select(
        "workspace_id", "intent", "n_requests", (F.col("n_requests") / F.col("_ws")).alias("share")
    )


def evaluated_requests(labelled: DataFrame, reviews: DataFrame) -> DataFrame:
    """(request_id, label, prediction) where the latest review has a label and there is a prediction."""
    latest = latest_reviews(reviews).where(F.col("label").isNotNull()).select(
        "request_id", F.col("label").cast("double").alias("label")
    )
    preds = labelled.where(F.col("prediction").isNotNull()).select("request_id", "prediction")
    return latest.join(preds, "request_id")


def live_confusion(labelled: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review label against prediction for requests present in the labelled feed."""
    return metrics.confusion_long(evaluated_requests(labelled, reviews))


def live_metrics(labelled: DataFrame, reviews: DataFrame) -> DataFrame:
    w = metrics.weighted_from_confusion(live_confusion(labelled, reviews))
    return w.select(F.col("n_test").alias("n_reviewed"), *metrics.WEIGHTED_COLUMNS[1:])


def user_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, text) of user turns; several texts per turn keep the smallest."""
    role = F.lower(trim_ascii_whitespace(F.col("role")))
    return conversations.where(role == F.lit("user")).groupBy("conv_id", "turn").agg(F.min("text").alias("text"))


def label_conversation_turns(model: NaiveBayesModel, conversations: DataFrame, intents: DataFrame) -> DataFrame:
    turns = user_turns(conversations)
    p = model.predict(turns, ["conv_id", "turn"], "text")
    names = names_for(intents, model.labels)
    return p.select("conv_id", "turn", "prediction", decode(F.col("prediction"), names).alias("intent"), "probability")


def write_keyed(df: DataFrame, path: str, key: list[str]) -> None:
    """Write a keyed table: rows clustered by a hash of the key, sorted within files."""
    df.repartition(*key).sortWithinPartitions(*key).write.parquet(path)


def merge_new_keys(spark: SparkSession, table_path: str, updates: DataFrame, key: list[str]) -> int:
    """Insert rows whose key is not yet in the table; present rows stay as they are.

    The table is an append-only set of parquet files; a rerun with the same
    input adds nothing.  Returns the number of rows inserted.
    """
    if files.exists(spark, table_path):
        present = spark.read.parquet(table_path).select(*key)
        new = updates.join(present, key, "left_anti")
    else:
        new = updates
    new = new.checkpoint(eager=True)
    n = new.count()
    if n:
        new.write.mode("append").parquet(table_path)
    return n


def upsert_request_labels(spark: SparkSession, table_path: str, model: NaiveBayesModel,
                          requests: DataFrame, intents: DataFrame) -> int:
    """Merge labels of the given requests into the keyed table at ``table_path``.

    Only requests that the table lacks are scored.
    """
    if files.exists(requests.sparkSession, table_path):
        present = requests.sparkSession.read.parquet(table_path).select("request_id")
        requests = requests.join(present, "request_id", "left_anti")
    labelled = label_requests_nb(model, requests, intents, carry_cols=["ingested_at"])
    updates = labelled.select(
        "request_id", "prediction", "intent", "probability", F.col("ingested_at").alias("first_ingested_at")
    )
    return merge_new_keys(spark, table_path, updates, ["request_id"])


def channel_confidence(labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per channel: requests with text, mean and approximate median top probability,
    and the share below ``threshold`` (input carries channel)."""
    with_text = labelled.where(F.col("probability").isNotNull())
    return with_text.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.avg("probability").alias("mean_probability"),
        F.percentile_approx("probability", 0.5, 10000).alias("median_probability"),
        F.avg((F.col("probability") < F.lit(threshold)).cast("double")).alias("share_low"),
    )


def reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Per reviewer: earlier labelled reviews of requests whose latest review has a label,
    and the share that agree with that latest label.

    The latest review itself is not compared with itself.  Both sides of the
    join are keyed by request_id and the latest side has one row per request.
    """
    latest = latest_reviews(reviews).where(F.col("label").isNotNull()).select(
        "request_id", F.col("review_id").alias("_latest_id"), F.col("label").alias("_latest_label")
    )
    earlier = reviews.where(F.col("label").isNotNull()).join(latest, "request_id").where(
        F.col("review_id") != F.col("_latest_id")
    )
    return earlier.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(F.col("label") == F.col("_latest_label")).alias("n_agree"),
    ).select("reviewer", "n_compared", "n_agree", (F.col("n_agree") / F.col("n_compared")).alias("agreement"))


def intent_share_drift(labelled: DataFrame, corpus: DataFrame, label_col: str = "label") -> DataFrame:
    """Weekly share of each predicted intent next to its share of the training corpus.

    ``labelled`` holds one row per distinct request with ``received_at``,
    ``prediction`` and ``intent``; requests without text (null prediction) are
    left out of both the counts and the weekly totals.  ``corpus`` is the
    prepared corpus the model was fitted on.  A week starts on Monday; requests
    with no send time form the week null.  An intent nobody was given in a week
    has no row for that week.

    Both sides are aggregated before they meet: the weekly counts are
    (weeks x classes) rows and the corpus shares one row per class, so the
    final join and the per-week total move only those small tables.
    """
    with_text = labelled.where(F.col("prediction").isNotNull())
    weekly = with_text.groupBy(
        F.to_date(F.date_trunc("week", F.col("received_at"))).alias("week"), "prediction", "intent"
    ).agg(F.count(F.lit(1)).alias("n_requests"))
    weekly = weekly.withColumn(
        "week_share", F.col("n_requests") / F.sum("n_requests").over(Window.partitionBy("week"))
    )
    per_class = corpus.groupBy(F.col(label_col).cast("double").alias("prediction")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    shares = per_class.select("prediction", (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("corpus_share"))
    j = weekly.join(shares, "prediction", "left")
    return j.select(
        "week", F.col("prediction").alias("label"), "intent", "n_requests", "week_share",
        F.coalesce(F.col("corpus_share"), F.lit(0.0)).alias("corpus_share"),
        (F.col("week_share") - F.coalesce(F.col("corpus_share"), F.lit(0.0))).alias("share_gap"),
    )


def model_agreement(first: DataFrame, second: DataFrame, group_col: str = "channel") -> DataFrame:
    """Per ``group_col``: distinct requests both models labelled, how many labels agree, and the share.

    ``first`` carries ``group_col``; both inputs hold one row per request_id
    with ``prediction`` (null for a request without text, which is left out).
    The join is key to key on request_id, one row per side.
    """
    a = first.where(F.col("prediction").isNotNull()).select("request_id", group_col, F.col("prediction").alias("_a"))
    b = second.where(F.col("prediction").isNotNull()).select("request_id", F.col("prediction").alias("_b"))
    return a.join(b, "request_id").groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("_a") == F.col("_b")).alias("n_agree")
    ).select(group_col, "n_requests", "n_agree", (F.col("n_agree") / F.col("n_requests")).alias("agreement"))
