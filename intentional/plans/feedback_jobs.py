"""What the request feed can teach the next model: texts worth labelling, and intents that nobody has named yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intentional.functions.text import normal_form
from intentional.operators.naive_bayes import NaiveBayesModel
from intentional.operators.prepare import prepare_corpus
from intentional.plans.labelling import train_naive_bayes
from intentional.sources.requests import distinct_requests, latest_reviews
from intentional.sources.tables import read_table

#: Texts that annotators get at a time.
BATCH_SIZE = 1000

#: A phrase is new wording if its requests hold at most this share of phrases known from the corpus.
NEW_WORDING = 0.3


def _texts(requests: DataFrame, *columns: str) -> DataFrame:
    """Each request with text once: request_id, value, message (its normal form) and ``columns``."""
    rows = distinct_requests(requests.where(F.col("value").isNotNull()))
    return rows.select("request_id", "value", normal_form(F.col("value")).alias("message"), *columns)


# -- texts to label ---------------------------------------------------------

def texts_to_label(model: NaiveBayesModel, corpus: DataFrame, requests: DataFrame, reviews: DataFrame,
                   batch_size: int = BATCH_SIZE) -> DataFrame:
    """The ``batch_size`` unlabelled texts on which ``model`` is expected to make the most errors.

    A request's expected error is 1 - probability of its predicted label, and a
    text's is the sum over its requests, so frequent texts come before rare ones
    that are as uncertain.  Texts that differ in case or white space only are
    one text.  It counts as labelled if it is in ``corpus`` or if the latest
    review of one of its requests gives a label.
    Returns rank, message, n_requests, expected_errors.
    """
    reviewed = latest_reviews(reviews).where(F.col("label").isNotNull()).select("request_id", F.lit(True).alias("reviewed"))
    # Equal values get equal probabilities: each is scored once, however often it was sent.
    values = _texts(requests).join(reviewed, "request_id", "left").groupBy("message", "value").agg(
        F.min("request_id").alias("request_id"), F.count("*").alias("n"), F.count("reviewed").alias("n_reviewed"))
    values = values.checkpoint(eager=True)
    labelled = corpus.select(normal_form(F.col("message")).alias("message")).unionByName(
        values.where("n_reviewed > 0").select("message")).distinct()
    left = values.join(labelled, "message", "left_anti").select("request_id", "message", "value", "n")
    scored = model.predict(left, ["request_id"], "value").select("request_id", "probability")
    errors = F.round(F.sum(F.col("n") * (1 - F.col("probability"))), 6)
    texts = left.join(scored, "request_id").groupBy("message").agg(
        F.sum("n").alias("n_requests"), errors.alias("expected_errors"))
    order = [F.desc("expected_errors"), F.asc("message")]
    batch = texts.orderBy(*order).limit(batch_size)  # so the window below sees one batch only
    return batch.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "message", "n_requests", "expected_errors")


def next_texts_to_label(spark: SparkSession, base_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The next batch for annotators, by the model trained on all prepared utterances."""
    utterances = read_table(spark, base_dir, "utterances")
    return texts_to_label(train_naive_bayes(utterances), prepare_corpus(utterances), read_table(spark, base_dir, "requests"),
                          read_table(spark, base_dir, "request_reviews"), batch_size)


# -- new intents ------------------------------------------------------------

def phrases(message: Column) -> Column:
    """The distinct pairs of neighbouring words of a text in normal form."""
    words = F.split(message, " ")
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def new_intents(corpus: DataFrame, requests: DataFrame, new_wording: float = NEW_WORDING) -> DataFrame:
    """Groups of requests that are worded unlike anything in the labelled ``corpus``.

    A classifier has to choose one of its intents, often with high probability,
    so its scores don't show that none fits.  Wording does.  Phrases (pairs of
    words) that the corpus lacks are of two kinds.  Greetings, signatures and
    slips of the pen stand next to known phrases.  New wording stands mostly
    among other unknown phrases: at most ``new_wording`` of the phrases of its
    requests are known, on average.  A request fits no intent if it holds more
    new wording than known phrases.  It joins the group of its most frequent
    new phrase, or the group null if no other request shares one.

    Returns phrase, n_requests, n_workspaces, example (the shortest text).
    """
    texts = _texts(requests, "workspace_id").select("request_id", "workspace_id", "message")
    known = corpus.select(F.explode(phrases(normal_form(F.col("message")))).alias("phrase")).distinct()
    found = texts.select("request_id", F.explode(phrases(F.col("message"))).alias("phrase")).join(
        known.withColumn("known", F.lit(True)), "phrase", "left")
    # Known phrases are only counted from here on; a request's unknown ones are fewer than its words.
    split = found.groupBy("request_id").agg(
        F.count("known").alias("n_known"), F.collect_list(F.when(F.col("known").isNull(), F.col("phrase"))).alias("unknown"))
    split = split.where(F.size("unknown") > 0).checkpoint(eager=True)
    unknown = split.select("request_id", "n_known", (F.col("n_known") / (F.col("n_known") + F.size("unknown"))).alias("share"),
                           F.explode("unknown").alias("phrase"))
    wording = unknown.groupBy("phrase").agg(F.count("*").alias("n"), F.avg("share").alias("share")).where(
        F.col("share") <= new_wording).select("phrase", "n")
    shared = F.when(F.col("n") > 1, F.struct("n", "phrase"))
    unfit = unknown.join(wording, "phrase").groupBy("request_id", "n_known").agg(
        F.count("*").alias("n_new"), F.max(shared)["phrase"].alias("phrase")).where("n_new > n_known")
    return unfit.select("request_id", "phrase").join(texts, "request_id").groupBy("phrase").agg(
        F.count("*").alias("n_requests"), F.countDistinct("workspace_id").alias("n_workspaces"),
        F.min_by("message", F.struct(F.length("message"), "message")).alias("example"))


def discover_new_intents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of requests that no prepared utterance resembles, to find intents worth adding."""
    return new_intents(prepare_corpus(read_table(spark, base_dir, "utterances")), read_table(spark, base_dir, "requests"))
