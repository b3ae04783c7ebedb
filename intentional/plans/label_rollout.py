"""Rolling out a retrained model: the table of request labels follows, and every change is listed.

The table holds request_id, prediction and intent, one row for each request.  It
is kept in complete versions, like the models: readers see the last whole
version while the next one is being written, and earlier ones stay for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentional.operators import model_store
from intentional.operators.naive_bayes import NaiveBayesModel
from intentional.plans.labelling import label_requests_nb, write_keyed

KIND = "request_labels"


def write_labels(spark: SparkSession, table_dir: str, labels: DataFrame) -> None:
    """Save (request_id, prediction, intent) as the table's next version."""
    version = model_store.begin_save(spark, table_dir, KIND)
    write_keyed(labels.select("request_id", "prediction", "intent"), f"{version}/labels", ["request_id"])
    model_store.commit_save(spark, version, {"kind": KIND})


def read_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's newest complete version."""
    version, _ = model_store.latest_version(spark, table_dir, KIND)
    return spark.read.parquet(f"{version}/labels")


def relabel_requests(spark: SparkSession, table_dir: str, model: NaiveBayesModel, requests: DataFrame,
                     intents: DataFrame) -> DataFrame:
    """Label all requests with ``model``, update the table by request_id and return the changed predictions.

    Requests that the table lacks are added, with a null old prediction; rows of
    requests that are no longer in the feed stay.  If nothing differs, as in a
    repeated run, no version is written.
    Returns request_id, old_prediction, old_intent, prediction, intent.
    """
    label = F.struct("prediction", "intent")
    old = read_labels(spark, table_dir).select("request_id", label.alias("old"))
    new = label_requests_nb(model, requests, intents).select("request_id", label.alias("new"))
    both = old.join(new, "request_id", "full_outer").checkpoint(eager=True)  # requests are scored once
    relabelled = F.col("new").isNotNull()
    if not both.where(relabelled & ~F.col("old").eqNullSafe(F.col("new"))).isEmpty():
        write_labels(spark, table_dir, both.select("request_id", F.coalesce("new", "old").alias("l")).select("request_id", "l.*"))
    return both.where(relabelled & ~F.col("old.prediction").eqNullSafe(F.col("new.prediction"))).select(
        "request_id", F.col("old.prediction").alias("old_prediction"), F.col("old.intent").alias("old_intent"), "new.*")
