"""Jobs over uploaded CSV training files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentional.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from intentional.plans import ingest
from intentional.session import new_output_dir
from intentional.sources.csv_uploads import csv_records as parse_records


def _uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.read_uploads(spark, f"{base_dir.rstrip('/')}/csv_uploads.parquet")


def csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_records(_uploads(spark, base_dir), extra_cols=()).select(
        "upload_id", "record_no", "message", "label", "note"
    )


def csv_ingest_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted rows and the quarantine as tables; return the accepted table."""
    root = out_dir or new_output_dir(spark, "csv_ingest")
    acc, _ = ingest.ingest_uploads(_uploads(spark, base_dir), f"{root}/accepted", f"{root}/quarantine")
    return acc


def csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.quarantined(ingest.validated_records(_uploads(spark, base_dir)))


def csv_upload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.upload_summary(_uploads(spark, base_dir))


def nb_train_from_uploads(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Ingest the uploads, train Naive Bayes on the accepted rows, save and return its class table."""
    root = new_output_dir(spark, "upload_training")
    acc, quar = ingest.ingest_uploads(_uploads(spark, base_dir), f"{root}/accepted", f"{root}/quarantine")
    n_accepted, n_rejected = acc.count(), quar.count()
    model = fit_naive_bayes(acc, "message", "label")
    if sum(model.class_counts) != n_accepted:
        raise RuntimeError("model does not cover every accepted record")
    path = model_dir or f"{root}/model"
    model.save(spark, path)
    saved = NaiveBayesModel.load(spark, path)
    spark.createDataFrame([(n_accepted + n_rejected, n_accepted, n_rejected)],
                          "n_records long, n_accepted long, n_rejected long").write.parquet(f"{root}/counts")
    return saved.priors(spark).select(
        "label", "n_rows", "log_prior", F.col("term_total").cast("bigint").alias("term_total")
    )
