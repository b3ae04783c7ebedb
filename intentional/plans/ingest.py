"""Ingest of uploaded CSV training files: parse, validate, accept or quarantine.

A record is accepted when its message is present and its label, trimmed
and parsed as a number, is a whole number >= 0.  Rejected records keep
their text and a reason (``null_message`` or ``bad_label``) so they can be
fixed and resubmitted.  Accepted plus rejected is always every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intentional.functions.labels import is_class_label, parse_label
from intentional.sources.csv_uploads import csv_records

UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("workspace_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

#: Timestamps without time zone in CSV files, to the microsecond.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

ACCEPTED_COLUMNS = ["upload_id", "record_no", "workspace_id", "message", "label"]
QUARANTINE_COLUMNS = ["upload_id", "record_no", "message", "label", "reason"]


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read upload rows with an explicit schema; a missing or unreadable path raises."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(path)


def read_labelled_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header row, multi-line quoted fields and backslash escapes.

    With no schema the column types are inferred (an extra pass over the
    files); passing one avoids it.  Its columns are found by header name, and
    header names that it lacks are left out.  A file whose header differs from
    the others' raises.  An empty text, a missing field and one that does not
    fit its type read as null.  A multi-line CSV file cannot be split, so
    parallelism comes from the number of files.
    """
    reader = spark.read.options(header=True, multiLine=True, sep=",", escape="\\",
                                timestampNTZFormat=CSV_TIMESTAMP)
    if schema is None:
        rows = reader.option("inferSchema", True).csv(path)
    else:
        wanted = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        types = {f.name: f.dataType for f in wanted}
        header = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in reader.csv(path).columns])
        rows = reader.schema(header).option("enforceSchema", False).csv(path).select(wanted.names)
    texts = {f.name for f in rows.schema if isinstance(f.dataType, T.StringType)}
    return rows.select(*(F.nullif(c, F.lit("")).alias(c) if c in texts else F.col(c) for c in rows.columns))


def validated_records(uploads: DataFrame) -> DataFrame:
    """Records with ``label_value`` (parsed) and ``reason`` (null when accepted)."""
    recs = csv_records(uploads)
    value = parse_label(F.col("label"))
    reason = (
        F.when(F.col("message").isNull(), F.lit("null_message"))
        .when(~F.coalesce(is_class_label(value), F.lit(False)), F.lit("bad_label"))
    )
    return recs.withColumn("label_value", value).withColumn("reason", reason)


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(
        "upload_id", "record_no", "workspace_id", "message", F.col("label_value").alias("label")
    )


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_uploads(uploads: DataFrame, accepted_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse and validate once, write accepted rows and the quarantine as tables.

    The validated records are checkpointed so both writes read one parse.
    """
    v = validated_records(uploads).checkpoint(eager=True)
    accepted(v).write.parquet(accepted_path)
    quarantined(v).write.parquet(quarantine_path)
    spark = uploads.sparkSession
    return spark.read.parquet(accepted_path), spark.read.parquet(quarantine_path)


def upload_summary(uploads: DataFrame) -> DataFrame:
    """Per upload: file_name, n_records, n_accepted, n_rejected.

    Records are validated in the task that holds their upload and counted
    there before the shuffle on upload_id, so the shuffle carries about one
    row per upload.  An upload with no data record still gets a row.
    """
    files_only = uploads.select("upload_id", "file_name")
    v = validated_records(uploads.select("upload_id", "workspace_id", "body"))
    counts = v.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
    )
    out = files_only.join(counts, "upload_id", "left")
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    ok = F.coalesce(F.col("n_accepted"), F.lit(0)).cast("bigint")
    return out.select("upload_id", "file_name", n.alias("n_records"), ok.alias("n_accepted"), (n - ok).alias("n_rejected"))
