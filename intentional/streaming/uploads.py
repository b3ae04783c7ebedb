"""Structured Streaming ingest of uploaded CSV training files.

Upload rows land as parquet files in a folder.  Parsing and validation are
row-local, so the stream needs no state: two queries read the same landing
folder, one writes accepted rows and one the quarantine, each to a file
sink with its own checkpoint.  The file sink's commit log makes each output
exactly once, so a stop at any point and a restart never lose or repeat an
upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intentional.plans.ingest import UPLOAD_SCHEMA, accepted, quarantined, validated_records


def read_upload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Arrival folders named key=value would add partition columns; keep the declared ones.
    return reader.parquet(landing_dir).select(*UPLOAD_SCHEMA.names)


def ingest_upload_stream(spark: SparkSession, landing_dir: str, accepted_dir: str, quarantine_dir: str,
                         checkpoint_root: str, max_files_per_trigger: int | None = None) -> None:
    """Process every upload file now in ``landing_dir`` into both tables, then stop."""
    for name, select, out in (("accepted", accepted, accepted_dir), ("quarantine", quarantined, quarantine_dir)):
        v = validated_records(read_upload_stream(spark, landing_dir, max_files_per_trigger))
        q = (select(v).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_root}/{name}")
             .outputMode("append").trigger(availableNow=True).start(out))
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
