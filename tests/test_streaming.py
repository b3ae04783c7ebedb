"""Streams: exactly-once output across a stop and restart, equal to the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from intentional.plans.ingest import accepted, quarantined, validated_records
from intentional.sources.requests import distinct_requests
from intentional.streaming import uploads as up_stream


class Arrivals:
    """A small made-up feed: the rows of ``df`` in ``n`` slices by ``order_col``,
    written one slice at a time into a landing folder."""

    def __init__(self, df, order_col, landing, n):
        from pyspark.sql import Window

        self.df, self.landing, self.n, self.done = df, landing, n, 0
        self.ranked = df.withColumn("_slot", F.ntile(n).over(Window.orderBy(order_col))).collect()

    def arrive(self, upto):
        spark = self.df.sparkSession
        for i in range(self.done + 1, upto + 1):
            part = [tuple(r)[:-1] for r in self.ranked if r["_slot"] == i]
            spark.createDataFrame(part, self.df.schema).coalesce(1).write.parquet(
                f"{self.landing}/arrival={i:03d}")
        self.done = max(self.done, upto)


def test_upload_stream_equals_batch(spark, scratch_dir):
    base = data_dir("sf0.001")
    uploads = spark.read.parquet(f"{base}/csv_uploads.parquet")
    landing = f"{scratch_dir}/landing"
    feed = Arrivals(uploads, "uploaded_at", landing, 3)
    acc, quar, ckpt = f"{scratch_dir}/acc", f"{scratch_dir}/quar", f"{scratch_dir}/ckpt"
    feed.arrive(1)
    up_stream.ingest_upload_stream(spark, landing, acc, quar, ckpt, max_files_per_trigger=1)
    feed.arrive(3)
    up_stream.ingest_upload_stream(spark, landing, acc, quar, ckpt, max_files_per_trigger=1)
    v = validated_records(uploads)
    assert rows_of(spark.read.parquet(acc).collect()) == rows_of(accepted(v).collect())
    assert rows_of(spark.read.parquet(quar).collect()) == rows_of(quarantined(v).collect())
