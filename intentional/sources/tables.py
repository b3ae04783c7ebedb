"""Parquet tables of the labelled corpus, the request feed and their dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A table file at least this large whose scan yields fewer partitions than the
# cluster's parallelism is spread before use (see read_table).
SPREAD_MIN_BYTES = 1 << 20


def _size_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Projection and filters applied later are pushed into the parquet scan by
    Catalyst (also through the optional spread), so callers select only the
    columns they need.

    A parquet row group is the smallest unit a scan can split.  When a table
    of real size arrives as fewer splits than the cluster has task slots
    (one large row group, say), every text step after the scan would run in
    those few tasks; such a scan is spread round-robin over the default
    parallelism.  A table stored as many row groups, as large tables are,
    is read as it is, with no extra shuffle.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if not spread:
        return df
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target and _size_bytes(spark, path) >= SPREAD_MIN_BYTES:
        df = df.repartition(target)
    return df
