"""The request feed and its human reviews.

Requests arrive by at-least-once delivery: a redelivered row is an exact
copy, so rows with the same ``request_id`` are interchangeable and each
request counts once.  Reviews may disagree; the latest one holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (copies are identical, so any copy will do).

    Whole rows are compared after one shuffle on request_id, which needs no sort.
    """
    return requests.repartition("request_id").distinct()


def ranked_within(df: DataFrame, group_col: str, order_cols: list[str], out_col: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """1-based rank of each row within its group by ``order_cols`` (which must be unique in a group).

    A window partitioned by the group would sort a group holding a third of all
    rows in one task.  Instead the rows are range-partitioned on (group, order),
    which splits even one hot group over many tasks, and numbered by their
    position in the sorted partition.  A small table of rows per (partition,
    group) gives each partition's offset within the group.
    """
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    keys = [group_col, *order_cols]
    # Range bounds come from a sample, so two evaluations could cut differently:
    # the numbered rows are checkpointed once and both uses read the same files.
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part", group_col).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(offsets.select("_part", group_col, "_first", "_offset"), ["_part", group_col])
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1
    return joined.withColumn(out_col, position.cast("bigint")).drop("_part", "_seq", "_first", "_offset")


def request_batch(requests: DataFrame) -> DataFrame:
    """Distinct requests with their 1-based position within the session.

    Position orders by received_at, then request_id, so it is unique.
    """
    d = distinct_requests(requests).select("request_id", "session_id", "value", "received_at")
    r = ranked_within(d, "session_id", ["received_at", "request_id"])
    return r.select("request_id", "session_id", "position", "value", "received_at")


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One row per reviewed request_id: the latest review and the review count.

    Latest is by reviewed_at, ties to the larger review_id.  The review's own
    label is kept even when null (an unclear verdict), never an earlier one.
    A single ``max_by`` aggregation, partially aggregated before the shuffle,
    so a much-reviewed request costs no more than any other.
    """
    order = F.struct("reviewed_at", "review_id")
    best = F.max_by(F.struct("review_id", "label", "reviewed_at"), order)
    g = reviews.groupBy("request_id").agg(best.alias("b"), F.count(F.lit(1)).alias("n_reviews"))
    return g.select(
        "request_id",
        F.col("b.review_id").alias("review_id"),
        F.col("b.label").alias("label"),
        F.col("b.reviewed_at").alias("reviewed_at"),
        "n_reviews",
    )


def late_request_counts(requests: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per send day: distinct requests, those ingested over an hour late, longest delay."""
    d = distinct_requests(requests).select("request_id", "received_at", "ingested_at")
    delay = F.timestamp_diff("SECOND", F.col("received_at"), F.col("ingested_at"))
    late = F.col("ingested_at") > F.col("received_at") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    return d.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(late).alias("n_late"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )
