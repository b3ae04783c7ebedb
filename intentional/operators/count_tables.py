"""Naive Bayes models of many groups, from one table of counts.

A Naive Bayes model is nothing but summed counts, so counts kept per group
(workspace, fold, source) give the model of any union of groups by addition,
without reading the training rows again::

    (group..., label, bucket, t, df)

``t`` is the summed count of a bucket and ``df`` the number of rows that hold
it.  Bucket ``ROWS`` counts the rows themselves and bucket ``TERMS`` sums all
their counts, so class sizes come out of the same aggregation.

Scoring works the same way.  A model is a table of linear functions, one per
label, with one row per bucket::

    score_i(x) = f_i(ROWS) + f_i(TERMS) * sum_j x_j + sum_j x_j * f_i(j)

in which ``f_i(ROWS)`` is the log prior, ``f_i(TERMS)`` the log likelihood of a
bucket that the class never saw, and ``f_i(j)`` what bucket ``j`` adds to it.
With a group column in that table, one join scores every row by the model of
its own group, however many groups there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentional.functions.text import FeatureSettings, add_features, sparse_terms
from intentional.operators.features import idf_from_counts
from intentional.operators.naive_bayes import NaiveBayesModel, model_from_sums

ROWS = -1
TERMS = -2

# Every row of a group looks up ROWS and TERMS.  Copies of these two under
# different keys keep a group with a third of all rows out of a single task.
COPIES = 32

# Scores closer than this differ by rounding only and count as a tie.
TIE = 1e-9


def _row_terms(df: DataFrame, keep: list[str], text_col: str, settings: FeatureSettings) -> DataFrame:
    """(keep..., bucket, x) for every bucket of a row, ROWS and TERMS included."""
    feats = add_features(df.select(*keep, F.col(text_col).alias("_msg")), "_msg", settings)
    values = F.unwrap_udt(F.col("features")).getField("values")
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    own = F.array(F.struct(F.lit(ROWS).alias("bucket"), F.lit(1.0).alias("x")),
                  F.struct(F.lit(TERMS).alias("bucket"), total.alias("x")))
    return feats.select(*keep, F.inline(F.concat(own, sparse_terms("features"))))


def bucket_counts(df: DataFrame, group_cols: list[str], settings: FeatureSettings = FeatureSettings(),
                  text_col: str = "message", label_col: str = "label") -> DataFrame:
    """The count table of ``df`` (non-null texts), checkpointed; sums are pre-aggregated before the shuffle."""
    rows = df.select(*group_cols, F.col(label_col).alias("label"), F.col(text_col).alias("_text"))
    terms = _row_terms(rows, [*group_cols, "label"], "_text", settings)
    sums = terms.groupBy(*group_cols, "label", "bucket").agg(F.sum("x").alias("t"), F.count(F.lit(1)).alias("df"))
    return sums.checkpoint(eager=True)


def model_of(counts: DataFrame, settings: FeatureSettings = FeatureSettings(), smoothing: float = 1.0) -> NaiveBayesModel:
    """The model of all rows behind ``counts``: what a fit on those rows gives."""
    sums = counts.groupBy("label", "bucket").agg(F.sum("t").alias("t"), F.sum("df").alias("df")).checkpoint(eager=True)
    if not settings.idf:
        return model_from_sums(sums, settings, smoothing)
    idf, n_rows = idf_from_counts(sums.where(F.col("bucket") != TERMS).groupBy("bucket").agg(F.sum("df").alias("df")))
    weighted = sums.join(idf.select("bucket", "idf"), "bucket", "left").select(
        "label", "bucket", (F.col("t") * F.coalesce("idf", F.lit(1.0))).alias("t"))
    return model_from_sums(weighted.checkpoint(eager=True), settings, smoothing, idf, n_rows)


def count_columns(counts: DataFrame, group_cols: list[str], labels: list[float]) -> DataFrame:
    """(group..., bucket, df, t): ``t`` holds one count for each of ``labels``, null where the label has none."""
    per_label = [F.sum(F.when(F.col("label") == F.lit(float(lab)), F.col("t"))).alias(f"_t{i}")
                 for i, lab in enumerate(labels)]
    wide = counts.groupBy(*group_cols, "bucket").agg(F.sum("df").alias("df"), *per_label)
    return wide.select(*group_cols, "bucket", "df", F.array(*[f"_t{i}" for i in range(len(labels))]).alias("t"))


def log_priors(rows: Column, smoothing: float) -> Column:
    """Log priors of row counts per label; a label without rows gets minus infinity, so it never wins."""
    seen = F.filter(rows, lambda n: n.isNotNull())
    total = F.aggregate(seen, F.lit(0.0), lambda acc, n: acc + n) + F.size(seen) * F.lit(smoothing)
    return F.transform(rows, lambda n: F.coalesce(F.log((n + smoothing) / total), F.lit(float("-inf"))))


def model_table(counts: DataFrame, group_cols: list[str], labels: list[float],
                settings: FeatureSettings = FeatureSettings(), smoothing: float = 1.0) -> DataFrame:
    """(group..., bucket, f): the linear functions of every group's own model, one for each of ``labels``.

    Every row of the table follows from one row of counts, so no group's figures are joined or collected.
    """
    size = settings.num_features * smoothing
    unseen = F.transform("t", lambda t: F.log(F.lit(smoothing) / (F.coalesce(t, F.lit(0.0)) + size)))
    gain = F.transform("t", lambda t: F.log((F.coalesce(t, F.lit(0.0)) + smoothing) / smoothing))
    f = F.when(F.col("bucket") == ROWS, log_priors(F.col("t"), smoothing)).when(F.col("bucket") == TERMS, unseen)
    return count_columns(counts, group_cols, labels).select(*group_cols, "bucket", f.otherwise(gain).alias("f"))


def score_by_group(df: DataFrame, key_cols: list[str], group_cols: list[str], table: DataFrame, n_functions: int,
                   settings: FeatureSettings = FeatureSettings(), text_col: str = "message") -> DataFrame:
    """(keys..., groups..., scores): every row's ``n_functions`` scores by the functions of its group.

    ``key_cols`` identify a row.  The scores of a row whose group has no model are
    null.  ``table`` may be large, so it is joined by a shuffle unless Spark or the
    caller broadcasts it; adaptive execution splits frequent buckets.
    """
    keep = list(dict.fromkeys([*key_cols, *group_cols]))
    own = F.col("bucket") < 0
    copy = F.pmod(F.xxhash64(*key_cols), F.lit(COPIES)).cast("int")
    terms = _row_terms(df, keep, text_col, settings).withColumn("copy", F.when(own, copy).otherwise(0))
    copies = F.when(own, F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))
    joined = terms.join(table.withColumn("copy", F.explode(copies)), [*group_cols, "bucket", "copy"], "left")
    sums = joined.groupBy(*keep).agg(*[F.sum(F.col("x") * F.col("f")[i]).alias(f"_s{i}") for i in range(n_functions)])
    return sums.select(*keep, F.array(*[f"_s{i}" for i in range(n_functions)]).alias("scores"))


def best_label(scores: Column, labels: list[float]) -> Column:
    """The label with the highest score, ties to the smaller label; null without scores.  ``labels`` must ascend."""
    top = F.array_max(scores)
    at = F.array_position(F.transform(scores, lambda s: s >= top - TIE), F.lit(True))
    return F.when(top.isNotNull(), F.element_at(F.array(*[F.lit(float(x)) for x in labels]), at.cast("int")))
