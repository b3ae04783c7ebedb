"""Classification quality from (label, prediction) pairs.

Everything derives from one long-form confusion matrix ``(label,
prediction, n)``: a single pass over the predictions with map-side partial
aggregation yields at most (classes x classes) rows, and all metrics are
computed from that small table.

Per true class ``c``: precision = tp / predicted, recall = tp / support,
F1 = their harmonic mean, each 0 when undefined.  Weighted figures average
them by ``support / n``.  Weighted recall therefore equals accuracy, and
weighted F1 is not the harmonic mean of weighted precision and recall.
A class predicted but never true keeps its cells and adds nothing to the
weighted figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTED_COLUMNS = ["n_test", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_long(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                   group_cols: list[str] | tuple = ()) -> DataFrame:
    """(group..., label, prediction, n) for every pair that occurs."""
    return pairs.groupBy(*group_cols, F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def per_class(cm: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Per class that is true or predicted: support, predicted, tp, precision, recall, f1."""
    g = list(group_cols)
    roles = cm.select(
        *g,
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("cls"),
                    F.col("n").alias("support"),
                    F.lit(0).cast("bigint").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"),
                ),
                F.struct(
                    F.col("prediction").alias("cls"),
                    F.lit(0).cast("bigint").alias("support"),
                    F.col("n").alias("predicted"),
                    F.lit(0).cast("bigint").alias("tp"),
                ),
            )
        ).alias("r"),
    ).select(*g, "r.*")
    agg = roles.groupBy(*g, "cls").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")
    )
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    out = agg.select(
        *g, F.col("cls").alias("label"), "support", "predicted", "tp",
        precision.alias("precision"), recall.alias("recall"),
    )
    return out.withColumn(
        "f1", _ratio(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def weighted_from_confusion(cm: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """n_test, accuracy and the three support-weighted figures (per group)."""
    g = list(group_cols)
    pc = per_class(cm, g).where(F.col("support") > 0)
    n = F.sum("support")
    agg = pc.groupBy(*g).agg(
        n.alias("n_test"),
        F.sum("tp").alias("_tp"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    return agg.select(
        *g,
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        _ratio(F.col("_tp"), F.col("n_test")).alias("accuracy"),
        _ratio(F.col("_wp"), F.col("n_test")).alias("weighted_precision"),
        _ratio(F.col("_wr"), F.col("n_test")).alias("weighted_recall"),
        _ratio(F.col("_wf"), F.col("n_test")).alias("weighted_f1"),
    )


def weighted_metrics(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    return weighted_from_confusion(confusion_long(pairs, label_col, prediction_col))


def confusion_wide(cm: DataFrame, classes: list[float]) -> DataFrame:
    """One row per true class, one count column per listed class plus n_other."""
    known = F.col("prediction").isin([float(c) for c in classes])
    cols = [
        F.sum(F.when(F.col("prediction") == F.lit(float(c)), F.col("n")).otherwise(0)).cast("bigint").alias(f"n_{int(c)}")
        for c in classes
    ]
    cols.append(F.sum(F.when(~known, F.col("n")).otherwise(0)).cast("bigint").alias("n_other"))
    return cm.groupBy("label").agg(*cols)
