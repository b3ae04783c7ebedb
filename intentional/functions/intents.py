"""Class labels to intent names.

The intent dictionary is a table ``(label int, name string, description)``.
Only the names of a model's own labels are needed to decode its
predictions, so at most one row per model class reaches the driver and is
applied as a literal map, without a join.  A label with no name decodes to
null, never to another row's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def names_for(intents: DataFrame, labels: list[float]) -> dict[float, str]:
    """Names of the given class labels (at most one row per label)."""
    wanted = [float(x) for x in labels]
    rows = intents.where(F.col("label").cast("double").isin(wanted)).select(
        F.col("label").cast("double").alias("label"), "name"
    ).collect()
    return {float(r["label"]): r["name"] for r in rows}


def decode(label: Column, names: dict[float, str]) -> Column:
    """Intent name of a label column, null when it has none."""
    if not names:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in sorted(names.items()):
        pairs += [F.lit(float(k)), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), label.cast("double"))


def decode_labels(labels: DataFrame, intents: DataFrame, label_col: str = "label") -> DataFrame:
    """Attach the intent name to an open-ended set of labels by a join.

    Labels compare numerically (2.0 matches 2); NaN matches nothing.  The
    join lets Spark size the dictionary side at run time.
    """
    d = intents.select(F.col("label").cast("double").alias("_k"), F.col("name").alias("intent"))
    j = labels.join(d, (F.col(label_col) == F.col("_k")) & ~F.isnan(F.col(label_col)), "left")
    return j.drop("_k")
