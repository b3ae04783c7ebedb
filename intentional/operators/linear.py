"""Linear class scores over hashed term counts, as one JVM-side join and aggregate.

Both classifiers score a text with K linear functions of its bucket
counts ``x``::

    score_c(x) = bias_c + default_c * sum_j w_j x_j + sum_j w_j x_j * table_cj

``w_j`` is an optional per-bucket weight (inverse document frequency, 1
otherwise; ``default_weight`` for buckets missing from the weight table),
``default_c`` applies to every bucket and ``table_cj`` lists only the
buckets that differ from it.  Naive Bayes has ``bias`` = log priors and
``default`` = the log likelihood of an unseen bucket; a linear SVM has
``bias`` = intercepts, ``default`` = 0 and ``table`` = its nonzero weights.

The per-bucket table has at most ``num_features`` rows of K doubles, a
bound known before the job runs: it is broadcast while that bound is small
and shuffle-joined otherwise.  Each row's terms are exploded, joined and
summed back per row; the sum is pre-aggregated in the task that holds the
row, so the shuffle carries about one record per scored row.  No Python
runs per row, and the same code serves batch jobs and stream micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentional.functions.text import FeatureSettings, add_features, sparse_terms

# Broadcast the per-bucket table only while num_features * (8K + 32) bytes
# stays below this bound; above it the table is joined by a shuffle.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int, row_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast when its proven bound (rows x bytes) fits the limit.

    Per-bucket tables have at most ``num_features`` rows whatever the data size;
    above the limit the join falls back to a shuffle (with adaptive skew splits).
    """
    return F.broadcast(df) if max_rows * row_bytes <= BROADCAST_LIMIT_BYTES else df


@dataclass
class LinearScorer:
    labels: list[float]
    bias: list[float]
    default: list[float]
    table: DataFrame  # bucket int, weight double (nullable), coef array<double> (nullable)
    settings: FeatureSettings
    default_weight: float = 1.0

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    def _joinable_table(self) -> DataFrame:
        return bounded_broadcast(self.table, self.settings.num_features, 8 * self.num_classes + 32)

    def scores(self, df: DataFrame, key_cols: list[str], text_col: str,
               carry_cols: list[str] | tuple = ()) -> DataFrame:
        """keys, carried columns, ``_has_text`` and ``scores`` (array of K doubles).

        ``key_cols`` must identify a row; ``carry_cols`` are small columns kept
        alongside (they are grouped with the key, so keep long texts out).
        """
        keys = list(key_cols) + [c for c in carry_cols if c not in key_cols]
        base = df.select(
            *keys,
            F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
            F.col(text_col).isNotNull().alias("_has_text"),
        )
        feats = add_features(base, "_text", self.settings)
        terms = feats.select(*keys, "_has_text", F.explode_outer(sparse_terms("features")).alias("_t"))
        terms = terms.select(*keys, "_has_text", F.col("_t.bucket").alias("bucket"), F.col("_t.x").alias("x"))
        joined = terms.join(self._joinable_table(), "bucket", "left")
        wx = F.col("x") * F.coalesce(F.col("weight"), F.lit(float(self.default_weight)))
        sums = [F.sum(wx).alias("_total")] + [
            F.sum(wx * F.coalesce(F.col("coef")[i], F.lit(0.0))).alias(f"_s{i}") for i in range(self.num_classes)
        ]
        grouped = joined.groupBy(*keys, "_has_text").agg(*sums)
        total = F.coalesce(F.col("_total"), F.lit(0.0))
        cols = [
            F.lit(float(b)) + F.lit(float(d)) * total + F.coalesce(F.col(f"_s{i}"), F.lit(0.0))
            for i, (b, d) in enumerate(zip(self.bias, self.default))
        ]
        return grouped.select(*keys, "_has_text", F.array(*cols).alias("scores"))

    def top(self, scored: DataFrame, with_softmax: bool = True, with_probabilities: bool = False) -> DataFrame:
        """Add ``prediction`` (the label of the top score, ties to the smaller) and
        either ``probability`` (softmax of the top score) or ``margin`` (the top score).

        A row without text gets nulls.
        """
        labels = F.array(*[F.lit(float(x)) for x in self.labels])
        top = F.array_max("scores")
        has = F.col("_has_text")
        keep = [c for c in scored.columns if c not in ("scores", "_has_text")]
        cols = [F.when(has, F.element_at(labels, F.array_position("scores", top).cast("int"))).alias("prediction")]
        if with_softmax:
            sum_exp = F.aggregate("scores", F.lit(0.0), lambda acc, v: acc + F.exp(v - top))
            cols.append(F.when(has, F.lit(1.0) / sum_exp).alias("probability"))
            if with_probabilities:
                cols.append(F.when(has, F.transform("scores", lambda v: F.exp(v - top) / sum_exp)).alias("probabilities"))
        else:
            cols.append(F.when(has, top).alias("margin"))
        return scored.select(*keep, *cols)
