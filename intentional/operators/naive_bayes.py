"""Multinomial Naive Bayes over hashed term counts, written as DataFrame jobs.

Model (smoothing ``alpha``, ``V`` = number of hash buckets)::

    prior_c      = ln((n_c + alpha) / (N + K * alpha))
    theta_cj     = ln((T_cj + alpha) / (T_c + V * alpha))
    score_c(x)   = prior_c + sum_j x_j * theta_cj
    probability  = softmax(score)
    prediction   = label with the top score, ties to the smaller label

``N`` training rows, ``K`` distinct training labels, ``n_c`` rows of label
``c``, ``T_cj`` the summed count of bucket ``j`` over those rows and ``T_c``
its total.  Predictions are label *values*: with training labels {0, 5}
the model predicts 0 or 5, never a position.

Why not ``pyspark.ml.classification.NaiveBayes``: it sums dense
``V``-wide buffers per label in every task, so each map task ships
``K * V`` doubles (about 12 MB for six labels) through the shuffle, and
all merging lands on ``K`` reducers.  Here training explodes each row's
sparse counts, pre-aggregates per task and shuffles on ``(label, bucket)``,
which spreads over up to ``K * V`` keys and ships only occupied buckets.

Scoring is a :class:`~intentional.operators.linear.LinearScorer`: bias =
log priors, default = the log likelihood of an unseen bucket, and a
per-bucket table of at most ``V`` rows listing where a class differs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentional.functions.text import FeatureSettings, add_features, sparse_terms
from intentional.operators import model_store
from intentional.operators.features import idf_from_counts
from intentional.operators.linear import LinearScorer, bounded_broadcast

KIND = "naive_bayes"


def _label_lookup(labels: list[float], values: list[float], label: Column) -> Column:
    """A literal map from training label to a per-label value."""
    pairs = []
    for lab, val in zip(labels, values):
        pairs += [F.lit(float(lab)), F.lit(float(val))]
    return F.create_map(*pairs)[label]


@dataclass
class NaiveBayesModel:
    """A fitted model: per-class figures on the driver, bucket tables in Spark."""

    labels: list[float]
    class_counts: list[int]
    term_totals: list[float]
    likelihoods: DataFrame  # label double, bucket int, count double, log_likelihood double
    settings: FeatureSettings
    smoothing: float = 1.0
    idf: DataFrame | None = None  # bucket int, df bigint, idf double
    n_idf_rows: int = 0
    _bucket_table: DataFrame | None = None

    # -- model figures -------------------------------------------------
    @property
    def num_classes(self) -> int:
        return len(self.labels)

    @property
    def log_priors(self) -> list[float]:
        n = sum(self.class_counts)
        k = self.num_classes
        a = self.smoothing
        return [math.log((c + a) / (n + k * a)) for c in self.class_counts]

    @property
    def default_log_likelihoods(self) -> list[float]:
        """theta of a bucket the class never saw."""
        v = self.settings.num_features
        a = self.smoothing
        return [math.log(a) - math.log(t + v * a) for t in self.term_totals]

    def priors(self, spark: SparkSession) -> DataFrame:
        """One row per class: label, n_rows, log_prior, term_total."""
        rows = [
            (float(lab), int(n), float(p), float(t))
            for lab, n, p, t in zip(self.labels, self.class_counts, self.log_priors, self.term_totals)
        ]
        schema = "label double, n_rows bigint, log_prior double, term_total double"
        return spark.createDataFrame(rows, schema)

    # -- scoring -------------------------------------------------------
    def bucket_table(self) -> DataFrame:
        """One row per bucket the model knows: idf weight and excess per class.

        ``coef[c] = theta_cj - default_c``, 0 where class ``c`` never saw
        bucket ``j``; with the per-row total this gives exact scores while
        listing only occupied buckets.
        """
        if self._bucket_table is not None:
            return self._bucket_table
        defaults = self.default_log_likelihoods
        excess = [
            F.sum(
                F.when(F.col("label") == F.lit(float(lab)), F.col("log_likelihood") - F.lit(d)).otherwise(0.0)
            ).alias(f"e{i}")
            for i, (lab, d) in enumerate(zip(self.labels, defaults))
        ]
        wide = self.likelihoods.groupBy("bucket").agg(*excess)
        wide = wide.select("bucket", F.array(*[F.col(f"e{i}") for i in range(self.num_classes)]).alias("coef"))
        if self.idf is not None:
            wide = self.idf.select("bucket", F.col("idf").alias("weight")).join(wide, "bucket", "full_outer")
        else:
            wide = wide.withColumn("weight", F.lit(1.0))
        self._bucket_table = wide.checkpoint(eager=True)
        return self._bucket_table

    def scorer(self) -> LinearScorer:
        default_weight = math.log(self.n_idf_rows + 1.0) if self.idf is not None else 1.0
        return LinearScorer(self.labels, self.log_priors, self.default_log_likelihoods, self.bucket_table(),
                            self.settings, default_weight)

    def class_scores(self, df: DataFrame, key_cols: list[str], text_col: str,
                     carry_cols: list[str] | tuple = ()) -> DataFrame:
        """Per row: keys, carried columns, ``_has_text`` and ``scores`` (K log scores)."""
        return self.scorer().scores(df, key_cols, text_col, carry_cols)

    def predict(self, df: DataFrame, key_cols: list[str], text_col: str,
                carry_cols: list[str] | tuple = (), with_probabilities: bool = False) -> DataFrame:
        """Add ``prediction`` (a training label) and ``probability`` of it.

        A null text gives nulls; a text of fewer than two tokens is decided by
        the priors alone.
        """
        sc = self.scorer()
        return sc.top(sc.scores(df, key_cols, text_col, carry_cols), True, with_probabilities)

    # -- persistence ---------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> str:
        """Save model, feature settings and label set together as a new version.

        Refuses a non-empty folder that is not a saved model.  Errors are raised,
        and the version's metadata is written last, so a failed save is never
        loaded.
        """
        vdir = model_store.begin_save(spark, path, KIND)
        self.likelihoods.write.parquet(f"{vdir}/likelihoods")
        if self.idf is not None:
            self.idf.write.parquet(f"{vdir}/idf")
        model_store.commit_save(spark, vdir, {
            "kind": KIND,
            "labels": [float(x) for x in self.labels],
            "class_counts": [int(x) for x in self.class_counts],
            "term_totals": [float(x) for x in self.term_totals],
            "smoothing": self.smoothing,
            "n_idf_rows": self.n_idf_rows,
            "features": json_settings(self.settings),
        })
        return vdir

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        vdir, meta = model_store.latest_version(spark, path, KIND)
        settings = FeatureSettings.from_dict(meta["features"])
        return NaiveBayesModel(
            labels=meta["labels"],
            class_counts=meta["class_counts"],
            term_totals=meta["term_totals"],
            likelihoods=spark.read.parquet(f"{vdir}/likelihoods"),
            settings=settings,
            smoothing=meta["smoothing"],
            idf=spark.read.parquet(f"{vdir}/idf") if settings.idf else None,
            n_idf_rows=meta["n_idf_rows"],
        )


def json_settings(s: FeatureSettings) -> dict:
    return {"num_features": s.num_features, "n": s.n, "remove_stop_words": s.remove_stop_words, "idf": s.idf}


def fit_naive_bayes(df: DataFrame, text_col: str = "message", label_col: str = "label",
                    settings: FeatureSettings = FeatureSettings(), smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on every row of ``df`` (non-null text, class labels as doubles).

    One pass explodes each row's sparse counts plus a pseudo-bucket -1 that
    counts the row, pre-aggregates per task and shuffles on (label, bucket).
    Only the K per-class figures reach the driver.  Inverse document frequency
    comes from the same pass: a bucket's weight is the same in every row, so the
    summed counts are weighted, not the rows.
    """
    feats = add_features(df.select(F.col(label_col).alias("label"), F.col(text_col).alias("_msg")), "_msg", settings)
    terms = feats.select(
        "label",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(-1).alias("bucket"), F.lit(1.0).alias("x"))),
                sparse_terms("features"),
            )
        ).alias("_t"),
    ).select("label", F.col("_t.bucket").alias("bucket"), F.col("_t.x").alias("x"))
    sums = terms.groupBy("label", "bucket")
    if not settings.idf:
        return model_from_sums(sums.agg(F.sum("x").alias("t")).checkpoint(eager=True), settings, smoothing)
    stats = sums.agg(F.sum("x").alias("t"), F.count(F.lit(1)).alias("df")).checkpoint(eager=True)
    idf, n_idf = idf_from_counts(stats.groupBy("bucket").agg(F.sum("df").alias("df")))
    weights = bounded_broadcast(idf.select("bucket", "idf"), settings.num_features, 24)
    stats = stats.join(weights, "bucket", "left").select(
        "label", "bucket", (F.col("t") * F.coalesce(F.col("idf"), F.lit(1.0))).alias("t")
    ).checkpoint(eager=True)
    return model_from_sums(stats, settings, smoothing, idf, n_idf)


def model_from_sums(stats: DataFrame, settings: FeatureSettings = FeatureSettings(), smoothing: float = 1.0,
                    idf: DataFrame | None = None, n_idf: int = 0) -> NaiveBayesModel:
    """The model of summed counts (label, bucket, t), in which bucket -1 counts a label's rows.

    ``stats`` is read several times, so it should be a written or checkpointed table.
    """
    per_class = (
        stats.groupBy("label")
        .agg(
            F.sum(F.when(F.col("bucket") == -1, F.col("t"))).alias("n"),
            F.sum(F.when(F.col("bucket") >= 0, F.col("t")).otherwise(0.0)).alias("total"),
        )
        .orderBy("label")
        .collect()
    )
    labels = [float(r["label"]) for r in per_class]
    counts = [int(round(r["n"])) for r in per_class]
    totals = [float(r["total"] or 0.0) for r in per_class]
    v = settings.num_features
    denom = _label_lookup(labels, [t + v * smoothing for t in totals], F.col("label"))
    likelihoods = stats.where((F.col("bucket") >= 0) & (F.col("t") > 0)).select(
        F.col("label"),
        F.col("bucket").cast("int").alias("bucket"),
        F.col("t").alias("count"),
        (F.log(F.col("t") + F.lit(smoothing)) - F.log(denom)).alias("log_likelihood"),
    )
    return NaiveBayesModel(labels, counts, totals, likelihoods, settings, smoothing, idf, n_idf)
