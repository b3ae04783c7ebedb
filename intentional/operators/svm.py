"""One-vs-rest linear SVM over hashed term counts, with MLlib's solver.

Each class gets a binary ``LinearSVC`` (mean hinge loss plus
``reg_param`` times half the squared weight norm, standardized features,
intercept, at most ``max_iter`` iterations); the prediction is the class
whose model gives the largest margin, ties to the smaller label.

Two things differ from MLlib's ``OneVsRest``, whose model class is used:

* **Label values.**  MLlib wants classes 0..K-1.  Here each distinct training
  label is fitted against all others in ascending order, and predictions are
  label values, so a gap (labels {0, 5}) or a class lost by the split never shifts
  a prediction.
* **Occupied buckets only.**  When training rows use a small share of the
  buckets, the solver gets just those; a ``VectorSlicer`` in the saved
  pipeline names them.  Under standardization a bucket that never occurs has
  zero variance and a zero weight, so the slice changes no margin, while
  every solver iteration works on vectors a fraction of the 2^18 width.  At
  most ``num_features`` indices reach the driver.  The training rows are
  renumbered by a lookup of their own terms (:func:`sliced`), as the slicer
  goes through all its buckets for every row.

The solver keeps its own copy of the rows in memory for each class.  The
vectors it starts from are therefore kept on disk, and classes are fitted at
the same time only while their copies are small: many large copies would push
each other out of memory in every iteration.

The first stage and the classifier are saved as one ``PipelineModel``
together with the feature settings and the label set.  Scoring does not use
``OneVsRestModel.transform``: the class models' coefficients (already on
the raw-count scale) become a :class:`LinearScorer`, the same JVM-side
join and aggregate that scores Naive Bayes, so predictions need no Python and
work in stream micro-batches too.  ``margins`` serves the far larger training
side: it takes all margins of a row where the row is read, without a shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, OneVsRestModel
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentional.functions.text import FeatureSettings, add_features
from intentional.operators import model_store
from intentional.operators.linear import LinearScorer

KIND = "one_vs_rest_svm"

# Classes are fitted at the same time while the solver's copies of the rows, one for each, take less memory than this.
CONCURRENT_BYTES = 1 << 30
TERM_BYTES = 16


def linear_scorer(spark: SparkSession, models, labels: list[float], buckets: list[int],
                  settings: FeatureSettings) -> LinearScorer:
    """A scorer from fitted ``LinearSVCModel``s over the given (sliced) buckets.

    The weight table (at most ``num_features`` rows of K doubles, model-sized)
    is built once from the coefficients and checkpointed.
    """
    coef = np.vstack([m.coefficients.toArray() for m in models])
    nz = np.nonzero(np.any(coef != 0.0, axis=0))[0]
    pdf = pd.DataFrame({"bucket": np.asarray(buckets, dtype=np.int32)[nz]})
    for i in range(coef.shape[0]):
        pdf[f"c{i}"] = coef[i, nz]
    prev = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    try:
        schema = "bucket int, " + ", ".join(f"c{i} double" for i in range(coef.shape[0]))
        local = spark.createDataFrame(pdf, schema)
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", prev)
    table = local.select(
        "bucket", F.lit(1.0).alias("weight"),
        F.array(*[F.col(f"c{i}") for i in range(coef.shape[0])]).alias("coef"),
    ).checkpoint(eager=True)
    intercepts = [float(m.intercept) for m in models]
    return LinearScorer(list(labels), intercepts, [0.0] * len(intercepts), table, settings)


def row_margins(coef: np.ndarray, intercepts: list[float], buckets: list[int], num_features: int):
    """A function of sparse vectors' indices and values that gives the K margins ``w.x + b`` of each.

    Tasks get the buckets that have a weight, with K doubles each.
    """
    used = np.nonzero(np.any(coef != 0.0, axis=0))[0]
    place = np.zeros(num_features, np.int32)  # 0 for a bucket without weight
    place[np.asarray(buckets)[used]] = np.arange(1, len(used) + 1)
    weights = np.vstack([np.zeros(len(coef)), coef[:, used].T])

    @F.arrow_udf("array<double>")
    def margins(indices: pa.Array, values: pa.Array) -> pa.Array:
        ends = np.cumsum(np.diff(indices.offsets.to_numpy()))
        starts = np.concatenate([[0], ends[:-1]])
        filled = ends > starts
        sums = np.tile(intercepts, (len(ends), 1))
        if filled.any():
            terms = weights[place[indices.flatten().to_numpy()]] * values.flatten().to_numpy()[:, None]
            sums[filled] += np.add.reduceat(terms, starts[filled], axis=0)
        offsets = np.arange(0, sums.size + 1, len(intercepts), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(sums.ravel()))

    return margins.asNondeterministic()  # Spark repeats a deterministic function for each filter on its result


def _first_stage(buckets: list[int], settings: FeatureSettings, slice_fraction: float):
    """A slicer to the occupied buckets when they are few, else a pass-through."""
    if len(buckets) <= slice_fraction * settings.num_features:
        return VectorSlicer(inputCol="features", outputCol="_x", indices=buckets)
    return SQLTransformer(statement="SELECT *, features AS _x FROM __THIS__")


def sliced(features: Column, buckets: list[int], num_features: int) -> Column:
    """What a ``VectorSlicer`` of these ascending buckets makes of vectors that use no others."""
    place = np.zeros(num_features, np.int32)
    place[buckets] = np.arange(len(buckets))

    @F.arrow_udf(VectorUDT())
    def renumber(indices: pa.Array, values: pa.Array) -> pa.Array:
        n = len(indices)
        places = pa.ListArray.from_arrays(indices.offsets, pa.array(place[indices.values.to_numpy()]))
        parts = [pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, len(buckets), np.int32)), places, values]
        return pa.StructArray.from_arrays(parts, ["type", "size", "indices", "values"])

    vector = F.unwrap_udt(features)
    return renumber(vector.getField("indices"), vector.getField("values"))


def _training_vectors(feats: DataFrame, first, buckets: list[int], settings: FeatureSettings) -> DataFrame:
    """label and ``_x``, the vectors after the first stage, kept on disk."""
    x = sliced(F.col("features"), buckets, settings.num_features) if isinstance(first, VectorSlicer) else F.col("features")
    return feats.select("label", x.alias("_x")).persist(StorageLevel.DISK_ONLY)


def _occupied_buckets(features: DataFrame) -> tuple[list[int], int]:
    """The buckets in use, and the number of terms of all rows."""
    idx = F.unwrap_udt(F.col("features")).getField("indices")
    rows = features.select(F.explode(idx).alias("b")).groupBy("b").count().toArrow()
    return sorted(rows["b"].to_pylist()), sum(rows["count"].to_pylist())


@dataclass
class OneVsRestSvm:
    labels: list[float]
    pipeline: PipelineModel  # VectorSlicer, OneVsRestModel
    settings: FeatureSettings
    max_iter: int
    reg_param: float

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    _scorer: LinearScorer | None = None

    @property
    def slicer(self) -> VectorSlicer | None:
        first = self.pipeline.stages[0]
        return first if isinstance(first, VectorSlicer) else None

    @property
    def ovr(self):
        return self.pipeline.stages[-1]

    def _buckets(self) -> list[int]:
        return [int(b) for b in self.slicer.getIndices()] if self.slicer is not None else list(
            range(self.settings.num_features))

    def coefficient_matrix(self) -> np.ndarray:
        """K x d weights of the class models over the (sliced) buckets, raw-count scale."""
        return np.vstack([m.coefficients.toArray() for m in self.ovr.models])

    def scorer(self, spark: SparkSession) -> LinearScorer:
        """The class models as one linear scorer: intercepts plus nonzero bucket weights."""
        if self._scorer is None:
            self._scorer = linear_scorer(spark, self.ovr.models, self.labels, self._buckets(), self.settings)
        return self._scorer

    def margins(self, df: DataFrame, key_cols: list[str], text_col: str,
                carry_cols: list[str] | tuple = ()) -> DataFrame:
        """keys, carried columns and ``margins`` (K margins w.x + b on raw counts) of every row.

        Rows with a null text get null margins.
        """
        keys = list(dict.fromkeys([*key_cols, *carry_cols]))
        text = F.col(text_col)
        rows = df.select(*keys, F.coalesce(text, F.lit("")).alias("_text"), text.isNotNull().alias("_has_text"))
        x = F.unwrap_udt(F.col("features"))
        of = row_margins(self.coefficient_matrix(), [float(m.intercept) for m in self.ovr.models], self._buckets(),
                         self.settings.num_features)
        scored = add_features(rows, "_text", self.settings).select(
            *keys, "_has_text", of(x.getField("indices"), x.getField("values")).alias("_m"))
        return scored.select(*keys, F.when(F.col("_has_text"), F.col("_m")).alias("margins"))

    def predict(self, df: DataFrame, key_cols: list[str], text_col: str,
                carry_cols: list[str] | tuple = ()) -> DataFrame:
        """keys, carried columns, ``prediction`` (the label of the largest margin,
        ties to the smaller) and that ``margin``."""
        sc = self.scorer(df.sparkSession)
        return sc.top(sc.scores(df, key_cols, text_col, carry_cols), with_softmax=False)

    def weights(self, spark: SparkSession) -> DataFrame:
        """label, intercept, bucket, weight for every nonzero weight of every class model."""
        buckets = self._buckets()
        rows = []
        for lab, model in zip(self.labels, self.ovr.models):
            b = float(model.intercept)
            coef = model.coefficients.toArray()
            nz = coef.nonzero()[0]
            rows.extend((float(lab), b, int(buckets[i]), float(coef[i])) for i in nz)
        return spark.createDataFrame(rows, "label double, intercept double, bucket int, weight double")

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the fitted pipeline with its feature settings and label set as a new version."""
        vdir = model_store.begin_save(spark, path, KIND)
        self.pipeline.write().save(f"{vdir}/pipeline")
        model_store.commit_save(spark, vdir, {
            "kind": KIND,
            "labels": [float(x) for x in self.labels],
            "features": {"num_features": self.settings.num_features, "n": self.settings.n,
                         "remove_stop_words": self.settings.remove_stop_words, "idf": self.settings.idf},
            "max_iter": self.max_iter,
            "reg_param": self.reg_param,
        })
        return vdir

    @staticmethod
    def load(spark: SparkSession, path: str) -> "OneVsRestSvm":
        vdir, meta = model_store.latest_version(spark, path, KIND)
        return OneVsRestSvm(
            labels=meta["labels"],
            pipeline=PipelineModel.load(f"{vdir}/pipeline"),
            settings=FeatureSettings.from_dict(meta["features"]),
            max_iter=meta["max_iter"],
            reg_param=meta["reg_param"],
        )


def fit_one_vs_rest_svm(train: DataFrame, text_col: str = "message", label_col: str = "label",
                        max_iter: int = 30, reg_param: float = 0.1,
                        settings: FeatureSettings = FeatureSettings(),
                        parallelism: int | None = None, slice_fraction: float = 0.25) -> OneVsRestSvm:
    """Fit one binary linear SVM per distinct training label.

    ``parallelism`` binary fits run at a time, by default as many as fit in
    ``CONCURRENT_BYTES``; each fit's gradient passes are Spark jobs.
    """
    feats = add_features(train.select(F.col(label_col).alias("label"), F.col(text_col).alias("_t")), "_t", settings)
    feats = feats.select("label", "features").persist(StorageLevel.DISK_ONLY)
    data = feats
    try:
        labels = [float(r["label"]) for r in feats.select("label").distinct().orderBy("label").collect()]
        if len(labels) < 2:
            raise ValueError("one-vs-rest needs at least two training labels")
        buckets, n_terms = _occupied_buckets(feats)
        first = _first_stage(buckets or [0], settings, slice_fraction)
        data = _training_vectors(feats, first, buckets or [0], settings)
        svm = LinearSVC(featuresCol="_x", labelCol="_y", maxIter=max_iter, regParam=reg_param)
        if parallelism is None:
            parallelism = max(1, min(len(labels), CONCURRENT_BYTES // (TERM_BYTES * n_terms + 1)))

        def fit(label: float):
            return svm.fit(data.select((F.col("label") == F.lit(label)).cast("double").alias("_y"), "_x"))

        with ThreadPoolExecutor(parallelism) as pool:
            fits = [pool.submit(inheritable_thread_target(train.sparkSession)(fit), label) for label in labels]
            model = OneVsRestModel([f.result() for f in fits])
        # What OneVsRest would set; a saved model names them.
        for param, value in ((model.classifier, svm), (model.featuresCol, "_x"), (model.labelCol, "_y")):
            model.set(param, value)
    finally:
        data.unpersist()
        feats.unpersist()
    return OneVsRestSvm(labels, PipelineModel(stages=[first, model]), settings, max_iter, reg_param)


@dataclass
class BinarySvm:
    """One binary linear SVM on 0/1 labels: predicts 1 when the margin is above 0."""

    pipeline: PipelineModel  # first stage, LinearSVCModel
    settings: FeatureSettings
    _scorer: LinearScorer | None = None

    def _buckets(self) -> list[int]:
        first = self.pipeline.stages[0]
        if isinstance(first, VectorSlicer):
            return [int(b) for b in first.getIndices()]
        return list(range(self.settings.num_features))

    def predict(self, df: DataFrame, key_cols: list[str], text_col: str,
                carry_cols: list[str] | tuple = ()) -> DataFrame:
        if self._scorer is None:
            self._scorer = linear_scorer(df.sparkSession, [self.pipeline.stages[-1]], [1.0], self._buckets(),
                                         self.settings)
        s = self._scorer.scores(df, key_cols, text_col, carry_cols)
        keep = [c for c in s.columns if c not in ("scores", "_has_text")]
        margin = F.col("scores")[0]
        return s.select(
            *keep,
            F.when(F.col("_has_text"), F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("prediction"),
            F.when(F.col("_has_text"), margin).alias("margin"),
        )


def binary_svm(train: DataFrame, text_col: str = "message", label_col: str = "label",
               max_iter: int = 30, reg_param: float = 0.1,
               settings: FeatureSettings = FeatureSettings(), slice_fraction: float = 0.25) -> BinarySvm:
    """Fit one binary LinearSVC on 0/1 labels."""
    feats = add_features(train.select(F.col(label_col).alias("label"), F.col(text_col).alias("_t")), "_t", settings)
    feats = feats.select("label", "features").persist(StorageLevel.DISK_ONLY)
    data = feats
    try:
        buckets = _occupied_buckets(feats)[0] or [0]
        first = _first_stage(buckets, settings, slice_fraction)
        data = _training_vectors(feats, first, buckets, settings)
        svm = LinearSVC(featuresCol="_x", labelCol="label", maxIter=max_iter, regParam=reg_param)
        model = svm.fit(data)
    finally:
        data.unpersist()
        feats.unpersist()
    return BinarySvm(PipelineModel(stages=[first, model]), settings)
