"""Text features: tokens, word n-grams and hashed term counts.

The feature recipe is the classic one of Spark MLlib and is kept exactly:

* ``Tokenizer`` lower-cases the whole text (full Unicode mapping, so a final
  capital sigma becomes a final small sigma) and splits it at *each* single
  ASCII white-space character.  Leading and inner empty tokens stay,
  trailing ones are dropped, punctuation stays.
* ``StopWordsRemover`` (optional) drops Spark's default English stop words,
  ignoring case, whole tokens only.
* ``NGram(n=2)`` joins adjacent tokens with one space.  There are no
  unigrams, so a text of fewer than two tokens has no features.
* ``HashingTF`` counts the bigrams per bucket
  ``pmod(murmur3_x86_32(utf8(bigram), seed=42), num_features)``; colliding
  bigrams add up.

All stages are JVM transformers, so the whole chain runs inside Spark's
generated code without Python.  Spark SQL's ``hash()`` uses a different
Murmur3 tail treatment, which is why the bucket comes from ``HashingTF``.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentional.functions.labels import ASCII_WHITESPACE

NUM_FEATURES = 1 << 18


@dataclass(frozen=True)
class FeatureSettings:
    """How text becomes a sparse vector; saved with every model."""

    num_features: int = NUM_FEATURES
    n: int = 2
    remove_stop_words: bool = False
    idf: bool = False

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_dict(d: dict) -> "FeatureSettings":
        return FeatureSettings(**d)


def token_stages(input_col: str, output_col: str, remove_stop_words: bool = False):
    """Tokenizer, then the optional stop-word remover."""
    if not remove_stop_words:
        return [Tokenizer(inputCol=input_col, outputCol=output_col)]
    return [
        Tokenizer(inputCol=input_col, outputCol=output_col + "_all"),
        StopWordsRemover(inputCol=output_col + "_all", outputCol=output_col),
    ]


def add_tokens(df: DataFrame, text_col: str, out_col: str = "tokens",
               remove_stop_words: bool = False) -> DataFrame:
    """Add the token array of a non-null text column."""
    model = PipelineModel(token_stages(text_col, out_col, remove_stop_words))
    out = model.transform(df)
    return out.drop(out_col + "_all") if remove_stop_words else out


def add_ngrams(df: DataFrame, tokens_col: str, out_col: str = "bigrams", n: int = 2) -> DataFrame:
    return NGram(n=n, inputCol=tokens_col, outputCol=out_col).transform(df)


def feature_pipeline(text_col: str, settings: FeatureSettings, out_col: str = "features") -> PipelineModel:
    """The fixed text-to-vector chain as one pipeline of JVM transformers."""
    stages = token_stages(text_col, "_tokens", settings.remove_stop_words)
    stages.append(NGram(n=settings.n, inputCol="_tokens", outputCol="_ngrams"))
    stages.append(HashingTF(numFeatures=settings.num_features, inputCol="_ngrams", outputCol=out_col))
    return PipelineModel(stages=stages)


def add_features(df: DataFrame, text_col: str, settings: FeatureSettings = FeatureSettings(),
                 out_col: str = "features") -> DataFrame:
    """Add the sparse term-count vector of a non-null text column."""
    out = feature_pipeline(text_col, settings, out_col).transform(df)
    return out.drop("_tokens", "_tokens_all", "_ngrams")


def sparse_terms(vector_col: str) -> Column:
    """A sparse vector as ``array<struct<bucket:int, x:double>>``, without Python."""
    v = F.unwrap_udt(F.col(vector_col))
    return F.arrays_zip(v.getField("indices").alias("bucket"), v.getField("values").alias("x"))


def add_term_bucket(df: DataFrame, term_col: str, out_col: str = "bucket",
                    num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the hash bucket of one term (a string column) with the HashingTF hash."""
    tmp = df.withColumn("_one_term", F.array(F.col(term_col)))
    out = HashingTF(numFeatures=num_features, inputCol="_one_term", outputCol="_one_vec").transform(tmp)
    return out.withColumn(
        out_col, F.unwrap_udt(F.col("_one_vec")).getField("indices").getItem(0)
    ).drop("_one_term", "_one_vec")


def normal_form(c: Column) -> Column:
    """Lower-cased, each run of ASCII white space made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), f"{ASCII_WHITESPACE}+", " "))
