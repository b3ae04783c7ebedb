"""Long-form views of the text features, and inverse document frequency.

Long form (one row per token, bigram or occupied bucket) is how the
features are inspected, joined and checked with SQL; the classifiers use
the sparse vectors directly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentional.functions.text import (
    NUM_FEATURES,
    FeatureSettings,
    add_features,
    add_ngrams,
    add_term_bucket,
    add_tokens,
    sparse_terms,
)
from intentional.operators.linear import bounded_broadcast


def tokens_long(df: DataFrame, key_col: str, text_col: str = "message",
                remove_stop_words: bool = False) -> DataFrame:
    """(key, pos, token) for every non-null text; positions 0-based after removal."""
    t = add_tokens(df.where(F.col(text_col).isNotNull()).select(key_col, text_col), text_col, "_tok",
                   remove_stop_words)
    return t.select(key_col, F.posexplode("_tok").alias("pos", "token"))


def bigrams_long(df: DataFrame, key_col: str, text_col: str = "message") -> DataFrame:
    """(key, pos, bigram); repeats kept, texts under two tokens give no rows."""
    t = add_tokens(df.where(F.col(text_col).isNotNull()).select(key_col, text_col), text_col, "_tok")
    b = add_ngrams(t, "_tok", "_bi")
    return b.select(key_col, F.posexplode("_bi").alias("pos", "bigram"))


def counts_long(df: DataFrame, key_cols: list[str], text_col: str = "message",
                settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """(keys..., bucket, count) for every occupied bucket of a non-null text."""
    f = add_features(df.where(F.col(text_col).isNotNull()).select(*key_cols, text_col), text_col, settings)
    return f.select(*key_cols, F.explode(sparse_terms("features")).alias("_t")).select(
        *key_cols,
        F.col("_t.bucket").cast("int").alias("bucket"),
        F.col("_t.x").cast("bigint").alias("count"),
    )


def distinct_bigram_buckets(df: DataFrame, text_col: str = "message",
                            num_features: int = NUM_FEATURES) -> DataFrame:
    """(bigram, n, bucket): every distinct bigram, its occurrences and its bucket.

    Occurrences are pre-aggregated per task before the shuffle on the bigram,
    and each distinct bigram is hashed once.
    """
    t = add_tokens(df.where(F.col(text_col).isNotNull()).select(text_col), text_col, "_tok")
    b = add_ngrams(t, "_tok", "_bi").select(F.explode("_bi").alias("bigram"))
    counted = b.groupBy("bigram").agg(F.count(F.lit(1)).alias("n"))
    return add_term_bucket(counted, "bigram", "bucket", num_features)


def bucket_collisions(df: DataFrame, text_col: str = "message") -> DataFrame:
    """Buckets holding two or more distinct bigrams, with the bigrams sorted."""
    d = distinct_bigram_buckets(df, text_col)
    g = d.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_bigrams"), F.sort_array(F.collect_list("bigram")).alias("bigrams")
    )
    return g.where(F.col("n_bigrams") >= 2)


def vocabulary_size(df: DataFrame, text_col: str = "message") -> DataFrame:
    """n_occurrences, n_bigrams, n_buckets, n_colliding_buckets in one row."""
    d = distinct_bigram_buckets(df, text_col)
    per_bucket = d.groupBy("bucket").agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("occ"))
    return per_bucket.agg(
        F.coalesce(F.sum("occ"), F.lit(0)).cast("bigint").alias("n_occurrences"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_bigrams"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.count_if(F.col("k") >= 2).alias("n_colliding_buckets"),
    )


def idf_weights(train: DataFrame, text_col: str = "message",
                settings: FeatureSettings = FeatureSettings()) -> tuple[DataFrame, int]:
    """(bucket, df, idf) over training rows, idf = ln((N+1)/(df+1)), and N.

    One aggregation: a pseudo-bucket -1 in every row counts N alongside the
    per-bucket document frequencies.
    """
    return idf_from_vectors(add_features(train.select(text_col), text_col, settings))


def idf_from_vectors(f: DataFrame, vector_col: str = "features") -> tuple[DataFrame, int]:
    """:func:`idf_weights` over a DataFrame that already has the sparse count vectors."""
    idx = F.unwrap_udt(F.col(vector_col)).getField("indices")
    return idf_from_counts(
        f.select(F.explode(F.concat(F.array(F.lit(-1)), idx)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def idf_from_counts(frequencies: DataFrame) -> tuple[DataFrame, int]:
    """:func:`idf_weights` from document frequencies (bucket, df), in which bucket -1 counts all rows."""
    agg = frequencies.checkpoint(eager=True)
    first = agg.where(F.col("bucket") == -1).collect()
    n = int(first[0]["df"]) if first else 0
    table = agg.where(F.col("bucket") >= 0).select(
        F.col("bucket").cast("int").alias("bucket"),
        F.col("df").cast("bigint").alias("df"),
        F.log(F.lit(float(n + 1)) / (F.col("df") + 1.0)).alias("idf"),
    )
    return table, n


def tfidf_long(rows: DataFrame, key_col: str, idf: DataFrame, n_train: int,
               text_col: str = "message", settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """(key, bucket, weight = count * idf); unseen buckets weigh ln(N+1).

    The idf table has at most ``num_features`` rows, a bound known before the
    job runs, so it is broadcast while that bound is small.
    """
    counts = counts_long(rows, [key_col], text_col, settings)
    j = counts.join(bounded_broadcast(idf.select("bucket", "idf"), settings.num_features, 24), "bucket", "left")
    return j.select(
        key_col, "bucket",
        (F.col("count") * F.coalesce(F.col("idf"), F.lit(math.log(n_train + 1.0)))).alias("weight"),
    )
