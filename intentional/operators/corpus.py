"""Profiles of a labelled corpus: data quality, duplicates, leakage and class shapes.

Each profile is one or two aggregations.  Groupings on message text
pre-aggregate inside each task, so a text held by a third of all rows
costs one partial record per task, not a hot reducer; leakage is counted
from per-text aggregates instead of joining rows to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentional.functions.labels import ASCII_WHITESPACE, is_class_label, parse_label
from intentional.functions.text import add_ngrams, add_tokens, normal_form


def label_cast_summary(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Every distinct raw label text (null included), its parsed value and row count."""
    g = df.groupBy(F.col(label_col).alias("label_text")).agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select("label_text", parse_label(F.col("label_text")).alias("label"), "n_rows")


def message_validation_report(df: DataFrame, message_col: str = "message", label_col: str = "label",
                              locale_col: str = "locale") -> DataFrame:
    """One row of independent data-quality counts over all rows."""
    m = F.col(message_col)
    parsed = parse_label(F.col(label_col))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(m.isNull()).alias("n_null_message"),
        F.count_if(m == F.lit("")).alias("n_empty_message"),
        F.count_if((m != F.lit("")) & m.rlike(f"^{ASCII_WHITESPACE}+$")).alias("n_blank_message"),
        F.count_if(m.rlike("[\\n\\r]")).alias("n_multiline"),
        F.count_if(m.rlike("[^\\x00-\\x7F]")).alias("n_non_ascii"),
        F.count_if(F.col(label_col).isNull()).alias("n_null_label"),
        F.count_if(F.col(label_col).isNotNull() & ~F.coalesce(is_class_label(parsed), F.lit(False))).alias("n_bad_label"),
        F.count_if(F.col(locale_col).isNull()).alias("n_null_locale"),
    )


def class_distribution(split: DataFrame) -> DataFrame:
    """label, n_train, n_test and share of all prepared rows (input has is_test)."""
    g = split.groupBy("label").agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
    )
    total = F.sum(F.col("n_train") + F.col("n_test")).over(Window.partitionBy())
    return g.select("label", "n_train", "n_test", ((F.col("n_train") + F.col("n_test")) / total).alias("share"))


def duplicate_messages(prepared: DataFrame) -> DataFrame:
    """Texts held by two or more rows: n_rows and the number of distinct labels."""
    per_label = prepared.groupBy("message", "label").agg(F.count(F.lit(1)).alias("n"))
    g = per_label.groupBy("message").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_labels"))
    return g.where(F.col("n_rows") >= 2).select(
        "message", F.col("n_rows").cast("bigint"), F.col("n_labels").cast("bigint")
    )


def conflicting_labels(prepared: DataFrame) -> DataFrame:
    """Texts carrying two or more distinct labels, with those labels ascending."""
    per_label = prepared.groupBy("message", "label").agg(F.count(F.lit(1)).alias("n"))
    g = per_label.groupBy("message").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.sort_array(F.collect_list("label")).alias("labels")
    )
    return g.where(F.size("labels") >= 2)


def split_leakage(split: DataFrame) -> DataFrame:
    """Test rows whose exact text, or normal form, also occurs in training."""
    per_text = split.groupBy(normal_form(F.col("message")).alias("norm"), "message").agg(
        F.count_if(F.col("is_test")).alias("t"), F.count_if(~F.col("is_test")).alias("r")
    )
    per_norm = per_text.groupBy("norm").agg(
        F.sum("t").alias("t"),
        F.sum("r").alias("r"),
        F.sum(F.when(F.col("r") > 0, F.col("t")).otherwise(0)).alias("exact"),
    )
    return per_norm.agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(F.sum("exact"), F.lit(0)).cast("bigint").alias("n_exact_in_train"),
        F.coalesce(F.sum(F.when(F.col("r") > 0, F.col("t")).otherwise(0)), F.lit(0)).cast("bigint").alias(
            "n_normalized_in_train"
        ),
    )


def with_token_count(df: DataFrame, text_col: str = "message", out_col: str = "n_tokens") -> DataFrame:
    t = add_tokens(df, text_col, "_tok")
    return t.withColumn(out_col, F.size("_tok")).drop("_tok")


def message_length_by_intent(prepared: DataFrame) -> DataFrame:
    t = with_token_count(prepared.select("label", "message"))
    chars = F.char_length("message")
    return t.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("n_tokens").alias("avg_tokens"),
        F.max("n_tokens").cast("bigint").alias("max_tokens"),
        F.avg(chars).alias("avg_chars"),
        F.max(chars).cast("bigint").alias("max_chars"),
    )


def approx_message_length_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90, p99 of token counts per label from a mergeable quantile sketch."""
    t = with_token_count(prepared.select("label", "message"))
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return g.select(
        "label", "n_rows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_bigrams_per_intent(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct bigrams per label.

    One pass: ``posexplode_outer`` yields exactly one row with position 0 or
    null per input row, which counts the rows next to the sketch.
    """
    t = add_ngrams(add_tokens(prepared.select("label", "message"), "message", "_tok"), "_tok", "_bi")
    e = t.select("label", F.posexplode_outer("_bi").alias("pos", "bigram"))
    return e.groupBy("label").agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("n_rows"),
        F.approx_count_distinct("bigram", rsd).cast("double").alias("approx_distinct_bigrams"),
    )


def empty_feature_messages(prepared: DataFrame) -> DataFrame:
    """Prepared rows with fewer than two tokens, hence no bigram features."""
    t = with_token_count(prepared.select("utterance_id", "message", "label"))
    return t.where(F.col("n_tokens") < 2).select(
        "utterance_id", "message", "label", F.col("n_tokens").cast("int")
    )


def top_bigrams_per_intent(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent bigrams per label (ties by code point).

    Spark plans the rank filter as a partial per-task group limit before the
    shuffle on label, so a dominant label does not send all its bigrams to
    one task.
    """
    t = add_ngrams(add_tokens(prepared.select("label", "message"), "message", "_tok"), "_tok", "_bi")
    counts = t.select("label", F.explode("_bi").alias("bigram")).groupBy("label", "bigram").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("bigram").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int"), "bigram", "n"
    )


def preview_rows(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The n prepared rows with the smallest utterance ids (a top-n, no full sort)."""
    return prepared.select("utterance_id", "message", "label").orderBy("utterance_id").limit(n)
