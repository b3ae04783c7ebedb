"""Cleaning and splitting of a labelled corpus.

A corpus is any DataFrame with a text column (``message``) and a label text
column (``label``); other columns ride along.  Preparation is:

1. drop rows whose message is null;
2. parse the label text to a double (malformed text becomes null);
3. drop rows with a null or NaN in *any* column (a null in an unused column
   drops the row, as the classic ``na.drop()`` cleaning does);
4. keep only labels that are whole numbers >= 0, the only values a
   classifier can use as a class.

All four are row-local filters and projections: Catalyst fuses them into the
scan's code-generated stage and pushes ``IsNotNull(message)`` into parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentional.functions.labels import is_class_label, normal_zero, parse_label

# A row is in the test split when the first byte of the MD5 digest of its
# message's UTF-8 bytes is below this value: 51/256, about 19.9%.
TEST_BYTE_THRESHOLD = 51


def drop_null_messages(df: DataFrame, message_col: str = "message") -> DataFrame:
    """Keep rows with a non-null message; empty and blank texts stay."""
    return df.where(F.col(message_col).isNotNull())


def cast_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Replace the label text by its parsed double value (null when malformed)."""
    return df.withColumn(label_col, parse_label(F.col(label_col)))


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column (or in ``subset``)."""
    return df.na.drop(how="any", subset=subset)


def prepare_corpus(df: DataFrame, message_col: str = "message", label_col: str = "label",
                   subset: list[str] | None = None) -> DataFrame:
    """Rows fit for training: message present, every column filled, label a class."""
    out = drop_incomplete_rows(cast_labels(drop_null_messages(df, message_col), label_col), subset)
    return out.where(is_class_label(F.col(label_col))).withColumn(label_col, normal_zero(F.col(label_col)))


def preparation_flags(df: DataFrame, message_col: str = "message", label_col: str = "label") -> DataFrame:
    """Add ``_has_message`` and ``_prepared`` flags instead of filtering.

    Lets one scan count every preparation stage at once.
    """
    parsed = parse_label(F.col(label_col))
    others = [c for c in df.columns if c != label_col]
    floating = {f.name for f in df.schema if f.dataType.typeName() in ("float", "double")}
    complete = F.lit(True)
    for c in others:
        complete = complete & F.col(c).isNotNull()
        if c in floating:
            complete = complete & ~F.isnan(c)
    prepared = F.col(message_col).isNotNull() & complete & is_class_label(parsed)
    return df.withColumn("_has_message", F.col(message_col).isNotNull()).withColumn("_prepared", prepared)


def is_test_row(message: Column, threshold: int = TEST_BYTE_THRESHOLD) -> Column:
    """Hash split: test when the first MD5 byte of the UTF-8 text is below ``threshold``.

    Depends only on the text, so exact copies land on the same side, and on
    nothing about partitioning, order or other rows.
    """
    first_byte = F.conv(F.substring(F.md5(message), 1, 2), 16, 10).cast("int")
    return first_byte < F.lit(threshold)


def holdout_split(df: DataFrame, message_col: str = "message", out_col: str = "is_test") -> DataFrame:
    return df.withColumn(out_col, is_test_row(F.col(message_col)))


def seeded_random_split(df: DataFrame, seed: int, key_col: str = "utterance_id",
                        test_fraction: float = 0.2, out_col: str = "is_test") -> DataFrame:
    """Independent 80/20 draw per row from a seeded hash of the row key.

    ``DataFrame.randomSplit`` depends on partitioning; a hash of (seed, key)
    gives the same assignment under any partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.col(key_col))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.withColumn(out_col, u < F.lit(test_fraction))
