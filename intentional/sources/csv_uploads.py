"""Uploaded CSV training files, parsed inside Spark.

Each upload row carries one whole CSV file in ``body``.  The file is cut
into records and fields with JVM expressions only:

* a record ends at a line feed outside quotes, or at a carriage return and
  a line feed; empty lines are skipped;
* a field that opens with a double quote runs to its closing quote and may
  hold commas and line breaks; inside it a backslash makes the next
  character literal;
* the first record is the header and names the columns;
* an empty field and ``""`` both read as null; missing trailing fields are null,
  surplus ones are dropped and nothing is trimmed.

Record splitting is one regular expression per file (possessive
quantifiers, so long quoted fields cannot blow the regex stack), and the
header travels with its records inside the row, so no join is needed to
name the columns.  Files are independent, so the work spreads over as many
tasks as there are upload rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One CSV field: either a quoted run (a backslash makes any next character
# literal, a line break too) followed by anything up to the next comma, or an
# unquoted run.  A carriage return ends a run only before a line feed.
_PLAIN = r"(?:[^,\r\n]|\r(?!\n))*+"
_FIELD = rf'(?:"(?:[^"\\]|\\[\s\S])*+"{_PLAIN}|{_PLAIN})'
RECORD_PATTERN = f"{_FIELD}(?:,{_FIELD})*+"

# Columns a training file may name in its header.
KNOWN_COLUMNS = ("message", "label", "note")


def split_records(body_col: str = "body") -> F.Column:
    """The non-empty records of a CSV text, in file order (header first)."""
    all_matches = F.regexp_extract_all(F.col(body_col), F.lit(RECORD_PATTERN), 0)
    return F.filter(all_matches, lambda r: r != F.lit(""))


def field_values(record: F.Column) -> F.Column:
    """The record's fields as an array: quotes and escapes resolved, empty fields null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)

    def value(field: F.Column) -> F.Column:
        inside = F.regexp_extract(field, r'^"((?:[^"\\]|\\[\s\S])*+)"', 1)
        after = F.regexp_replace(field, r'^"(?:[^"\\]|\\[\s\S])*+"', "")
        quoted = F.concat(F.regexp_replace(inside, r"\\([\s\S])", "$1"), after)
        return F.nullif(F.when(field.startswith('"'), quoted).otherwise(field), F.lit(""))

    return F.transform(raw, value)


def csv_records(uploads: DataFrame, extra_cols: list[str] | tuple = ("workspace_id",)) -> DataFrame:
    """One row per data record: upload_id, record_no, message, label, note, extra columns.

    ``record_no`` is 1-based among the file's data records; ``label`` is the
    unparsed text; ``note`` is null when the header has no such column.

    The parsed columns leave through an ``inline`` generator: Catalyst cannot
    push a predicate below a generator, so a later filter on message or label
    cannot copy the field parse into its condition, and each record is
    parsed once, in generated code.
    """
    recs = uploads.select("upload_id", *extra_cols, split_records("body").alias("_recs"))
    exploded = recs.select(
        "upload_id", *extra_cols,
        F.element_at("_recs", 1).alias("_header"),
        F.posexplode("_recs").alias("_pos", "_rec"),
    ).where(F.col("_pos") > 0)
    named = exploded.select(
        "upload_id", *extra_cols, F.col("_pos").cast("bigint").alias("record_no"),
        field_values(F.col("_header")).alias("_names"), field_values(F.col("_rec")).alias("_values"),
    )

    def column(name: str) -> F.Column:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("_values"), pos)).alias(name)

    fields = F.struct(F.col("upload_id"), F.col("record_no"), *[column(c) for c in KNOWN_COLUMNS],
                      *[F.col(c) for c in extra_cols])
    return named.select(F.inline(F.array(fields)))
