"""Parsing of class labels written as text by annotators or upload files.

Labels arrive as text such as ``'2'``, ``' 2 '``, ``'3.0'``, ``'2e0'``,
``'NaN'``, ``'two'`` or ``''``.  A label is the text with surrounding ASCII
white space removed, read as a decimal number with an optional exponent.
``'NaN'`` reads as NaN; anything else that is not such a number reads as
null, never as an error (Spark's ANSI ``cast`` would throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
_WHITESPACE_CHARACTERS = " \t\n\x0b\f\r"

# A decimal number with optional sign, fraction and exponent, between white space.
DECIMAL_NUMBER = rf"^{ASCII_WHITESPACE}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{ASCII_WHITESPACE}*$"


def trim_ascii_whitespace(c: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(c, F.lit(_WHITESPACE_CHARACTERS))


def parse_label(c: Column) -> Column:
    """Label text to a double: a decimal number, NaN for 'NaN', else null.

    Filters on the result parse the text again, and trimming costs more than
    the rest of it.  Numbers are therefore matched and cast untrimmed, as the
    cast ignores white space around them.
    """
    return (
        F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
        .when(trim_ascii_whitespace(c) == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def is_class_label(c: Column) -> Column:
    """True for a whole number >= 0 (not null, NaN or infinite)."""
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(0.0)) & ((c % F.lit(1.0)) == F.lit(0.0))


def normal_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 so a label prints and joins as one value."""
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)
