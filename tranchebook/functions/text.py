"""Column rules for dirty text: null tokens, white space and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tranchebook.config import NULL_TOKENS

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space, Unicode spaces and tabs included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


_TOKEN_LIST = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in NULL_TOKENS)


def null_tokens_to_null(c: Column) -> Column:
    """Null when the text is exactly one of the null-like tokens."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def null_tokens_to_null_by_name(name: str) -> Column:
    """:func:`null_tokens_to_null` for a column given by name, built as one
    SQL expression (cheaper to construct for wide tables)."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.expr(f"CASE WHEN CAST({quoted} AS STRING) IN ({_TOKEN_LIST}) THEN NULL "
                  f"ELSE CAST({quoted} AS STRING) END")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (Unicode aware); inner spaces stay."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def numeric_text(c: Column) -> Column:
    """The number a text holds, or null when it is not a plain decimal number.

    ``try_cast`` alone would accept texts such as ``1d`` or ``NaN``; the
    pattern guard keeps only decimal numbers, so NaN never reaches a bucket.
    """
    trimmed = strip_space(c.cast("string"))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def is_numeric_text(c: Column) -> Column:
    return strip_space(c.cast("string")).rlike(DECIMAL_TEXT)


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into SQL null."""
    return F.nanvl(c, F.lit(None).cast("double"))
