"""The per-security attribute file, read with null tokens and typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.dates import strict_date_text
from tranchebook.functions.text import null_tokens_to_null_by_name, numeric_text
from tranchebook.sources.tables import ATTRIBUTES_REQUIRED, require_columns

NUMERIC_ATTRIBUTES = ("implied_dm", "market_price", "par_sub")
DATE_ATTRIBUTES = ("next_payment_date", "non_call_date")


def scan_attributes(raw: DataFrame) -> DataFrame:
    """Type the raw (all text) attribute file.

    Every column first loses its null-like tokens; implied DM, market price
    and par sub become doubles (null for non-numeric text); the two schedule
    dates are parsed from the accepted formats and any other text stops the
    job with an error naming the column. WAL and issue date stay text.
    Extra columns pass through after the declared ones. Rows are kept as they
    are, repeats included.
    """
    require_columns(raw, ATTRIBUTES_REQUIRED, "sec_attributes")
    tokenized = raw.select(*[null_tokens_to_null_by_name(c).alias(c) for c in raw.columns])
    typed = []
    for name in raw.columns:
        c = F.col(name)
        if name in NUMERIC_ATTRIBUTES:
            c = numeric_text(c)
        elif name in DATE_ATTRIBUTES:
            c = strict_date_text(c, name)
        typed.append(c.alias(name))
    return tokenized.select(*typed)
