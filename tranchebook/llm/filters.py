"""Filters that leave out rows before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most numbers that are sent to every task to leave out rows early.
SLOTS = 1 << 20


def perhaps_among(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Leave out most rows whose number in ``column`` isn't in ``wanted``, without a shuffle.

    Every task gets the remainders of the wanted numbers, at most ``SLOTS``.
    """
    slots = wanted.select(F.pmod(column, F.lit(SLOTS)).alias("slot")).distinct()
    return rows.join(F.broadcast(slots), F.pmod(column, F.lit(SLOTS)) == F.col("slot"), "left_semi")
