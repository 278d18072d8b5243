"""Rows of a large table numbered in a total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.config import GRADES
from tranchebook.operators.sections import REPORT_COLUMNS
from tranchebook.session import checkpointed

# Columns that order the rows of each report section, in this order.
SECTION_KEYS = (
    ("manager_name", ("manager",)),
    ("type", ("paydown",)),
    ("security_id", ("paydown", "purchase")),
    ("description", ("paydown", "purchase", "sale", *GRADES)),
    ("trade_date", ("purchase",)),
    ("maturity_date", ("purchase",)),
    ("purchase_price", ("purchase",)),
)
_ROW_BITS = 33


def with_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Put the rank of every row, from 1 and without gaps, in front of its columns.

    Rows are dealt to partitions by range and sorted there, so no task sees
    more than its share. A row's rank is its place in the partition plus the
    rows of all partitions before it; only the partitions' sizes are gathered.
    The sorted rows are stored first: sampled ranges may differ from run to run.
    """
    placed = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .select(F.monotonically_increasing_id().alias("_at"), F.struct(*df.columns).alias("_row")))
    part, place = F.shiftright("_at", _ROW_BITS), F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    # One row for each partition.
    return (placed.join(F.broadcast(starts), part == F.col("_part"))
            .select((F.col("_start") + place + 1).alias(name), "_row.*"))


def display_order() -> list[Column]:
    """How a published report is ordered: by section, then by the section's own keys, then by all columns."""
    keys = [F.when(F.col("section").isin(*sections), F.col(name)) for name, sections in SECTION_KEYS]
    return [c.asc_nulls_last() for c in (F.col("section_order"), *keys, *[F.col(name) for name, _ in REPORT_COLUMNS])]


def in_display_order(stacked: DataFrame) -> DataFrame:
    """A stacked report with ``display_rank``, each row's place in the whole report."""
    return with_rank(stacked, display_order(), "display_rank")
