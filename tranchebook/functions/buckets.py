"""Bucketing of life (WAL) and coupon into report ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tranchebook.config import (
    COUPON_BREAKS,
    COUPON_LABELS,
    COUPON_MISSING,
    WAL_BREAKS,
    WAL_LABELS,
    WAL_MISSING,
)


def bucket(value: Column, breaks, labels, missing: str) -> Column:
    """Label of the half-open range a value falls in.

    Values below the first break (negatives included) take the first label,
    values at or above the last break the last label, nulls ``missing``.
    """
    if len(labels) != len(breaks) + 1:
        raise ValueError("need one more label than breaks")
    expr = F.when(value.isNull(), F.lit(missing))
    for upper, label in zip(breaks, labels):
        expr = expr.when(value < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def wal_range(wal: Column) -> Column:
    return bucket(wal, WAL_BREAKS, WAL_LABELS, WAL_MISSING)


def coupon_range(coupon: Column) -> Column:
    return bucket(coupon, COUPON_BREAKS, COUPON_LABELS, COUPON_MISSING)
