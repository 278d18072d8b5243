"""Date parsing and formatting rules used by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tranchebook.config import ATTRIBUTE_DATE_FORMATS

REPORT_DATE_FORMAT = "MM-dd-yyyy"
MICROS_PER_DAY = 86_400_000_000


def parse_date_text(c: Column, formats=ATTRIBUTE_DATE_FORMATS) -> Column:
    """The date of a text in the first format that fits, else null."""
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def strict_date_text(c: Column, column_name: str, formats=ATTRIBUTE_DATE_FORMATS) -> Column:
    """Like :func:`parse_date_text`, but non-null text in no format stops the job.

    The error message names the column and the offending text.
    """
    parsed = parse_date_text(c, formats)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable date in column {column_name}: "), c)),
    ).otherwise(parsed).cast("date")


def issue_date(c: Column) -> Column:
    """Issue date text as ``yyyyMMdd``, with a trailing ``.0`` tolerated."""
    return F.try_to_date(F.regexp_replace(c, r"\.0$", ""), "yyyyMMdd")


def iso_date_part(c: Column) -> Column:
    """Date part of an ISO date-time text such as ``2025-05-20T00:00:00``."""
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def format_report_date(c: Column) -> Column:
    return F.date_format(c, REPORT_DATE_FORMAT)


def joined_dates(dates: Column) -> Column:
    """Distinct dates of an array, ascending, as ``MM-dd-yyyy`` joined by ', '.

    Null when the array holds no date.
    """
    ordered = F.array_sort(F.array_distinct(F.filter(dates, lambda d: d.isNotNull())))
    return F.when(F.size(ordered) > 0,
                  F.array_join(F.transform(ordered, format_report_date), ", "))


def lookback_start(report_date) -> dt.date:
    """Last day of the month two months before the report date."""
    d = report_date
    month = d.month - 2
    year = d.year
    if month <= 0:
        month += 12
        year -= 1
    first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first_next - dt.timedelta(days=1)


def lookback_start_col(report_date: Column) -> Column:
    return F.last_day(F.add_months(report_date, -2))


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def utc_day_start_micros(d: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)
