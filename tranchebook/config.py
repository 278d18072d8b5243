"""Report settings, rating scale and other fixed lookup values.

Everything a report variant changes is a field of :class:`ReportConfig`; the
portfolio codes and labels themselves are caller data read from the portfolio
map table (see :func:`tranchebook.sources.tables.load_scope`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The month-end the bundled jobs report on when no date is given.
DEFAULT_REPORT_DATE = dt.date(2025, 12, 31)

# Selection name that covers every portfolio of a preset.
ALL_PORTFOLIOS = "All Portfolios"

# Texts a pandas-style reader treats as missing; matched exactly (case and
# surrounding spaces count).
NULL_TOKENS = (
    "", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "NA", "<NA>", "NULL", "null",
    "None", "nan", "NaN", "-nan", "-NaN", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)

# Rating agencies in waterfall priority: (rating column, agency name).
AGENCY_ORDER = (
    ("sp_rating", "SP"),
    ("moody_rating", "Moody's"),
    ("fitch_rating", "Fitch"),
    ("kbra_rating", "KBRA"),
    ("dbrs_rating", "DBRS"),
)

# Letter grade of every recognised rating token, in report order. Matching is
# exact and case-sensitive; any other token grades as NR.
RATING_SCALE = (
    ("AAA", ("AAA", "Aaa")),
    ("AA", ("AA", "AA+", "AA-", "AA1", "AA2", "AA3", "Aa1", "Aa2", "Aa3", "AAL")),
    ("A", ("A", "A+", "A-", "A1", "A2", "A3")),
    ("BBB", ("BBB", "BBB+", "BBB-", "BAA1", "BAA2", "BAA3", "Baa1", "Baa2", "Baa3")),
    ("BB", ("BB", "BB+", "BB-", "BA1", "BA2", "BA3", "Ba1", "Ba2", "Ba3")),
    ("B", ("B", "B+", "B-", "B1", "B2", "B3")),
    ("CCC", ("CCC", "CCC+", "CCC-", "CAA1", "CAA2", "CAA3", "Caa1", "Caa2", "Caa3")),
    ("NR", ("NR", "WR", "D")),
)
GRADES = tuple(grade for grade, _ in RATING_SCALE)
NOT_RATED = "NR"

# Bucket breaks (lower bound included) and labels for life and coupon.
WAL_BREAKS = (2, 4, 6, 8, 10)
WAL_LABELS = ("0<2", "2<4", "4<6", "6<8", "8<10", "10+")
WAL_MISSING = "unknown"
COUPON_BREAKS = (3, 4, 5, 6, 7)
COUPON_LABELS = ("0<3", "3<4", "4<5", "5<6", "6<7", "7+")
COUPON_MISSING = "0"

# Raw transaction type codes and the report type they classify as; any other
# code, null included, is "Other".
TRANSACTION_TYPES = (
    ("MBS PMT", "Paydown"),
    ("CALL", "Call"),
    ("SELL", "SELL"),
    ("BUY", "BUY"),
)
OTHER_TYPE = "Other"
KNOWN_RAW_TYPES = ("MBS PMT", "CALL", "SELL", "BUY", "INT", "FEE", "MAT")

# Date texts accepted in the attribute file, tried in order.
ATTRIBUTE_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "MM-dd-yyyy")

# Section names, order and titles of the stacked report.
SECTION_TITLES = (
    ("manager", None),
    ("paydown", "Maturity/Paydown/Redemption/Call Report"),
    ("sale", "Sale Transactions"),
    ("purchase", "Purchase Transaction Report"),
) + tuple((grade, f"CLO/ABS Debt - {grade}") for grade in GRADES)


@dataclass(frozen=True)
class ReportConfig:
    """Settings that distinguish the report variants.

    preset:            which portfolio_map preset supplies codes and labels.
    trim_ratings:      strip surrounding (Unicode) white space from the five
                       ratings before resolving them.
    paydown_types:     report types kept in the paydown section; ``None``
                       keeps everything except SELL and BUY.
    sale_placeholder:  an empty sale section gets one placeholder row.
    position_columns:  variant-specific holdings columns carried into the
                       positions base table.
    master_extras:     attribute columns joined onto positions besides
                       manager, WAL and grade.
    unpublished:       attribute columns that the published positions table
                       lacks; the sections are summed over positions that
                       have them, so both count an attribute row that differs
                       only there as the table they belong to does.
    """

    preset: str = "core"
    trim_ratings: bool = False
    paydown_types: tuple[str, ...] | None = None
    sale_placeholder: bool = True
    position_columns: tuple[str, ...] = ("yield_pct",)
    master_extras: tuple[str, ...] = ("implied_dm", "vintage", "collateral_type")
    unpublished: tuple[str, ...] = ()
    selection: str = ALL_PORTFOLIOS
    rating_scale: tuple = field(default=RATING_SCALE)


PRESETS = {
    "core": ReportConfig(preset="core"),
    "wide": ReportConfig(
        preset="wide",
        position_columns=("investment_type",),
        unpublished=("implied_dm", "vintage", "collateral_type"),
    ),
    "dated": ReportConfig(
        preset="dated",
        trim_ratings=True,
        paydown_types=("Paydown", "Call"),
        sale_placeholder=False,
    ),
}


def positions_table_config(config: ReportConfig) -> ReportConfig:
    """The settings of a report's published positions table."""
    return replace(config, master_extras=tuple(c for c in config.master_extras if c not in config.unpublished))


def preset_config(name: str) -> ReportConfig:
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown report preset {name!r}; known: {sorted(PRESETS)}") from None


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).replace("/", "-"))
