"""A small hand-checked portfolio: three portfolios in scope (PF1 and PF2
labelled IG, PF3 labelled HY) and one out of scope (PF9). All values are
invented for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from tranchebook.plans.report import ReportInputs
from tranchebook.sources.attributes import scan_attributes

REPORT_DATE = dt.date(2025, 12, 31)

ATTRIBUTES = [
    # attribute_id, manager, sp, moody, fitch, kbra, dbrs, wal
    ("X1", "Alder", "AAA", "Aa1", None, None, None, "1.99"),
    ("X2", None, "NR", "Baa3", None, None, None, "2"),
    ("X3", "Birch", "WR", None, "BB", None, None, "n/m"),
    ("X4", "Cedar", None, None, None, None, "AAL", "10"),
    ("X6", "Alder", " AA ", None, None, None, None, "8"),
]

HOLDINGS = [
    # portfolio_code, security_id, current_face, market_value, coupon_rate
    ("PF1", "X1", "1000", "1001", "3"),
    ("PF2", "X1", "500", "500.5", "3"),
    ("PF3", "X1", "200", "200.2", "3"),
    ("PF3", "X2", "300", None, "7"),
    ("PF1", "X3", "100", "-5", "FLOAT"),
    ("PF1", "X5", "400", "390", "2.5"),
    ("PF1", "X6", "50", "49", "6.99"),
    ("PF1", "X7", "70", "0", "5"),
    ("PF9", "X1", "999", "999", "3"),
]

TRANSACTIONS = [
    # portfolio_code, security_id, tran_type, trade_date, settle_date, quantity, price
    ("PF1", "X1", "MBS PMT", "2025-12-15", "2025-12-15", "-10", 100.0),
    ("PF3", "X1", "MBS PMT", "2025-12-15", "2025-12-15", "-5", 100.0),
    ("PF1", "X1", "MBS PMT", "2026-01-15", "2026-01-15", "-20", 100.0),
    ("PF1", "X1", "CALL", "2026-01-20", "2026-01-20", "-100", 100.0),
    ("PF1", "X2", "INT", "2026-01-10", "2026-01-10", "0", 0.0),
    ("PF1", "X2", "BUY", "2026-01-05", "2026-01-07", "100", 98.0),
    ("PF3", "X2", "BUY", "2026-01-05", "2026-01-08", "150", 98.0),
    ("PF3", "X2", "BUY", "2026-01-06", "2026-01-08", "50", 99.0),
    ("PF3", "X8", "BUY", "2026-01-06", "2026-01-08", "25", None),
    ("PF9", "X1", "SELL", "2026-01-06", "2026-01-08", "999", 101.0),
]

PORTFOLIO_MAP = [("core", "PF1", "IG"), ("core", "PF2", "IG"), ("core", "PF3", "HY"),
                 ("dated", "PF1", "IG"), ("dated", "PF2", "IG"), ("dated", "PF3", "HY")]

HOLDINGS_SCHEMA = ("as_of_date date, portfolio_code string, security_id string, current_face decimal(20,4), "
                   "market_value decimal(20,4), original_cost decimal(20,4), issuer_name string, "
                   "coupon_rate string, description string, maturity_date date, spread double, factor double, "
                   "yield_pct double, investment_type string, loaded_at timestamp")
TXN_SCHEMA = ("txn_num bigint, portfolio_code string, security_id string, tran_type string, description string, "
              "coupon_rate double, trade_date date, settle_date date, maturity_date date, "
              "quantity decimal(20,4), price double, cost_proceeds decimal(20,4), is_canceled boolean, "
              "last_update_ts timestamp")
ATTR_COLUMNS = ("attribute_id", "manager", "issuer_name", "sp_rating", "moody_rating", "fitch_rating",
                "kbra_rating", "dbrs_rating", "wal", "implied_dm", "vintage", "collateral_type",
                "market_price", "issue_date", "par_sub", "next_payment_date", "non_call_date")


def _d(text):
    return dt.date.fromisoformat(text)


def inputs(spark: SparkSession, extra_attributes=()) -> ReportInputs:
    maturity = dt.date(2030, 1, 15)
    loaded = dt.datetime(2026, 1, 1, 8, 0)
    holdings = [
        (REPORT_DATE, code, sec, Decimal(face), None if mv is None else Decimal(mv), Decimal(face),
         f"Issuer {sec}", coupon, f"Note {sec}", maturity, 150.0, 1.0, 5.0, "CLO", loaded)
        for code, sec, face, mv, coupon in HOLDINGS]
    txns = [
        (i + 1, code, sec, kind, f"Note {sec}", 4.0, _d(trade), _d(settle), maturity, Decimal(qty), price,
         Decimal(qty), False, loaded)
        for i, (code, sec, kind, trade, settle, qty, price) in enumerate(TRANSACTIONS)]
    attrs = [
        (aid, mgr, f"Attr issuer {aid}", sp, moody, fitch, kbra, dbrs, wal, "300", "2021", "CLO", "99.5",
         "20210115", "25", "2026-01-20", "2026-03-01")
        for aid, mgr, sp, moody, fitch, kbra, dbrs, wal in list(ATTRIBUTES) + list(extra_attributes)]
    return ReportInputs(
        holdings=spark.createDataFrame(holdings, HOLDINGS_SCHEMA),
        transactions=spark.createDataFrame(txns, TXN_SCHEMA),
        attributes=scan_attributes(spark.createDataFrame(attrs, ", ".join(f"{c} string" for c in ATTR_COLUMNS))),
        portfolio_map=spark.createDataFrame(PORTFOLIO_MAP, "preset string, portfolio_code string, "
                                                           "portfolio_label string"),
    )
