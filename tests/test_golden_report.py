"""The hand-checked portfolio through every report section."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tranchebook.config import preset_config
from tranchebook.operators.measures import portfolio_totals
from tranchebook.plans.report import build_report

from . import golden


@pytest.fixture(scope="module")
def report(spark):
    return build_report(golden.inputs(spark), golden.REPORT_DATE, preset_config("core"))


def test_security_master_resolves_ratings_by_agency_priority(report):
    got = {r.security_id: (r.nrsro_rating, r.nrsro_agency, r.tranche_rating, r.manager)
           for r in report.master.collect()}
    assert got == {
        "X1": ("AAA", "SP", "AAA", "Alder"),
        "X2": ("Baa3", "Moody's", "BBB", "Unknown"),
        "X3": ("WR", "SP", "NR", "Birch"),
        "X4": ("AAL", "DBRS", "AA", "Cedar"),
        "X5": ("NR", "NR", "NR", None),
        "X6": (" AA ", "SP", "NR", "Alder"),
        "X8": ("NR", "NR", "NR", None),
    }


def test_managers(report):
    assert sorted(r.manager_name for r in report.sections["manager"].collect()) == \
        ["Alder", "Birch", "Cedar", "Unknown"]


def test_positions_buckets_and_grades(report):
    rows = report.positions.collect()
    assert len(rows) == 7
    got = {(r.security_id, r.wal_range, r.coupon_range, r.tranche_rating) for r in rows}
    assert got == {("X1", "0<2", "3<4", "AAA"), ("X2", "2<4", "7+", "BBB"), ("X3", "unknown", "0", "NR"),
                   ("X5", "unknown", "0<3", None), ("X6", "8<10", "6<7", "NR")}


def test_holdings_sections_sum_every_position(report):
    rows = [r for r in report.sections["holdings"].collect() if not r.is_placeholder]
    got = {r.security_id: (r.section, r.current_face, r.market_value) for r in rows}
    assert got == {
        "X1": ("AAA", Decimal("1700"), Decimal("1701.7")),
        "X2": ("BBB", Decimal("300"), Decimal("0")),
        "X3": ("NR", Decimal("100"), Decimal("-5")),
        "X5": ("NR", Decimal("400"), Decimal("390")),
        "X6": ("NR", Decimal("50"), Decimal("49")),
    }
    placeholders = {r.section for r in report.sections["holdings"].collect() if r.is_placeholder}
    assert placeholders == {"AA", "A", "BB", "B", "CCC"}


def test_paydowns_show_the_security_paydown_total(report):
    got = {(r.type, r.security_id): (r.settle_dates, r.face_value)
           for r in report.sections["paydown"].collect()}
    assert got == {("Call", "X1"): ("01-20-2026", Decimal("35")),
                   ("Other", "X2"): ("01-10-2026", Decimal("0")),
                   ("Paydown", "X1"): ("12-15-2025, 01-15-2026", Decimal("35"))}


def test_purchases_skip_missing_price_and_repeat_the_total(report):
    got = sorted((r.security_id, str(r.trade_date), r.purchase_price, r.settle_dates, r.face_value)
                 for r in report.sections["purchase"].collect())
    assert got == [("X2", "2026-01-05", 98.0, "01-07-2026, 01-08-2026", Decimal("300")),
                   ("X2", "2026-01-06", 99.0, "01-08-2026", Decimal("300"))]


def test_stacked_report_has_twenty_rows_and_six_placeholders(report):
    rows = report.stacked.collect()
    assert len(rows) == 20
    assert sorted(r.section for r in rows if r.is_placeholder) == sorted(["sale", "AA", "A", "BB", "B", "CCC"])
    assert {r.section: r.section_order for r in rows}["purchase"] == 4


def test_selection_changes_measures_only(spark):
    config = replace(preset_config("core"), selection="IG")
    r = build_report(golden.inputs(spark), golden.REPORT_DATE, config)
    holdings = {x.security_id: (x.current_face, x.market_value)
                for x in r.sections["holdings"].collect() if not x.is_placeholder}
    assert holdings["X1"] == (Decimal("1500"), Decimal("1501.5"))
    assert holdings["X2"] == (Decimal("0"), Decimal("0"))
    paydowns = {(x.type, x.security_id): x.face_value for x in r.sections["paydown"].collect()}
    assert paydowns[("Paydown", "X1")] == Decimal("30")
    purchases = {x.face_value for x in r.sections["purchase"].collect()}
    assert purchases == {Decimal("100")}


def test_label_totals_add_up_to_all_portfolios(report):
    rows = portfolio_totals(report.positions, report.transactions).collect()
    by_sel = {}
    for r in rows:
        by_sel.setdefault(r.security_id, {})[r.selection] = r
    for sec, sels in by_sel.items():
        for m in ("current_face", "market_value", "paydown_face", "sale_face", "purchase_face"):
            labels = sum(getattr(v, m) for k, v in sels.items() if k != "All Portfolios")
            assert labels == getattr(sels["All Portfolios"], m), (sec, m)


def test_conflicting_attribute_rows_multiply_positions(spark):
    conflicting = [("X1", "Other Manager", "AAA", "Aa1", None, None, None, "1.99")]
    r = build_report(golden.inputs(spark, conflicting), golden.REPORT_DATE, preset_config("core"))
    assert r.positions.count() == 10
    x1 = [x for x in r.sections["holdings"].collect() if x.security_id == "X1"]
    assert {x.current_face for x in x1} == {Decimal("3400")}


def test_exact_duplicate_attribute_row_changes_nothing(spark):
    duplicate = [golden.ATTRIBUTES[0]]
    r = build_report(golden.inputs(spark, duplicate), golden.REPORT_DATE, preset_config("core"))
    assert r.positions.count() == 7


def test_dated_preset_trims_ratings_and_narrows_paydowns(spark):
    r = build_report(golden.inputs(spark), golden.REPORT_DATE, preset_config("dated"))
    grades = {x.security_id: x.tranche_rating for x in r.master.collect()}
    assert grades["X6"] == "AA"
    assert {x.type for x in r.sections["paydown"].collect()} == {"Call", "Paydown"}
    assert r.sections["sale"].count() == 0
