"""Published order, selections, layouts and restatements on hand-worked rows. All values are invented."""

import datetime as dt
from decimal import Decimal

import pytest

from tranchebook.config import ALL_PORTFOLIOS, preset_config
from tranchebook.operators.ordering import with_rank
from tranchebook.operators.positions import position_rollforward
from tranchebook.operators.sections import LayoutError
from tranchebook.operators.transactions import current_transactions, report_restatements
from tranchebook.plans.report import build_report
from tranchebook.sources.tables import PortfolioScope

from . import golden

SCOPE = PortfolioScope("core", (("PF1", "IG"), ("PF2", "HY")))


@pytest.fixture(scope="module")
def report(spark):
    return build_report(golden.inputs(spark), golden.REPORT_DATE, preset_config("core"))


def test_ranks_run_through_all_partitions(spark):
    values = [(i * 7919 % 5000, "x") for i in range(5000)] + [(None, "y")] * 3 + [(17, "x")] * 400
    df = spark.createDataFrame(values, "v int, _part string").repartition(9)
    got = sorted((r.rank, r.v) for r in with_rank(df, [df.v.asc_nulls_last()], "rank").collect())
    want = sorted((v for v, _ in values if v is not None)) + [None] * 3
    assert got == list(enumerate(want, 1))
    assert with_rank(df.limit(0), [df.v.asc()], "rank").collect() == []


def test_display_order_of_a_small_report(spark, report):
    from tranchebook.operators.ordering import in_display_order
    rows = sorted(in_display_order(report.stacked).collect(), key=lambda r: r.display_rank)
    assert [r.display_rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.manager_name for r in rows[:4]] == ["Alder", "Birch", "Cedar", "Unknown"]
    assert [(r.type, r.security_id) for r in rows if r.section == "paydown"] == [("Call", "X1"), ("Other", "X2"), ("Paydown", "X1")]
    assert [(r.security_id, str(r.trade_date)) for r in rows if r.section == "purchase"] == [("X2", "2026-01-05"), ("X2", "2026-01-06")]
    assert [r.section_order for r in rows] == sorted(r.section_order for r in rows)


def test_measures_of_each_selection(report):
    rows = report.by_selection.collect()
    assert len(rows) == 3 * report.stacked.count()
    faces = {(r.selection, r.type, r.security_id): r.face_value for r in rows if r.section == "paydown"}
    assert {k: v for k, v in faces.items() if k[2] == "X1"} == {
        (ALL_PORTFOLIOS, "Paydown", "X1"): 35, ("IG", "Paydown", "X1"): 30, ("HY", "Paydown", "X1"): 5,
        (ALL_PORTFOLIOS, "Call", "X1"): 35, ("IG", "Call", "X1"): 30, ("HY", "Call", "X1"): 5}
    held = {(r.selection, r.security_id): (r.current_face, r.market_value) for r in rows if r.section == "BBB"}
    assert held == {(ALL_PORTFOLIOS, "X2"): (300, 0), ("HY", "X2"): (300, 0), ("IG", "X2"): (0, 0)}
    assert {(r.face_value, r.current_face) for r in rows if r.section == "manager" or r.is_placeholder} == {(None, None)}


def test_sections_in_a_layout(report):
    layout = ["security_id", "analyst_note", "market_value", "current_face"]
    out = report.in_layout("holdings", layout)
    assert out.columns == layout and out.count() == report.section("holdings").count()
    assert {r.analyst_note for r in out.collect()} == {None}
    with pytest.raises(LayoutError, match="'bonds'"):
        report.in_layout("bonds", layout)
    with pytest.raises(LayoutError, match="face_value"):
        report.in_layout("paydown", ["security_id"])


def log(spark, rows):
    """Rows of txn_num, portfolio, security, type, trade date, quantity, cancelled, day of the update."""
    return spark.createDataFrame([
        (n, code, security, kind, "note", 1.0, dt.date.fromisoformat(day), None, None, None if q is None else Decimal(q), None,
         None, cancelled, dt.datetime(2026, 1, 1) + dt.timedelta(days=update))
        for n, code, security, kind, day, q, cancelled, update in rows], golden.TXN_SCHEMA)


def test_restated_faces(spark):
    rows = [
        (1, "PF1", "A", "BUY", "2025-12-01", 10, False, 0), (1, "PF1", "B", "BUY", "2025-12-01", 10, False, 3),  # moved
        (2, "PF1", "C", "SELL", "2025-12-01", 5, False, 0), (2, "PF1", "C", "SELL", "2025-12-01", 5, True, 2),  # cancelled
        (3, "PF2", "D", "MBS PMT", "2025-12-31", -7, False, 5), (3, "PF2", "D", "MBS PMT", "2025-12-31", -7, False, 5),
        (4, "PF1", "E", "BUY", "2026-01-01", 9, False, 4), (5, "PF9", "F", "BUY", "2025-12-01", 9, False, 4),
        (6, "PF1", "G", "BUY", "2025-12-01", 1, False, 0), (6, "PF1", "G", "BUY", "2025-12-01", 1, False, 4),  # unchanged
        (7, "PF1", "A", "SELL", "2025-12-01", 2, False, -9), (8, "PF1", None, "SELL", "2025-12-01", 2, False, 4),
        (9, "PF1", "H", "BUY", "2025-12-01", None, False, 4),
    ]
    got = report_restatements(log(spark, rows), SCOPE, golden.REPORT_DATE, dt.datetime(2026, 1, 2)).collect()
    # security: paydown, sale and purchase face, each as reported and now
    assert {r.security_id: tuple(map(int, r[1:])) for r in got} == {
        "A": (0, 0, 2, 2, 10, 0), "B": (0, 0, 0, 0, 0, 10), "C": (0, 0, 5, 0, 0, 0), "D": (0, 7, 0, 0, 0, 0)}


def test_positions_rolled_forward(spark):
    start, end = dt.date(2025, 11, 30), dt.date(2025, 12, 31)
    lines = [(start, "PF1", "A", 100), (start, "PF1", "A", 50), (end, "PF1", "A", 120), (start, "PF1", "B", None),
             (dt.date(2025, 10, 31), "PF1", "Z", 5), (end, None, "A", 5)]
    holdings = spark.createDataFrame([(d, c, s, None if f is None else Decimal(f)) for d, c, s, f in lines],
                                     "as_of_date date, portfolio_code string, security_id string, current_face decimal(20,4)")
    moves = [(1, "PF1", "A", "SELL", "2025-12-31", 20, False, 0), (2, "PF1", "A", "MBS PMT", "2025-12-01", -8, False, 0),
             (3, "PF1", "A", "CALL", "2025-12-01", -1, False, 0), (4, "PF1", "A", "BUY", "2025-11-30", 99, False, 0),
             (5, "PF2", "C", "BUY", "2025-12-02", 30, False, 0), (6, "PF2", "C", "SELL", "2025-12-03", 30, False, 0),
             (7, "PF2", "D", "INT", "2025-12-03", 0, False, 0), (8, "PF2", "E", "BUY", "2025-12-02", 1, True, 0)]
    got = position_rollforward(holdings, current_transactions(log(spark, moves)), start, end).collect()
    # start, purchases, sales, paydowns, expected, end, unexplained
    assert {tuple(r[:2]): tuple(map(int, r[2:])) for r in got} == {
        ("PF1", "A"): (150, 0, 20, 9, 121, 120, -1), ("PF1", "B"): (0, 0, 0, 0, 0, 0, 0), ("PF2", "C"): (0, 30, 30, 0, 0, 0, 0)}
