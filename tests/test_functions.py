"""Column rules: ratings, buckets, numeric text, null tokens and dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tranchebook.config import NULL_TOKENS, RATING_SCALE
from tranchebook.functions.buckets import coupon_range, wal_range
from tranchebook.functions.dates import joined_dates, lookback_start, strict_date_text
from tranchebook.functions.ratings import reporting_rating, supplying_agency, tranche_grade
from tranchebook.functions.text import numeric_text, strip_space
from tranchebook.operators.transactions import classify_type
from tranchebook.sources.attributes import scan_attributes
from tranchebook.sources.tables import ATTRIBUTES_REQUIRED


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_every_scale_token_grades_exactly(spark):
    tokens = [(t, g) for g, ts in RATING_SCALE for t in ts]
    assert len(tokens) == 54
    df = spark.createDataFrame(tokens, "token string, grade string")
    got = {r.token: r.g for r in df.select("token", tranche_grade(F.col("token")).alias("g")).collect()}
    assert got == dict(tokens)


@pytest.mark.parametrize("token", ["CC", "C", "Ca", " AA ", "aa", "N.R.", "A (sf)", "BBBL", "", "Baa2 "])
def test_tokens_outside_the_scale_grade_nr(spark, token):
    assert one_col(spark, [token]).select(tranche_grade(F.col("x"))).first()[0] == "NR"


def test_waterfall_takes_first_rating_that_is_not_nr(spark):
    rows = [("NR", "Baa3", "BB", None, None), (None, None, None, None, "AAL"), ("WR", "AAA", None, None, None),
            (None, None, None, None, None), ("NR", "NR", "NR", "NR", "NR")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    cols = [F.col(c) for c in "abcde"]
    got = [tuple(r) for r in df.select(reporting_rating(*cols), supplying_agency(*cols)).collect()]
    assert got == [("Baa3", "Moody's"), ("AAL", "DBRS"), ("WR", "SP"), ("NR", "NR"), ("NR", "NR")]


def test_bucket_boundaries_include_the_lower_bound(spark):
    values = [None, -0.25, 0.0, 1.999, 2.0, 3.99, 4.0, 6.0, 8.0, 9.99, 10.0, 55.0]
    df = one_col(spark, values, "double")
    got = [r[0] for r in df.select(wal_range(F.col("x"))).collect()]
    assert got == ["unknown", "0<2", "0<2", "0<2", "2<4", "2<4", "4<6", "6<8", "8<10", "8<10", "10+", "10+"]
    coupons = [None, 2.99, 3.0, 4.0, 5.0, 6.0, 6.99, 7.0]
    got = [r[0] for r in one_col(spark, coupons, "double").select(coupon_range(F.col("x"))).collect()]
    assert got == ["0", "0<3", "3<4", "4<5", "5<6", "6<7", "6<7", "7+"]


def test_numeric_text_accepts_only_decimal_numbers(spark):
    texts = ["1.5", " 2 ", "-0.25", "+3", "1e3", "2.5E-1", "1d", "NaN", "n/m", "FLOAT", "inf", "1,000", "", None,
             " 4.5\t"]
    got = [r[0] for r in one_col(spark, texts).select(numeric_text(F.col("x"))).collect()]
    assert got == [1.5, 2.0, -0.25, 3.0, 1000.0, 0.25, None, None, None, None, None, None, None, None, 4.5]


def test_strip_space_handles_unicode_and_keeps_inner_spaces(spark):
    got = [r[0] for r in one_col(spark, ["  A A\t", " AA ", "AA"]).select(strip_space(F.col("x"))).collect()]
    assert got == ["A A", "AA", "AA"]


def test_transaction_types_match_exactly(spark):
    raw = ["MBS PMT", "CALL", "SELL", "BUY", "buy", " SELL", "PAYDOWN", "INT", None]
    got = [r[0] for r in one_col(spark, raw).select(classify_type(F.col("x"))).collect()]
    assert got == ["Paydown", "Call", "SELL", "BUY", "Other", "Other", "Other", "Other", "Other"]


def test_settle_dates_are_distinct_sorted_and_skip_nulls(spark):
    df = spark.createDataFrame([([dt.date(2026, 1, 15), None, dt.date(2025, 12, 15), dt.date(2026, 1, 15)],),
                                ([None],)], "d array<date>")
    assert [r[0] for r in df.select(joined_dates(F.col("d"))).collect()] == ["12-15-2025, 01-15-2026", None]


def test_lookback_start_is_month_end_two_months_back():
    assert lookback_start(dt.date(2025, 4, 30)) == dt.date(2025, 2, 28)
    assert lookback_start(dt.date(2025, 12, 31)) == dt.date(2025, 10, 31)
    assert lookback_start(dt.date(2025, 1, 31)) == dt.date(2024, 11, 30)


def _attribute_row(**values):
    row = {c: None for c in ATTRIBUTES_REQUIRED}
    row.update(values)
    return tuple(row[c] for c in ATTRIBUTES_REQUIRED)


def _attributes(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ATTRIBUTES_REQUIRED))


def test_null_tokens_become_null_exactly(spark):
    rows = [_attribute_row(attribute_id="037833100", manager=t) for t in NULL_TOKENS]
    rows.append(_attribute_row(attribute_id="037833100", manager=" N/A"))
    got = [r.manager for r in scan_attributes(_attributes(spark, rows)).collect()]
    assert got == [None] * len(NULL_TOKENS) + [" N/A"]


def test_identifiers_keep_leading_zeros_and_dates_parse(spark):
    rows = [_attribute_row(attribute_id="000123AB4", next_payment_date="4/22/2026", non_call_date="04-10-2026",
                           par_sub="35.5", implied_dm="#N/A", market_price=" 99.5 ")]
    r = scan_attributes(_attributes(spark, rows)).first()
    assert r.attribute_id == "000123AB4"
    assert (r.next_payment_date, r.non_call_date) == (dt.date(2026, 4, 22), dt.date(2026, 4, 10))
    assert (r.par_sub, r.implied_dm, r.market_price) == (35.5, None, 99.5)


def test_unparseable_date_stops_the_job_naming_the_column(spark):
    rows = [_attribute_row(attribute_id="X", non_call_date="2026/13/45")]
    with pytest.raises(Exception, match="non_call_date"):
        scan_attributes(_attributes(spark, rows)).collect()


def test_strict_date_text_accepts_the_three_formats(spark):
    df = one_col(spark, ["2026-01-05", "1/5/2026", "01-05-2026", None])
    got = [r[0] for r in df.select(strict_date_text(F.col("x"), "x")).collect()]
    assert got == [dt.date(2026, 1, 5)] * 3 + [None]


def test_conform_to_layout_keeps_layout_order_and_rejects_unknown_measures(spark):
    from tranchebook.operators.sections import LayoutError, conform_to_layout
    df = spark.createDataFrame([("X1", "Note", 1.0)], "security_id string, description string, extra double")
    out = conform_to_layout(df, ["description", "security_id", "face_value"])
    assert out.columns == ["description", "security_id", "face_value"]
    assert [tuple(r) for r in out.collect()] == [("Note", "X1", None)]
    with pytest.raises(LayoutError, match="face_value"):
        conform_to_layout(df, ["security_id"], measures=["face_value"])


def test_time_calculations_do_not_depend_on_the_session_zone(spark, data_root):
    from tranchebook import jobs
    base = f"{data_root}/odd"

    def snapshot():
        late = jobs.late_bookings(spark, base).selectExpr("txn_num", "days_late", "report_month",
                                                          "unix_micros(last_update_ts) AS ts")
        txns = jobs.scan_txn_payloads(spark, base).selectExpr("txnNum", "unix_micros(lastUpdateDateTime) AS ts")
        checks = jobs.validate_holdings(spark, base).selectExpr("unix_micros(loaded_at) AS ts", "reasons")
        return [sorted(map(tuple, df.collect()), key=repr) for df in (late, txns, checks)]

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lookback_start_column_matches_the_date_rule(spark):
    from tranchebook.functions.dates import lookback_start_col
    days = [dt.date(2025, 4, 30), dt.date(2025, 12, 31), dt.date(2025, 1, 31), dt.date(2024, 3, 31)]
    got = [r[0] for r in one_col(spark, days, "date").select(lookback_start_col(F.col("x"))).collect()]
    assert got == [lookback_start(d) for d in days]


def test_cluster_settings_scale_partitions_with_input():
    from tranchebook.session import cluster_conf
    small = cluster_conf(10 * 1024 ** 3, 100)
    big = cluster_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 300
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_portfolio_report_is_the_stacked_report(spark):
    from tranchebook.config import preset_config
    from tranchebook.plans.report import build_report, portfolio_report

    from . import golden
    inputs = golden.inputs(spark)
    a = portfolio_report(inputs, golden.REPORT_DATE, preset_config("core"))
    b = build_report(inputs, golden.REPORT_DATE, preset_config("core")).stacked
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
