"""Ready-to-run jobs over a directory of input tables.

Each job takes a SparkSession and the directory holding the input tables
(``<dir>/<table>.parquet``) and returns a lazy DataFrame; nothing runs until
the caller acts on it. Report parameters default to the monthly report of
:data:`tranchebook.config.DEFAULT_REPORT_DATE` for preset ``core`` and can be
overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tranchebook.config import ALL_PORTFOLIOS, DEFAULT_REPORT_DATE, as_date, positions_table_config, preset_config
from tranchebook.operators import analytics as A
from tranchebook.operators import approx as AP
from tranchebook.operators import feed as FD
from tranchebook.operators import measures as M
from tranchebook.operators import positions as positions_ops
from tranchebook.operators import transactions as T
from tranchebook.operators import validation as V
from tranchebook.plans import backfill as B
from tranchebook.session import checkpoint_dir
from tranchebook.streaming import pipelines as SP
from tranchebook.operators.master import (
    agency_usage as _agency_usage,
    attribute_conflicts as _attribute_conflicts,
    attribute_master,
    open_holdings,
    manager_report as _manager_report,
    resolve_ratings as _resolve_ratings,
    unmatched_securities as _unmatched_securities,
)
from tranchebook.plans.report import ReportInputs, build_report, workbook_inputs
from tranchebook.operators.ordering import in_display_order
from tranchebook.sources import payloads as P
from tranchebook.sources.attributes import scan_attributes as _scan_attributes
from tranchebook.sources import workbooks as W
from tranchebook.sources.feed_files import transactions_from_json
from tranchebook.sources.tables import (
    load_scope,
    read_attributes_raw,
    read_holdings,
    read_payloads,
    read_position_feed,
    read_requests,
    read_table,
    read_transactions,
)

# Default comparison dates: the month-end before the report date, and six
# month-ends before it for rating migration.
PREVIOUS_MONTH_END = dt.date(2025, 11, 30)
MIGRATION_START = dt.date(2025, 6, 30)
# When the report of the default date was run (UTC).
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 2)
# The columns of the analysts' holdings template, which has one of their own.
HOLDINGS_TEMPLATE = ("security_id", "issuer", "description", "analyst_note", "coupon", "maturity_date",
                     "tranche_rating", "market_value", "current_face")
# Log columns that tell which securities were traded in scope.
UNIVERSE_COLUMNS = ("portfolio_code", "security_id")


def _report(spark, base_dir, report_date=DEFAULT_REPORT_DATE, preset="core", selection=ALL_PORTFOLIOS,
            log_columns=T.LOG_COLUMNS):
    config = preset_config(preset)
    if selection != config.selection:
        config = replace(config, selection=selection)
    inputs = ReportInputs.from_dir(spark, base_dir)
    return build_report(inputs, as_date(report_date), config,
                        current=T.current_transactions(inputs.transactions, log_columns))


# --- sources -------------------------------------------------------------

def scan_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The attribute file with null tokens as nulls and typed numbers and dates."""
    return _scan_attributes(read_attributes_raw(spark, base_dir))


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved feed responses that yield no records, with the reason."""
    return P.payload_quarantine(read_payloads(spark, base_dir))


def scan_position_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved Positions responses flattened to one row per record."""
    return P.scan_position_payloads(read_payloads(spark, base_dir))


def scan_txn_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved BasisTransactions responses flattened to one row per record."""
    return P.scan_txn_payloads(read_payloads(spark, base_dir))


# --- security master and ratings ----------------------------------------

def resolve_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting rating, agency and grade per distinct attribute rating set."""
    return _resolve_ratings(_scan_attributes(read_attributes_raw(spark, base_dir)))


def security_master(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                    preset: str = "core") -> DataFrame:
    """The security master base table of a report date and preset."""
    return _report(spark, base_dir, report_date, preset, log_columns=UNIVERSE_COLUMNS).master


def manager_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct managers of the security master."""
    inputs = ReportInputs.from_dir(spark, base_dir)
    return _manager_report(attribute_master(inputs.attributes))


def agency_usage(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                 preset: str = "core") -> DataFrame:
    """In-scope securities per supplying agency and grade."""
    return _agency_usage(security_master(spark, base_dir, report_date, preset))


def unmatched_securities(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                         preset: str = "core") -> DataFrame:
    """In-scope securities without an attribute row, with where they occur."""
    r = _report(spark, base_dir, report_date, preset, log_columns=UNIVERSE_COLUMNS)
    inputs_attrs = _scan_attributes(read_attributes_raw(spark, base_dir))
    return _unmatched_securities(r.transactions, r.holdings_open, inputs_attrs)


def attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Securities with more than one differing attribute row."""
    return _attribute_conflicts(_scan_attributes(read_attributes_raw(spark, base_dir)))


# --- base tables ---------------------------------------------------------

def current_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction log collapsed to its current, uncancelled state."""
    return T.current_transactions(read_transactions(spark, base_dir))


def report_transactions(spark: SparkSession, base_dir: str, preset: str = "core",
                        log_columns=T.LOG_COLUMNS) -> DataFrame:
    """The transactions base table of a report, or what follows from some columns of the log."""
    scope = load_scope(read_table(spark, base_dir, "portfolio_map"), preset)
    return T.report_transactions(T.current_transactions(read_transactions(spark, base_dir), log_columns), scope)


def positions_wide(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """The positions base table that the report of preset wide publishes."""
    inputs = ReportInputs.from_dir(spark, base_dir)
    return build_report(inputs, as_date(report_date), positions_table_config(preset_config("wide"))).positions


def report_positions(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                     preset: str = "core") -> DataFrame:
    """The positions base table of a report."""
    return _report(spark, base_dir, report_date, preset).positions


def lookback_transactions(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                          preset: str = "core") -> DataFrame:
    """Report transactions traded in the lookback window ending on the report date."""
    return T.lookback_transactions(report_transactions(spark, base_dir, preset), as_date(report_date))


# --- sections and the stacked report -------------------------------------

def paydown_report(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                   preset: str = "core") -> DataFrame:
    return _report(spark, base_dir, report_date, preset).section("paydown")


def sale_report(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                preset: str = "core") -> DataFrame:
    return _report(spark, base_dir, report_date, preset).section("sale")


def purchase_report(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                    preset: str = "core") -> DataFrame:
    return _report(spark, base_dir, report_date, preset).section("purchase")


def holdings_by_tranche(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                        preset: str = "core") -> DataFrame:
    """The eight grade sections of held securities, with placeholders."""
    return _report(spark, base_dir, report_date, preset).section("holdings")


def portfolio_report_core(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """The stacked monthly report for preset core."""
    return _report(spark, base_dir, report_date, "core").stacked


def portfolio_report_wide(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """The stacked monthly report for preset wide."""
    return _report(spark, base_dir, report_date, "wide").stacked


def portfolio_report_dated(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """The stacked monthly report for preset dated."""
    return _report(spark, base_dir, report_date, "dated").stacked


# --- measures --------------------------------------------------------------

def portfolio_totals(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                     preset: str = "core") -> DataFrame:
    """Per-security measures for 'All Portfolios' and each label."""
    r = _report(spark, base_dir, report_date, preset, log_columns=(*UNIVERSE_COLUMNS, "tran_type", "quantity"))
    return M.portfolio_totals(r.positions, r.transactions)


def trade_proceeds(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    """Sale and purchase proceeds per security and selection."""
    return M.trade_proceeds(report_transactions(
        spark, base_dir, preset, (*UNIVERSE_COLUMNS, "tran_type", "cost_proceeds")))


def weighted_coupon(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    """Quantity-weighted coupon of each paydown group."""
    columns = (*UNIVERSE_COLUMNS, "tran_type", "description", "coupon_rate", "quantity")
    return M.weighted_coupon(report_transactions(spark, base_dir, preset, columns), preset_config(preset))


# --- transaction activity --------------------------------------------------

def monthly_activity(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    columns = ("portfolio_code", "tran_type", "trade_date", "quantity", "cost_proceeds")
    return T.monthly_activity(report_transactions(spark, base_dir, preset, columns))


def security_paydowns(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    columns = (*UNIVERSE_COLUMNS, "tran_type", "trade_date", "quantity")
    return T.security_paydowns(report_transactions(spark, base_dir, preset, columns))


def late_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction versions booked after their month's report was run."""
    return T.late_bookings(read_transactions(spark, base_dir))


# --- analytics over positions ----------------------------------------------

def concentration_by_issuer(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                            preset: str = "core") -> DataFrame:
    """Market value and share of each issuer within each label."""
    return A.concentration_by_issuer(_report(spark, base_dir, report_date, preset).positions)


def top_positions(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                  preset: str = "core", k: int = 10) -> DataFrame:
    """The k largest securities by market value per label."""
    return A.top_positions(_report(spark, base_dir, report_date, preset).positions, k)


def maturity_ladder(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                    preset: str = "core") -> DataFrame:
    return A.maturity_ladder(_report(spark, base_dir, report_date, preset).positions)


def call_schedule(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                  preset: str = "core", horizon_days: int = 90) -> DataFrame:
    r = _report(spark, base_dir, report_date, preset)
    return A.call_schedule(r.attr_master, r.positions, r.report_date, horizon_days)


def payment_calendar(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                     preset: str = "core", horizon_days: int = 31) -> DataFrame:
    r = _report(spark, base_dir, report_date, preset)
    return A.payment_calendar(r.attr_master, r.positions, r.report_date, horizon_days)


def exposure_summary(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                     preset: str = "core") -> DataFrame:
    return A.exposure_summary(_report(spark, base_dir, report_date, preset).positions)


def weighted_averages(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                      preset: str = "core") -> DataFrame:
    return A.weighted_averages(_report(spark, base_dir, report_date, preset).positions)


def position_changes(spark: SparkSession, base_dir: str, start=PREVIOUS_MONTH_END,
                     end=DEFAULT_REPORT_DATE) -> DataFrame:
    """Face change per portfolio and security between two month-ends."""
    return positions_ops.position_changes(read_holdings(spark, base_dir), as_date(start), as_date(end))


# --- month-end history -------------------------------------------------------

def backfill_positions(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    """Report positions of every month-end in the holdings."""
    return B.backfill_positions(ReportInputs.from_dir(spark, base_dir), preset_config(preset))


def backfill_reports(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    """The stacked report of every month-end in the holdings."""
    return B.backfill_reports(ReportInputs.from_dir(spark, base_dir), preset_config(preset))


def holdings_history(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    """Face, value, lines and securities per month-end, label and grade."""
    return A.holdings_history(backfill_positions(spark, base_dir, preset))


# --- vendor feed ---------------------------------------------------------------

def enrich_requests(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """The request list enriched from the feed of the report date."""
    return FD.enrich_requests(read_requests(spark, base_dir), read_position_feed(spark, base_dir),
                              as_date(report_date))


def unmatched_requests(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    return FD.unmatched_requests(read_requests(spark, base_dir), read_position_feed(spark, base_dir),
                                 as_date(report_date))


def feed_extract_reconciliation(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    return FD.feed_extract_reconciliation(read_holdings(spark, base_dir), read_position_feed(spark, base_dir),
                                          as_date(report_date))


def rating_migration(spark: SparkSession, base_dir: str, start=MIGRATION_START,
                     end=DEFAULT_REPORT_DATE) -> DataFrame:
    """Grade migration matrix of the feed between two month-ends."""
    return FD.rating_migration(read_position_feed(spark, base_dir), as_date(start), as_date(end))


def api_transactions(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                     preset: str = "core", responses: str | None = None) -> DataFrame:
    """Lookback transactions from saved feed responses, or from a folder of response files."""
    scope = load_scope(read_table(spark, base_dir, "portfolio_map"), preset)
    records = transactions_from_json(spark, responses) if responses else P.scan_txn_payloads(read_payloads(spark, base_dir))
    return FD.api_transactions(records, scope, as_date(report_date))


def report_from_feed(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                     preset: str = "core") -> DataFrame:
    """The stacked report with attributes taken from the feed-enriched request list."""
    inputs = ReportInputs.from_dir(spark, base_dir)
    enriched = enrich_requests(spark, base_dir, report_date)
    inputs.attributes = FD.feed_attributes(enriched)
    return build_report(inputs, as_date(report_date), preset_config(preset)).stacked


# --- input checks --------------------------------------------------------------

def validate_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdings lines failing a check, with reasons."""
    portfolio_map = read_table(spark, base_dir, "portfolio_map")
    return V.failing(V.validate_holdings(read_holdings(spark, base_dir), portfolio_map))


def validate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction log rows failing a check, with reasons."""
    portfolio_map = read_table(spark, base_dir, "portfolio_map")
    return V.failing(V.validate_transactions(read_transactions(spark, base_dir), portfolio_map))


def validate_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute file rows failing a check, with reasons."""
    return V.failing(V.validate_attributes(read_attributes_raw(spark, base_dir)))


# --- approximate statistics ------------------------------------------------------

def approx_distinct_securities(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_distinct_securities(read_holdings(spark, base_dir))


def approx_spread_quantiles(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                            preset: str = "core") -> DataFrame:
    return AP.approx_spread_quantiles(_report(spark, base_dir, report_date, preset).positions)


def approx_heavy_securities(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.heavy_securities(read_transactions(spark, base_dir))


# --- streams ------------------------------------------------------------------------
#
# Each stream job runs its query until the input available now is consumed,
# in a fresh folder under the session's checkpoint directory, and returns the
# table the stream maintains.

def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_current_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-state transaction table kept up to date from the log stream."""
    run = _run_dir(spark, "current_transactions")
    _await(SP.start_current_transactions(SP.file_stream(spark, base_dir, "security_txns"),
                                         f"{run}/table", f"{run}/checkpoint"))
    return SP.read_current_transactions(spark, f"{run}/table")


def _payload_stream_job(spark: SparkSession, base_dir: str, endpoint: str, name: str, flatten) -> DataFrame:
    run = _run_dir(spark, name)
    source = SP.file_stream(spark, base_dir, "feed_payloads")
    _await(SP.start_payload_records(source, endpoint, f"{run}/records", f"{run}/quarantine", f"{run}/checkpoint"))
    schema = flatten(read_payloads(spark, base_dir).limit(0)).schema
    return SP.read_batches(spark, f"{run}/records", schema)


def stream_position_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position records flattened from saved responses as they arrive."""
    return _payload_stream_job(spark, base_dir, P.POSITIONS, "position_records", P.scan_position_payloads)


def stream_txn_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction records flattened from saved responses as they arrive."""
    return _payload_stream_job(spark, base_dir, P.TRANSACTIONS, "txn_records", P.scan_txn_payloads)


def stream_holdings_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The holdings base table loaded from the holdings stream, late lines included."""
    run = _run_dir(spark, "holdings_load")
    source = SP.file_stream(spark, base_dir, "holdings")
    _await(SP.start_holdings_load(source, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.schema(source.schema).parquet(f"{run}/table").select(*source.columns)


def stream_late_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stale-report alerts raised from the transaction log stream."""
    run = _run_dir(spark, "late_bookings")
    source = SP.file_stream(spark, base_dir, "security_txns")
    _await(SP.start_late_bookings(source, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.schema(T.late_bookings(source).schema).parquet(f"{run}/table")


def stream_security_activity(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    """Running paydown, sale and purchase face per security from the log stream."""
    run = _run_dir(spark, "security_activity")
    scope = load_scope(read_table(spark, base_dir, "portfolio_map"), preset)
    _await(SP.start_security_activity(SP.file_stream(spark, base_dir, "security_txns"), scope,
                                      f"{run}/table", f"{run}/checkpoint"))
    return SP.read_security_activity(spark, f"{run}/table")


def rating_breaks(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """Securities graded differently by the attribute file and the feed on the report date."""
    return FD.rating_breaks(_scan_attributes(read_attributes_raw(spark, base_dir)),
                            read_position_feed(spark, base_dir), as_date(report_date))


def paydown_speeds(spark: SparkSession, base_dir: str, preset: str = "core") -> DataFrame:
    """Monthly paydown speed (SMM and CPR) per security across the holdings history."""
    scope = load_scope(read_table(spark, base_dir, "portfolio_map"), preset)
    return A.paydown_speeds(open_holdings(read_holdings(spark, base_dir), scope, None),
                            security_paydowns(spark, base_dir, preset))


def report_sections_ordered(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                            preset: str = "core") -> DataFrame:
    """The stacked report with each row's place in its published order."""
    return in_display_order(_report(spark, base_dir, report_date, preset).stacked)


def report_by_selection(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                        preset: str = "core") -> DataFrame:
    """The stacked report for 'All Portfolios' and each portfolio label, with the measures of each."""
    return _report(spark, base_dir, report_date, preset).by_selection


def conform_to_layout(spark: SparkSession, base_dir: str, section: str = "holdings", layout=HOLDINGS_TEMPLATE,
                      report_date=DEFAULT_REPORT_DATE, preset: str = "core") -> DataFrame:
    """One report section with the columns of a publishing template."""
    return _report(spark, base_dir, report_date, preset).in_layout(section, layout)


def report_restatements(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                        run_time: dt.datetime = DEFAULT_RUN_TIME, preset: str = "core") -> DataFrame:
    """Securities whose faces for a closed report date have changed since the report was run."""
    scope = load_scope(read_table(spark, base_dir, "portfolio_map"), preset)
    return T.report_restatements(read_transactions(spark, base_dir), scope, as_date(report_date), run_time)


def position_rollforward(spark: SparkSession, base_dir: str, start=PREVIOUS_MONTH_END,
                         end=DEFAULT_REPORT_DATE) -> DataFrame:
    """Every position's face from one month-end to the next, with the part that no movement explains."""
    columns = (*UNIVERSE_COLUMNS, "tran_type", "trade_date", "quantity")
    current = T.current_transactions(read_transactions(spark, base_dir), columns)
    return positions_ops.position_rollforward(read_holdings(spark, base_dir), current, as_date(start), as_date(end))


def latest_feed_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The position records of each date's latest usable feed response."""
    return P.latest_feed_snapshot(read_payloads(spark, base_dir))


def load_holdings_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All delivered holdings spreadsheets as one typed table."""
    return W.load_holdings(read_table(spark, base_dir, "holdings_workbooks"))


def load_transaction_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All delivered transaction spreadsheets as one typed table."""
    return W.load_transactions(read_table(spark, base_dir, "holdings_workbooks"))


def report_from_workbooks(spark: SparkSession, base_dir: str, report_date=DEFAULT_REPORT_DATE,
                          preset: str = "core") -> DataFrame:
    """The stacked report from the spreadsheets delivered for the report date."""
    inputs, current = workbook_inputs(spark, base_dir, as_date(report_date))
    return build_report(inputs, as_date(report_date), preset_config(preset), current=current).stacked
