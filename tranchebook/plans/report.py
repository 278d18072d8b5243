"""The monthly portfolio report: base tables and twelve stacked sections.

:func:`build_report` composes the operators into lazy DataFrames without
running anything; :func:`run_report` is the entry point that writes the base
tables and sections for one report date, replacing only that date's
partitions so a stopped run can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS, ReportConfig, as_date, positions_table_config, preset_config
from tranchebook.operators.master import (
    attribute_master,
    manager_report,
    open_holdings,
    security_master,
    security_universe,
)
from tranchebook.operators.measures import portfolio_totals, report_by_selection
from tranchebook.operators.ordering import in_display_order
from tranchebook.operators.positions import enrich_positions
from tranchebook.operators.sections import (
    SECTION_MEASURES,
    LayoutError,
    conform_to_layout,
    holdings_by_tranche,
    paydown_report,
    purchase_report,
    sale_report,
    stack_sections,
    transaction_measures,
)
from tranchebook.operators.transactions import current_transactions, report_transactions
from tranchebook.plans.maintenance import read_current_state
from tranchebook.sources.attributes import scan_attributes
from tranchebook.sources.csv_files import read_attributes_csv
from tranchebook.sources.workbooks import load_holdings, load_transactions
from tranchebook.sources.tables import (
    PortfolioScope,
    load_scope,
    read_attributes_raw,
    read_holdings,
    read_portfolio_map,
    read_table,
    read_transactions,
    require_columns,
)
from tranchebook.session import stored


@dataclass
class ReportInputs:
    """The three report inputs plus the portfolio map, as DataFrames.

    ``attributes`` is the typed attribute table (see
    :func:`tranchebook.sources.attributes.scan_attributes`) or any table of
    the same columns, such as one derived from the vendor feed.
    """

    holdings: DataFrame
    transactions: DataFrame
    attributes: DataFrame
    portfolio_map: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, attributes_csv: str | None = None) -> "ReportInputs":
        """The input tables of a folder; the attribute file can be a CSV file instead."""
        raw = read_attributes_csv(spark, attributes_csv) if attributes_csv else read_attributes_raw(spark, base_dir)
        return cls(
            holdings=read_holdings(spark, base_dir),
            transactions=read_transactions(spark, base_dir),
            attributes=scan_attributes(raw),
            portfolio_map=read_portfolio_map(spark, base_dir),
        )


def workbook_inputs(spark: SparkSession, base_dir: str, report_date: dt.date,
                    attributes_csv: str | None = None) -> tuple[ReportInputs, DataFrame]:
    """Report inputs from the spreadsheets delivered for a date, and their transactions.

    The delivered transactions have neither versions nor cancellations, so
    they are the current state as they are. Lines are read once and stored:
    the report uses them in several places.
    """
    files = read_table(spark, base_dir, "holdings_workbooks").where(F.col("as_of_date") == F.lit(report_date))
    holdings, transactions = stored(load_holdings(files)), stored(load_transactions(files))
    raw = read_attributes_csv(spark, attributes_csv) if attributes_csv else read_attributes_raw(spark, base_dir)
    return ReportInputs(holdings, transactions, scan_attributes(raw), read_portfolio_map(spark, base_dir)), transactions


SECTION_NAMES = ("manager", "paydown", "sale", "purchase", "holdings")


@dataclass
class Report:
    """Every lazily built frame of one report. Sections are composed on first use."""

    report_date: dt.date
    config: ReportConfig
    scope: PortfolioScope
    current: DataFrame
    transactions: DataFrame
    attr_master: DataFrame
    holdings_open: DataFrame
    positions: DataFrame
    _built: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def master(self) -> DataFrame:
        """The security master base table for the report date."""
        universe = security_universe(self.transactions, self.holdings_open, self.attr_master)
        return security_master(universe, self.attr_master)

    def section(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = _build_section(self, name)
        return self._built[name]

    @property
    def sections(self) -> dict[str, DataFrame]:
        return {name: self.section(name) for name in SECTION_NAMES}

    @property
    def stacked(self) -> DataFrame:
        return stack_sections(self.sections)

    @property
    def by_selection(self) -> DataFrame:
        """The stacked report for all portfolios and for each portfolio label."""
        totals = portfolio_totals(self.positions, self.transactions)
        return report_by_selection(self.stacked, totals, [ALL_PORTFOLIOS, *self.scope.label_names])

    def in_layout(self, name: str, layout) -> DataFrame:
        """One section with the columns of a caller's layout."""
        if name not in SECTION_NAMES:
            raise LayoutError(f"the report has no section {name!r}; known: {', '.join(SECTION_NAMES)}")
        return conform_to_layout(self.section(name), layout, SECTION_MEASURES[name])

    def use_positions(self, positions: DataFrame) -> None:
        """Swap in an equivalent positions frame (for example a persisted one)."""
        self.positions = positions
        self._built.clear()


def _build_section(r: Report, name: str) -> DataFrame:
    if name == "manager":
        return manager_report(r.attr_master)
    if name == "holdings":
        return holdings_by_tranche(r.positions, r.attr_master, r.config.selection)
    if "_measures" not in r._built:
        r._built["_measures"] = transaction_measures(r.transactions, r.config.selection)
    measures = r._built["_measures"]
    builders = {"paydown": paydown_report, "sale": sale_report, "purchase": purchase_report}
    if name not in builders:
        raise KeyError(f"unknown section {name!r}; known: {SECTION_NAMES}")
    return builders[name](r.transactions, r.attr_master, r.config, measures)


def build_report(inputs: ReportInputs, report_date, config: ReportConfig,
                 scope: PortfolioScope | None = None, current: DataFrame | None = None) -> Report:
    """Compose the report for one date without running it."""
    report_date = as_date(report_date)
    if config.position_columns:
        require_columns(inputs.holdings, config.position_columns, "holdings")
    scope = scope or load_scope(inputs.portfolio_map, config.preset)
    current = current if current is not None else current_transactions(inputs.transactions)
    txns = report_transactions(current, scope)
    attr_master = attribute_master(inputs.attributes, config)
    held = open_holdings(inputs.holdings, scope, report_date)
    positions = enrich_positions(held, attr_master, scope, config)
    return Report(report_date, config, scope, current, txns, attr_master, held, positions)


def portfolio_report(inputs: ReportInputs, report_date, config: ReportConfig) -> DataFrame:
    """The stacked report for one date and preset (lazy)."""
    return build_report(inputs, report_date, config).stacked


def write_date(df: DataFrame, path: str, day: dt.date, partition_by=()) -> None:
    """Replace one date of a table kept by ``as_of_date``.

    The date's folder is replaced as a whole, so rows and sections that the new
    result no longer has go, too. Spark's ``_SUCCESS`` file in it marks the date
    as complete.
    """
    (df.drop("as_of_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(f"{path}/as_of_date={day}"))


def write_sections(stacked: DataFrame, path: str, day: dt.date) -> None:
    """Replace one date of the published sections, their rows and files in display order."""
    write_date(in_display_order(stacked).sortWithinPartitions("section", "display_rank"), path, day, ["section"])


def run_report(spark: SparkSession, report_name: str, report_date, input_dir: str, output_dir: str,
               config: ReportConfig | None = None, current_state_dir: str | None = None,
               selection: str | None = None, attributes_csv: str | None = None,
               layouts: dict[str, list[str]] | None = None, every_selection: bool = False,
               from_workbooks: bool = False) -> Report:
    """Build and publish one monthly report.

    ``report_name`` is a preset name (``core``, ``wide``, ``dated``) or the
    same prefixed with ``portfolio_report_``. ``selection`` is a portfolio label
    to report alone. Writes under ``output_dir/<preset>``, or with a selection
    under ``output_dir/<preset>-<label>`` (other characters than letters and
    digits percent-encoded):

    * ``security_master``, ``report_positions``, ``report_transactions``,
      partitioned by ``as_of_date``;
    * ``report_sections``, partitioned by ``as_of_date`` and ``section``, in display
      order, with each row's place in the report as ``display_rank``;
    * for each section named in ``layouts``, ``layouts/<section>`` with the columns
      given there, partitioned by ``as_of_date``;
    * with ``every_selection``, ``report_by_selection``, partitioned by ``as_of_date``
      and ``selection``: the report for all portfolios and for each label.

    ``attributes_csv`` names a CSV file to take the security attributes from.
    With ``from_workbooks``, holdings and transactions come from the
    spreadsheets delivered for the report date.

    Only the report date is replaced, and as a whole. The current transaction
    state and the positions feed several outputs, so they are persisted for
    the run and released afterwards. With ``current_state_dir`` the report
    reads the maintained current-state table (see
    :mod:`tranchebook.plans.maintenance`) instead of collapsing the whole
    transaction log again, which is the largest cost of a report at scale.
    """
    name = report_name.removeprefix("portfolio_report_")
    config = config or preset_config(name)
    if selection is not None:
        config = replace(config, selection=selection)
    report_date = as_date(report_date)
    delivered = None
    if from_workbooks:
        inputs, delivered = workbook_inputs(spark, input_dir, report_date, attributes_csv)
    else:
        inputs = ReportInputs.from_dir(spark, input_dir, attributes_csv)
    scope = load_scope(inputs.portfolio_map, config.preset)
    if config.selection not in (ALL_PORTFOLIOS, *scope.label_names):
        raise ValueError(f"no portfolio label {config.selection!r} in preset {config.preset!r}: {scope.label_names}")
    if delivered is not None:
        current = delivered
    elif current_state_dir is not None:
        current = read_current_state(spark, current_state_dir)
    else:
        current = current_transactions(inputs.transactions)
    current = current.persist(StorageLevel.MEMORY_AND_DISK)
    report = build_report(inputs, report_date, config, scope=scope, current=current)
    positions = report.positions.persist(StorageLevel.MEMORY_AND_DISK)
    report.use_positions(positions)
    # A layout that doesn't fit stops the run before anything is replaced.
    laid_out = {section: report.in_layout(section, layout) for section, layout in (layouts or {}).items()}
    label = "" if config.selection == ALL_PORTFOLIOS else f"-{quote(config.selection, safe='')}"
    out = f"{output_dir.rstrip('/')}/{config.preset}{label}"
    try:
        write_date(report.master, f"{out}/security_master", report_date)
        table = positions if not config.unpublished else enrich_positions(
            report.holdings_open, report.attr_master, report.scope, positions_table_config(config))
        write_date(table, f"{out}/report_positions", report_date)
        write_date(report.transactions, f"{out}/report_transactions", report_date)
        write_sections(report.stacked, f"{out}/report_sections", report_date)
        for section, rows in laid_out.items():
            write_date(rows, f"{out}/layouts/{section}", report_date)
        if every_selection:
            write_date(report.by_selection, f"{out}/report_by_selection", report_date, ["selection"])
    finally:
        positions.unpersist()
        current.unpersist()
    return report
