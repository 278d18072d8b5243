"""Rebuilding positions and reports for every month-end of the holdings.

Positions and holdings sections depend on the report date only through the
holdings lines of that date, so all month-ends are built in one pass keyed by
``as_of_date`` instead of one job per date. The transaction sections do not
depend on the date at all; they are built once and repeated per date.

Writers are resumable: they list the dates that a preset has complete, build
only the missing ones in batches of dates, and replace each date as a whole.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.config import ReportConfig, positions_table_config, preset_config
from tranchebook.operators.master import attribute_master, manager_report
from tranchebook.operators.positions import report_positions
from tranchebook.operators.sections import (
    holdings_by_tranche,
    paydown_report,
    purchase_report,
    sale_report,
    stack_sections,
    transaction_measures,
)
from tranchebook.operators.transactions import current_transactions, report_transactions
from tranchebook.plans.report import ReportInputs, write_date, write_sections
from tranchebook.sources.tables import load_scope

_DATE_DIR = re.compile(r"as_of_date=(\d{4}-\d{2}-\d{2})")


def holdings_dates(holdings: DataFrame) -> list[dt.date]:
    """The dates of the holdings, a few for each year of history."""
    rows = holdings.select("as_of_date").distinct().collect()
    return sorted(r.as_of_date for r in rows if r.as_of_date is not None)


def written_dates(spark: SparkSession, path: str) -> set[dt.date]:
    """Dates written completely under ``path``; one that was stopped halfway is none."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/as_of_date=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return {dt.date.fromisoformat(_DATE_DIR.search(str(f.getPath())).group(1)) for f in found}


def backfill_positions(inputs: ReportInputs, config: ReportConfig, dates=None) -> DataFrame:
    """Report positions of every month-end (or of ``dates``) in one frame."""
    scope = load_scope(inputs.portfolio_map, config.preset)
    holdings = inputs.holdings
    if dates is not None:
        holdings = holdings.where(F.col("as_of_date").isin(*[F.lit(d) for d in dates]))
    return report_positions(holdings, attribute_master(inputs.attributes, config), scope, config, None)


def backfill_reports(inputs: ReportInputs, config: ReportConfig, dates=None) -> DataFrame:
    """The stacked report of every month-end, keyed by as_of_date."""
    dates = holdings_dates(inputs.holdings) if dates is None else sorted(dates)
    scope = load_scope(inputs.portfolio_map, config.preset)
    attrs = attribute_master(inputs.attributes, config)
    txns = report_transactions(current_transactions(inputs.transactions), scope)
    measures = transaction_measures(txns, config.selection)
    activity = stack_sections({
        "manager": manager_report(attrs),
        "paydown": paydown_report(txns, attrs, config, measures),
        "sale": sale_report(txns, attrs, config, measures),
        "purchase": purchase_report(txns, attrs, config, measures),
    })
    per_date = activity.select(F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of_date"), "*")
    positions = backfill_positions(inputs, config, dates)
    date_frame = inputs.holdings.sparkSession.createDataFrame([(d,) for d in dates], "as_of_date date")
    holdings = stack_sections({"holdings": holdings_by_tranche(positions, attrs, config.selection,
                                                               dates=date_frame)},
                              extra_keys=("as_of_date",))
    return per_date.unionByName(holdings)


def _batches(items, size):
    for i in range(0, len(items), size):
        yield items[i:i + size]


def run_backfill(spark: SparkSession, kind: str, input_dir: str, output_dir: str, preset: str = "core",
                 rebuild=None, batch_size: int = 6) -> list[dt.date]:
    """Write positions (``kind='positions'``) or report sections (``'reports'``)
    for every month-end not yet written, or for the dates in ``rebuild``.

    Returns the dates built. Each batch is computed once and written date by
    date, so a stop loses at most the batch in flight; rerunning picks up there.
    """
    config = preset_config(preset)
    inputs = ReportInputs.from_dir(spark, input_dir)
    out = f"{output_dir.rstrip('/')}/{config.preset}"
    path = f"{out}/report_positions" if kind == "positions" else f"{out}/report_sections"
    if rebuild is not None:
        todo = sorted(rebuild)
    else:
        done = written_dates(spark, path)
        todo = [d for d in holdings_dates(inputs.holdings) if d not in done]
    for batch in _batches(todo, batch_size):
        if kind == "positions":
            built = backfill_positions(inputs, positions_table_config(config), batch)
        else:
            built = backfill_reports(inputs, config, batch)
        built.persist()
        for day in batch:
            rows = built.where(F.col("as_of_date") == F.lit(day))
            if kind == "positions":
                write_date(rows, path, day)
            else:
                write_sections(rows, path, day)
        built.unpersist()
    return todo
