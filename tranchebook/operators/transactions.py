"""Transaction log operators: current state, report scope and activity views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.config import OTHER_TYPE, TRANSACTION_TYPES
from tranchebook.functions.dates import MICROS_PER_DAY, lookback_start, month_start, utc_day_start_micros
from tranchebook.sources.tables import PortfolioScope

LOG_COLUMNS = (
    "txn_num", "portfolio_code", "security_id", "tran_type", "description", "coupon_rate",
    "trade_date", "settle_date", "maturity_date", "quantity", "price", "cost_proceeds",
    "is_canceled", "last_update_ts",
)
REPORT_TXN_COLUMNS = (
    "txn_num", "portfolio_code", "security_id", "description", "coupon_rate", "trade_date",
    "settle_date", "maturity_date", "quantity", "price", "cost_proceeds", "portfolio_label", "type",
)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per txn_num, the version with the greatest last_update_ts, cancelled or not.

    Keeps the log columns that ``versions`` has; fewer columns make a narrower
    scan and shuffle.

    One aggregate keyed by txn_num with map-side partial aggregation: the
    maximum of a struct led by last_update_ts is the latest version, and rows
    equal in (txn_num, last_update_ts) are copies, so ties are harmless. Keeping cancelled latest versions in
    the state lets a cancellation override earlier versions in later merges.
    """
    cols = [c for c in LOG_COLUMNS if c != "txn_num" and c in versions.columns]
    ordered = ["last_update_ts"] + [c for c in cols if c != "last_update_ts"]
    return (versions.where(F.col("txn_num").isNotNull())
            .groupBy("txn_num")
            .agg(F.max(F.struct(*ordered)).alias("v"))
            .select("txn_num", *[F.col(f"v.{c}").alias(c) for c in cols]))


def live(state: DataFrame) -> DataFrame:
    """Drop transactions whose latest version is cancelled."""
    return state.where(~F.col("is_canceled"))


def current_transactions(log: DataFrame, columns=LOG_COLUMNS) -> DataFrame:
    """The transaction log collapsed to its current state, cancellations removed.

    Callers that need few ``columns`` name them: the collapse keeps whole
    versions, so Spark can't drop unused columns from it by itself.
    """
    needed = {"txn_num", "is_canceled", "last_update_ts", *columns}
    return live(latest_versions(log.select(*[c for c in LOG_COLUMNS if c in needed])))


def classify_type(raw: Column) -> Column:
    """Report type of a raw transaction code (exact match), else 'Other'."""
    expr = None
    for code, kind in TRANSACTION_TYPES:
        cond = raw == F.lit(code)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit(OTHER_TYPE))


def report_transactions(current: DataFrame, scope: PortfolioScope) -> DataFrame:
    """Current transactions of the preset's portfolios with label and report type.

    No date filter: the transactions base table of a report holds the whole
    current state of its portfolios. Columns that ``current`` lacks are left out.
    """
    rows = (current.where(scope.in_scope(F.col("portfolio_code")))
            .withColumn("portfolio_label", scope.label(F.col("portfolio_code"))))
    if "tran_type" in current.columns:
        rows = rows.withColumn("type", classify_type(F.col("tran_type")))
    return rows.select(*[c for c in REPORT_TXN_COLUMNS if c in rows.columns])


def lookback_transactions(report_txns: DataFrame, report_date: dt.date) -> DataFrame:
    """Report transactions traded from the lookback start to the report date."""
    start = lookback_start(report_date)
    return report_txns.where(F.col("trade_date").between(F.lit(start), F.lit(report_date)))


def late_bookings(log: DataFrame) -> DataFrame:
    """Versions booked or changed after their trade month's report was run.

    The report for month M runs at 00:00 UTC on the second day of the next
    month; every version and repeat at or after that instant is listed with
    whole days late, rounded down. A narrow map-only plan: no shuffle.
    """
    report_month = month_start(F.col("trade_date"))
    run_micros = utc_day_start_micros(F.date_add(F.add_months(report_month, 1), 1))
    ts_micros = F.unix_micros(F.col("last_update_ts"))
    return (log.where(F.col("trade_date").isNotNull() & (ts_micros >= run_micros))
            .select("txn_num", "portfolio_code", "security_id", "tran_type", "trade_date",
                    "last_update_ts", "is_canceled",
                    report_month.alias("report_month"),
                    F.floor((ts_micros - run_micros) / F.lit(MICROS_PER_DAY)).cast("int").alias("days_late")))


def monthly_activity(report_txns: DataFrame) -> DataFrame:
    """Counts, quantities and proceeds per trade month, label and type."""
    return (report_txns
            .groupBy(month_start(F.col("trade_date")).alias("month"), "portfolio_label", "type")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("quantity").alias("quantity"),
                 F.sum("cost_proceeds").alias("cost_proceeds")))


def security_paydowns(report_txns: DataFrame) -> DataFrame:
    """Monthly paydown face per security, for tracking amortization."""
    return (report_txns
            .where((F.col("type") == "Paydown") & F.col("security_id").isNotNull())
            .groupBy("security_id", month_start(F.col("trade_date")).alias("month"))
            .agg((-F.sum("quantity")).alias("paydown_face"),
                 F.count(F.lit(1)).alias("paydowns")))


FACES = (("paydown_face", "MBS PMT", -1), ("sale_face", "SELL", 1), ("purchase_face", "BUY", 1))


def report_restatements(log: DataFrame, scope: PortfolioScope, report_date: dt.date, run_time: dt.datetime) -> DataFrame:
    """Securities whose faces for a closed report date differ from those the report was run with.

    ``run_time`` (UTC) is when the report was run: it knew the versions
    updated before. Both states of the log come from one aggregate, which
    keeps the latest version of a transaction among those known then and
    among all. A version that moves a transaction to another security,
    portfolio or date counts in each state where it belongs there.
    """
    version = F.struct("last_update_ts", "is_canceled", "portfolio_code", "security_id", "tran_type", "trade_date", "quantity")
    known = F.unix_micros("last_update_ts") < F.lit(round(run_time.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
    states = (log.where(F.col("txn_num").isNotNull()).groupBy("txn_num")
              .agg(F.max(F.when(known, version)).alias("reported"), F.max(version).alias("current"))
              .select(F.explode(F.create_map(F.lit("reported"), "reported", F.lit("current"), "current")).alias("state", "v"))
              .select("state", "v.*"))
    rows = states.where(~F.col("is_canceled") & scope.in_scope(F.col("portfolio_code")) & F.col("security_id").isNotNull()
                        & (F.col("trade_date") <= F.lit(report_date)))
    sums = [F.coalesce(F.sum(F.when((F.col("state") == state) & (F.col("tran_type") == code), F.col("quantity") * sign)),
                       F.lit(0)).cast("decimal(30,4)").alias(f"{state}_{name}")
            for name, code, sign in FACES for state in ("reported", "current")]
    changed = [F.col(f"reported_{name}") != F.col(f"current_{name}") for name, _, _ in FACES]
    return rows.groupBy("security_id").agg(*sums).where(changed[0] | changed[1] | changed[2])
