"""Report positions: open holdings lines enriched with attributes and buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.config import ReportConfig
from tranchebook.functions.buckets import coupon_range, wal_range
from tranchebook.functions.text import nan_to_null, numeric_text
from tranchebook.operators.master import open_holdings
from tranchebook.sources.tables import PortfolioScope

HOLDINGS_BASE = (
    "as_of_date", "portfolio_code", "security_id", "current_face", "market_value",
    "original_cost", "issuer_name", "coupon_rate", "description", "maturity_date",
    "spread", "factor",
)
DOUBLE_HOLDINGS = ("spread", "factor", "yield_pct")


def positions_columns(config: ReportConfig) -> list[str]:
    return [*HOLDINGS_BASE, *config.position_columns, "portfolio_label", "attribute_id", "manager",
            "wal", *config.master_extras, "tranche_rating", "wal_range", "coupon_range"]


def enrich_positions(holdings_open: DataFrame, attr_master: DataFrame, scope: PortfolioScope,
                     config: ReportConfig) -> DataFrame:
    """Label, attributes, grade and buckets for already-scoped holdings lines.

    Lines are not deduplicated. The attribute side is the distinct
    (attribute_id, manager, WAL, extras, grade) projection, so k differing
    projections of one security give k lines; a null id never matches.
    The attribute side is a dimension: adaptive execution turns the join into
    a broadcast when its measured size allows, and splits skewed securities
    (held in many portfolios) otherwise.
    """
    lines = holdings_open.select(
        *[nan_to_null(F.col(c)).alias(c) if c in DOUBLE_HOLDINGS else F.col(c)
          for c in HOLDINGS_BASE if c != "coupon_rate"],
        numeric_text(F.col("coupon_rate")).alias("coupon_rate"),
        *[nan_to_null(F.col(c)).alias(c) if c in DOUBLE_HOLDINGS else F.col(c)
          for c in config.position_columns],
        scope.label(F.col("portfolio_code")).alias("portfolio_label"),
    )
    attrs = (attr_master.select("attribute_id", "manager", "wal", *config.master_extras, "tranche_rating")
             .distinct())
    joined = lines.join(attrs, lines["security_id"] == attrs["attribute_id"], "left")
    return (joined
            .withColumn("wal", numeric_text(F.col("wal")))
            .withColumn("wal_range", wal_range(F.col("wal")))
            .withColumn("coupon_range", coupon_range(F.col("coupon_rate")))
            .select(*positions_columns(config)))


def report_positions(holdings: DataFrame, attr_master: DataFrame, scope: PortfolioScope,
                     config: ReportConfig, report_date: dt.date | None) -> DataFrame:
    """Open holdings of a report date (every date when None) as report positions.

    Positions depend on the security master only through attribute rows,
    which do not vary with the report date, so all month-ends can be built in
    one pass when ``report_date`` is None.
    """
    return enrich_positions(open_holdings(holdings, scope, report_date), attr_master, scope, config)


def position_changes(holdings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Face change per (portfolio, security) between two month-end snapshots.

    One aggregate with both dates' sums side by side, rather than a full
    outer join of two aggregates.
    """
    rows = holdings.where(F.col("as_of_date").isin(F.lit(start), F.lit(end)) & F.col("security_id").isNotNull())
    zero = F.lit(0).cast("decimal(30,4)")
    agg = (rows.groupBy("portfolio_code", "security_id")
           .agg(F.sum(F.when(F.col("as_of_date") == F.lit(start), F.col("current_face"))).alias("_s"),
                F.sum(F.when(F.col("as_of_date") == F.lit(end), F.col("current_face"))).alias("_e"),
                F.bool_or(F.col("as_of_date") == F.lit(start)).alias("_on_start"),
                F.bool_or(F.col("as_of_date") == F.lit(end)).alias("_on_end")))
    face_start = F.coalesce(F.col("_s"), zero).cast("decimal(30,4)")
    face_end = F.coalesce(F.col("_e"), zero).cast("decimal(30,4)")
    return agg.select(
        "portfolio_code", "security_id",
        face_start.alias("face_start"), face_end.alias("face_end"),
        (face_end - face_start).cast("decimal(30,4)").alias("face_change"),
        F.when(~F.col("_on_start"), F.lit("new")).when(~F.col("_on_end"), F.lit("closed"))
        .otherwise(F.lit("held")).alias("status"))


def position_rollforward(holdings: DataFrame, current: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each position's face carried from one month-end to the next by its movements.

    ``current`` are the current transactions; those traded after ``start`` and
    up to ``end`` are movements. ``unexplained`` is what the holdings show at
    the end beyond the face expected from them. Lines and movements are
    added up in one aggregate, so a position traded between the dates and
    held on neither appears, too.
    """
    money = "decimal(30,4)"
    names = ("start_face", "purchases", "sales", "paydowns", "end_face")
    keys = ["portfolio_code", "security_id"]
    held = holdings.where(F.col("as_of_date").isin(start, end)).select(
        *keys, F.when(F.col("as_of_date") == F.lit(start), F.lit("start_face")).otherwise(F.lit("end_face")).alias("kind"),
        F.col("current_face").alias("face"))
    kind = (F.when(F.col("tran_type") == "BUY", F.lit("purchases")).when(F.col("tran_type") == "SELL", F.lit("sales"))
            .when(F.col("tran_type").isin("MBS PMT", "CALL"), F.lit("paydowns")))
    moved = (current.where((F.col("trade_date") > F.lit(start)) & (F.col("trade_date") <= F.lit(end)))
             .select(*keys, kind.alias("kind"),
                     F.when(kind == "paydowns", -F.col("quantity")).otherwise(F.col("quantity")).alias("face"))
             .where(F.col("kind").isNotNull()))
    sums = held.union(moved).where(F.col("portfolio_code").isNotNull() & F.col("security_id").isNotNull()).groupBy(*keys).agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == n, F.col("face"))), F.lit(0)).cast(money).alias(n) for n in names])
    expected = (F.col("start_face") + F.col("purchases") - F.col("sales") - F.col("paydowns")).cast(money)
    return sums.select(*keys, *names[:-1], expected.alias("expected_face"), "end_face",
                       (F.col("end_face") - expected).cast(money).alias("unexplained"))
