"""Per-security report measures for every selection at once, and weighted coupon.

A selection is 'All Portfolios' or one portfolio label. Instead of one pass
per selection, a single aggregate with two grouping sets — (security,
label) and (security) — yields every selection; the label rows add up to the
all-portfolio row by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS, ReportConfig
from tranchebook.operators.sections import MONEY, REPORT_COLUMNS, zero_money


def _selection_totals(rows: DataFrame, sums: dict[str, object]) -> DataFrame:
    agg = (rows.groupingSets([["security_id", "portfolio_label"], ["security_id"]],
                             "security_id", "portfolio_label")
           .agg(*[expr.alias(name) for name, expr in sums.items()],
                F.grouping("portfolio_label").alias("_all")))
    selection = F.when(F.col("_all") == 1, F.lit(ALL_PORTFOLIOS)).otherwise(F.col("portfolio_label"))
    return agg.select("security_id", selection.alias("selection"),
                      *[F.coalesce(F.col(n), zero_money()).cast(MONEY).alias(n) for n in sums])


def portfolio_totals(positions: DataFrame, report_txns: DataFrame) -> DataFrame:
    """Current face, market value and paydown, sale and purchase face per
    (security, selection) for securities with a position or transaction."""
    null_money = F.lit(None).cast("decimal(20,4)")
    p = positions.where(F.col("security_id").isNotNull()).select(
        "security_id", "portfolio_label", "current_face", "market_value",
        null_money.alias("paydown_q"), null_money.alias("sale_q"), null_money.alias("purchase_q"))
    t = report_txns.where(F.col("security_id").isNotNull()).select(
        "security_id", "portfolio_label", null_money.alias("current_face"), null_money.alias("market_value"),
        F.when(F.col("type") == "Paydown", F.col("quantity")).alias("paydown_q"),
        F.when(F.col("type") == "SELL", F.col("quantity")).alias("sale_q"),
        F.when(F.col("type") == "BUY", F.col("quantity")).alias("purchase_q"))
    return _selection_totals(p.unionByName(t), {
        "current_face": F.sum("current_face"),
        "market_value": F.sum("market_value"),
        "paydown_face": -F.sum("paydown_q"),
        "sale_face": F.sum("sale_q"),
        "purchase_face": F.sum("purchase_q"),
    })


def report_by_selection(stacked: DataFrame, totals: DataFrame, selections: list[str]) -> DataFrame:
    """Every row of a stacked report once for each selection, with the selection's measures.

    ``totals`` are the :func:`portfolio_totals` of the same report. They hold a
    row only where a selection has a security, and are folded to one row per
    security, so the report is joined once and repeated after that. Rows
    without measures, such as managers and placeholders, keep none; elsewhere
    a selection without the security has 0.
    """
    measures = ("current_face", "market_value", "paydown_face", "sale_face", "purchase_face")
    # A security has at most one entry for each selection.
    folded = totals.groupBy("security_id").agg(
        F.map_from_entries(F.collect_list(F.struct("selection", F.struct(*measures)))).alias("_totals"))
    rows = (stacked.join(folded, "security_id", "left")
            .withColumn("selection", F.explode(F.array(*[F.lit(s) for s in selections])))
            .withColumn("_own", F.try_element_at("_totals", F.col("selection"))))
    face = F.when(F.col("section") == "paydown", F.col("_own.paydown_face")).when(
        F.col("section") == "sale", F.col("_own.sale_face")).when(F.col("section") == "purchase", F.col("_own.purchase_face"))
    own = {"face_value": face, "current_face": F.col("_own.current_face"), "market_value": F.col("_own.market_value")}
    return rows.select("selection", *[
        F.when(F.col(name).isNotNull(), F.coalesce(own[name], zero_money())).cast(MONEY).alias(name) if name in own
        else F.col(name) for name, _ in REPORT_COLUMNS])


def trade_proceeds(report_txns: DataFrame) -> DataFrame:
    """Sale and purchase proceeds per (security, selection)."""
    t = report_txns.where(F.col("security_id").isNotNull() & F.col("type").isin("SELL", "BUY"))
    return _selection_totals(t, {
        "sale_proceeds": F.sum(F.when(F.col("type") == "SELL", F.col("cost_proceeds"))),
        "purchase_proceeds": F.sum(F.when(F.col("type") == "BUY", F.col("cost_proceeds"))),
    })


def weighted_coupon(report_txns: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Quantity-weighted mean coupon of each paydown group; null when the
    weights sum to 0 or no row has both coupon and quantity."""
    config = config or ReportConfig()
    both = F.col("coupon_rate").isNotNull() & F.col("quantity").isNotNull()
    sums = (_paydown_rows(report_txns, config)
            .groupBy("type", "security_id", "description")
            .agg(F.sum(F.when(both, F.col("coupon_rate") * F.col("quantity").cast("double"))).alias("_cq"),
                 F.sum(F.when(both, F.col("quantity"))).alias("_q")))
    return sums.select("type", "security_id", "description",
                       F.when(F.col("_q") != 0, F.col("_cq") / F.col("_q").cast("double")).alias("weighted_coupon"))


def _paydown_rows(report_txns: DataFrame, config: ReportConfig) -> DataFrame:
    if config.paydown_types is None:
        kept = ~F.col("type").isin("SELL", "BUY")
    else:
        kept = F.col("type").isin(*config.paydown_types)
    return report_txns.where(kept & F.col("security_id").isNotNull() & F.col("description").isNotNull())
