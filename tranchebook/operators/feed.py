"""Vendor position feed: request enrichment, reconciliation and rating migration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.functions.dates import iso_date_part, lookback_start
from tranchebook.functions.ratings import fill_not_rated, reporting_rating, tranche_grade
from tranchebook.operators.master import UNKNOWN_MANAGER
from tranchebook.operators.sections import MONEY, zero_money
from tranchebook.sources.tables import PortfolioScope

# Feed field -> enriched column name.
FEED_RENAMES = (
    ("wal", "wal"), ("nextPaymentDate", "next_payment_date"), ("nextCallDate", "non_call_date"),
    ("dm", "implied_dm"), ("marketPrice", "market_price"), ("portfolioManager", "manager"),
    ("issueDate", "issue_date"), ("sp", "sp_rating"), ("moody", "moody_rating"), ("fitch", "fitch_rating"),
    ("kbra", "kbra_rating"), ("issuerName", "issuer_name"),
)
FEED_RATINGS = ("sp", "moody", "fitch", "kbra")


def feed_on(position_feed: DataFrame, report_date: dt.date) -> DataFrame:
    return position_feed.where(F.col("as_of_date") == F.lit(report_date))


def enrich_requests(requests: DataFrame, position_feed: DataFrame, report_date: dt.date) -> DataFrame:
    """Every request row with the feed attributes of its security on the report date.

    The feed side is the distinct attribute projection of the date (each with
    par sub 0); unmatched requests keep nulls. Ratings default to 'NR' and the
    manager to 'Unknown', upper-cased.
    """
    fields = ["securityId"] + [f for f, _ in FEED_RENAMES]
    feed = (feed_on(position_feed, report_date).select(*fields).distinct()
            .withColumn("par_sub", F.lit(0.0)))
    joined = requests.join(feed, requests["security_id"] == feed["securityId"], "left")
    renamed = []
    for src, dst in FEED_RENAMES:
        c = F.col(src)
        if src in FEED_RATINGS:
            c = fill_not_rated(c)
        elif src == "portfolioManager":
            c = F.upper(F.coalesce(c, F.lit(UNKNOWN_MANAGER)))
        renamed.append(c.alias(dst))
    out = joined.select(*[F.col(c) for c in requests.columns],
                         F.col("securityId").alias("feed_security_id"), *renamed, F.col("par_sub"))
    order = [*requests.columns, "feed_security_id", "wal", "next_payment_date", "non_call_date", "par_sub",
             "implied_dm", "market_price", "manager", "issue_date", "sp_rating", "moody_rating",
             "fitch_rating", "kbra_rating", "issuer_name"]
    return out.select(*order)


def feed_attributes(enriched: DataFrame) -> DataFrame:
    """An attribute table built from the enriched request list.

    Identifiers, names, ratings, numbers and issue date carry over; the
    schedule dates are the date part of the feed's ISO texts; WAL becomes the
    shortest decimal text of its number; DBRS rating, vintage and collateral
    type are unknown.
    """
    return enriched.select(
        F.col("security_id").alias("attribute_id"), "manager", "issuer_name", "sp_rating", "moody_rating",
        "fitch_rating", "kbra_rating", F.lit(None).cast("string").alias("dbrs_rating"),
        F.col("wal").cast("string").alias("wal"), F.col("implied_dm").cast("double").alias("implied_dm"),
        F.lit(None).cast("string").alias("vintage"), F.lit(None).cast("string").alias("collateral_type"),
        F.col("market_price").cast("double").alias("market_price"), F.col("issue_date").cast("string"),
        F.col("par_sub").cast("double").alias("par_sub"),
        iso_date_part(F.col("next_payment_date")).alias("next_payment_date"),
        iso_date_part(F.col("non_call_date")).alias("non_call_date"))


def unmatched_requests(requests: DataFrame, position_feed: DataFrame, report_date: dt.date) -> DataFrame:
    """Requested ids the feed of the date does not know, with their request count."""
    counts = requests.groupBy("security_id").agg(F.count(F.lit(1)).alias("requests"))
    known = (feed_on(position_feed, report_date).select(F.col("securityId").alias("security_id"))
             .where(F.col("security_id").isNotNull()).distinct())
    return counts.join(known, "security_id", "left_anti")


def feed_extract_reconciliation(holdings: DataFrame, position_feed: DataFrame, report_date: dt.date) -> DataFrame:
    """Face and value per (portfolio, security) in the holdings extract and the
    feed on one date, side by side with the face gap.

    Both sides are tagged and unioned into a single aggregate, which avoids a
    full outer join of two aggregates.
    """
    money_null = F.lit(None).cast("decimal(20,4)")
    dbl_null = F.lit(None).cast("double")
    extract = (holdings.where((F.col("as_of_date") == F.lit(report_date)) & F.col("security_id").isNotNull())
               .select("portfolio_code", "security_id", F.col("current_face").alias("ef"),
                       F.col("market_value").alias("ev"), dbl_null.alias("ff"), dbl_null.alias("fv"),
                       F.lit(True).alias("in_e"), F.lit(False).alias("in_f")))
    feed = (feed_on(position_feed, report_date).where(F.col("securityId").isNotNull())
            .select(F.col("portfolio").alias("portfolio_code"), F.col("securityId").alias("security_id"),
                    money_null.alias("ef"), money_null.alias("ev"), F.col("currentFace").alias("ff"),
                    F.col("marketValue").alias("fv"), F.lit(False).alias("in_e"), F.lit(True).alias("in_f")))
    agg = (extract.unionByName(feed).groupBy("portfolio_code", "security_id")
           .agg(F.sum("ef").alias("ef"), F.sum("ev").alias("ev"), F.sum("ff").alias("ff"),
                F.sum("fv").alias("fv"), F.bool_or("in_e").alias("in_e"), F.bool_or("in_f").alias("in_f")))
    ef = F.when(F.col("in_e"), F.coalesce(F.col("ef"), zero_money())).cast(MONEY)
    ev = F.when(F.col("in_e"), F.coalesce(F.col("ev"), zero_money())).cast(MONEY)
    ff = F.when(F.col("in_f"), F.coalesce(F.col("ff"), F.lit(0.0)))
    fv = F.when(F.col("in_f"), F.coalesce(F.col("fv"), F.lit(0.0)))
    return agg.select(
        "portfolio_code", "security_id", ef.alias("extract_face"), ev.alias("extract_value"),
        ff.alias("feed_face"), fv.alias("feed_value"), (ef.cast("double") - ff).alias("face_diff"),
        F.when(F.col("in_e") & F.col("in_f"), F.lit("both")).when(F.col("in_e"), F.lit("extract_only"))
        .otherwise(F.lit("feed_only")).alias("status"))


def feed_grades(position_feed: DataFrame, dates) -> DataFrame:
    """Distinct (as_of_date, securityId, grade) of the feed on the given dates."""
    ratings = [F.col(c) for c in FEED_RATINGS]
    return (position_feed.where(F.col("as_of_date").isin(*[F.lit(d) for d in dates])
                                & F.col("securityId").isNotNull())
            .select("as_of_date", "securityId", tranche_grade(reporting_rating(*ratings)).alias("grade"))
            .distinct())


def rating_migration(position_feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Securities moving from each grade to each grade between two feed dates.

    Per security there are at most eight grades a date, so pairing a
    security's grades on the two dates is bounded.
    """
    grades = feed_grades(position_feed, [start, end])
    a = grades.where(F.col("as_of_date") == F.lit(start)).select("securityId", F.col("grade").alias("from_grade"))
    b = grades.where(F.col("as_of_date") == F.lit(end)).select("securityId", F.col("grade").alias("to_grade"))
    return (a.join(b, "securityId", "inner").groupBy("from_grade", "to_grade")
            .agg(F.count_distinct("securityId").alias("securities")))


def api_transactions(txn_records: DataFrame, scope: PortfolioScope, report_date: dt.date) -> DataFrame:
    """Lookback transactions of the preset's portfolios from saved feed responses."""
    start = lookback_start(report_date)
    rows = txn_records.where((F.col("request_to") == F.lit(report_date))
                             & scope.in_scope(F.col("profitCenterCode"))
                             & F.col("tradeDate").between(F.lit(start), F.lit(report_date)))
    return rows.select(
        F.col("profitCenterCode").alias("portfolio_code"), F.col("transactionType").alias("tran_type"),
        F.col("securityId").alias("security_id"), F.col("securityDesc").alias("description"),
        F.col("tradeDate").alias("trade_date"), F.col("settleDate").alias("settle_date"),
        F.col("maturityDate").alias("maturity_date"), F.col("quantity").cast("decimal(20,4)").alias("quantity"),
        F.col("tradePrice").alias("price"), F.col("costProceeds").cast("decimal(20,4)").alias("cost_proceeds"),
        F.col("couponRate").alias("coupon_rate"),
        scope.label(F.col("profitCenterCode")).alias("portfolio_label"))


def rating_breaks(attributes: DataFrame, position_feed: DataFrame, report_date: dt.date) -> DataFrame:
    """Securities whose grade in the attribute file differs from the feed's on a date.

    Both sides use the same four agencies (the feed carries no DBRS rating)
    and the same waterfall and scale, so a break means the two sources
    disagree on a rating, typically a stale attribute file. Every distinct
    (attribute grade, feed grade) pair that differs is listed.
    """
    ratings = [F.col(c) for c in ("sp_rating", "moody_rating", "fitch_rating", "kbra_rating")]
    attr = (attributes.where(F.col("attribute_id").isNotNull())
            .select(F.col("attribute_id").alias("security_id"),
                    tranche_grade(reporting_rating(*ratings)).alias("attribute_grade"))
            .distinct())
    feed = (feed_grades(position_feed, [report_date])
            .select(F.col("securityId").alias("security_id"), F.col("grade").alias("feed_grade")))
    return (attr.join(feed, "security_id", "inner")
            .where(F.col("attribute_grade") != F.col("feed_grade"))
            .select("security_id", "attribute_grade", "feed_grade"))
