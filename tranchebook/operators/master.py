"""Security master: attribute rows with resolved ratings, and the report universe.

Two forms are kept apart on purpose:

* the *attribute master* — every attribute row with a non-null identifier,
  the manager defaulted and the five ratings resolved. It does not depend on
  the report date, and every lookup a report section makes by security
  identifier is answered from it;
* the *security master* — the attribute master joined onto the report's
  security universe (ids held or traded in scope on a date, plus every
  attribute id), published as a base table.

For an identifier in the universe but without an attribute row, the security
master holds exactly one row with null attributes and 'NR' ratings. Sections
therefore join the attribute master and fill those defaults for unmatched
ids, which gives the same rows without building the universe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.config import AGENCY_ORDER, NOT_RATED, RATING_SCALE, ReportConfig
from tranchebook.functions.ratings import (
    fill_not_rated,
    reporting_rating,
    supplying_agency,
    tranche_grade,
)
from tranchebook.functions.text import strip_space
from tranchebook.sources.tables import PortfolioScope

RATING_COLUMNS = tuple(c for c, _ in AGENCY_ORDER)
RESOLVED_COLUMNS = ("nrsro_rating", "nrsro_agency", "tranche_rating")
ATTRIBUTE_COLUMNS = (
    "attribute_id", "manager", "issuer_name", "sp_rating", "moody_rating", "fitch_rating",
    "kbra_rating", "dbrs_rating", "wal", "implied_dm", "vintage", "collateral_type",
    "market_price", "issue_date", "par_sub", "next_payment_date", "non_call_date",
)
MASTER_COLUMNS = ("security_id",) + ATTRIBUTE_COLUMNS + RESOLVED_COLUMNS
UNKNOWN_MANAGER = "Unknown"


def resolve_rating_columns(df: DataFrame, trim: bool = False, scale=RATING_SCALE) -> DataFrame:
    """Fill null ratings with 'NR' (after optional trimming) and add the
    reporting rating, its agency and its letter grade."""
    filled = {}
    for c in RATING_COLUMNS:
        col = strip_space(F.col(c)) if trim else F.col(c)
        filled[c] = fill_not_rated(col)
    df = df.withColumns(filled)
    ratings = [F.col(c) for c in RATING_COLUMNS]
    return (df.withColumns({"nrsro_rating": reporting_rating(*ratings),
                            "nrsro_agency": supplying_agency(*ratings)})
            .withColumn("tranche_rating", tranche_grade(F.col("nrsro_rating"), scale)))


def resolve_ratings(attributes: DataFrame) -> DataFrame:
    """Distinct (attribute_id, five ratings) with the resolved rating, agency and grade."""
    base = (attributes.where(F.col("attribute_id").isNotNull())
            .select("attribute_id", *RATING_COLUMNS))
    return resolve_rating_columns(base).distinct()


def attribute_master(attributes: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Attribute rows keyed by a non-null id, manager defaulted, ratings resolved.

    Not deduplicated: callers take the distinct projection they need, so two
    differing attribute rows of one security stay two rows.
    """
    config = config or ReportConfig()
    extra = [c for c in attributes.columns if c not in ATTRIBUTE_COLUMNS]
    df = (attributes.where(F.col("attribute_id").isNotNull())
          .withColumn("manager", F.coalesce(F.col("manager"), F.lit(UNKNOWN_MANAGER))))
    df = resolve_rating_columns(df, trim=config.trim_ratings, scale=config.rating_scale)
    return df.select(*ATTRIBUTE_COLUMNS, *extra, *RESOLVED_COLUMNS)


def security_lookup(attr_master: DataFrame, columns, rename: dict | None = None) -> DataFrame:
    """Distinct (security_id, columns...) projection of the attribute master."""
    rename = rename or {}
    return (attr_master.selectExpr("`attribute_id` AS `security_id`",
                                   *[f"`{c}` AS `{rename.get(c, c)}`" for c in columns])
            .distinct())


def fill_unmatched_master(df: DataFrame, matched_flag: str = "_matched") -> DataFrame:
    """Give rows that found no attribute row the security master's defaults:
    'NR' for the rating columns present, other attributes null."""
    defaults = set(RATING_COLUMNS + RESOLVED_COLUMNS)
    return df.select(*[
        F.when(F.col(matched_flag), F.col(c)).otherwise(F.lit(NOT_RATED)).alias(c) if c in defaults else F.col(c)
        for c in df.columns if c != matched_flag])


def lookup_join(section: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join a section to a :func:`security_lookup` on security_id and fill
    the security master's defaults for in-universe ids without attributes.

    Rows with a null security_id never match and keep nulls.
    """
    right = lookup.select("*", F.lit(True).alias("_matched"))
    joined = section.join(right, "security_id", "left")
    defaults = set(RATING_COLUMNS + RESOLVED_COLUMNS)
    matched = "(`security_id` IS NULL OR `_matched` IS NOT NULL)"
    return joined.selectExpr(*[
        f"CASE WHEN {matched} THEN `{c}` ELSE '{NOT_RATED}' END AS `{c}`" if c in defaults else f"`{c}`"
        for c in joined.columns if c != "_matched"])


def open_holdings(holdings: DataFrame, scope: PortfolioScope, report_date: dt.date | None) -> DataFrame:
    """Holdings lines of a report date (all dates when None) in the preset's
    portfolios whose market value is not exactly 0; null and negative values
    stay. Date and code filters reach the Parquet scan."""
    cond = scope.in_scope(F.col("portfolio_code")) & ~F.col("market_value").eqNullSafe(F.lit(0))
    if report_date is not None:
        cond = (F.col("as_of_date") == F.lit(report_date)) & cond
    return holdings.where(cond)


def security_universe(report_txns: DataFrame, holdings_open: DataFrame, attributes: DataFrame) -> DataFrame:
    """Distinct non-null ids traded or held in scope, plus every attribute id."""
    ids = (report_txns.select("security_id")
           .unionByName(holdings_open.select("security_id"))
           .unionByName(attributes.select(F.col("attribute_id").alias("security_id"))))
    return ids.where(F.col("security_id").isNotNull()).distinct()


def security_master(universe: DataFrame, attr_master: DataFrame) -> DataFrame:
    """Every universe id joined to all its attribute rows; distinct over all columns."""
    right = attr_master.withColumn("_matched", F.lit(True))
    joined = universe.join(right, universe["security_id"] == right["attribute_id"], "left")
    joined = joined.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))
    extra = [c for c in attr_master.columns if c not in MASTER_COLUMNS]
    return fill_unmatched_master(joined).select(*MASTER_COLUMNS, *extra).distinct()


def manager_report(attr_master: DataFrame) -> DataFrame:
    """Distinct managers named in the security master.

    Only attribute rows carry managers (ids without one have a null manager),
    and their nulls already read 'Unknown'.
    """
    return (attr_master.select(F.col("manager").alias("manager_name"))
            .where(F.col("manager_name").isNotNull()).distinct())


def agency_usage(master: DataFrame) -> DataFrame:
    """Securities and master rows per supplying agency and grade."""
    return (master.groupBy("nrsro_agency", "tranche_rating")
            .agg(F.count_distinct("security_id").alias("securities"),
                 F.count(F.lit(1)).alias("rows")))


def unmatched_securities(report_txns: DataFrame, holdings_open: DataFrame, attributes: DataFrame) -> DataFrame:
    """Universe ids with no attribute row, flagged by where they occur."""
    tagged = (holdings_open.select("security_id", F.lit(True).alias("h"), F.lit(False).alias("t"))
              .unionByName(report_txns.select("security_id", F.lit(False).alias("h"), F.lit(True).alias("t")))
              .where(F.col("security_id").isNotNull())
              .groupBy("security_id")
              .agg(F.bool_or("h").alias("in_holdings"), F.bool_or("t").alias("in_transactions")))
    known = attributes.select(F.col("attribute_id").alias("security_id")).where(F.col("security_id").isNotNull())
    return tagged.join(known, "security_id", "left_anti")


def attribute_conflicts(attributes: DataFrame) -> DataFrame:
    """Attribute ids with more than one distinct row, and the columns that differ.

    Two aggregates: distinct row versions with their multiplicity (map-side
    combined, so heavy repeats collapse early), then one row per id. A column
    differs when its versions hold two different values or a value and a null.
    """
    cols = list(ATTRIBUTE_COLUMNS)
    versions = (attributes.where(F.col("attribute_id").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")))
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for c in cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    per_id = versions.groupBy("attribute_id").agg(*aggs).where(F.col("versions") > 1)
    flags = []
    for c in cols:
        same = (F.col(f"_cnt_{c}") == 0) | (
            (F.col(f"_cnt_{c}") == F.col("versions")) & (F.col(f"_min_{c}") == F.col(f"_max_{c}")))
        flags.append(F.when(~same, F.lit(c)))
    return per_id.select("attribute_id", "rows", "versions",
                         F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("differing_columns"))
