"""Portfolio analytics over report positions: concentration, ladders, schedules,
exposures, weighted averages, month-end history and paydown speeds.

Label-level totals are bounded by the number of portfolio labels in a preset
(a checked configuration size), so they are broadcast to the detail rows;
everything else is an ordinary partial-then-final aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS
from tranchebook.operators.sections import MONEY, zero_money

EXPOSURE_DIMENSIONS = ("wal_range", "coupon_range", "vintage", "collateral_type", "manager", "tranche_rating")
WEIGHTED_MEASURES = ("coupon_rate", "spread", "wal", "factor")


def _value_sum(c: str) -> F.Column:
    """Sum that ignores nulls and reads 0 when every value is null."""
    return F.coalesce(F.sum(c), zero_money()).cast(MONEY)


def concentration_by_issuer(positions: DataFrame) -> DataFrame:
    """Market value and share of each issuer within each portfolio label."""
    rows = positions.where(F.col("issuer_name").isNotNull())
    by_issuer = rows.groupBy("portfolio_label", "issuer_name").agg(_value_sum("market_value").alias("market_value"))
    totals = rows.groupBy("portfolio_label").agg(F.sum("market_value").alias("_label_total"))
    return (by_issuer.join(F.broadcast(totals), "portfolio_label", "left")
            .select("portfolio_label", "issuer_name", "market_value",
                    F.when(F.coalesce(F.col("_label_total"), F.lit(0)) != 0,
                           F.col("market_value").cast("double") / F.col("_label_total").cast("double"))
                    .alias("share")))


def top_positions(positions: DataFrame, k: int = 10) -> DataFrame:
    """The k largest securities by market value in each label.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only k candidates per label and partition move.
    """
    per_security = (positions.where(F.col("security_id").isNotNull())
                    .groupBy("portfolio_label", "security_id")
                    .agg(_value_sum("market_value").alias("market_value"),
                         F.sum("current_face").alias("current_face")))
    w = Window.partitionBy("portfolio_label").orderBy(F.col("market_value").desc(), F.col("security_id").asc())
    return (per_security.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("portfolio_label", "rank", "security_id", "market_value", "current_face"))


def maturity_ladder(positions: DataFrame) -> DataFrame:
    """Face, value and line count by maturity year per label."""
    return (positions.groupBy("portfolio_label", F.year("maturity_date").alias("maturity_year"))
            .agg(F.sum("current_face").alias("current_face"),
                 _value_sum("market_value").alias("market_value"),
                 F.count(F.lit(1)).alias("positions")))


def _upcoming(attr_master: DataFrame, positions: DataFrame, date_col: str, days_col: str,
              report_date: dt.date, horizon_days: int) -> DataFrame:
    """Held securities whose ``date_col`` falls in (report_date, report_date + horizon]."""
    end = report_date + dt.timedelta(days=horizon_days)
    events = (attr_master
              .where((F.col(date_col) > F.lit(report_date)) & (F.col(date_col) <= F.lit(end)))
              .select(F.col("attribute_id").alias("security_id"), "issuer_name", "tranche_rating", date_col)
              .distinct())
    held = (positions.where(F.col("security_id").isNotNull())
            .groupBy("security_id").agg(F.sum("current_face").alias("current_face")))
    return (events.join(held, "security_id", "inner")
            .select("security_id", "issuer_name", "tranche_rating", date_col,
                    F.datediff(F.col(date_col), F.lit(report_date)).alias(days_col), "current_face"))


def call_schedule(attr_master: DataFrame, positions: DataFrame, report_date: dt.date,
                  horizon_days: int = 90) -> DataFrame:
    """Held securities whose non-call period ends within the horizon."""
    return _upcoming(attr_master, positions, "non_call_date", "days_to_call", report_date, horizon_days)


def payment_calendar(attr_master: DataFrame, positions: DataFrame, report_date: dt.date,
                     horizon_days: int = 31) -> DataFrame:
    """Held securities with a next payment date within the horizon."""
    return _upcoming(attr_master, positions, "next_payment_date", "days_to_payment", report_date, horizon_days)


def exposure_summary(positions: DataFrame, dimensions=EXPOSURE_DIMENSIONS) -> DataFrame:
    """Face, value and lines by each dimension's value, per label and overall.

    Each line is expanded once per dimension and a single aggregate with two
    grouping sets produces the label rows and the 'All Portfolios' rows.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]))
    long = positions.select("portfolio_label", "current_face", "market_value", pairs.alias("_p")) \
        .select("portfolio_label", "current_face", "market_value", "_p.dimension", "_p.value")
    agg = (long.groupingSets([["dimension", "portfolio_label", "value"], ["dimension", "value"]],
                             "dimension", "portfolio_label", "value")
           .agg(F.sum("current_face").alias("current_face"),
                _value_sum("market_value").alias("market_value"),
                F.count(F.lit(1)).alias("positions"),
                F.grouping("portfolio_label").alias("_all")))
    label = F.when(F.col("_all") == 1, F.lit(ALL_PORTFOLIOS)).otherwise(F.col("portfolio_label"))
    return agg.select("dimension", label.alias("portfolio_label"), "value",
                      "current_face", "market_value", "positions")


def weighted_averages(positions: DataFrame, measures=WEIGHTED_MEASURES) -> DataFrame:
    """Face-weighted average coupon, spread, life and factor per label and overall."""
    face = F.col("current_face").cast("double")
    aggs = [F.sum("current_face").alias("total_face"), F.grouping("portfolio_label").alias("_all")]
    for m in measures:
        both = F.col(m).isNotNull() & F.col("current_face").isNotNull()
        aggs += [F.sum(F.when(both, F.col(m) * face)).alias(f"_mf_{m}"),
                 F.sum(F.when(both, face)).alias(f"_f_{m}")]
    agg = positions.groupingSets([["portfolio_label"], []], "portfolio_label").agg(*aggs)
    label = F.when(F.col("_all") == 1, F.lit(ALL_PORTFOLIOS)).otherwise(F.col("portfolio_label"))
    return agg.select(label.alias("portfolio_label"), F.col("total_face").cast(MONEY).alias("total_face"),
                      *[F.when(F.col(f"_f_{m}") != 0, F.col(f"_mf_{m}") / F.col(f"_f_{m}")).alias(f"wa_{m}")
                        for m in measures])


def holdings_history(all_positions: DataFrame) -> DataFrame:
    """Face, value, lines and distinct securities per month-end, label and grade."""
    return (all_positions.groupBy("as_of_date", "portfolio_label", "tranche_rating")
            .agg(F.sum("current_face").alias("current_face"),
                 _value_sum("market_value").alias("market_value"),
                 F.count(F.lit(1)).alias("positions"),
                 F.count_distinct("security_id").alias("securities")))


def paydown_speeds(held_lines: DataFrame, paydowns: DataFrame) -> DataFrame:
    """Monthly paydown speed per security: face held at a month-end against
    the paydowns traded in the following month.

    smm (single-month mortality) is the month's paydown face over the face
    held at the previous month-end; cpr annualises it as 1 - (1 - smm)^12.
    Months without a paydown have smm 0; a zero or missing starting face
    gives null speeds, and paydowns above the starting face (bought within the
    month) a null cpr. ``held_lines`` are holdings lines as extracted, so a
    security's face counts once whatever its attribute rows. Both inputs aggregate map-side to one row per
    (security, month) before the join.
    """
    held = (held_lines.where(F.col("security_id").isNotNull())
            .groupBy("security_id", F.trunc(F.add_months(F.col("as_of_date"), 1), "month").alias("month"))
            .agg(F.sum("current_face").alias("face_start")))
    joined = held.join(paydowns.select("security_id", "month", "paydown_face"), ["security_id", "month"], "left")
    paid = F.coalesce(F.col("paydown_face"), zero_money()).cast(MONEY)
    smm = F.when(F.col("face_start") != 0, paid.cast("double") / F.col("face_start").cast("double"))
    return joined.select("security_id", "month", F.col("face_start").cast(MONEY).alias("face_start"),
                         paid.alias("paydown_face"), smm.alias("smm"),
                         F.when(smm <= 1, F.lit(1.0) - F.pow(F.lit(1.0) - smm, F.lit(12.0))).alias("cpr"))
