"""Report sections: paydowns, sales, purchases and holdings by grade.

Section rows are grouped at their own grain, while the face measures are per
security over the whole selection; so each section joins a per-security
measure table instead of summing inside its own grouping. A measure must not
be summed across a section's rows: two rows of one security show the same
security total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.config import ALL_PORTFOLIOS, GRADES, SECTION_TITLES, ReportConfig
from tranchebook.functions.dates import issue_date, joined_dates
from tranchebook.operators.master import lookup_join, security_lookup

MONEY = "decimal(30,4)"


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)

REPORT_COLUMNS = (
    ("section", "string"), ("section_order", "int"), ("title", "string"),
    ("is_placeholder", "boolean"), ("manager_name", "string"), ("type", "string"),
    ("security_id", "string"), ("description", "string"), ("settle_dates", "string"),
    ("trade_date", "date"), ("maturity_date", "date"), ("sale_price", "double"),
    ("purchase_price", "double"), ("issuer", "string"), ("tranche_rating", "string"),
    ("market_price", "double"), ("face_value", MONEY), ("coupon", "double"), ("spread", "double"),
    ("factor", "double"), ("issue_date", "date"), ("nrsro_rating", "string"),
    ("nrsro_agency", "string"), ("wal", "string"), ("par_sub", "double"), ("implied_dm", "double"),
    ("next_payment_date", "date"), ("non_call_date", "date"), ("current_face", MONEY),
    ("market_value", MONEY),
)


def in_selection(selection: str) -> Column:
    """Rows counted in a selection: every row for 'All Portfolios', else the label's."""
    if selection == ALL_PORTFOLIOS:
        return F.lit(True)
    return F.col("portfolio_label") == F.lit(selection)


def transaction_measures(report_txns: DataFrame, selection: str = ALL_PORTFOLIOS) -> DataFrame:
    """Per security: minus the Paydown quantity, the SELL quantity and the BUY quantity.

    One aggregate with conditional sums; partial aggregation collapses the
    heavy securities map-side before the shuffle.
    """
    t = report_txns.where(in_selection(selection) & F.col("security_id").isNotNull())
    return (t.groupBy("security_id")
            .agg((-F.sum(F.when(F.col("type") == "Paydown", F.col("quantity")))).alias("paydown_face"),
                 F.sum(F.when(F.col("type") == "SELL", F.col("quantity"))).alias("sale_face"),
                 F.sum(F.when(F.col("type") == "BUY", F.col("quantity"))).alias("purchase_face")))


def _attach_measure(section: DataFrame, measures: DataFrame, measure: str) -> DataFrame:
    m = measures.select("security_id", F.col(measure).alias("_m"))
    joined = section.join(m, "security_id", "left")
    return joined.select(*[c for c in joined.columns if c != "_m"],
                         F.coalesce(F.col("_m"), zero_money()).cast(MONEY).alias("face_value"))


def paydown_groups(report_txns: DataFrame, config: ReportConfig) -> DataFrame:
    """Cash-event groups (type, security, description) with their settle dates."""
    if config.paydown_types is None:
        kept = ~F.col("type").isin("SELL", "BUY")
    else:
        kept = F.col("type").isin(*config.paydown_types)
    rows = report_txns.where(kept & F.col("security_id").isNotNull() & F.col("description").isNotNull())
    return (rows.groupBy("type", "security_id", "description")
            .agg(joined_dates(F.collect_set("settle_date")).alias("settle_dates")))


def paydown_report(report_txns: DataFrame, attr_master: DataFrame, config: ReportConfig,
                   measures: DataFrame | None = None) -> DataFrame:
    """Paydown, call and other cash events with issuer, grade and paydown face."""
    measures = measures if measures is not None else transaction_measures(report_txns, config.selection)
    groups = paydown_groups(report_txns, config)
    lookup = security_lookup(attr_master, ["issuer_name", "tranche_rating"], {"issuer_name": "issuer"})
    out = _attach_measure(lookup_join(groups, lookup), measures, "paydown_face")
    return out.select("type", "security_id", "description", "settle_dates", "issuer", "tranche_rating",
                      "face_value")


def _trade_groups(report_txns: DataFrame, side: str, price_name: str) -> DataFrame:
    keys = ["security_id", "description", "trade_date", "maturity_date", "price"]
    cond = F.col("type") == side
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = report_txns.where(cond)
    return (rows.groupBy(*keys[:-1], F.col("price").alias(price_name))
            .agg(joined_dates(F.collect_set("settle_date")).alias("settle_dates")))


def _trade_report(report_txns, attr_master, side, price_name, measure, measures, extra=(),
                  groups: DataFrame | None = None) -> DataFrame:
    groups = groups if groups is not None else _trade_groups(report_txns, side, price_name)
    lookup = security_lookup(attr_master, ["issuer_name", "tranche_rating", "market_price"],
                             {"issuer_name": "issuer"})
    out = _attach_measure(lookup_join(groups, lookup), measures, measure)
    return out.select("security_id", "description", "trade_date", "maturity_date", price_name,
                      "settle_dates", "issuer", "tranche_rating", "market_price", "face_value", *extra)


def one_row_if_empty(df: DataFrame) -> DataFrame:
    """A single-row frame when ``df`` has no rows, else an empty one.

    Decided inside the plan (an anti join against at most one marker row), so
    building the report triggers no action.
    """
    spark = df.sparkSession
    marker = df.select(F.lit(1).alias("_k")).limit(1)
    return spark.range(1).select(F.lit(1).alias("_k")).join(marker, "_k", "left_anti")


def sale_report(report_txns: DataFrame, attr_master: DataFrame, config: ReportConfig,
                measures: DataFrame | None = None) -> DataFrame:
    """Sales by security, description, dates and price with the security's sold face.

    When the preset asks for it, an empty result becomes one placeholder row.
    """
    measures = measures if measures is not None else transaction_measures(report_txns, config.selection)
    groups = _trade_groups(report_txns, "SELL", "sale_price")
    rows = _trade_report(report_txns, attr_master, "SELL", "sale_price", "sale_face", measures,
                         extra=[F.lit(False).alias("is_placeholder")], groups=groups)
    if not config.sale_placeholder:
        return rows
    # The lookups and the measure are left joins, so the groups alone decide emptiness.
    placeholder = one_row_if_empty(groups).select(
        *[F.lit(None).cast(t).alias(n) for n, t in rows.dtypes if n != "is_placeholder"],
        F.lit(True).alias("is_placeholder"))
    return rows.unionByName(placeholder)


def purchase_report(report_txns: DataFrame, attr_master: DataFrame, config: ReportConfig,
                    measures: DataFrame | None = None) -> DataFrame:
    """Purchases by security, description, dates and price with the bought face."""
    measures = measures if measures is not None else transaction_measures(report_txns, config.selection)
    return _trade_report(report_txns, attr_master, "BUY", "purchase_price", "purchase_face", measures)


HOLDING_LOOKUP = ("tranche_rating", "issue_date", "market_price", "nrsro_rating", "nrsro_agency", "wal",
                  "par_sub", "implied_dm", "next_payment_date", "non_call_date")
HOLDINGS_SECTION_COLUMNS = (
    "section", "security_id", "issuer", "coupon", "description", "maturity_date", "spread", "factor",
    "tranche_rating", "issue_date", "market_price", "nrsro_rating", "nrsro_agency", "wal", "par_sub",
    "implied_dm", "next_payment_date", "non_call_date", "current_face", "market_value", "is_placeholder",
)


def holdings_by_tranche(positions: DataFrame, attr_master: DataFrame, selection: str = ALL_PORTFOLIOS,
                        dates: DataFrame | None = None) -> DataFrame:
    """Distinct held securities with attributes and summed face and value, one
    section per grade; a grade without rows gets one placeholder row.

    Given a frame of report ``dates`` (column as_of_date), the sections are
    built for all of them at once, keyed by date; every date gets its
    placeholders, even one with no position.
    """
    date_key = ["as_of_date"] if dates is not None else []
    detail = (positions.select(*date_key, "security_id", F.col("issuer_name").alias("issuer"),
                               F.col("coupon_rate").alias("coupon"), "description", "maturity_date",
                               "spread", "factor")
              .distinct())
    lookup = security_lookup(attr_master, HOLDING_LOOKUP)
    graded = lookup_join(detail, lookup).where(F.col("tranche_rating").isNotNull())
    rows = graded
    p = positions.where(in_selection(selection) & F.col("security_id").isNotNull())
    sums = (p.groupBy(*date_key, "security_id")
            .agg(F.sum("current_face").alias("_cf"), F.sum("market_value").alias("_mv")))
    derived = {
        "section": F.col("tranche_rating"),
        "issue_date": issue_date(F.col("issue_date")),
        "par_sub": F.col("par_sub") / F.lit(100),
        "current_face": F.coalesce(F.col("_cf"), zero_money()).cast(MONEY),
        "market_value": F.coalesce(F.col("_mv"), zero_money()).cast(MONEY),
        "is_placeholder": F.lit(False),
    }
    rows = (rows.join(sums, [*date_key, "security_id"], "left")
            .select(*date_key, *[derived[c].alias(c) if c in derived else F.col(c)
                                 for c in HOLDINGS_SECTION_COLUMNS]))
    present = graded.select(*date_key, F.col("tranche_rating").alias("section")).distinct()
    return rows.unionByName(_grade_placeholders(positions, rows, present, dates))


def _grade_placeholders(positions: DataFrame, rows: DataFrame, present: DataFrame,
                        dates: DataFrame | None) -> DataFrame:
    """One placeholder row per grade (and date) absent from ``present``; the
    grades present are known before face and value are summed."""
    grades = F.explode(F.array(*[F.lit(g) for g in GRADES])).alias("section")
    if dates is not None:
        date_key = ["as_of_date"]
        wanted = dates.select("as_of_date").distinct().select("as_of_date", grades)
    else:
        date_key = []
        wanted = positions.sparkSession.range(1).select(grades)
    missing = wanted.join(present, [*date_key, "section"], "left_anti")
    types = dict(rows.dtypes)
    return missing.selectExpr(
        *[f"`{k}`" for k in date_key],
        *["`section`" if n == "section" else
          "true AS `is_placeholder`" if n == "is_placeholder" else f"CAST(NULL AS {types[n]}) AS `{n}`"
          for n in HOLDINGS_SECTION_COLUMNS])


def _sql_text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stack_sections(sections: dict[str, DataFrame], extra_keys=()) -> DataFrame:
    """Stack named sections into one report frame with section, order and title.

    Each section keeps its column names; columns a section lacks are null.
    Holdings sections carry their grade in ``section`` already. Every
    section is projected onto the full report layout (one SQL expression per
    column) and the projections are unioned by position.
    """
    order_cases = " ".join(f"WHEN {_sql_text(n)} THEN {i + 1}" for i, (n, _) in enumerate(SECTION_TITLES))
    title_cases = " ".join(f"WHEN {_sql_text(n)} THEN {_sql_text(t)}" for n, t in SECTION_TITLES if t is not None)
    parts = []
    for name, df in sections.items():
        present = set(df.columns)
        section = "`section`" if "section" in present else _sql_text(name)
        derived = {
            "section": section,
            "section_order": f"CASE {section} {order_cases} END",
            "title": f"CASE {section} {title_cases} END",
            "is_placeholder": "`is_placeholder`" if "is_placeholder" in present else "false",
        }
        exprs = [f"`{k}`" for k in extra_keys]
        for n, t in REPORT_COLUMNS:
            value = derived.get(n) or (f"`{n}`" if n in present else "NULL")
            exprs.append(f"CAST({value} AS {t}) AS `{n}`")
        parts.append(df.selectExpr(*exprs))
    stacked = parts[0]
    for df in parts[1:]:
        stacked = stacked.union(df)
    return stacked


# Measures that a section's layout must name.
SECTION_MEASURES = {"manager": (), "paydown": ("face_value",), "sale": ("face_value",), "purchase": ("face_value",),
                    "holdings": ("current_face", "market_value")}


class LayoutError(ValueError):
    """A layout for an unknown section, or one that lacks a measure of its section."""


def conform_to_layout(section: DataFrame, layout, measures=()) -> DataFrame:
    """Align a section to a declared column layout, by name.

    The result has exactly the layout's columns in its order, and one row for
    each row of the section. Columns that the section lacks are null texts,
    for readers to fill in. A measure that the layout does not name is an
    error, since its values would silently disappear from the output.
    """
    layout = list(layout)
    unknown = [m for m in measures if m not in layout]
    if unknown:
        raise LayoutError(f"measure column(s) not in the layout: {', '.join(unknown)}")
    return section.select(*[F.col(c) if c in section.columns else F.lit(None).cast("string").alias(c) for c in layout])
