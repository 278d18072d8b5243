"""Reading the input tables and the portfolio scope of a preset."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Columns each input must carry for the reports to run.
HOLDINGS_REQUIRED = (
    "as_of_date", "portfolio_code", "security_id", "current_face", "market_value",
    "original_cost", "issuer_name", "coupon_rate", "description", "maturity_date",
    "spread", "factor",
)
TRANSACTIONS_REQUIRED = (
    "txn_num", "portfolio_code", "security_id", "tran_type", "description", "coupon_rate",
    "trade_date", "settle_date", "maturity_date", "quantity", "price", "cost_proceeds",
    "is_canceled", "last_update_ts",
)
ATTRIBUTES_REQUIRED = (
    "attribute_id", "manager", "issuer_name", "sp_rating", "moody_rating", "fitch_rating",
    "kbra_rating", "dbrs_rating", "wal", "implied_dm", "vintage", "collateral_type",
    "market_price", "issue_date", "par_sub", "next_payment_date", "non_call_date",
)
PORTFOLIO_MAP_REQUIRED = ("preset", "portfolio_code", "portfolio_label")
POSITION_FEED_REQUIRED = (
    "as_of_date", "portfolio", "securityId", "currentFace", "marketValue", "wal",
    "nextPaymentDate", "nextCallDate", "dm", "marketPrice", "portfolioManager", "issueDate",
    "sp", "moody", "fitch", "kbra", "issuerName",
)
REQUESTS_REQUIRED = ("security_id",)
PAYLOADS_REQUIRED = (
    "payload_id", "endpoint", "request_from", "request_to", "fetched_at", "http_status", "body",
)


class MissingColumnError(ValueError):
    """An input table lacks a column the job needs."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names, as extracts often pad headers."""
    stripped = [c.strip() for c in df.columns]
    return df if stripped == df.columns else df.toDF(*stripped)


def require_columns(df: DataFrame, required, table: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"table {table} lacks required column(s): {', '.join(missing)}")
    return df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, required=()) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (file or directory) and check its columns."""
    df = normalize_headers(spark.read.parquet(table_path(base_dir, name)))
    return require_columns(df, required, name)


def read_holdings(spark, base_dir):
    return read_table(spark, base_dir, "holdings", HOLDINGS_REQUIRED)


def read_transactions(spark, base_dir):
    return read_table(spark, base_dir, "security_txns", TRANSACTIONS_REQUIRED)


def read_attributes_raw(spark, base_dir):
    return read_table(spark, base_dir, "sec_attributes", ATTRIBUTES_REQUIRED)


def read_portfolio_map(spark, base_dir):
    return read_table(spark, base_dir, "portfolio_map", PORTFOLIO_MAP_REQUIRED)


def read_position_feed(spark, base_dir):
    return read_table(spark, base_dir, "position_feed", POSITION_FEED_REQUIRED)


def read_requests(spark, base_dir):
    return read_table(spark, base_dir, "data_requests", REQUESTS_REQUIRED)


def read_payloads(spark, base_dir):
    return read_table(spark, base_dir, "feed_payloads", PAYLOADS_REQUIRED)


@dataclass(frozen=True)
class PortfolioScope:
    """The portfolio codes of one preset and the label each reports under."""

    preset: str
    labels: tuple[tuple[str, str], ...]

    @property
    def codes(self) -> list[str]:
        return [code for code, _ in self.labels]

    @property
    def label_names(self) -> list[str]:
        return sorted({label for _, label in self.labels})

    def in_scope(self, code: Column) -> Column:
        """Exact match against the preset's codes (a literal IN list, so the
        filter reaches the Parquet scan)."""
        return code.isin(*self.codes)

    def label(self, code: Column) -> Column:
        labels = F.from_json(F.lit(json.dumps(dict(self.labels))), "map<string,string>")
        return F.try_element_at(labels, code)


def load_scope(portfolio_map: DataFrame, preset: str) -> PortfolioScope:
    """Read one preset of the portfolio map as configuration.

    The map is configuration, one line for each portfolio, not data: its codes
    become literals that Catalyst pushes into every scan.
    """
    rows = (portfolio_map.where(F.col("preset") == preset)
            .select("portfolio_code", "portfolio_label").distinct().collect())
    if not rows:
        raise ValueError(f"preset {preset!r} has no portfolio codes")
    by_code: dict[str, str] = {}
    for r in rows:
        if r.portfolio_code in by_code and by_code[r.portfolio_code] != r.portfolio_label:
            raise ValueError(f"portfolio code {r.portfolio_code!r} has two labels in preset {preset!r}")
        by_code[r.portfolio_code] = r.portfolio_label
    return PortfolioScope(preset, tuple(sorted(by_code.items())))
