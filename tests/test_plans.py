"""Physical plans: filters reach the scan, scans read only what they use,
and the report runs without Python evaluation."""

import re

import pytest

from tranchebook import jobs


def formatted(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + \
        df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_report_date_and_codes_reach_the_holdings_scan(spark, base):
    plan = formatted(jobs.report_positions(spark, base))
    scans = [line for line in plan.split("\n") if "holdings.parquet" in line]
    assert scans
    assert all("EqualTo(as_of_date,2025-12-31)" in s and "In(portfolio_code" in s for s in scans
               if "PushedFilters" in s)


def test_scans_read_only_used_columns(spark, base):
    plan = formatted(jobs.maturity_ladder(spark, base))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    holdings = [s for s in schemas if "current_face" in s]
    assert holdings and all("original_cost" not in s and "loaded_at" not in s for s in holdings)


@pytest.mark.parametrize("name", ["portfolio_report_core", "portfolio_totals", "exposure_summary"])
def test_no_python_evaluation_in_report_plans(spark, base, name):
    plan = formatted(getattr(jobs, name)(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_top_positions_limit_each_partition_before_the_shuffle(spark, base):
    plan = formatted(jobs.top_positions(spark, base))
    assert plan.count("WindowGroupLimit") >= 2


def test_current_state_aggregates_map_side(spark, base):
    plan = formatted(jobs.current_transactions(spark, base))
    assert "partial_max" in plan


@pytest.mark.parametrize("name, unused", [
    ("security_master", ("quantity", "description", "price")), ("portfolio_totals", ("description", "price")),
    ("trade_proceeds", ("description", "price")), ("security_paydowns", ("description", "cost_proceeds"))])
def test_the_log_is_collapsed_with_needed_columns_only(spark, base, name, unused):
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", formatted(getattr(jobs, name)(spark, base)))
    logs = [s for s in scans if "is_canceled" in s]
    assert logs and not any(f"{column}#" in s for s in logs for column in unused)
