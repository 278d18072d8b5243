"""Properties of the report that hold for any input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tranchebook.config import preset_config
from tranchebook.plans.report import ReportInputs, build_report

D = dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return ReportInputs.from_dir(spark, f"{data_root}/odd")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_report_does_not_depend_on_input_order_or_partitioning(spark, inputs):
    config = preset_config("core")
    base = build_report(inputs, D, config).stacked
    shuffled = ReportInputs(
        holdings=inputs.holdings.repartition(7).orderBy(F.rand(3)),
        transactions=inputs.transactions.repartition(1),
        attributes=inputs.attributes.orderBy(F.rand(5)),
        portfolio_map=inputs.portfolio_map)
    assert _rows(build_report(shuffled, D, config).stacked) == _rows(base)


def test_grade_sections_cover_exactly_the_held_identifiers(spark, inputs):
    r = build_report(inputs, D, preset_config("core"))
    held = {x.security_id for x in r.positions.select("security_id").distinct().collect() if x.security_id}
    graded = {x.security_id for x in r.section("holdings").where(~F.col("is_placeholder"))
              .select("security_id").distinct().collect()}
    assert graded == held


def test_every_grade_section_is_present_once_at_least(spark, inputs):
    r = build_report(inputs, D, preset_config("core"))
    sections = {x.section for x in r.section("holdings").select("section").distinct().collect()}
    assert sections == {"AAA", "AA", "A", "BBB", "BB", "B", "CCC", "NR"}
