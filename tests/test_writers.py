"""Published outputs: partitioned report tables, reruns, CSV and backfills."""

import csv
import datetime as dt
import os
import tempfile
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from tranchebook import jobs
from tranchebook.plans.backfill import run_backfill, written_dates
from tranchebook.plans.enrichment import run_enrich_requests
from tranchebook.plans.report import run_report
from tranchebook.sources.tables import MissingColumnError, read_table

D = dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_report_writes_base_tables_and_sections_by_date(spark, small):
    out = tempfile.mkdtemp(prefix="report-")
    run_report(spark, "portfolio_report_core", D, small, out)
    for table in ("security_master", "report_positions", "report_transactions"):
        dates = {r.as_of_date for r in spark.read.parquet(f"{out}/core/{table}").select("as_of_date").distinct().collect()}
        assert dates == {D}
    sections = spark.read.parquet(f"{out}/core/report_sections")
    assert {r.section for r in sections.select("section").distinct().collect()} >= {"manager", "paydown", "NR"}
    assert sections.count() == jobs.portfolio_report_core(spark, small).count()


def test_rerun_replaces_only_its_date(spark, small):
    out = tempfile.mkdtemp(prefix="report-")
    run_report(spark, "core", dt.date(2025, 11, 30), small, out)
    run_report(spark, "core", D, small, out)
    before = spark.read.parquet(f"{out}/core/report_positions").groupBy("as_of_date").count().collect()
    run_report(spark, "core", D, small, out)
    after = spark.read.parquet(f"{out}/core/report_positions").groupBy("as_of_date").count().collect()
    assert sorted(before) == sorted(after)
    assert len(after) == 2


def test_missing_required_column_is_named(spark, small):
    holdings = read_table(spark, small, "holdings").drop("factor")
    out = tempfile.mkdtemp(prefix="inputs-")
    holdings.write.parquet(f"{out}/holdings.parquet")
    for t in ("security_txns", "sec_attributes", "portfolio_map"):
        read_table(spark, small, t).write.parquet(f"{out}/{t}.parquet")
    with pytest.raises(MissingColumnError, match="factor"):
        run_report(spark, "core", D, out, tempfile.mkdtemp(prefix="report-"))


def test_enriched_requests_csv_round_trip(spark, small):
    out = tempfile.mkdtemp(prefix="enrich-")
    path = run_enrich_requests(spark, D, small, out)
    assert os.path.basename(path) == "enriched_requests_20251231.csv"
    assert [f for f in sorted(os.listdir(out)) if not f.startswith(".")] == ["enriched_requests_20251231.csv"]
    with open(path, newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    expected = jobs.enrich_requests(spark, small)
    assert rows[0] == expected.columns
    assert len(rows) - 1 == expected.count()
    ids = sorted(r[0] for r in rows[1:])
    assert ids == sorted("" if r.security_id is None else r.security_id
                         for r in expected.select("security_id").collect())


def test_backfill_resumes_and_rebuilds_one_date(spark, small):
    out = tempfile.mkdtemp(prefix="backfill-")
    holdings = read_table(spark, small, "holdings")
    all_dates = sorted(r.as_of_date for r in holdings.select("as_of_date").distinct().collect())
    built = run_backfill(spark, "positions", small, out, batch_size=4)
    assert built == all_dates
    assert run_backfill(spark, "positions", small, out) == []
    assert written_dates(spark, f"{out}/core/report_positions") == set(all_dates)
    table = spark.read.parquet(f"{out}/core/report_positions")
    before = table.groupBy("as_of_date").count().collect()
    run_backfill(spark, "positions", small, out, rebuild=[D])
    after = spark.read.parquet(f"{out}/core/report_positions").groupBy("as_of_date").count().collect()
    assert sorted(before) == sorted(after)
    assert spark.read.parquet(f"{out}/core/report_positions").count() == jobs.backfill_positions(spark, small).count()


def test_backfilled_report_equals_the_report_of_each_date(spark, small):
    history = jobs.backfill_reports(spark, small)
    for day in (D, dt.date(2025, 6, 30)):
        one = jobs.portfolio_report_core(spark, small, day)
        got = history.where(F.col("as_of_date") == F.lit(day)).drop("as_of_date")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, one.collect()), key=repr)


def test_current_state_snapshots_are_idempotent(spark, small):
    from tranchebook.plans.maintenance import read_current_state, run_current_state
    state = tempfile.mkdtemp(prefix="state-")
    assert run_current_state(spark, small, state) == 1
    assert run_current_state(spark, small, state) == 2
    got = read_current_state(spark, state)
    expected = jobs.current_transactions(spark, small)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_a_selection_is_published_beside_the_full_report(spark, small):
    from tranchebook.sources.tables import load_scope
    label = load_scope(read_table(spark, small, "portfolio_map"), "core").label_names[0]
    out = tempfile.mkdtemp(prefix="report-")
    with pytest.raises(ValueError, match="no portfolio label"):
        run_report(spark, "core", D, small, out, selection="Nobody's fund")
    run_report(spark, "core", D, small, out, selection=label)
    got = spark.read.parquet(f"{out}/core-{quote(label, safe='')}/report_sections").where("section = 'purchase'")
    expected = jobs._report(spark, small, D, "core", label).section("purchase")
    assert got.count() == expected.count()
    assert not os.path.exists(f"{out}/core")


def test_validation_splits_rows_into_quarantine_and_clean(spark, small):
    from tranchebook.plans.maintenance import run_validation
    out = tempfile.mkdtemp(prefix="checks-")
    run_validation(spark, "holdings", small, out)
    bad = spark.read.parquet(f"{out}/quarantine/holdings")
    good = spark.read.parquet(f"{out}/clean/holdings")
    raw = read_table(spark, small, "holdings")
    assert bad.count() + good.count() == raw.count()
    assert good.columns == raw.columns
    assert bad.count() == jobs.validate_holdings(spark, small).count()


def test_report_from_a_maintained_state_matches(spark, small):
    from tranchebook.plans.maintenance import run_current_state
    state = tempfile.mkdtemp(prefix="state-")
    run_current_state(spark, small, state)
    a, b = tempfile.mkdtemp(prefix="report-"), tempfile.mkdtemp(prefix="report-")
    run_report(spark, "core", D, small, a)
    run_report(spark, "core", D, small, b, current_state_dir=state)
    for t in ("report_transactions", "report_sections"):
        x = sorted(map(repr, spark.read.parquet(f"{a}/core/{t}").collect()))
        y = sorted(map(repr, spark.read.parquet(f"{b}/core/{t}").collect()))
        assert x == y, t


def test_command_line_publishes_a_report(spark, small):
    from tranchebook.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["report", "core", "2025-12-31", "--input", small, "--output", out]) == 0
    assert spark.read.parquet(f"{out}/core/report_sections").count() == jobs.portfolio_report_core(spark, small).count()


def test_command_line_validates_a_table(spark, small):
    from tranchebook.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["validate", "security_txns", "--input", small, "--output", out]) == 0
    bad = spark.read.parquet(f"{out}/quarantine/security_txns").count()
    good = spark.read.parquet(f"{out}/clean/security_txns").count()
    assert bad + good == read_table(spark, small, "security_txns").count()


def test_single_csv_keeps_quotes_spaces_and_empty_text(spark):
    from tranchebook.sources.sinks import write_single_csv
    # Made-up request rows with awkward text.
    rows = [("0001", 'say "hi"', "  padded  "), ("0002", "a,b", ""), ("0003", "line\nbreak", None),
            (None, "Ünïcode", "x")]
    df = spark.createDataFrame(rows, "security_id string, request_note string, desk string").repartition(3)
    out = tempfile.mkdtemp(prefix="csv-")
    path = write_single_csv(df, f"{out}/requests.csv")
    with open(path, newline="", encoding="utf-8") as f:
        text = f.read()
    got = list(csv.reader(text.splitlines(keepends=True)))
    assert got[0] == ["security_id", "request_note", "desk"]
    assert sorted(got[1:]) == sorted([["0001", 'say "hi"', "  padded  "], ["0002", "a,b", ""],
                                      ["0003", "line\nbreak", ""], ["", "Ünïcode", "x"]])
    assert ',""\n' in text.replace("\r\n", "\n")


def copied_inputs(spark, small, **changed):
    """The small tables in a new folder, some of them changed for the test."""
    out = tempfile.mkdtemp(prefix="inputs-")
    for t in ("holdings", "security_txns", "sec_attributes", "portfolio_map"):
        df = read_table(spark, small, t)
        changed.get(t, lambda x: x)(df).write.parquet(f"{out}/{t}.parquet")
    return out


def test_rerun_removes_sections_that_became_empty_and_presets_stay_apart(spark, small):
    out = tempfile.mkdtemp(prefix="report-")
    run_report(spark, "core", D, small, out)
    run_report(spark, "wide", D, small, out)
    core = f"{out}/core/report_sections"
    assert spark.read.parquet(core).where("section = 'purchase'").count() > 0
    run_report(spark, "core", D, copied_inputs(
        spark, small, security_txns=lambda t: t.where("tran_type is null or tran_type <> 'BUY'")), out)
    assert spark.read.parquet(core).where("section = 'purchase'").count() == 0
    assert spark.read.parquet(f"{out}/wide/report_sections").where("section = 'purchase'").count() > 0
    wide = spark.read.parquet(f"{out}/wide/report_positions")
    assert "vintage" not in wide.columns and wide.count() == jobs.positions_wide(spark, small).count()


def test_half_written_dates_are_built_again_for_each_preset(spark, small):
    inputs = copied_inputs(spark, small, holdings=lambda h: h.where("as_of_date >= '2025-11-30'"))
    out = tempfile.mkdtemp(prefix="backfill-")
    both = [dt.date(2025, 11, 30), D]
    assert run_backfill(spark, "positions", inputs, out) == both
    assert run_backfill(spark, "positions", inputs, out, preset="wide") == both
    # A stop in the middle of a write leaves a date without its completion mark.
    os.rename(f"{out}/core/report_positions/as_of_date={D}/_SUCCESS", f"{out}/moved-mark")
    assert run_backfill(spark, "positions", inputs, out) == [D]


def test_a_map_of_many_portfolios(spark, small):
    extra = spark.range(10_001).selectExpr("'core' preset", "concat('MADE-UP-', id) portfolio_code", "'X' portfolio_label")
    inputs = copied_inputs(spark, small, portfolio_map=lambda m: m.unionByName(extra))
    assert jobs.report_transactions(spark, inputs).count() == jobs.report_transactions(spark, small).count()
    assert jobs.validate_holdings(spark, inputs).count() == jobs.validate_holdings(spark, small).count()
