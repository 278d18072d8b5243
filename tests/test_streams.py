"""Streams end in the same table as the batch jobs, across batches and restarts."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tranchebook import jobs
from tranchebook.operators.measures import portfolio_totals
from tranchebook.sources.tables import PortfolioScope, load_scope, read_table
from tranchebook.streaming import pipelines as SP

from .compare import spark_rows


def same(a, b):
    cols = a.columns
    assert cols == b.columns
    assert spark_rows(a, cols) == spark_rows(b, cols)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("stream, batch", [
    ("stream_current_transactions", "current_transactions"),
    ("stream_position_records", "scan_position_payloads"),
    ("stream_txn_records", "scan_txn_payloads"),
    ("stream_late_bookings", "late_bookings"),
])
def test_stream_equals_batch(spark, odd, stream, batch):
    same(getattr(jobs, stream)(spark, odd), getattr(jobs, batch)(spark, odd))


def test_holdings_load_keeps_every_line(spark, odd):
    loaded = jobs.stream_holdings_load(spark, odd)
    raw = read_table(spark, odd, "holdings")
    assert loaded.count() == raw.count()
    assert loaded.where(F.isnan("spread")).count() == 0


def test_security_activity_equals_all_portfolio_totals(spark, odd):
    streamed = jobs.stream_security_activity(spark, odd)
    totals = (jobs.portfolio_totals(spark, odd)
              .where(F.col("selection") == "All Portfolios"))
    r = jobs._report(spark, odd)
    in_txns = r.transactions.select("security_id").where(F.col("security_id").isNotNull()).distinct()
    expected = (portfolio_totals(r.positions, r.transactions).where(F.col("selection") == "All Portfolios")
                .join(in_txns, "security_id", "left_semi")
                .select("security_id", "paydown_face", "sale_face", "purchase_face"))
    assert totals.count() > 0
    same(streamed, expected)


def test_restart_over_arriving_files_neither_loses_nor_repeats(spark, odd):
    source = tempfile.mkdtemp(prefix="stream-src-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    log = read_table(spark, odd, "security_txns")
    first, second = log.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(f"{source}/security_txns.parquet")
    q = SP.start_current_transactions(SP.file_stream(spark, source, "security_txns", 1),
                                      f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    second.repartition(3).write.mode("append").parquet(f"{source}/security_txns.parquet")
    q = SP.start_current_transactions(SP.file_stream(spark, source, "security_txns", 1),
                                      f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    q = SP.start_current_transactions(SP.file_stream(spark, source, "security_txns", 1),
                                      f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    same(SP.read_current_transactions(spark, f"{run}/table"), jobs.current_transactions(spark, odd))


def made_up_version(txn, hour, code, security, kind, quantity, canceled=False):
    return (txn, code, security, kind, None if quantity is None else Decimal(quantity), canceled,
            dt.datetime(2025, 1, 1, hour))


def test_running_activity_follows_revisions_and_repeated_batches(spark):
    """Versions made up for the test; the expected totals are worked out by hand."""
    source, run = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-run-")
    scope = PortfolioScope("test", (("IN", "Fund"),))
    batches = [
        [made_up_version(1, 1, "IN", "A", "BUY", 100), made_up_version(2, 1, "IN", "A", "SELL", 30),
         made_up_version(3, 5, "IN", "B", "BUY", 7), made_up_version(4, 1, "OUT", "C", "BUY", 9)],
        # 1 moves to another security, 2 is cancelled, an old version of 3 comes late, 4 enters the scope.
        [made_up_version(1, 2, "IN", "D", "BUY", 60), made_up_version(2, 2, "IN", "A", "SELL", 30, True),
         made_up_version(3, 4, "IN", "B", "BUY", 1000), made_up_version(4, 2, "IN", "C", "SELL", None)],
    ]
    for rows in (*batches, batches[0]):
        spark.createDataFrame(rows, SP.ACTIVITY_LOG).coalesce(1).write.mode("append").parquet(f"{source}/log.parquet")
        SP.start_security_activity(SP.file_stream(spark, source, "log"), scope, f"{run}/table",
                                   f"{run}/checkpoint").awaitTermination()
    found = {row[0]: tuple(map(int, row[1:])) for row in SP.read_security_activity(spark, f"{run}/table").collect()}
    assert found == {"B": (0, 0, 7), "C": (0, 0, 0), "D": (0, 0, 60)}


def test_a_repeated_update_gives_the_same_state(spark, odd):
    from tranchebook.plans.maintenance import write_update
    log = read_table(spark, odd, "security_txns")
    path = tempfile.mkdtemp(prefix="state-")
    for number, rows in enumerate([log.where("txn_num % 2 = 0"), log, log]):
        write_update(rows, path, min(number, 1))
    same(SP.read_current_transactions(spark, path), jobs.current_transactions(spark, odd))


def test_activity_scope_is_exact(spark, odd):
    scope = load_scope(read_table(spark, odd, "portfolio_map"), "core")
    assert all(code == code.strip() for code in scope.codes)


def test_streams_read_their_own_folder_only(spark, odd):
    source = tempfile.mkdtemp(prefix="stream-src-")
    log = read_table(spark, odd, "security_txns")
    log.write.parquet(f"{source}/security_txns.parquet")
    log.write.parquet(f"{source}/security_txns.parquet_old")
    read_table(spark, odd, "holdings").write.partitionBy("as_of_date").parquet(f"{source}/holdings.parquet")
    same(jobs.stream_late_bookings(spark, source), jobs.late_bookings(spark, odd))
    assert jobs.stream_holdings_load(spark, source).count() == read_table(spark, odd, "holdings").count()


def test_an_empty_log_gives_an_empty_table(spark, odd):
    source = tempfile.mkdtemp(prefix="stream-src-")
    read_table(spark, odd, "security_txns").limit(0).write.parquet(f"{source}/security_txns.parquet")
    assert jobs.stream_current_transactions(spark, source).collect() == []
