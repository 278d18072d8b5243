"""Approximate statistics stay within their stated bounds of the exact values."""

import math

import pytest
from pyspark.sql import functions as F

from tranchebook import jobs
from tranchebook.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_securities_within_five_percent(spark, base):
    est = {(r.as_of_date, r.portfolio_code): r.securities for r in jobs.approx_distinct_securities(spark, base).collect()}
    exact = {(r.as_of_date, r.portfolio_code): r.n for r in read_table(spark, base, "holdings")
             .where(F.col("security_id").isNotNull())
             .groupBy("as_of_date", "portfolio_code").agg(F.count_distinct("security_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_spread_quantiles_lie_between_neighbouring_exact_quantiles(spark, base):
    positions = jobs.report_positions(spark, base).where(F.col("spread").isNotNull())
    groups = {}
    for r in positions.select("tranche_rating", "spread").collect():
        groups.setdefault(r.tranche_rating, []).append(r.spread)
    for r in jobs.approx_spread_quantiles(spark, base).collect():
        values = sorted(groups[r.tranche_rating])
        n = len(values)
        assert r.positions == n

        def exact(q):
            return values[max(0, math.ceil(q * n) - 1)]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact(max(q - 0.01, 0)) <= got <= exact(min(q + 0.01, 1)), (r.tranche_rating, q)


def test_heavy_securities_are_exactly_those_above_one_percent(spark, base):
    log = read_table(spark, base, "security_txns").where(F.col("security_id").isNotNull())
    total = log.count()
    exact = {r.security_id: r.n / total for r in log.groupBy("security_id").agg(F.count("*").alias("n")).collect()}
    got = {r.security_id: r.share for r in jobs.approx_heavy_securities(spark, base).collect()}
    assert {s for s, v in exact.items() if v >= 0.01} <= set(got)
    assert all(exact[s] >= 0.009 and abs(got[s] - exact[s]) <= 0.001 for s in got)
