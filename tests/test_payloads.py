"""Saved feed responses: quarantine reasons and flattening.

All payloads below are made up for the tests, including the broken ones."""

import datetime as dt
import json

import pytest

from tranchebook.operators.feed import api_transactions

SCHEMA = ("payload_id bigint, endpoint string, request_from date, request_to date, fetched_at timestamp, "
          "http_status int, body string")
D = dt.date(2025, 12, 31)
FETCHED = dt.datetime(2026, 1, 2, 6, 0)

POSITION = {"portfolio": "PF1", "securityId": "000123AB4", "currentFace": 1000.0, "marketValue": 990.5,
            "wal": 3.28, "nextPaymentDate": "2026-01-19T00:00:00", "nextCallDate": None, "dm": 410.0,
            "marketPrice": 99.05, "portfolioManager": "Lumière Advisers", "issueDate": "20210115",
            "sp": " AA ", "moody": None, "fitch": "A", "kbra": None, "issuerName": "Made-up Issuer 2021-1"}
TXN = {"txnNum": 7001, "profitCenterCode": "PF1", "transactionType": "MBS PMT", "securityId": "000123AB4",
       "securityDesc": "MADE-UP NOTE ", "tradeDate": "2025-11-15T00:00:00", "settleDate": "2025-11-17T00:00:00",
       "maturityDate": "2031-06-05T00:00:00", "quantity": -2500.0, "tradePrice": None, "costProceeds": 2500.0,
       "couponRate": 4.25, "isCanceled": False, "lastUpdateDateTime": "2025-11-17T01:02:03",
       "currType": "USD", "custodianAbbr": "CST1", "lotName": "LOT-1"}


def payloads(spark):
    rows = [
        (1, "Positions", None, D, FETCHED, 200, json.dumps({"positions": [POSITION, POSITION]})),
        (2, "Positions", None, D, FETCHED, 500, "<html>Internal Server Error</html>"),
        (3, "Positions", None, D, FETCHED, 200, '{"positions": [{"portfolio": "PF1", "securityId": "0'),
        (4, "Positions", None, D, FETCHED, 200, '{"message": "no data for requested range"}'),
        (5, "Positions", None, D, FETCHED, 200, '{"positions": {"portfolio": "PF1"}}'),
        (6, "Positions", None, D, FETCHED, 200, "[1, 2, 3]"),
        (7, "BasisTransactions", dt.date(2025, 10, 31), D, FETCHED, 200, '{"basisTransactions": []}'),
        (8, "BasisTransactions", dt.date(2025, 10, 31), D, FETCHED, 200,
         json.dumps({"basisTransactions": [TXN, dict(TXN, txnNum=7002, tradeDate="2025-09-30T00:00:00"),
                                           {"txnNum": 7003, "profitCenterCode": "PF2"}]})),
        (9, "BasisTransactions", dt.date(2025, 10, 31), D, FETCHED, 200, '{"positions": []}'),
        (10, "Positions", None, D, FETCHED, 200, '{"positions": []} garbage'),
        (11, "Positions", None, D, FETCHED, 200, '{"positions": []}, {"positions": []}'),
        (12, "Positions", None, D, FETCHED, 200, '{"positions": []}] x'),
        (13, "Positions", None, D, FETCHED, 200, ""),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", ["payload_quarantine", "scan_position_payloads", "scan_txn_payloads",
                                  "api_transactions"])
def test_payload_jobs_match_sql_on_the_largest_set(spark, data_root, name):
    from tranchebook import jobs
    from tranchebook.operators import report_sql

    from .compare import assert_same, duck
    base = f"{data_root}/sf0.1"
    assert_same(getattr(jobs, name)(spark, base), duck(base), getattr(report_sql, name.upper() + "_SQL"))
