"""CSV deliveries, folders of feed responses and the snapshot table. All contents are made up, the broken ones, too."""

import datetime as dt
import json

import pytest

from tranchebook.operators.feed import api_transactions
from tranchebook.plans.snapshots import refresh_feed_snapshot
from tranchebook.sources.attributes import scan_attributes
from tranchebook.sources.csv_files import read_attributes_csv, read_requests_csv
from tranchebook.sources.feed_files import EmptyFileError, positions_from_json, transactions_from_json
from tranchebook.sources.tables import ATTRIBUTES_REQUIRED, MissingColumnError, PortfolioScope

from .test_payloads import POSITION, SCHEMA, TXN

D = dt.date(2025, 12, 31)
ODD_FIELDS = ['a "quoted" name', "line\nbreak", "carriage\r\nreturn", "lone\rreturn", "back\\slash", "comma, and \\\"", " spaces ",
              "0012", "Lumière", '"', "\\", "'", "#", "tab\t"]


def csv_text(rows, columns):
    def field(x):
        return "" if x is None else '"' + x.replace('"', '""') + '"' if set(x) & set('",\r\n') else x
    return "\n".join(",".join(map(field, row)) for row in [columns, *rows]) + "\n"


def test_attribute_csv_keeps_every_text(spark, tmp_path):
    columns = ["extra", *reversed(ATTRIBUTES_REQUIRED)]
    rows = []
    for i, text in enumerate([*ODD_FIELDS, "N/A", "", None]):
        row = dict.fromkeys(columns) | {"attribute_id": f"{i:03}", "issuer_name": text, "market_price": " 99.5 "}
        rows.append([row[c] for c in columns])
    path = tmp_path / "attributes.csv"
    path.write_bytes(csv_text(rows, [f" {c} " if c == "wal" else c for c in columns]).encode())
    got = scan_attributes(read_attributes_csv(spark, str(path)))
    assert got.columns == list(ATTRIBUTES_REQUIRED)
    assert [(r.attribute_id, r.issuer_name, r.market_price) for r in got.orderBy("attribute_id").collect()] == [
        (f"{i:03}", text, 99.5) for i, text in enumerate([*ODD_FIELDS, None, None, None])]


def test_missing_headers_and_broken_records_stop_the_job(spark, tmp_path):
    path = tmp_path / "requests.csv"
    path.write_text("desk,note\nx,y\n")
    with pytest.raises(MissingColumnError, match="security_id"):
        read_requests_csv(spark, str(path))
    path = tmp_path / "more.csv"
    path.write_text("desk,security_id\nx,1\nx,2,3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_requests_csv(spark, str(path)).collect()
    folder = tmp_path / "parts"
    folder.mkdir()
    (folder / "1.csv").write_text("desk,security_id\nx,1\n")
    (folder / "2.csv").write_text("security_id,desk\n2,y\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_requests_csv(spark, str(folder)).collect()


def test_response_files(spark, tmp_path):
    (tmp_path / "2025-12-31_42.json").write_text(json.dumps({"more": 1, "positions": [POSITION, POSITION]}, indent=2))
    (tmp_path / "2025-11-30_7.json").write_text('{"positions": []}')
    rows = positions_from_json(spark, str(tmp_path)).collect()
    assert [(r.file_name, r.as_of_date, r.securityId, r.wal) for r in rows] == [("2025-12-31_42.json", D, "000123AB4", 3.28)] * 2


def test_transaction_files_feed_the_lookback(spark, tmp_path):
    (tmp_path / "2025-10-31_2025-12-31_8.json").write_text(json.dumps({"basisTransactions": [TXN]}))
    records = transactions_from_json(spark, str(tmp_path))
    assert [(r.request_from, r.request_to, r.txnNum) for r in records.collect()] == [(dt.date(2025, 10, 31), D, 7001)]
    assert api_transactions(records, PortfolioScope("core", (("PF1", "IG"),)), D).count() == 1


def test_only_empty_lists_give_a_typed_empty_table(spark, tmp_path):
    (tmp_path / "2025-11-30_7.json").write_text('{"positions": []}')
    df = positions_from_json(spark, str(tmp_path))
    assert df.collect() == [] and dict(df.dtypes)["currentFace"] == "double"


@pytest.mark.parametrize("name, body", [("2025-12-31_1.json", "{"), ("2025-12-31_2.json", '{"other": []}'), ("2025-12-31_3.json", "null"),
                                        ("undated.json", '{"positions": []}'), ("2025-12-31_4.json", '"{\\"positions\\": []}"')])
def test_unusable_files_stop_the_job(spark, tmp_path, name, body):
    (tmp_path / name).write_text(body)
    with pytest.raises(Exception, match=name):
        positions_from_json(spark, str(tmp_path)).collect()


def test_files_without_contents_stop_the_job(spark, tmp_path):
    (tmp_path / "2025-12-31_1.json").write_text("")
    with pytest.raises(EmptyFileError, match="2025-12-31_1.json"):
        positions_from_json(spark, str(tmp_path))


def positions(*names):
    return json.dumps({"positions": [dict(POSITION, securityId=n) for n in names]})


def payloads(spark, *rows):
    return spark.createDataFrame([(i, "Positions", None, day, dt.datetime(2026, 1, 1, hour), status, body)
                                  for i, day, hour, status, body in rows], SCHEMA)


def test_snapshots_are_replaced_by_date(spark, tmp_path):
    out, other = str(tmp_path), dt.date(2025, 11, 30)

    def state():
        return sorted((str(r.as_of_date), r.securityId) for r in spark.read.parquet(f"{out}/snapshot").collect())

    assert refresh_feed_snapshot(payloads(spark, (1, D, 6, 200, positions("A", "B")), (2, other, 6, 200, positions("C"))), out) == [other, D]
    assert state() == [("2025-11-30", "C"), ("2025-12-31", "A"), ("2025-12-31", "B")]
    # An earlier response that comes late and an unusable one change nothing.
    assert refresh_feed_snapshot(payloads(spark, (3, D, 5, 200, positions("X")), (4, other, 7, 500, "")), out) == []
    assert refresh_feed_snapshot(payloads(spark, (5, D, 7, 200, positions("D"))), out) == [D]
    assert state() == [("2025-11-30", "C"), ("2025-12-31", "D")]
    assert refresh_feed_snapshot(payloads(spark, (6, other, 8, 200, positions())), out) == [other]
    assert state() == [("2025-12-31", "D")]
