"""Workbook extracts read in parallel; the files are generated here with
made-up holdings rows."""

import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from tranchebook.sources.tables import MissingColumnError
from tranchebook import jobs
from tranchebook.operators import report_sql
from tranchebook.sources.workbooks import load_transactions, read_workbooks, serial_date, typed

from .compare import assert_same, duck

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_workbook(path, sheets):
    """sheets: {name: rows}; strings go to the shared table except those
    wrapped as ("inline", text); None leaves the cell out."""
    shared, index = [], {}
    sheet_xml = {}
    for name, rows in sheets.items():
        out = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, value in enumerate(row):
                ref = f"{_col(c)}{r}"
                if value is None:
                    continue
                if isinstance(value, tuple):
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[1])}</t></is></c>')
                elif isinstance(value, str):
                    if value not in index:
                        index[value] = len(shared)
                        shared.append(value)
                    cells.append(f'<c r="{ref}" t="s"><v>{index[value]}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml[name] = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'
    names = list(sheets)
    workbook = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
                + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                      for i in range(len(names))) + "</Relationships>")
    strings = (f'<sst xmlns="{MAIN}">' + "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in shared)
               + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", strings)
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", sheet_xml[n])


HEADER = [" Portfolio Code", "CUSIP ", "Current Face", "BASEMarket Value", "Maturity Date", "Notes"]


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="workbooks-")
    write_workbook(os.path.join(d, "a.xlsx"), {
        "Holdings": [HEADER,
                     ["PF1", "037833100", 1000, 1001.5, 47498, ("inline", "first")],
                     ["PF2", "X2", 500, None, None, None],
                     [None, None, None, None, None, None]],
        "Other": [["x"], ["y"]]})
    write_workbook(os.path.join(d, "b.xlsx"), {
        "Holdings": [HEADER, ["PF3", "X3", 200, -5, 47500, "Ünïcode note"]]})
    return d


def test_rows_of_the_named_sheet_from_every_file(spark, folder):
    df = read_workbooks(spark, folder, "Holdings", ["Portfolio Code", "CUSIP", "Current Face", "BASEMarket Value",
                                                    "Maturity Date", "Notes"])
    rows = sorted((os.path.basename(r.source_path), r.row_number, r["CUSIP"], r["Current Face"],
                   r["BASEMarket Value"], r["Notes"]) for r in df.collect())
    assert rows == [("a.xlsx", 2, "037833100", "1000", "1001.5", "first"),
                    ("a.xlsx", 3, "X2", "500", None, None),
                    ("b.xlsx", 2, "X3", "200", "-5", "Ünïcode note")]


def test_typed_columns_and_serial_dates(spark, folder):
    df = read_workbooks(spark, folder, "Holdings", ["CUSIP", "Current Face", "Maturity Date"])
    out = typed(df, {"Current Face": "decimal(20,4)"}, {"CUSIP": "security_id", "Current Face": "current_face"})
    out = out.withColumn("maturity_date", serial_date(F.col("`Maturity Date`")))
    got = {r.security_id: (str(r.current_face), r.maturity_date and r.maturity_date.isoformat())
           for r in out.collect()}
    assert got == {"037833100": ("1000.0000", "2030-01-15"), "X2": ("500.0000", None),
                   "X3": ("200.0000", "2030-01-17")}


def test_missing_column_names_the_file(spark, folder):
    with pytest.raises(Exception, match="Yield"):
        read_workbooks(spark, folder, "Holdings", ["CUSIP", "Yield"]).collect()
    assert issubclass(MissingColumnError, ValueError)


def test_missing_sheet_names_the_file(spark, folder):
    with pytest.raises(Exception, match="b.xlsx has no sheet 'Other'"):
        read_workbooks(spark, folder, "Other", ["x"]).collect()


def test_delivered_transactions_are_typed(spark, tmp_path):
    header = ["Broker", "Cost Proceeds ", "Price", "Quantity", "Maturity Date", "Settle Date", "Trade Date", "Coupon Rate",
              " Security Description", "Tran Type", "Security ID", "Portfolio"]
    write_workbook(tmp_path / "t.xlsx", {"Notes": [["x"]], "Security Transactions": [
        header, [None, 99.5, 98.25, -10, 47498, 46000, 45999, 4.5, " A & B ", ("inline", "SELL"), "0012", "N/A"],
        ["only a broker"], [None] * 12]})
    df = spark.createDataFrame([(7, "transactions", None, "t.xlsx", bytearray((tmp_path / "t.xlsx").read_bytes()))],
                               "workbook_id bigint, extract string, as_of_date date, file_name string, content binary")
    rows = sorted(load_transactions(df).collect(), key=lambda r: r.security_id or "")
    assert [None if x is None else str(x) for x in rows[1]] == [
        "7", None, None, "0012", "SELL", " A & B ", "4.5", "2025-12-08", "2025-12-09", "2030-01-15", "-10.0000", "98.25", "99.5000"]
    assert len(rows) == 2 and set(rows[0][1:]) == {None}


def test_report_from_workbooks_equals_its_sql(spark, data_root):
    """The report's SQL over the delivered lines, each transaction as its own only version."""
    base = f"{data_root}/sf0.01"
    con = duck(base)
    lines = {"holdings": jobs.load_holdings_workbooks(spark, base), "security_txns": jobs.load_transaction_workbooks(spark, base)}
    for name, df in lines.items():
        delivered = df.where("as_of_date = DATE '2025-12-31'").toArrow()
        extra = "" if name == "holdings" else """, row_number() OVER () AS txn_num, false AS is_canceled,
            TIMESTAMP '2026-01-01' AS last_update_ts"""
        coupon = "REPLACE (CAST(coupon_rate AS VARCHAR) AS coupon_rate)" if name == "holdings" else ""
        con.register(f"delivered_{name}", delivered)
        con.execute(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * {coupon}{extra} FROM delivered_{name}")
    assert_same(jobs.report_from_workbooks(spark, base), con, report_sql.PORTFOLIO_REPORT_CORE_SQL)
