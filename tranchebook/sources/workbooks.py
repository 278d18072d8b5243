"""Spreadsheet extracts (XLSX) read as tables.

A workbook is an archive of XML files. Python only takes the rows of a sheet,
and the texts that its cells share, out of it; Spark reads their cells, puts
the shared texts in and arranges the values by header. So a file is opened by
one task, and its lines are then spread over all of them.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.functions.text import null_tokens_to_null, numeric_text, strip_space

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ELEMENTS = {"row": re.compile(r"<row\b[^>]*/>|<row\b.*?</row>", re.DOTALL), "si": re.compile(r"<si\b[^>]*/>|<si\b.*?</si>", re.DOTALL)}
_TEXT = "t string, r array<struct<t: string>>"
_XML = {"ignoreSurroundingSpaces": "false"}
BATCH_ROWS = 10_000

HOLDINGS_SHEET = "Holding File"
# Header, column and type of what is read from each extract.
HOLDINGS_COLUMNS = (
    ("Portfolio Code", "portfolio_code", "string"), ("CUSIP", "security_id", "string"),
    ("Current Face", "current_face", "decimal(20,4)"), ("BASEMarket Value", "market_value", "decimal(20,4)"),
    ("BASEOriginal Cost", "original_cost", "decimal(20,4)"), ("Issuer Name", "issuer_name", "string"),
    ("Coupon Rate", "coupon_rate", "number"), ("Security Description", "description", "string"),
    ("Maturity Date", "maturity_date", "date"), ("Spread", "spread", "double"), ("Factor", "factor", "double"),
    ("Yield", "yield_pct", "double"), ("Investment Type", "investment_type", "string"),
)
TRANSACTIONS_SHEET = "Security Transactions"
TRANSACTIONS_COLUMNS = (
    ("Portfolio", "portfolio_code", "string"), ("Security ID", "security_id", "string"), ("Tran Type", "tran_type", "string"),
    ("Security Description", "description", "string"), ("Coupon Rate", "coupon_rate", "double"),
    ("Trade Date", "trade_date", "date"), ("Settle Date", "settle_date", "date"), ("Maturity Date", "maturity_date", "date"),
    ("Quantity", "quantity", "decimal(20,4)"), ("Price", "price", "double"), ("Cost Proceeds", "cost_proceeds", "decimal(20,4)"),
)


class MissingSheetError(ValueError):
    """A workbook without the sheet that is to be read."""


def _member(book: zipfile.ZipFile, sheet: str | None, name: str) -> str | None:
    """The archive's file with a sheet, or with the shared texts if ``sheet`` is None."""
    if sheet is None:
        return "xl/sharedStrings.xml" if "xl/sharedStrings.xml" in book.namelist() else None
    ids = {s.get("name"): s.get(_ID) for s in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet")}
    if sheet not in ids:
        raise MissingSheetError(f"workbook {name} has no sheet {sheet!r}")
    targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    return posixpath.normpath(posixpath.join("/xl", targets[ids[sheet]])).lstrip("/")


def _elements(files: DataFrame, sheet: str | None) -> DataFrame:
    """The rows of a sheet (or the shared texts) of every file as XML, numbered from 0."""
    wanted = _ELEMENTS["si" if sheet is None else "row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                with zipfile.ZipFile(io.BytesIO(batch.column(2)[i].as_py())) as book:
                    member = _member(book, sheet, batch.column(1)[i].as_py())
                    found = wanted.findall(book.read(member).decode()) if member else []
                for start in range(0, len(found), BATCH_ROWS):
                    part = found[start:start + BATCH_ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([i] * len(part))), pa.array(range(start, start + len(part)), pa.int64()),
                         pa.array(part, pa.string())], ["file", "number", "xml"])

    kind = files.schema["file"].dataType.simpleString()
    return files.select("file", "name", "content").mapInArrow(run, f"file {kind}, number bigint, xml string")


def _text(node: Column) -> Column:
    """A text in one piece, or in several that are formatted apart."""
    return F.coalesce(node["t"], F.array_join(F.transform(node["r"], lambda part: part["t"]), ""))


def read_sheet(files: DataFrame, sheet: str, headers) -> DataFrame:
    """The lines of a sheet of every workbook, with the columns under the given headers as text.

    ``files`` has ``file`` (what identifies a workbook), ``name`` (to name it
    in errors) and ``content``. The sheet's first row holds the headers, in
    any order; white space around them doesn't count. A workbook without the
    sheet or a header stops the job with an error naming it. Returns ``file``,
    ``row_number`` (from 1, the headers' row) and the columns. Cells without a
    value are null, and lines without any value are left out.
    """
    headers = list(headers)
    cell = F.from_xml("xml", f"c array<struct<_r string, _t string, v string, `is` struct<{_TEXT}>>>", _XML)["c"]
    cells = (_elements(files, sheet).select("file", "number", F.explode(cell).alias("c"))
             .select("file", "number", F.regexp_extract("c._r", "^[A-Z]+", 0).alias("letters"), F.col("c._t").alias("kind"),
                     F.when(F.col("c._t") == "inlineStr", _text(F.col("c.is")))
                     .when(F.col("c._t") == "b", F.when(F.col("c.v") == "1", "true").otherwise("false"))
                     .otherwise(F.col("c.v")).alias("value")))
    shares = F.coalesce(F.col("kind") == "s", F.lit(False))
    texts = (_elements(files, None).withColumn("xml", F.from_xml("xml", _TEXT, _XML))
             .select("file", F.col("number").cast("string").alias("value"), _text(F.col("xml")).alias("text")))
    columns = ["file", "number", "letters", "value"]
    cells = (cells.where(~shares).select(*columns)
             .union(cells.where(shares).join(texts, ["file", "value"]).select(*columns[:3], "text"))
             .where("value <> ''"))

    # One row for each workbook: the letters of the columns under the headers.
    names = cells.where("number = 0").select("file", F.struct(strip_space(F.col("value")).alias("name"), "letters").alias("head"))
    heads = (files.select("file", "name").join(names.groupBy("file").agg(F.collect_list("head").alias("heads")), "file", "left")
             .withColumn("missing", F.array_except(F.array(*map(F.lit, headers)), F.coalesce("heads.name", F.array().cast("array<string>"))))
             .withColumn("heads", F.when(F.size("missing") > 0, F.raise_error(F.concat(
                 F.lit("workbook "), "name", F.lit(f", sheet {sheet!r}, lacks column(s): "), F.array_join("missing", ", ")))
                 .cast("array<struct<name: string, letters: string>>")).otherwise(F.col("heads"))))
    letters = F.map_from_entries(F.transform("heads", lambda h: F.struct(h["letters"], h["name"])))
    named = cells.where("number > 0").join(heads.select("file", letters.alias("names")), "file").withColumn(
        "name", F.try_element_at("names", F.col("letters")))
    return (named.groupBy("file", "number").agg(*[F.max(F.when(F.col("name") == h, F.col("value"))).alias(h) for h in headers])
            .select("file", (F.col("number") + 1).alias("row_number"), *[F.col(f"`{h}`") for h in headers]))


def read_workbooks(spark: SparkSession, path: str, sheet: str, columns) -> DataFrame:
    """Rows of ``sheet`` from every workbook under ``path`` (a folder or glob), as text.

    Each row has the path of its file and its row number in the sheet; see :func:`read_sheet`.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    found = read_sheet(files.select(F.col("path").alias("file"), F.col("path").alias("name"), "content"), sheet, columns)
    return found.withColumnRenamed("file", "source_path")


def _loaded(workbooks: DataFrame, extract: str, sheet: str, columns) -> DataFrame:
    files = workbooks.where(F.col("extract") == extract).select(
        F.struct("workbook_id", "as_of_date").alias("file"), F.col("file_name").alias("name"), "content")
    typed_columns = []
    for header, name, kind in columns:
        text = null_tokens_to_null(F.col(f"`{header}`"))
        value = {"string": text, "number": numeric_text(text), "date": serial_date(text)}
        typed_columns.append((value[kind] if kind in value else text.try_cast(kind)).alias(name))
    return read_sheet(files, sheet, [header for header, _, _ in columns]).select("file.*", *typed_columns)


def load_holdings(workbooks: DataFrame) -> DataFrame:
    """Every line of the delivered holdings extracts, with the file's id and month-end."""
    return _loaded(workbooks, "holdings", HOLDINGS_SHEET, HOLDINGS_COLUMNS)


def load_transactions(workbooks: DataFrame) -> DataFrame:
    """Every line of the delivered transaction extracts, with the file's id and month-end."""
    return _loaded(workbooks, "transactions", TRANSACTIONS_SHEET, TRANSACTIONS_COLUMNS)


def serial_date(c: Column) -> Column:
    """A spreadsheet serial day number (days since 1899-12-30) as a date."""
    return F.date_add(F.lit("1899-12-30").cast("date"), F.floor(c.try_cast("double")).cast("int"))


def typed(df: DataFrame, types: dict[str, str], renames: dict[str, str] | None = None) -> DataFrame:
    """Cast text columns to the given types with ``try_cast`` and rename them."""
    renames = renames or {}
    return df.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(renames.get(c, c)) if c in types
                       else F.col(f"`{c}`").alias(renames.get(c, c)) for c in df.columns])
