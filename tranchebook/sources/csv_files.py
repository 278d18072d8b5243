"""Input tables delivered as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tranchebook.sources.tables import ATTRIBUTES_REQUIRED, REQUESTS_REQUIRED, normalize_headers, require_columns

# Fields may be quoted, with a quote inside doubled; they may hold line breaks, so a file is read in one
# piece, and large deliveries come in several files. A record with missing or additional fields stops the job.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def read_csv(spark: SparkSession, path: str, required, table: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as text columns.

    Columns are known by their header, whatever their order; an empty field
    is null. A required header that is missing stops the job with an error
    naming it, and so does a file whose header differs from the first one's.
    """
    reader = spark.read.options(**READ_OPTIONS)
    schema = reader.csv(path).schema
    df = reader.schema(schema).option("enforceSchema", "false").csv(path)
    return require_columns(normalize_headers(df), required, f"{table} ({path})")


def read_attributes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The attribute file as delivered, all columns as text."""
    return read_csv(spark, path, ATTRIBUTES_REQUIRED, "sec_attributes").select(*ATTRIBUTES_REQUIRED)


def read_requests_csv(spark: SparkSession, path: str) -> DataFrame:
    """The request list as delivered, with its own pass-through columns as text."""
    return read_csv(spark, path, REQUESTS_REQUIRED, "data_requests")
