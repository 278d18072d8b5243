"""Feed responses kept as a folder of JSON files.

A file holds the body of one response and is named for its request:
``<to>_<anything>.json``, or ``<from>_<to>_<anything>.json`` where the
request covers several days; both are dates such as ``2025-12-31``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.sources import payloads as P

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
FILE_NAME = f"^(?:({_DATE})_)?({_DATE})_.*$"


class EmptyFileError(ValueError):
    """A response file without any contents."""


def _reject_empty_files(spark: SparkSession, folder: str) -> None:
    """Spark passes over files without contents, so they are looked for first."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    empty = [f.getPath().getName() for f in files if f.isFile() and not f.getLen() and f.getPath().getName().endswith(".json")]
    if empty:
        raise EmptyFileError(f"feed response without contents: {', '.join(sorted(empty))}")


def read_responses(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """The response files of a folder as saved responses of an endpoint, one row per file.

    A file that isn't one JSON object with a list under the endpoint's key,
    or whose name has no date, stops the job with an error naming the file.
    """
    _reject_empty_files(spark, folder)
    files = (spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"), F.lit(endpoint).alias("endpoint"),
                     F.lit(200).alias("http_status"), F.regexp_replace("value", "^\\x{FEFF}", "").alias("body")))
    dated = files.withColumns({
        name: F.try_to_date(F.regexp_extract("file_name", FILE_NAME, group), "yyyy-MM-dd")
        for name, group in (("request_from", 1), ("request_to", 2))})
    read = P.classify_payloads(dated)
    reason = F.when(F.col("request_to").isNull(), F.lit("no date in its name")).otherwise(F.col("reason"))
    failed = F.raise_error(F.concat(F.lit("unusable feed response "), F.col("file_name"), F.lit(": "), reason))
    return read.withColumn("records", F.when(reason.isNull(), F.col("records")).otherwise(failed.cast("array<string>")))


def positions_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """One row per position record of every response file, with the file's name and date."""
    return P.flatten(read_responses(spark, folder, P.POSITIONS), P.POSITIONS,
                     [F.col("file_name"), F.col("request_to").alias("as_of_date")])


def transactions_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction record of every response file, with the file's name and requested dates."""
    return P.flatten(read_responses(spark, folder, P.TRANSACTIONS), P.TRANSACTIONS,
                     [F.col("file_name"), F.col("request_from"), F.col("request_to")])
