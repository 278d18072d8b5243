"""Structured Streaming jobs that keep the report base tables up to date.

Every job reads an input as a file stream, keeps its progress in a
checkpoint location and writes through a sink that is idempotent per
micro-batch, so a restart after a stop neither loses nor repeats rows:

* stateless loads (holdings lines, late-booking alerts) use the file sink,
  whose commit log makes each batch land exactly once;
* payload records land in one partition per batch id; a replayed batch
  rewrites its own partition with the same rows;
* transaction versions land in one folder per batch id; the latest of all, and
  the totals over them, are worked out by the readers.

The ``read_*`` functions turn a job's output folder into the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tranchebook.functions.text import nan_to_null
from tranchebook.operators.transactions import LOG_COLUMNS, classify_type, late_bookings, live
from tranchebook.plans.maintenance import LOG_SCHEMA, read_versions, write_update
from tranchebook.sources import payloads as P
from tranchebook.sources.tables import PortfolioScope, table_path

BATCH_COLUMN = "batch_id"


def file_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (one file or a folder of files) as a stream.

    The schema is taken from the files present now; new files with the same
    columns are picked up as they arrive.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        # A stream reads folders: take the file's folder and nothing else in it.
        path, reader = str(place.getParent()), reader.option("pathGlobFilter", place.getName())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _batch_writer(path: str, transform):
    """foreachBatch function writing ``transform(batch)`` as the batch's own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch).withColumn(BATCH_COLUMN, F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(path))
    return write


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).drop(BATCH_COLUMN)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# --- current transaction state -------------------------------------------

def _start_versions(log_stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_update(batch, table_dir, batch_id)

    return _start(log_stream.writeStream.foreachBatch(write), checkpoint, available_now)


def start_current_transactions(log_stream: DataFrame, table_dir: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the latest version of every transaction from the log stream.

    Each batch adds the latest versions that it brought; nothing written
    before is read or changed, and the stream itself holds no state. Batches are
    numbered by the checkpoint, so a new checkpoint needs a new ``table_dir``.
    """
    return _start_versions(log_stream.select(*LOG_COLUMNS), table_dir, checkpoint, available_now)


def read_current_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current state: per txn_num its latest version, cancelled ones removed."""
    return live(read_versions(spark, table_dir, LOG_SCHEMA))


# --- saved feed responses -------------------------------------------------

def start_payload_records(payload_stream: DataFrame, endpoint: str, records_dir: str, quarantine_dir: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Flatten usable responses of one endpoint and quarantine unusable ones."""
    flatten = P.scan_position_payloads if endpoint == P.POSITIONS else P.scan_txn_payloads
    write_records = _batch_writer(records_dir, flatten)
    write_quarantine = _batch_writer(quarantine_dir, P.payload_quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        mine = batch.where(F.col("endpoint") == endpoint).persist()
        try:
            write_records(mine, batch_id)
            write_quarantine(mine, batch_id)
        finally:
            mine.unpersist()

    return _start(payload_stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a per-batch writer has committed under ``path``."""
    return _read_batches(spark, path, schema)


# --- stateless loads ---------------------------------------------------------

def start_holdings_load(holdings_stream: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append holdings lines to a table partitioned by as_of_date.

    Late lines land in their own month-end like any other; NaN in the
    floating columns becomes null.
    """
    cleaned = holdings_stream.withColumns({c: nan_to_null(F.col(c)) for c in ("spread", "factor", "yield_pct")
                                           if c in holdings_stream.columns})
    writer = (cleaned.writeStream.format("parquet").option("path", table_dir)
              .partitionBy("as_of_date").outputMode("append"))
    return _start(writer, checkpoint, available_now)


def start_late_bookings(log_stream: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append a stale-report alert for each late transaction version."""
    writer = (late_bookings(log_stream).writeStream.format("parquet").option("path", table_dir)
              .outputMode("append"))
    return _start(writer, checkpoint, available_now)


# --- running activity per security -------------------------------------------

ACTIVITY_LOG = ("txn_num bigint, portfolio_code string, security_id string, tran_type string, "
                "quantity decimal(20,4), is_canceled boolean, last_update_ts timestamp")
FACES = {"paydown_face": ("Paydown", -1), "sale_face": ("SELL", 1), "purchase_face": ("BUY", 1)}


def start_security_activity(log_stream: DataFrame, scope: PortfolioScope, table_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep what is needed of the log for paydown, sale and purchase face per security.

    Each batch adds the latest versions that it brought, with the few columns
    that count. Portfolios outside the scope become null, but their versions
    stay: a transaction can leave the scope.
    """
    code = F.col("portfolio_code")
    columns = [F.when(scope.in_scope(code), code).alias(c) if c == "portfolio_code" else F.col(c)
               for c in (column.split()[0] for column in ACTIVITY_LOG.split(", "))]
    return _start_versions(log_stream.select(*columns), table_dir, checkpoint, available_now)


def read_security_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Totals of the securities that have a current transaction in scope."""
    current = live(read_versions(spark, table_dir, ACTIVITY_LOG)).where("portfolio_code is not null and security_id is not null")
    kind = classify_type(F.col("tran_type"))
    return current.groupBy("security_id").agg(*[
        F.coalesce(F.sum(F.when(kind == code, F.col("quantity") * sign)), F.lit(0)).cast("decimal(30,4)").alias(name)
        for name, (code, sign) in FACES.items()])
