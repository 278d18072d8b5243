"""Upkeep of base tables: the current transaction state and input checks.

The current state is kept as updates, plain Parquet folders with the latest
version that each of them brought of every transaction, cancelled or not.
Reading takes the latest of all updates. So an update reads nothing that is
there already, and repeating one, or versions that come twice or late,
changes nothing. Batch runs and streams share this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tranchebook.operators import validation as V
from tranchebook.operators.transactions import LOG_COLUMNS, latest_versions, live
from tranchebook.sources.tables import read_attributes_raw, read_holdings, read_table, read_transactions

LOG_SCHEMA = ("txn_num bigint, portfolio_code string, security_id string, tran_type string, description string, "
              "coupon_rate double, trade_date date, settle_date date, maturity_date date, quantity decimal(20,4), "
              "price double, cost_proceeds decimal(20,4), is_canceled boolean, last_update_ts timestamp")


def updates(spark: SparkSession, path: str) -> list[int]:
    """The numbers of a table's updates, in order."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/update=*")
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place) or []
    return sorted(int(status.getPath().getName().split("=")[1]) for status in found)


def write_update(versions: DataFrame, path: str, number: int) -> None:
    """Add transaction versions to a table as update ``number``, replacing only an earlier try of it."""
    latest_versions(versions).write.mode("overwrite").parquet(f"{path.rstrip('/')}/update={number}")


def read_versions(spark: SparkSession, path: str, schema: str = LOG_SCHEMA) -> DataFrame:
    """The latest version of every transaction among all updates, cancelled or not."""
    if not updates(spark, path):
        return spark.createDataFrame([], schema)
    return latest_versions(spark.read.schema(schema).parquet(path)).select(*[c.split()[0] for c in schema.split(", ")])


def read_current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The transactions whose latest version isn't cancelled; an error where no state was written."""
    if not updates(spark, state_dir):
        raise FileNotFoundError(f"no current transaction state under {state_dir}")
    return live(read_versions(spark, state_dir))


def run_current_state(spark: SparkSession, input_dir: str, state_dir: str) -> int:
    """Add what the transaction log has beyond the current state; returns the number of the update."""
    known = read_versions(spark, state_dir).select("txn_num", "last_update_ts")
    log = latest_versions(read_transactions(spark, input_dir).select(*LOG_COLUMNS))
    number = max(updates(spark, state_dir), default=0) + 1
    write_update(log.join(known, ["txn_num", "last_update_ts"], "left_anti"), state_dir, number)
    return number


def run_validation(spark: SparkSession, table: str, input_dir: str, output_dir: str) -> None:
    """Check one input table; write failing rows with reasons to
    ``<output_dir>/quarantine/<table>`` and passing rows, unchanged, to
    ``<output_dir>/clean/<table>``."""
    out = output_dir.rstrip("/")
    if table == "holdings":
        checked = V.validate_holdings(read_holdings(spark, input_dir),
                                      read_table(spark, input_dir, "portfolio_map"))
    elif table == "security_txns":
        checked = V.validate_transactions(read_transactions(spark, input_dir),
                                          read_table(spark, input_dir, "portfolio_map"))
    elif table == "sec_attributes":
        checked = V.validate_attributes(read_attributes_raw(spark, input_dir))
    else:
        raise ValueError(f"no checks defined for table {table!r}")
    checked.persist()
    try:
        V.failing(checked).write.mode("overwrite").parquet(f"{out}/quarantine/{table}")
        V.passing(checked).write.mode("overwrite").parquet(f"{out}/clean/{table}")
    finally:
        checked.unpersist()
