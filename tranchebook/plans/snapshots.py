"""The position feed kept as one snapshot for each date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.plans.report import write_date
from tranchebook.sources.payloads import latest_fetches, scan_position_payloads

FETCHES = "request_to date, fetched_at timestamp, payload_id bigint"


def _known_fetches(spark: SparkSession, path: str) -> dict[dt.date, tuple]:
    """Which response each date's snapshot was taken from."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return {}
    rows = spark.read.schema(f"{FETCHES}, as_of_date date").parquet(path).collect()
    return {r.as_of_date: (r.fetched_at, r.payload_id) for r in rows}


def refresh_feed_snapshot(payloads: DataFrame, output_dir: str) -> list[dt.date]:
    """Bring the snapshot table up to date with newly saved responses.

    For each date the latest usable response replaces the date's folder of
    ``output_dir/snapshot`` as a whole, unless the snapshot already comes
    from a later one; other dates are left alone. ``output_dir/fetches``
    remembers the response of every date, also of one with an empty list. It
    is written last, so a run that was stopped is simply repeated. Returns
    the replaced dates.
    """
    spark = payloads.sparkSession
    known = _known_fetches(spark, f"{output_dir}/fetches")
    # One row for each date, as in the table of known fetches.
    latest = {r.request_to: r for r in latest_fetches(payloads).collect()}
    replaced = sorted(day for day, r in latest.items() if day not in known or (r.fetched_at, r.payload_id) > known[day])
    for day in replaced:
        records = scan_position_payloads(payloads.where(F.col("payload_id") == latest[day].payload_id))
        write_date(records, f"{output_dir}/snapshot", day)
        write_date(spark.createDataFrame([latest[day]], FETCHES), f"{output_dir}/fetches", day)
    return replaced
