"""Entry point that publishes the feed-enriched request list as one CSV file."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tranchebook.config import as_date
from tranchebook.operators.feed import enrich_requests
from tranchebook.sources.csv_files import read_requests_csv
from tranchebook.sources.feed_files import positions_from_json
from tranchebook.sources.sinks import enriched_requests_path, write_single_csv
from tranchebook.sources.tables import read_position_feed, read_requests


def run_enrich_requests(spark: SparkSession, report_date, input_dir: str, output_dir: str,
                        requests_csv: str | None = None, responses: str | None = None) -> str:
    """Enrich every request row from the feed of the report date and write
    ``enriched_requests_<yyyyMMdd>.csv`` under ``output_dir``; returns its path.

    The request list can be a CSV file, ``requests_csv``, and the feed a
    folder of response files, ``responses``, instead of the input tables.
    """
    report_date = as_date(report_date)
    requests = read_requests_csv(spark, requests_csv) if requests_csv else read_requests(spark, input_dir)
    feed = positions_from_json(spark, responses) if responses else read_position_feed(spark, input_dir)
    enriched = enrich_requests(requests, feed, report_date)
    return write_single_csv(enriched, enriched_requests_path(output_dir, report_date))
