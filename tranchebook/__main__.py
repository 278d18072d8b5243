"""Command-line entry point, for ``spark-submit`` or ``python -m tranchebook``.

    python -m tranchebook report core 2025-12-31 --input IN --output OUT
    python -m tranchebook enrich 2025-12-31 --input IN --output OUT
    python -m tranchebook backfill positions --input IN --output OUT [--preset core]
    python -m tranchebook snapshot --input IN --output OUT
    python -m tranchebook state --input IN --output STATE_DIR
    python -m tranchebook validate holdings --input IN --output OUT

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and checkpoint settings are whatever ``spark-submit`` supplies.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tranchebook.config import as_date
from tranchebook.plans.backfill import run_backfill
from tranchebook.plans.enrichment import run_enrich_requests
from tranchebook.plans.maintenance import run_current_state, run_validation
from tranchebook.plans.report import run_report
from tranchebook.plans.snapshots import refresh_feed_snapshot
from tranchebook.sources.tables import read_payloads


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tranchebook", description="Structured-credit portfolio reports on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="publish the monthly report of one date")
    r.add_argument("report_name", help="core, wide or dated (optionally prefixed with portfolio_report_)")
    r.add_argument("report_date", type=as_date)
    r.add_argument("--state", help="read the maintained current transaction state from this folder")
    r.add_argument("--selection", help="report one portfolio label instead of all portfolios")
    r.add_argument("--every-selection", action="store_true", help="also publish the report of each portfolio label")
    r.add_argument("--workbooks", action="store_true", help="take holdings and transactions from the delivered spreadsheets")
    r.add_argument("--attributes-csv", help="take the security attributes from this CSV file")
    r.add_argument("--layouts", type=json.loads, metavar="JSON",
                   help="also publish sections with these columns, such as {\"holdings\": [\"security_id\", ...]}")
    e = sub.add_parser("enrich", help="publish the feed-enriched request list as one CSV file")
    e.add_argument("report_date", type=as_date)
    e.add_argument("--requests-csv", help="take the request list from this CSV file")
    e.add_argument("--responses", help="take the feed from this folder of JSON response files")
    b = sub.add_parser("backfill", help="build every month-end not yet written")
    b.add_argument("kind", choices=["positions", "reports"])
    b.add_argument("--preset", default="core")
    sub.add_parser("snapshot", help="refresh the position snapshot of each date from the saved feed responses")
    sub.add_parser("state", help="merge the transaction log into the current transaction state")
    v = sub.add_parser("validate", help="split an input table into quarantined and clean rows")
    v.add_argument("table", choices=["holdings", "security_txns", "sec_attributes"])
    for s in (r, e, b, sub.choices["snapshot"], sub.choices["state"], v):
        s.add_argument("--input", required=True, help="folder holding the input tables")
        s.add_argument("--output", required=True, help="folder receiving the outputs")
    return p


def main(argv=None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tranchebook-{args.command}").getOrCreate()
    if args.command == "report":
        run_report(spark, args.report_name, args.report_date, args.input, args.output,
                   current_state_dir=args.state, selection=args.selection, attributes_csv=args.attributes_csv,
                   layouts=args.layouts, every_selection=args.every_selection,
                   from_workbooks=args.workbooks)
    elif args.command == "enrich":
        print(run_enrich_requests(spark, args.report_date, args.input, args.output,
                                  requests_csv=args.requests_csv, responses=args.responses))
    elif args.command == "backfill":
        built = run_backfill(spark, args.kind, args.input, args.output, preset=args.preset)
        print(f"built {len(built)} month-end(s)")
    elif args.command == "snapshot":
        print(f"replaced {len(refresh_feed_snapshot(read_payloads(spark, args.input), args.output))} date(s)")
    elif args.command == "validate":
        run_validation(spark, args.table, args.input, args.output)
    else:
        print(f"wrote update {run_current_state(spark, args.input, args.output)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
