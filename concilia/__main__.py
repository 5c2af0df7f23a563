"""Command line for scheduled runs: ``python -m concilia <command> ...``, or
``spark-submit concilia/__main__.py <command> ...`` with the package on the Python path.

Commands:

* ``audit --data-dir D --run-date T [--output-dir O]``: the audit of run date T (daily Monday to Thursday,
  full history on Friday, nothing on other days); prints the run's manifest.
* ``backfill --data-dir D [--output-dir O]``: replays every logged run and writes the audit history.
* ``ingest --data-dir D [--output-dir O]``: types the feed and writes the typed and quarantine tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="concilia", description="Reconcile the daily fund report on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    audit_p = sub.add_parser("audit", help="audit one run date")
    audit_p.add_argument("--run-date", required=True, type=lambda t: dt.date.fromisoformat(t).isoformat())
    for p in (audit_p, sub.add_parser("backfill", help="replay every logged run"),
              sub.add_parser("ingest", help="type and validate the feed")):
        p.add_argument("--data-dir", required=True)
        p.add_argument("--output-dir", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"concilia-{args.command}").getOrCreate()
    if args.command == "audit":
        from concilia.plans.audit import publish_run_outputs

        result = publish_run_outputs(spark, args.data_dir, args.run_date, args.output_dir)
    elif args.command == "backfill":
        from concilia.plans.backfill import audit_backfill

        result = audit_backfill(spark, args.data_dir, args.output_dir).groupBy("modo").count()
    else:
        from concilia.plans.reconcile import feed_ingest

        result = feed_ingest(spark, args.data_dir, args.output_dir).groupBy().count()
    for row in result.collect():
        print("|".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
