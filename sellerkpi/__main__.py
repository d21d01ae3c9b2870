"""Command line: run the daily jobs or SQL over published tables.

    python -m sellerkpi token-snapshot --sources DIR --output DIR --database DB [--as-of DATE]
    python -m sellerkpi user-property  --sources DIR --output DIR --database DB [--as-of DATE]
                                       [--staging DIR]
    python -m sellerkpi sql --database DB "SELECT ..."

``--sources`` is a folder of ``<name>.parquet`` extracts. The Spark session comes from
``spark-submit`` or the environment (``SparkSession.builder.getOrCreate()``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sellerkpi.plans.jobs import run_token_snapshot_job, run_user_property_job
from sellerkpi.sources.catalog import catalog_sql


def build_parser() -> argparse.ArgumentParser:
    """Arguments of the three commands."""
    parser = argparse.ArgumentParser(prog="python -m sellerkpi")
    sub = parser.add_subparsers(dest="command", required=True)
    helps = {
        "token-snapshot": "publish the day's active and inactive token snapshots",
        "user-property": "publish the day's adoption rates and mean keywords",
    }
    for name in ("token-snapshot", "user-property"):
        job = sub.add_parser(name, help=helps[name])
        job.add_argument("--sources", required=True, help="folder of <name>.parquet extracts")
        job.add_argument("--output", required=True, help="folder of the published datasets")
        job.add_argument("--database", required=True, help="catalog database of the tables")
        job.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default: today, UTC)")
        job.add_argument("--session-tz", default="UTC")
        job.add_argument("--report-tz", default="America/Los_Angeles")
        if name == "user-property":
            job.add_argument("--staging", default=None,
                             help="folder for one consistent copy of the sources")
    sql = sub.add_parser("sql", help="run Spark SQL over published tables")
    sql.add_argument("--database", default=None)
    sql.add_argument("--rows", type=int, default=50, help="rows to print")
    sql.add_argument("query")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; ``spark`` defaults to the active or a new session."""
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"sellerkpi-{args.command}").getOrCreate()
    if args.command == "token-snapshot":
        result = run_token_snapshot_job(spark, args.sources, args.as_of, args.output,
                                        args.database, args.session_tz, args.report_tz)
    elif args.command == "user-property":
        result = run_user_property_job(spark, args.sources, args.as_of, args.output,
                                       args.database, args.staging, args.session_tz,
                                       args.report_tz)
    else:
        result = catalog_sql(spark, args.query, args.database)
        result.show(args.rows, truncate=False)
        return 0
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
