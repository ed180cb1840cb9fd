"""Command line: ``python -m martflow <command> ...``.

Commands:
    daily-run   extract with quality gate, summary and warehouse upsert for one run date
    summary     write the daily transaction summary of a folder of tables
    profile     print the 18 quality scores of a folder of tables

Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import datetime
import sys

from pyspark.sql import SparkSession

from martflow import schemas
from martflow.operators import quality
from martflow.plans.pipeline import RunSettings, run_daily
from martflow.plans.summary import daily_transaction_summary
from martflow.session import remove_work_dirs
from martflow.sources.tables import read_tables
from martflow.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martflow")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("daily-run", help="gate, summary and upsert for one run date")
    run.add_argument("--tables", required=True, help="folder with <table>.parquet inputs")
    run.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    run.add_argument("--staging", required=True, help="root folder of the dated snapshots")
    run.add_argument("--run-date", required=True, help="YYYY-MM-DD")
    run.add_argument("--run-time", type=int, help="load time in epoch seconds (default: now)")
    run.add_argument("--job-id", default="retail_daily_summary")
    run.add_argument("--threshold", type=float, default=quality.DEFAULT_THRESHOLD)

    summ = sub.add_parser("summary", help="write the daily transaction summary")
    summ.add_argument("--tables", required=True)
    summ.add_argument("--output", required=True)

    prof = sub.add_parser("profile", help="print the quality scores")
    prof.add_argument("--tables", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"martflow-{args.command}").getOrCreate()
    if args.command == "daily-run":
        run_time = args.run_time or int(datetime.datetime.now(datetime.timezone.utc).timestamp())
        settings = RunSettings(args.run_date, run_time, args.staging, args.job_id, args.threshold)
        tables = read_tables(spark, args.tables, schemas.EXTRACTED_TABLES)
        try:
            production = run_daily(spark, tables, Warehouse(spark, args.warehouse), settings)
        except quality.QualityGateError as failure:
            print(str(failure), file=sys.stderr)
            return 2
        print(f"production rows: {production.count()}")
    elif args.command == "summary":
        daily_transaction_summary(spark, args.tables).write.mode("overwrite").parquet(args.output)
    elif args.command == "profile":
        tables = read_tables(spark, args.tables, schemas.EXTRACTED_TABLES)
        for row in quality.profile(tables, quality.RETAIL_RULES).collect():
            print(f"{row['table_name']}\t{row['metric']}\t{row['value']:.4f}")
    remove_work_dirs(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
