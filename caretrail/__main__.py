"""Command line: run the pipeline, a layout rewrite or a report.

    python -m caretrail refresh --encounters P --labs P --root OUT --run-date 2024-06-30
    python -m caretrail merge-history --history P --silver P --target OUT --day 2024-07-01
    python -m caretrail compact --source P --target OUT
    python -m caretrail cluster --source P --target OUT --columns patient_mrn,admission_date
    python -m caretrail report hospital_metrics --tables FOLDER [--show 20]

The session comes from ``spark-submit`` (or a local one when run directly);
the jobs apply their own runtime settings.
"""

from __future__ import annotations

import argparse
import json
from datetime import date, datetime

from pyspark.sql import SparkSession

from caretrail import schemas
from caretrail.operators import layout as LY
from caretrail.plans import jobs as J
from caretrail.plans import runs
from caretrail.session import configure
from caretrail.sources.tables import DELIVERY_FORMATS, read_delivery


def _session() -> SparkSession:
    return SparkSession.builder.appName("caretrail").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="caretrail")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="ingest, silver and gold for one day")
    refresh.add_argument("--encounters", required=True, help="delivered encounter files")
    refresh.add_argument("--labs", required=True, help="delivered lab files")
    refresh.add_argument("--format", choices=DELIVERY_FORMATS, default="parquet", help="format of the deliveries")
    refresh.add_argument("--root", required=True, help="folder for the layer tables")
    refresh.add_argument("--run-date", required=True, help="last arrival day, yyyy-mm-dd (UTC)")
    refresh.add_argument("--run-ts", help="run time, ISO format (default: end of run date)")

    merge = sub.add_parser("merge-history", help="merge one day's stays into the stored patient history")
    merge.add_argument("--history", required=True, help="stored history")
    merge.add_argument("--silver", required=True, help="silver encounters")
    merge.add_argument("--target", required=True, help="new location of the merged history")
    merge.add_argument("--day", required=True, help="arrival day, yyyy-mm-dd (UTC)")

    compact = sub.add_parser("compact", help="rewrite a table into ~128 MB files")
    compact.add_argument("--source", required=True)
    compact.add_argument("--target", required=True)

    cluster = sub.add_parser("cluster", help="rewrite a table clustered on columns")
    cluster.add_argument("--source", required=True)
    cluster.add_argument("--target", required=True)
    cluster.add_argument("--columns", required=True, help="comma-separated column names")
    cluster.add_argument("--method", choices=("range", "zorder"), default="range")

    report = sub.add_parser("report", help="run a standard report over delivered tables")
    report.add_argument("name", help="name of a function in caretrail.plans.runs")
    report.add_argument("--tables", required=True, help="folder with <table>.parquet files")
    report.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    spark = configure(_session())
    if args.command == "refresh":
        run_date = date.fromisoformat(args.run_date)
        run_ts = (
            datetime.fromisoformat(args.run_ts)
            if args.run_ts
            else datetime(run_date.year, run_date.month, run_date.day, 23, 59, 59)
        )
        result = J.daily_refresh(
            spark,
            read_delivery(
                spark, args.encounters, schemas.ENCOUNTER_RAW, args.format, schemas.ENCOUNTER_REQUIRED_ON_INGEST),
            read_delivery(spark, args.labs, schemas.LAB_RAW, args.format, schemas.LAB_COLUMNS),
            args.root,
            run_date,
            run_ts,
        )
        print(json.dumps(result, default=str, indent=2))
    elif args.command == "merge-history":
        J.merge_patient_history(
            spark, args.history, spark.read.parquet(args.silver), args.target, date.fromisoformat(args.day))
    elif args.command == "compact":
        print(json.dumps(LY.compact_table(spark, args.source, args.target)))
    elif args.command == "cluster":
        cols = [c.strip() for c in args.columns.split(",") if c.strip()]
        print(json.dumps(LY.cluster_table(spark, args.source, args.target, cols, method=args.method)))
    else:
        fn = getattr(runs, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        fn(spark, args.tables).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
