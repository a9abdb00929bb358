"""Command-line entry for ``spark-submit``: land, count, publish and serve.

Examples::

    spark-submit tallylake/plans/cli.py land --lake s3a://bank-lake --extract /incoming/loan.csv --run-date 2024-01-02
    spark-submit tallylake/plans/cli.py daily --lake s3a://bank-lake --run-date 2024-01-02
    spark-submit tallylake/plans/cli.py backfill --lake s3a://bank-lake --first 2024-01-01 --last 2024-01-31
    spark-submit tallylake/plans/cli.py catch-up --lake s3a://bank-lake
    spark-submit tallylake/plans/cli.py serve --lake s3a://bank-lake --namespace loans
    spark-submit tallylake/plans/cli.py clean-book --lake s3a://bank-lake --namespace loans
    spark-submit tallylake/plans/cli.py count-folders --input s3a://old/raw/loans --output s3a://old/counts --table loans.tracker

Every command validates its run dates before reading or writing anything.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tallylake")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land a header CSV extract under its run date")
    land.add_argument("--lake", required=True)
    land.add_argument("--extract", required=True)
    land.add_argument("--run-date", required=True)
    daily = sub.add_parser("daily", help="count one run date and publish it")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--run-date", required=True)
    backfill = sub.add_parser("backfill", help="publish every landed date in a range in one pass")
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--first")
    backfill.add_argument("--last")
    catch = sub.add_parser("catch-up", help="publish landed dates that were never published")
    catch.add_argument("--lake", required=True)
    serve = sub.add_parser("serve", help="(re)define the tracker table over the stage")
    serve.add_argument("--lake", required=True)
    serve.add_argument("--namespace", required=True)
    clean = sub.add_parser("clean-book", help="type the landed loans, publish them per run date and serve the table")
    clean.add_argument("--lake", required=True)
    clean.add_argument("--namespace", required=True)
    clean.add_argument("--run-date", help="only this date (default: every landed date)")
    folders = sub.add_parser("count-folders", help="count <input>/<date>/ into <output>/<date>/, wherever they are")
    folders.add_argument("--input", required=True)
    folders.add_argument("--output", required=True)
    folders.add_argument("--table", default="loan_tracker", help="the table to define over the output")
    folders.add_argument("--run-date", help="only this date (default: every date of the input)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    from tallylake.plans import tracker_jobs as tj
    from tallylake.plans.tracker_runs import serve_tracker_table
    from tallylake.sources import lake as lk
    from tallylake.sources.lake import Lake
    from tallylake.sources.tables import LOAN_EXTRACT_COLUMNS

    args = parse_args(sys.argv[1:] if argv is None else argv)
    if getattr(args, "run_date", None) is not None:
        lk.validate_run_date(args.run_date)
    spark = SparkSession.builder.appName(f"tallylake-{args.command}").getOrCreate()
    if args.command == "count-folders":
        print(tj.publish_date_folders(spark, args.input, args.output, args.table, args.run_date))
        return
    lake = Lake(args.lake)
    raw, stage, ledger = lake.raw(tj.TRACKER), lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    if args.command == "land":
        lk.land_extract(lk.scan_extract(spark, args.extract), raw, args.run_date)
    elif args.command == "daily":
        tj.daily_tracker(spark, raw, stage, args.run_date, ledger).show(truncate=False)
    elif args.command == "backfill":
        print(tj.backfill_from_raw(spark, raw, stage, ledger, args.first, args.last))
    elif args.command == "catch-up":
        print(tj.catch_up_from_raw(spark, raw, stage, ledger))
    elif args.command == "serve":
        print(serve_tracker_table(spark, lake, args.namespace))
    elif args.command == "clean-book":
        dates = [args.run_date] if args.run_date else tj.raw_landed_dates(spark, raw)
        tj.publish_clean_book(lk.read_raw_dates(spark, raw, dates, LOAN_EXTRACT_COLUMNS), lake.stage(tj.CLEAN_BOOK))
        print(tj.serve_clean_book(spark, lake, args.namespace))


if __name__ == "__main__":
    main()
