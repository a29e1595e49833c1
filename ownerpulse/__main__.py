"""Command-line runner: ``python -m ownerpulse <job> <tables_dir> [options]``.

Runs one job over a folder of raw tables and prints its result, or writes it
with ``--out``.  ``python -m ownerpulse list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ownerpulse.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ownerpulse", description=__doc__)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--output-root", default=None, help="where jobs store results (spark.ownerpulse.output.dir)")
    parser.add_argument("--out", default=None, help="write the result as parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        print("\n".join(available))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    builder = SparkSession.builder.appName(f"ownerpulse-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    if args.output_root:
        builder = builder.config("spark.ownerpulse.output.dir", args.output_root)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
