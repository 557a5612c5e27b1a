"""Run one job from the command line.

    python -m orderlens list
    python -m orderlens category_sales_for_year /data/orders
    python -m orderlens invoices /data/orders --output /data/reports/invoices

Without ``--output`` the first rows are shown; with it the whole result is
written as Parquet to a folder that must not exist yet. Loads and streams write their stored tables under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data", nargs="?", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI for this run")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data:
        parser.error("give a job from 'list' and a data folder")
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"orderlens-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    result = getattr(jobs, args.job)(spark, args.data)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
