"""Run one job of :mod:`wayfarer.plans.jobs` from the command line.

    python -m wayfarer --list
    python -m wayfarer events_per_hour /data/tables --output /reports/hourly
    spark-submit --py-files wayfarer.zip wayfarer/__main__.py events_per_hour /data/tables --output /reports/hourly

The result is written as a new Parquet folder with ``--output``, or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from wayfarer.plans import jobs


def available() -> dict[str, object]:
    """Jobs: public functions of the jobs module taking (spark, tables_dir)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wayfarer", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. events_per_hour")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.list or not args.job:
        for name, fn in sorted(jobs_by_name.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs_by_name or not args.tables_dir:
        parser.error("give a job from --list and a tables folder")
    spark = SparkSession.builder.appName(f"wayfarer {args.job}").getOrCreate()
    result = jobs_by_name[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
