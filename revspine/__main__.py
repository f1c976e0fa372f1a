"""Run one job from the command line and store its result.

    python -m revspine <job> <data_dir> <out_dir> [--set name=value ...] [--format parquet|csv] [--show N]
    spark-submit --py-files revspine.zip -m revspine ...   (or a small launcher script)

``data_dir`` holds the raw tables as ``<table>.parquet``; the result of the
job is written to ``out_dir`` (replaced if present). ``--set`` gives a job's own
parameters, such as ``--set day=2025-06-30``. Run with ``--list`` to
see the jobs. The exit code is 1 if a data test of severity error fails or a
mart is held back, and 0 otherwise, warnings included. The session is taken from the environment (``spark-submit``
settings apply); when none is configured a local one is started.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from revspine.plans import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def parameters(job, given: list[str]) -> dict:
    """``name=value`` texts as the job's arguments, each of the type of its default."""
    known = {name: p.default for name, p in list(inspect.signature(job).parameters.items())[2:]}
    found = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it takes {', '.join(known) or 'none'}")
        kind = type(known[name])
        found[name] = dt.date.fromisoformat(value) if kind is dt.date else kind(value)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revspine", description="Run a revspine job and store its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            own = ", ".join(list(inspect.signature(registry[name]).parameters)[2:])
            print(f"{name:34s} {(registry[name].__doc__ or '').strip()}" + (f" [{own}]" if own else ""))
        return 0
    if args.job not in registry or not args.data_dir or not args.out_dir:
        parser.error("give a known job, a data folder and an output folder (see --list)")
    try:
        own = parameters(registry[args.job], args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    builder = SparkSession.builder.appName(f"revspine-{args.job}")
    if not SparkSession.getActiveSession():
        from pyspark import SparkConf
        if not SparkConf().contains("spark.master"):
            builder = builder.master("local[*]")
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir, **own)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    stored = spark.read.schema(result.schema).format(args.format).option("header", "true").load(args.out_dir)
    if args.show:
        stored.show(args.show, truncate=False)
    failed = stored.where(jobs.FAILURES[args.job]).count() if args.job in jobs.FAILURES else 0
    if failed:
        print(f"{args.job}: {failed} failed", file=sys.stderr)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
