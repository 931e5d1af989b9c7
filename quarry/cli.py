"""Command line: run one job over a table folder and show or write its result.

    spark-submit -m quarry <job> <data_dir> [--output PATH] [--format parquet|csv]
    python -m quarry --list

Jobs are the public functions of ``quarry.plans`` modules that take
``(spark, data_dir)``. Without ``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarry.plans import artists, creatures, feed, listings, regression, reviews, streams

MODULES = (artists, listings, feed, creatures, reviews, regression, streams)


def jobs() -> dict[str, Callable]:
    """Every plan function taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description="Run a quarry job over a table folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).option("escape", '"').csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
