"""Command line: list the reports, or run one over a telemetry folder and store its result.

    python -m fleetlens list
    python -m fleetlens run wait_deltas /data/telemetry /data/reports/wait_deltas

``run`` uses the session settings it is given (``spark-submit`` passes the cluster's);
without a master it starts a local one. The result is written as Parquet into a new
output folder (an existing one is an error, never overwritten), or shown when no
output folder is given.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import fleetlens.plans
import fleetlens.streaming.jobs


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report that reads its tables from a folder, keyed by name (``run_<name>`` functions)."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    modules = [importlib.import_module(f"fleetlens.plans.{m.name}") for m in pkgutil.iter_modules(fleetlens.plans.__path__)]
    for module in [*modules, fleetlens.streaming.jobs]:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens", description="Reports over database-fleet telemetry.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("folder", help="folder holding <table>.parquet for every table the report reads")
    run.add_argument("output", nargs="?", help="Parquet folder for the result; shown when omitted")
    args = parser.parse_args(argv)

    known = reports()
    if args.command == "list":
        for name in known:
            print(name)
        return
    if args.report not in known:
        parser.error(f"unknown report {args.report!r}; see 'python -m fleetlens list'")
    spark = _session(SparkSession.builder.appName(f"fleetlens-{args.report}"))
    result = known[args.report](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


def _session(builder: SparkSession.Builder) -> SparkSession:
    from pyspark import SparkConf

    from fleetlens.session import DEFAULT_CONF

    given = SparkConf()
    if not given.contains("spark.master"):
        builder = builder.master("local[*]")
    for key, value in DEFAULT_CONF.items():
        if not given.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    main()
