"""Command line: run one job over a warehouse folder.

    python -m gaugeflow list
    python -m gaugeflow run monthly_levels --tables /data/warehouse [--out /data/out/monthly --format parquet]
    python -m gaugeflow run warehouse_refresh --tables /data/sources --warehouse /data/warehouse
    python -m gaugeflow load --landing /data/landing --tables /data/sources --warehouse /data/warehouse

Without ``--out`` the first rows are printed.  Jobs that write tables of
their own do so under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if not __package__:
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from gaugeflow.plans import catalogue, dimensions, forecasts, ingest, measures, raw, refresh, reports, views, warehouse
from gaugeflow.plans.refresh import load_landed_files, start_warehouse
from gaugeflow.streaming import alert_changes

MODULES = (reports, measures, raw, dimensions, warehouse, ingest, catalogue, views, forecasts, refresh, alert_changes)


def jobs() -> dict:
    """Every job of the plan modules: public functions taking (spark, base)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "base")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gaugeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--warehouse", help="lasting warehouse folder, for jobs that update one")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    load = sub.add_parser("load", help="load a folder of landed CSV files into a lasting warehouse")
    load.add_argument("--landing", required=True, help="folder of landed CSV files")
    load.add_argument("--warehouse", required=True, help="folder that keeps the tables")
    load.add_argument("--tables", required=True, help="tables that a new warehouse starts from")
    load.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from gaugeflow.session import build_session

    spark = build_session(args.master)
    if args.command == "load":
        start_warehouse(spark, args.tables, args.warehouse)
        load_landed_files(spark, args.landing, args.warehouse).show(40, truncate=False)
        return 0
    result = available[args.job](spark, args.tables, **({"warehouse": args.warehouse} if args.warehouse else {}))
    if args.out:
        result.write.mode("overwrite").format(args.format).option("header", True).save(args.out)
    else:
        result.show(40, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
