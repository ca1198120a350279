"""Command line: list the jobs, or run one over a folder of tables.

    python -m changelake list
    python -m changelake run current_customers /data/tables --show 20
    python -m changelake run stage_customer_changes /data/tables --out /data/out/customers_raw
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("models", "state", "messages", "legacy", "inventory", "streams", "synthetic")


def jobs() -> dict:
    """Every public ``(spark, root)`` job defined in the plans modules."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"changelake.plans.{name}")
        for fname, fn in vars(module).items():
            if fname.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[fname] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m changelake list`", file=sys.stderr)
        return 2
    from changelake.session import build_local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or build_local_session("changelake-cli")
    df = registry[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
