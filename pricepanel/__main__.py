"""Run one job from the command line.

    python -m pricepanel daily_summary /path/to/tables --show 20
    python -m pricepanel dashboard_reports /path/to/tables --out /path/to/result

    python -m pricepanel drop_alerts_exchange /path/to/tables --exchange HALCYON --threshold -8

Without ``--out`` the first rows are shown; with it the result is written as
Parquet. ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pricepanel import jobs


# What reports can be asked for; a job takes those among its own parameters.
PARAMETERS = {"watchlist_id": int, "exchange": str, "threshold": float, "target": float, "asset": str}


def available() -> dict:
    skip = {"new_store"}
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in skip or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricepanel", description="Run one pricepanel job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the feed's Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    for name, kind in PARAMETERS.items():
        parser.add_argument("--" + name.replace("_", "-"), type=kind, help="for jobs that take it")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job or missing folder; choose from: {', '.join(sorted(registry))}")
    given = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    unknown = given.keys() - inspect.signature(registry[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} doesn't take: {', '.join(sorted(unknown))}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pricepanel-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.tables, **given)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
