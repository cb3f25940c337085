"""Run one job from the command line.

    python -m quarry list
    python -m quarry <job> <data_dir> [--output <parquet folder>] [--show N]

``data_dir`` holds the landed tables as ``<name>.parquet``.  Without
``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from quarry.session import cluster_settings

JOB_MODULES = ["calendars", "trip_reports", "trip_layouts", "bikeshare", "rates", "quality", "users", "loads", "streams",
               "trip_changes", "trip_facts", "sales", "fleet"]


def jobs() -> dict:
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"quarry.jobs.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn_name.endswith("_job") and fn.__module__ == module.__name__:
                found[fn_name[: -len("_job")]] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    builder = SparkSession.builder.appName(f"quarry-{args.job}")
    for k, v in cluster_settings().items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
