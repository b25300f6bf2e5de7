"""Run one job over a folder of tables and write its result as Parquet.

    python -m strata <job> <tables_dir> [--out PATH] [--show N]

The session comes from spark-submit or SparkSession.builder defaults; jobs that keep
tables write them under spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from strata.plans import (
    bronze_audit,
    feed,
    history,
    landing,
    loads,
    maintenance,
    near_duplicates,
    payloads,
    runs,
    streams,
)

MODULES = [feed, bronze_audit, payloads, history, runs, loads, landing, maintenance, streams, near_duplicates]


def jobs() -> dict:
    """Every public function of the job modules taking (spark, tables_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
