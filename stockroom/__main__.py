"""Run one job from the command line.

    python -m stockroom <job> <data_dir> [--out PATH] [--show N]
    python -m stockroom list
    spark-submit --py-files stockroom.zip stockroom/__main__.py <job> <data_dir> ...

``--out`` writes the job's result as Parquet; ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stockroom.plans import (
    backfill, closing, inventory, ledger, purchasing, quality, replenishment, sales, sketches, warehouse,
)
from stockroom.streaming import jobs as streams
from stockroom.streaming import ledger_stream

_MODULES = [sales, inventory, purchasing, quality, warehouse, replenishment, ledger, backfill, closing, sketches,
            streams, ledger_stream]


def jobs() -> dict:
    """Every public job of the plans and streaming modules: functions of ``(spark, data_dir, ...)``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="stockroom")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(registry))}")
    spark = SparkSession.builder.appName(f"stockroom-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
