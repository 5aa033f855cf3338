"""Run a named query over a table folder from the command line.

    python -m tickflow minute_ohlcv /path/to/tables --output /path/to/out
    python -m tickflow quality_report /path/to/tables --show 40
    python -m tickflow --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickflow.plans import queries


def available() -> dict:
    """Public functions of :mod:`tickflow.plans.queries` taking (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    names = available()
    if args.list:
        for name, fn in sorted(names.items()):
            summary = ((fn.__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name:26s} {summary}")
        return 0
    if args.query not in names or not args.tables:
        parser.error(f"give a query ({', '.join(sorted(names))}) and a table folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tickflow-{args.query}").getOrCreate()
    df = names[args.query](spark, args.tables)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
