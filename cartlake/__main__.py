"""Run one query from the command line.

    python -m cartlake QUERY DATA_DIR [--out PATH] [--show N] [--master URL]

QUERY is any function of ``cartlake.queries`` (``--list`` prints them);
DATA_DIR holds the six tables as ``<table>.parquet``.  With ``--out`` the
result is written as Parquet; otherwise the first rows are shown.  Under
spark-submit the session comes from the submit options; ``--master`` is for
runs started with plain python.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartlake import queries


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master for plain python runs")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(available()))
        return 0
    if args.query not in available():
        parser.error(f"unknown query {args.query!r}; see --list")
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    from pyspark.sql import SparkSession

    from cartlake.session import build_session
    active = SparkSession.getActiveSession()
    spark = active or build_session(args.master or "local[*]")
    result = getattr(queries, args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
