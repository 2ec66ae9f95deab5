"""Run one job from the command line.

    python -m starforge <job> <feed_folder> [--out PATH] [--show N]

On a cluster, ship the package with ``--py-files`` and submit a two-line
launcher that calls ``starforge.__main__.main()``.

The job's result is written as Parquet to ``--out`` when given, else its
first rows are printed. ``--list`` prints the job names with what they return.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starforge import jobs
from starforge.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("feed_folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.feed_folder:
        parser.error(f"unknown job {args.job!r} or missing feed folder; see --list")
    spark = build_session()
    result = table[args.job](spark, args.feed_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
