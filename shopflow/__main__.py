"""Run one job from the command line.

    python -m shopflow <job> <data_dir> [--output PATH] [--show N] [--master URL]

``job`` is a function name from :mod:`shopflow.jobs` (``python -m shopflow
--list`` prints them).  With ``--output`` the result is written as Parquet;
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopflow import jobs
from shopflow.session import build_session


def available_jobs() -> dict[str, object]:
    """Public job functions of :mod:`shopflow.jobs` taking ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this path (overwrites)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            summary = (inspect.getdoc(fn) or "").split("\n", 1)[0]
            print(f"{name}: {summary}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    spark = build_session(args.master)
    result = known[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
