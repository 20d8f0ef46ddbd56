"""Run one job from the command line and write its result as Parquet.

    python -m filingstat bank_group_report /data/filings /data/out/bank_group_report
    python -m filingstat --list

The job reads the tables under the base folder (``<base>/<table>.parquet``). On a
cluster, submit this file with ``spark-submit`` and ship the package with
``--py-files``; for a run on one machine pass ``--master local[*]``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from filingstat import jobs
from filingstat.session import build_session


def available_jobs() -> dict[str, object]:
    """Jobs of (spark, base), by name."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m filingstat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name in sorted(found):
            print(f"{name:34s} {(found[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.base and args.out):
        parser.error("job, base and out are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    result = found[args.job](spark, args.base)
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
