"""Run one job from the command line.

    python -m stockroom list
    python -m stockroom <job> <data folder> [--target PATH] [--checkpoint PATH]
                               [--output PATH] [--format parquet|csv] [--show N]

The data folder holds ``<table>.parquet`` for each table.  With ``--output``
the result is written there (replacing what was there); otherwise ``--show``
rows are printed.  Jobs that load tables or follow a stream keep them under
``--target``; a stream's progress is kept under ``--checkpoint``, by default
beside its target.  A refused load prints its report and exits with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .plans.loads import LoadRejected
from .session import build_session
from .sources.csv import write_csv


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stockroom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--target", help="folder of the tables that the job writes")
    parser.add_argument("--checkpoint", help="folder of a stream's progress")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing data folder; try 'list'")
    job = getattr(jobs, args.job)
    takes = inspect.signature(job).parameters
    options = {name: value for name in ("target", "checkpoint") if (value := getattr(args, name))}
    if unknown := options.keys() - takes:
        parser.error(f"{args.job} takes no --{unknown.pop()}")
    if "strict" in takes:
        options["strict"] = True
    spark = build_session(args.master, app_name=f"stockroom-{args.job}")
    try:
        result = job(spark, args.root, **options)
    except LoadRejected as refused:
        for row in refused.report:
            print(row, file=sys.stderr)
        return 1
    if args.output:
        if args.format == "csv":
            write_csv(result, args.output)
        else:
            result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
