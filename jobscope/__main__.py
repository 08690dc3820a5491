"""Run one job over a dataset folder.

    python -m jobscope list
    python -m jobscope JOB DATA_DIR [--show N] [--output PATH] [--master local[8]]

The result is shown, or written as Parquet to a new folder with ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from jobscope.plans import batch_jobs, feed_jobs, seeker_jobs, stream_jobs, summaries
from jobscope.session import build_session


def jobs() -> dict:
    """Every public ``job(spark, data_dir)`` of the plans modules, by name."""
    found = {}
    for module in (batch_jobs, summaries, feed_jobs, seeker_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m jobscope", description="Run a job-market analytics job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from 'list' and a data folder")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
