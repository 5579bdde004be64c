"""Run one job from the command line.

    python -m hearth JOB DATA_DIR [--out PATH] [--format parquet|json] [--master URL]

Without ``--out`` the first rows are shown; with it the result is written
(replacing PATH). ``python -m hearth --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from hearth.plans import jobs
    names = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "data_dir"]:
            names[name] = fn
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hearth", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:38s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")
    from hearth.session import get_session
    spark = get_session(f"hearth-{args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
