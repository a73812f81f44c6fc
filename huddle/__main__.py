"""Command-line runner: ``python -m huddle list`` or
``python -m huddle run JOB --data FOLDER [--out PATH] [--format parquet] [--show N]``.

Runs one job over a folder of raw tables and writes its result (or shows the
first rows), using the session the cluster provides (``spark-submit``) or a
local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from huddle.plans import jobs, storage_jobs, stream_jobs

_ALIASES = {"refresh_season": "refresh_season_job"}


def available() -> dict[str, object]:
    found = {}
    for module in (jobs, storage_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    for alias, target in _ALIASES.items():
        found[alias] = found.pop(target)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m huddle")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    args = parser.parse_args(argv)

    table = available()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from huddle.session import build_session
    spark = build_session(app=f"huddle-{args.job}")
    result = table[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
