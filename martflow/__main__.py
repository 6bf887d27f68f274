"""Command line: ``python -m martflow <job> <data_dir> [--out PATH] [--show N]``.

Jobs are the functions of ``martflow.plans.*`` that take ``(spark, data_dir)``; ``python -m
martflow --list`` prints them. Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import DataFrame

from martflow.session import build_session

PLAN_MODULES = ["airline", "users", "retail", "promos", "sensors", "quality", "general"]


def available_jobs() -> dict:
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"martflow.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                jobs[fname] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="martflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    spark = build_session(f"martflow-{args.job}")
    df = jobs[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
