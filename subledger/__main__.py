"""Run one job and write its result as Parquet.

    python -m subledger <job> <data_dir> <output_path> [--master local[8]]

``<job>`` is any job of ``subledger.plans.jobs`` or ``subledger.plans.silver_gold``
(for example ``mart_customer_360`` or ``run_quality_checks``); ``python -m subledger
--list`` prints them.  After ``run_quality_checks`` the exit code is 1 if a check failed; the
whole report is written first.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from subledger.session import build_session


def available_jobs() -> dict:
    from subledger.plans import jobs, silver_gold
    found = {}
    for mod in (silver_gold, jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            if (not name.startswith("_") and fn.__module__ == mod.__name__
                    and list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="subledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output path")
    spark = build_session(args.master)
    found[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    if args.job == "run_quality_checks":
        broken = spark.read.parquet(args.output).where("not passed").count()
        if broken:
            print(f"{broken} checks failed; see {args.output}", file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
