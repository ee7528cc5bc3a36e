"""Command line: run one job on a table folder.

    python -m retainwise list
    python -m retainwise run member_features_train /data/tables --show 20
    python -m retainwise run outreach_list_job /data/tables --out /data/out/outreach

`--master` sets the Spark master when the session is created here; on a
cluster, launch through spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from retainwise.plans import (approx_jobs, feature_jobs, history_jobs, ingest_jobs, quality_jobs,
                              scoring_jobs, stream_jobs, targeting_jobs, training_jobs)
from retainwise.session import build_session

MODULES = [feature_jobs, targeting_jobs, quality_jobs, training_jobs, ingest_jobs, approx_jobs,
           stream_jobs, scoring_jobs, history_jobs]


def jobs() -> dict:
    """Every public `(spark, data_dir) -> DataFrame` function of the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p for p, v in sig.parameters.items() if v.default is inspect.Parameter.empty]
            returns = sig.return_annotation
            if (required == ["spark", "data_dir"] and fn.__doc__
                    and returns in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retainwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:30s} {fn.__doc__.strip().splitlines()[0]}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see `python -m retainwise list`")
    spark = build_session(f"retainwise-{args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
