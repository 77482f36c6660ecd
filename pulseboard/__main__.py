"""Command line: run one job over a source folder.

    python -m pulseboard nightly_customer_run /data/extracts
    spark-submit --py-files pulseboard.zip pulseboard/__main__.py customer_health_refresh \
        s3a://bucket/extracts --output s3a://bucket/out/health

The job is looked up by name in the job modules; its result is written as
Parquet to ``--output`` (a new folder) or, with ``--show``, the first rows
are printed.  Session settings come from ``spark-submit``/``--conf``; the
defaults here only apply when no session exists yet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import sys

JOB_MODULES = (
    "pulseboard.plans.jobs", "pulseboard.plans.refresh", "pulseboard.plans.nightly",
    "pulseboard.plans.learning", "pulseboard.plans.backtest",
    "pulseboard.streaming.session_stream", "pulseboard.streaming.engagement_stream",
    "pulseboard.streaming.repayment_stream",
)


def find_job(name: str):
    """The job function called ``name`` (taking ``(spark, source_dir)``)."""
    for module_name in JOB_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module_name:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pulseboard", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, e.g. customer_health_refresh")
    parser.add_argument("source_dir", help="folder holding one extract per table")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--output", help="write the result as Parquet to this new folder")
    out.add_argument("--show", type=int, default=20, help="print this many rows (default 20)")
    parser.add_argument("--master", default=None, help="master when no session exists (e.g. local[8])")
    parser.add_argument("--now", type=dt.datetime.fromisoformat, help="nightly run: its time, to resume or repeat a run")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="nightly run: the date to score for")
    args = parser.parse_args(argv)

    from pulseboard.runtime import build_session
    spark = build_session(args.master or "local[*]")
    nightly = args.job == "nightly_customer_run"
    when = {"now": args.now, "as_of": args.as_of} if nightly else {}
    result = find_job(args.job)(spark, args.source_dir, **when)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        result.show(args.show, truncate=False)
    if nightly:
        from pulseboard.plans.nightly import failed_assertions
        return int(failed_assertions(result) > 0)  # the report is published by now
    return 0


if __name__ == "__main__":
    sys.exit(main())
