"""Run one job from the command line.

    python -m blotter JOB TABLES_FOLDER [--show N] [--write PATH] [--format FORMAT]
    python -m blotter --list

JOB is any job of ``blotter.plans`` that takes (spark, tables folder) and returns a DataFrame,
for example ``incident_report_batch``, ``backfill_burst_alerts`` or ``live_burst_alerts``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from blotter.plans import (alerts, bursts, cases, compare, export, hotspots, places, quality, reports, stores,
                           streams, topic)
from blotter.session import build_session, discard_staged

PLAN_MODULES = [reports, compare, bursts, topic, export, alerts, stores, hotspots, places, cases, quality, streams]


def jobs() -> dict[str, object]:
    """Every public plan function of the form ``job(spark, base, ...) -> DataFrame``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params[:2] == ["spark", "base"] and sig.return_annotation in ("DataFrame", "DataFrame | None"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m blotter", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding one Parquet table per name")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="format for --write")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = build_session(app_name=f"blotter-{args.job}")
    result = available[args.job](spark, args.tables)
    if args.write:
        result.write.mode("overwrite").format(args.format).save(args.write)
    else:
        result.show(args.show, truncate=False)
    discard_staged(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
