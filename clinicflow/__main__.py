"""Command line: run a publishing job or write one job's result.

  python -m clinicflow hourly   --src DIR --out DIR [--as-of "2025-09-01 11:00:00"] [--changed-only]
  python -m clinicflow integrity --src DIR --out DIR
  python -m clinicflow snapshot --src DIR --out DIR
  python -m clinicflow bookings --src DIR --out DIR [--as-of ...]
  python -m clinicflow deletes  --src DIR --out DIR
  python -m clinicflow run NAME --src DIR --out DIR      (any job of clinicflow.plans, result as Parquet)
"""

from __future__ import annotations

import argparse
import json

from clinicflow import DEFAULT_AS_OF

PLAN_MODULES = ("reminders", "views", "state", "integrity", "bookings", "patients", "reports")


def find_job(name: str):
    import importlib

    for module in PLAN_MODULES:
        mod = importlib.import_module(f"clinicflow.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("run_"):
            return job
    from clinicflow.streaming import jobs

    if name.startswith("stream_") or name == "ingest_appointment_changes":
        return getattr(jobs, name)
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clinicflow")
    parser.add_argument("command", choices=["hourly", "integrity", "snapshot", "bookings", "deletes", "run"])
    parser.add_argument("name", nargs="?")
    parser.add_argument("--src", required=True, help="folder with one Parquet file or folder per table")
    parser.add_argument("--out", required=True, help="output folder (a new one, or a snapshot root)")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF)
    parser.add_argument("--changed-only", action="store_true")
    args = parser.parse_args(argv)

    from clinicflow.session import build_session
    from clinicflow.sources.tables import Tables

    spark = build_session("clinicflow")
    tables = Tables(spark, args.src)
    if args.command == "hourly":
        from clinicflow.plans.reminders import run_hourly_maintenance

        result = run_hourly_maintenance(tables, args.out, args.as_of, changed_only=args.changed_only)
    elif args.command == "integrity":
        from clinicflow.plans.integrity import run_integrity

        result = {"summary": [r.asDict() for r in run_integrity(tables, args.out).collect()]}
    elif args.command == "snapshot":
        from clinicflow.plans.integrity import run_typed_snapshot_load

        accepted, rejected = run_typed_snapshot_load(spark, args.src, args.out)
        result = {"accepted": accepted, "rejected": rejected}
    elif args.command == "bookings":
        from clinicflow.plans.bookings import run_bookings

        result = run_bookings(tables, args.out, args.as_of)
    elif args.command == "deletes":
        from clinicflow.plans.bookings import run_cascade_delete

        result = run_cascade_delete(tables, args.out)
    else:
        if not args.name:
            raise SystemExit("run needs a job name")
        find_job(args.name)(spark, args.src).write.mode("errorifexists").parquet(args.out)
        result = {"written": args.out}
    print(json.dumps(result, default=str, sort_keys=True))


if __name__ == "__main__":
    main()
