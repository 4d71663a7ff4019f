"""Run a named job from the command line.

    python -m feedguard --list
    python -m feedguard daily_kpis /data/tables --show 20
    python -m feedguard quarantine_rejected /data/tables --out /exports/rejected --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from feedguard import jobs

    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == "feedguard.jobs" and list(inspect.signature(f).parameters) == ["spark", "base_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedguard", description="Run a feedguard job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding txn_feed.parquet and the other tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    if args.list:
        from feedguard import jobs

        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if not args.job or not args.tables or args.job not in job_names():
        parser.error("give a job name from --list and the tables folder")

    from pyspark.sql import SparkSession

    from feedguard import jobs
    from feedguard.sources import sinks

    spark = SparkSession.builder.appName(f"feedguard-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        if args.format == "csv":
            sinks.write_text_csv(df, args.out)
        else:
            sinks.write_parquet(df, args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
