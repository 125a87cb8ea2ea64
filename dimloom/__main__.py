"""Command-line runner.

    python -m dimloom refresh --source /data/ods --target /warehouse [--load-date 2024-06-30]
    python -m dimloom run visits_per_month --source /data/ods --output /reports/visits_per_month
    python -m dimloom run ingest_visits_dedup --source /data/ods --output /warehouse/current
    python -m dimloom run visits_per_month --source /data/ods --current-from /warehouse/current \
        --output /reports/visits_per_month

    python -m dimloom load

``refresh`` replaces the six dimension tables of a Parquet warehouse and
prints their row counts. ``load`` also replaces the outcome history and takes its
databases or folders from the session's settings (see ``dimloom.plans.warehouse``). ``run`` computes one report and writes it as
Parquet; ``ingest_visits_dedup`` run with ``--output`` as a warehouse writes
the current-visits table there, and visit reports given ``--current-from``
read it instead of de-duplicating the visits again. Run it with ``spark-submit``
to use a cluster; the session's ``spark.checkpoint.dir`` should name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dimloom import jobs
from dimloom.sources.targets import ParquetTarget


def report_jobs() -> dict:
    """Jobs that take only ``(spark, source_dir)`` plus optional parameters."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "source_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]):
            out[name] = fn
    return out


def main(argv=None) -> int:
    """Parse the command line and run ``refresh``, ``run`` or ``load``."""
    parser = argparse.ArgumentParser(prog="dimloom")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="rebuild and replace the six dimensions")
    ref.add_argument("--source", required=True, help="folder holding <table>.parquet sources")
    ref.add_argument("--target", required=True, help="warehouse folder")
    ref.add_argument("--load-date", help="ISO date stamped on the dimensions (default today)")
    run = sub.add_parser("run", help="compute one report and write it as Parquet")
    run.add_argument("job", choices=sorted(report_jobs()))
    run.add_argument("--source", required=True)
    run.add_argument("--output", required=True,
                     help="new folder for the result (for ingest_visits_dedup: the warehouse)")
    run.add_argument("--current-from",
                     help="warehouse holding the current-visits table, for visit reports")
    sub.add_parser("load", help="load the warehouse that the session's settings describe")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dimloom-{args.command}").getOrCreate()
    if args.command == "refresh":
        counts = jobs.refresh_dimensions(spark, args.source, args.load_date, ParquetTarget(args.target))
        for row in counts.collect():
            print(f"{row.dimension}\t{row.row_count}")
    elif args.command == "load":
        for row in jobs.load_warehouse(spark).collect():
            print(f"{row.target}\t{row.table_name}\t{row.row_count}")
    elif args.job == "ingest_visits_dedup":
        jobs.ingest_visits_dedup(spark, args.source, ParquetTarget(args.output))
    else:
        job = report_jobs()[args.job]
        kwargs = {}
        if args.current_from:
            if "current_from" not in inspect.signature(job).parameters:
                parser.error(f"{args.job} does not read current visits")
            kwargs["current_from"] = ParquetTarget(args.current_from)
        job(spark, args.source, **kwargs).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
