"""Command line: run the crash report, or any single query, over a folder of extracts.

    python -m collision_analytics report --tables DIR --output DIR [--format csv]
    python -m collision_analytics report --table persons=PATH ... --output DIR
    python -m collision_analytics query NAME --tables DIR [--output DIR]
    python -m collision_analytics stream JOB --source DIR --output DIR --checkpoint DIR [--every "1 minute"]

``--tables`` holds ``persons``, ``units``, ``charges``, ``damages``,
``restrictions`` and ``endorsements`` as ``<name>.parquet`` (or
``<name>.csv`` with ``--format csv``); ``--table NAME=PATH`` names each
extract's file or folder instead.  A query's result is printed, or
written as Parquet under ``--output``.

Streaming jobs (``male-fatality-count``, ``colour-counts``, ``charges-ingest``,
``units-quarantine``) read extract files arriving in ``--source``; the
report refresh takes ``--table NAME=FOLDER`` for each of the six tables.
Without ``--every`` a job processes what has arrived and stops; with it,
the job keeps running on that trigger interval.  Progress lives in
``--checkpoint``, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from collision_analytics import jobs
from collision_analytics import streaming as S
from collision_analytics.plans.report import run_report_job
from collision_analytics.sources.owned import replace_output
from collision_analytics.sources.tables import load_table_paths, load_tables


STREAMING_JOBS = {
    "male-fatality-count": S.male_fatality_crash_count,
    "colour-counts": S.colour_counts,
    "charges-ingest": S.charges_ingest,
    "units-quarantine": S.units_quarantine,
    "report-refresh": S.report_refresh,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="collision_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="answer the eight analyses and write the CSV report")
    rep.add_argument("--tables")
    rep.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    rep.add_argument("--table", action="append", default=[], metavar="NAME=PATH")
    rep.add_argument("--output", required=True)
    rep.add_argument("--persist-inputs", action="store_true")
    one = sub.add_parser("query", help="run one query")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--output")
    flow = sub.add_parser("stream", help="run a streaming job over arriving extract files")
    flow.add_argument("job", choices=sorted(STREAMING_JOBS))
    flow.add_argument("--source")
    flow.add_argument("--table", action="append", default=[], metavar="NAME=FOLDER")
    flow.add_argument("--output", required=True)
    flow.add_argument("--checkpoint", required=True)
    flow.add_argument("--every", help="processing-time trigger, e.g. '1 minute'")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("collision-analytics").getOrCreate()
    if args.command == "report":
        if args.table:
            tables = load_table_paths(spark, dict(item.split("=", 1) for item in args.table))
        elif args.tables:
            tables = load_tables(spark, args.tables, suffix=f".{args.format}")
        else:
            parser.error("give --tables DIR or one --table NAME=PATH per table")
        report = run_report_job(tables, args.output, persist_inputs=args.persist_inputs)
        report.orderBy("ANALYSIS_NO").show(truncate=False)
        return 0
    if args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else None
        if args.job == "report-refresh":
            sources = dict(item.split("=", 1) for item in args.table)
            result = S.report_refresh(spark, sources, f"{args.output}/store", args.output, args.checkpoint, trigger=trigger)
        elif args.job == "units-quarantine":
            result = S.units_quarantine(
                spark, args.source, f"{args.output}/units", f"{args.output}/units_quarantine",
                args.checkpoint, trigger=trigger,
            )
        else:
            result = STREAMING_JOBS[args.job](spark, args.source, args.output, args.checkpoint, trigger=trigger)
        result.show(20, truncate=False)
        return 0
    job = getattr(jobs, args.name, None)
    if job is None or args.name.startswith("_"):
        print(f"unknown query: {args.name}", file=sys.stderr)
        return 2
    result = job(spark, args.tables)
    if args.output:
        replace_output(spark, args.output, result.write.mode("overwrite").parquet)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
