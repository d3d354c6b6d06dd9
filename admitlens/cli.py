"""Command-line runner: list the jobs, run one batch job, or start a stream.

    python -m admitlens list
    python -m admitlens run cohort_report /data/hospital --output /out/cohort_report
    python -m admitlens run performance_report /data/hospital --show 20
    python -m admitlens files export-dashboard /in/exports --output /out/dashboard
    python -m admitlens files cohort-dashboard /in/counts --top 20 --show 20
    python -m admitlens stream live-summary --landing L --table T --checkpoint C [--keep-running]

Batch results are written as Parquet (``--output``, a new folder) or printed
(``--show``).  The session comes from the usual ``spark-submit`` settings.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from admitlens.jobs import BATCH_JOBS
from admitlens.plans import aid_model, count_files, dashboard
from admitlens.sources.count_files import read_count_lines
from admitlens.sources.export_lines import read_export_files
from admitlens.streaming import cohort_counts, sessions, telemetry
from admitlens.workspace import fresh_dir

STREAMS = {
    "cohort-counts": cohort_counts.start,
    "sample-ingest": telemetry.start_ingest,
    "live-summary": telemetry.start_live_summary,
    "host-sessions": sessions.start_sessions,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="admitlens", description="Admissions and telemetry analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job over a folder of tables")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet tables")
    files = sub.add_parser("files", help="run a dashboard straight on a folder of files")
    files.add_argument("job", choices=["export-dashboard", "cohort-dashboard"])
    files.add_argument("path", help="CSV exports, or KEY<TAB>COUNT files for the cohort dashboard")
    files.add_argument("--top", type=int, default=10, metavar="N", help="cohorts to rank")
    for command in (run, files):
        target = command.add_mutually_exclusive_group(required=True)
        target.add_argument("--output", help="new folder for the result, written as Parquet")
        target.add_argument("--show", type=int, metavar="ROWS", help="print the first ROWS rows")
    stream = sub.add_parser("stream", help="start an incremental job")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True, help="folder new input files arrive in")
    stream.add_argument("--table", required=True, help="folder of the table kept current")
    stream.add_argument("--checkpoint", required=True, help="folder for the stream's progress")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument("--keep-running", action="store_true", help="keep polling instead of stopping when caught up")
    return parser


def _from_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job == "export-dashboard":
        return dashboard.export_file_dashboard(read_export_files(spark, args.path))
    decoded = count_files.decode_counts(read_count_lines(spark, args.path))
    folder = fresh_dir(spark, "cohort_dashboard")
    logging.getLogger("admitlens").info("model report written below %s", folder)
    return aid_model.write_cohort_dashboard(decoded, folder, args.top)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(BATCH_JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"admitlens-{getattr(args, 'job', None) or args.name}").getOrCreate()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("admitlens").setLevel(logging.INFO)  # row counts and folders written
    if args.command in ("run", "files"):
        result = BATCH_JOBS[args.job](spark, args.data_dir) if args.command == "run" else _from_files(spark, args)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0
    query = STREAMS[args.name](
        spark,
        args.landing,
        args.table,
        args.checkpoint,
        max_files_per_trigger=args.max_files_per_trigger,
        available_now=not args.keep_running,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
