"""Command line: run one job as a batch job and store its result.

    python -m trendlab list
    python -m trendlab run monthly_volume_vs_crash_count --source /data/tables --output /data/out/q1

``--source`` is the folder holding the input tables as ``<table>.parquet``, or
as headered ``<table>.csv`` with ``--format csv``. ``--table liquor_invoices=<folder>``
reads one table from elsewhere, such as the typed table an ingest job wrote.
The result is written as Parquet to ``--output`` (or shown when absent). The
session comes from ``spark-submit`` settings; set ``spark.checkpoint.dir`` to a
folder shared by all executors.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from trendlab.catalog import JOBS
from trendlab.sources.tables import TableFolder


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="trendlab")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source", required=True, help="folder holding the input tables")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the input tables")
    run.add_argument("--table", action="append", default=[], metavar="NAME=FOLDER", help="read this table from a Parquet folder of its own")
    run.add_argument("--output", help="folder to write the result to (Parquet, overwritten)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"trendlab {args.job}").getOrCreate()
    job, source = JOBS[args.job], args.source
    if args.format != "parquet" or args.table:
        source = TableFolder(spark, source, args.format, dict(t.split("=", 1) for t in args.table))
    if args.output and "output" in inspect.signature(job).parameters:
        # The job stores its own tables, all of them below the given folder.
        job(spark, source, output=args.output)
        return 0
    result = job(spark, source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
