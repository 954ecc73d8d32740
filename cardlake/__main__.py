"""Command line: run one job over a feed folder.

    python -m cardlake sales_by_country /data/feeds --show 20
    python -m cardlake daily_sales /data/feeds --out /data/exports/daily_sales

Without --out the result is shown; with --out it is written as Parquet into
a new folder.  Spark settings come from the usual spark-submit options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cardlake.jobs import gold, habits, insights, reports, streams, tables
from cardlake.session import configure

JOB_MODULES = (reports, gold, habits, insights, tables, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardlake", description="Run one cardlake job over a feed folder.")
    parser.add_argument("job", help="job name, e.g. sales_by_country")
    parser.add_argument("source_dir", help="folder holding <feed>.parquet for every raw feed")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"cardlake-{args.job}")
    builder = builder.config("spark.ui.enabled", "true" if args.ui else "false")
    spark = configure(builder.getOrCreate())
    result = find_job(args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
