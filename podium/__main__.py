"""Run one job from the command line.

    python -m podium JOB DATA_DIR [--output PATH] [--show N]

JOB is a job name from podium.jobs or podium.streaming.jobs (such as
division_winners or bronze_stream_ingest); DATA_DIR holds the input tables.
With --output the result is written there as Parquet; otherwise the first N
rows are shown.  The session comes from the environment (spark-submit or the
local default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from podium import jobs
from podium.streaming import jobs as stream_jobs


def find_job(name: str):
    for module in (jobs, stream_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m podium", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"podium-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
