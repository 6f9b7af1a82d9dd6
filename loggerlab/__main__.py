"""Run one job from the command line.

    python -m loggerlab JOB FOLDER [name=value ...] [--out PATH]

JOB is a function of ``loggerlab.plans.catalog`` (for example
``build_daily_stats``); FOLDER holds the stored tables. ``name=value``
pairs are passed as keyword parameters (numbers are converted). With
``--out`` the result is written there as Parquet; otherwise its row count
is printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loggerlab.plans import catalog


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return {"true": True, "false": False, "none": None}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loggerlab", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("params", nargs="*", help="name=value keyword parameters")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    job = getattr(catalog, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"loggerlab {args.job}").getOrCreate()
    result = job(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
