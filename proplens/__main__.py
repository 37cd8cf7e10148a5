"""Run one job by name: ``python -m proplens JOB DATA_FOLDER [--show N] [--out PATH]``.

The runner creates (or reuses) a Spark session from the usual submit
settings, runs the job on the data folder, and either shows the first rows
or writes the result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from proplens.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="proplens", description="Run a proplens job on a data folder.")
    parser.add_argument("job", choices=sorted(JOBS), help="job name")
    parser.add_argument("data_folder", help="folder holding property_listings.parquet and the city lists")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"proplens-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_folder)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
