"""Run any job of the catalog from the command line and store its result.

    python -m salesmart.plans.run partition_skew /data/raw /data/reports/skew
    spark-submit --py-files salesmart.zip salesmart/plans/run.py weekly_sales_dense \\
        /data/raw /data/features/dense --format parquet

The result is written with Spark (Parquet by default, or headered CSV) and replaces the output
location.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salesmart.plans import catalog
from salesmart.sources.csv import write_csv_table


def job_names() -> list[str]:
    """Public jobs of the catalog: functions of (spark, location)."""
    return sorted(
        name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a job over a folder of raw tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("input", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("output", help="folder to replace with the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = getattr(catalog, args.job)(spark, args.input)
    if args.format == "csv":
        write_csv_table(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
