"""The end-to-end weekly sales job and the partition-level maintenance of its output.

The job reads the five sales inputs with declared schemas, builds weekly sales and replaces the
output location with Parquet partitioned by week. Files are committed by Spark's output committer
only when every task has finished, so a failed or stopped run leaves either the previous output or
nothing half-written, and a rerun produces the same output.

Run it with ``spark-submit --py-files salesmart.zip salesmart/plans/job.py --input IN --output OUT``
or, on one machine, ``python -m salesmart.plans.job --input IN --output OUT``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.history import classified_lines, clean_history
from salesmart.operators.planning import best_category_forecast
from salesmart.operators.sales import weekly_sales_from
from salesmart.operators.series import weekly_category_sales
from salesmart.schemas import SALES_INPUTS, SERIES_ORDER, WEEK, weekly_sales_schema
from salesmart.sources.csv import scan_table_csv
from salesmart.sources.sinks import (
    read_partitioned,
    read_weekly_sales,
    replace_partitions,
    write_partitioned,
)
from salesmart.sources.tables import load_tables
from salesmart.workspace import cut_lineage


def open_inputs(spark: SparkSession, location: str, input_format: str = "parquet") -> dict[str, DataFrame]:
    """The five sales inputs under ``location``: ``<table>.parquet`` or ``<table>.csv`` each."""
    if input_format == "parquet":
        return load_tables(spark, location, SALES_INPUTS)
    if input_format == "csv":
        return {t: scan_table_csv(spark, location, t) for t in SALES_INPUTS}
    raise ValueError(f"unknown input format {input_format!r}")


def weekly_sales_job(spark: SparkSession, input_location: str, output_location: str,
                     partition_by: str | Sequence[str] = (WEEK,),
                     input_format: str = "parquet") -> DataFrame:
    """Build weekly sales from raw inputs, replace the output with it, and return it read back.

    The output holds one folder per partition value (the week by default; a NULL week goes to the
    default partition). Rows are clustered by partition value and sorted in series order inside
    each file.
    """
    weekly = weekly_sales_from(open_inputs(spark, input_location, input_format), sort=False)
    write_partitioned(weekly, output_location, partition_by, order_within=SERIES_ORDER)
    return read_partitioned(spark, output_location, weekly_sales_schema())


def sales_forecast_job(spark: SparkSession, input_location: str, output_location: str,
                       input_format: str = "parquet") -> DataFrame:
    """Forecast the next weeks' sales of every category from raw inputs, each by its best method.

    The forecasts replace those of the last run at ``output_location`` and are returned read back.
    """
    weekly = weekly_sales_from(open_inputs(spark, input_location, input_format), sort=False)
    forecasts = best_category_forecast(weekly_category_sales(weekly))
    forecasts.write.mode("overwrite").parquet(output_location)
    return spark.read.schema(forecasts.schema).parquet(output_location)


def clean_history_job(spark: SparkSession, input_location: str, output_location: str,
                      input_format: str = "parquet") -> DataFrame:
    """Rebuild the clean sales history from raw inputs and return it read back.

    ``<output>/history`` holds it partitioned by week, and ``<output>/quarantine`` the order lines that
    do not count, with their reason. Both replace those of the last run.
    """
    inputs = open_inputs(spark, input_location, input_format)
    lines = cut_lineage(classified_lines(*[inputs[t] for t in SALES_INPUTS]))
    rejected = lines.where(F.col("reason").isNotNull())
    rejected.select(*inputs["order_items"].columns, "reason").write.mode("overwrite").parquet(
        f"{output_location}/quarantine")
    history = clean_history(lines)
    write_partitioned(history, f"{output_location}/history", WEEK, order_within=SERIES_ORDER)
    return read_partitioned(spark, f"{output_location}/history", history.schema)


def _catalog_table(spark: SparkSession, path: str) -> str:
    name = f"weekly_sales_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f.simpleString().replace(":", " ", 1) for f in weekly_sales_schema().fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({WEEK}) LOCATION '{path}'"
    )
    return name


def clear_week_partitions(spark: SparkSession, path: str, weeks: Iterable[str]) -> None:
    """Leave the given week partitions of a stored weekly sales table without rows.

    Runs Spark SQL ``INSERT OVERWRITE ... PARTITION`` with no rows through a catalog entry that
    exists only for the duration of the call; other partitions are not touched.
    """
    weeks = list(weeks)
    if not weeks:
        return
    name = _catalog_table(spark, path)
    try:
        nothing = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in weekly_sales_schema().fields if f.name != WEEK
        )
        for week in weeks:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({WEEK} = DATE'{week}') "
                f"SELECT {nothing} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def purchase_time_in_weeks(weeks: Iterable[str]) -> Column:
    """Purchase times from Monday 00:00 to the end of Sunday of each week given by its Sunday."""
    ts = F.col("order_purchase_timestamp")
    cond = None
    for week in weeks:
        sunday = dt.date.fromisoformat(str(week))
        if sunday.weekday() != 6:
            raise ValueError(f"weeks are named by their closing Sunday; {week} is not a Sunday")
        start = F.lit(f"{sunday - dt.timedelta(days=6)} 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{sunday + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
        term = (ts >= start) & (ts < end)
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def refresh_weeks(spark: SparkSession, tables: dict[str, DataFrame], stored_path: str,
                  weeks: Iterable[str]) -> DataFrame:
    """Recompute the listed weeks of a stored, week-partitioned weekly sales table.

    Only those week partitions are rewritten; weeks that end without sales are left empty. The
    listed weeks become purchase-time ranges on the orders scan, which Parquet uses to skip row
    groups, and only lines of those orders are aggregated and joined.
    """
    weeks = sorted(set(weeks))
    wanted = F.col(WEEK).isin([F.lit(w).cast("date") for w in weeks])
    orders = tables["purchase_orders"].where(purchase_time_in_weeks(weeks))
    # Only lines of those orders matter; when the orders of the listed weeks are few, adaptive
    # execution broadcasts their ids and the other lines are dropped where they are read.
    items = tables["order_items"].join(orders.select("order_id"), "order_id", "left_semi")
    # The recomputed weeks are stored once in the checkpoint folder: they are written and their
    # week list is read without building them twice.
    fresh = cut_lineage(
        weekly_sales_from({**tables, "purchase_orders": orders, "order_items": items},
                          sort=False).where(wanted)
    )
    # Both week lists are bounded by the number of listed weeks.
    stored = {
        r[0].isoformat()
        for r in read_weekly_sales(spark, stored_path).where(wanted).select(WEEK).distinct().collect()
    }
    written = {r[0].isoformat() for r in fresh.select(WEEK).distinct().collect()}
    replace_partitions(fresh, stored_path, WEEK, order_within=SERIES_ORDER)
    # Weeks that now have no sales but still hold old rows are emptied explicitly.
    clear_week_partitions(spark, stored_path, sorted(stored - written))
    return read_weekly_sales(spark, stored_path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build weekly sales and write them as Parquet.")
    parser.add_argument("--input", required=True, help="folder holding the five sales inputs")
    parser.add_argument("--output", required=True, help="folder to replace with the output")
    parser.add_argument("--partition-by", nargs="+", default=[WEEK], help="partition columns")
    parser.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("weekly-sales").getOrCreate()
    written = weekly_sales_job(spark, args.input, args.output, args.partition_by,
                               args.input_format)
    written.agg(F.count(F.lit(1))).collect()


if __name__ == "__main__":
    main()
