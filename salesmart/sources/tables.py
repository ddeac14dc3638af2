"""Open raw tables stored as Parquet under one location, bound to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import SALES_INPUTS, columns_of, schema_of


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """One raw table read from ``<location>/<table>.parquet`` with its declared schema.

    The schema is passed to the reader, so no file footer decides names or types, filters and
    column selections still reach the Parquet scan, and a missing location fails at once.
    """
    return (
        spark.read.schema(schema_of(table))
        .parquet(table_path(location, table))
        .select(*columns_of(table))
    )


def load_tables(spark: SparkSession, location: str,
                tables: Iterable[str] = SALES_INPUTS) -> dict[str, DataFrame]:
    """Open several raw tables under one location; nothing is read until an action runs."""
    return {name: read_table(spark, location, name) for name in tables}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with the number of stored rows, repeats included.

    All counts run as one Spark job: each branch is a map-side partial count over its own scan.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _counts_sql(tables) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in tables
    )


# Reference SQL of the row counts of the five sales inputs.
LOAD_TABLES_SQL = _counts_sql(SALES_INPUTS)
