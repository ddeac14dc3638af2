"""CSV exports of the raw tables and the check that they read back unchanged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import RAW_TABLES
from salesmart.sources.csv import read_csv_table, write_csv_table


def same_multiset(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row with ``same_rows``: whether both tables hold the same rows equally often.

    ``surplus`` is the number of rows that ``left`` has more than ``right``, negative if fewer.
    Rows are grouped on every column (NULL equal to NULL, values compared exactly) with a +1/-1
    tally per side, so the comparison is one aggregation without a join.
    """
    cols = left.columns
    tally = left.select(*cols, F.lit(1).alias("_side")).unionByName(
        right.select(*cols, F.lit(-1).alias("_side"))
    ).groupBy(*cols).agg(F.sum("_side").alias("_balance"))
    return tally.agg(
        (F.count_if(F.col("_balance") != 0) == 0).alias("same_rows"),
        F.coalesce(F.sum("_balance"), F.lit(0)).alias("surplus"),
    )


def csv_round_trip(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every table as headered CSV under ``root`` and compare it with what reads back.

    Rows are counted while they are written and compared, so no table or file is read only to count.
    """
    written = {}
    for name, df in tables.items():
        seen = Observation()
        write_csv_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{root.rstrip('/')}/{name}")
        written[name] = seen.get["rows"]
    parts = []
    for name, df in tables.items():
        # Any text field may hold a line break; the export is written in parts, which stay parallel.
        back = read_csv_table(spark, f"{root.rstrip('/')}/{name}", name, multiLine="true")
        rows = F.lit(written[name]).cast("bigint")
        parts.append(
            same_multiset(df, back).select(
                F.lit(name).alias("table_name"),
                rows.alias("rows_written"),
                (rows - F.col("surplus")).alias("rows_read"),
                "same_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL of a lossless round trip: every row read back, nothing changed.
CSV_ROUND_TRIP_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, "
    f"true AS same_rows FROM {t}"
    for t in RAW_TABLES
)
