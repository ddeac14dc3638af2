"""Jobs that write checked copies of raw tables: clean rows, quarantined rows, deduplicated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.operators import payments as payment_ops
from salesmart.operators import quality
from salesmart.schemas import RAW_TABLES


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_checked(valid: DataFrame, quarantined: DataFrame, root: str) -> tuple[str, str]:
    """Write valid rows and quarantined rows (with their reason) in one job.

    Both land under ``root`` as two tables, ``table=clean`` and ``table=quarantine``; writing them
    together computes the shared checks once. Returns the two table paths.
    """
    both = valid.withColumn("reason", F.lit(None).cast("string")).withColumn(
        "table", F.lit("clean")
    ).unionByName(quarantined.withColumn("table", F.lit("quarantine")))
    both.write.mode("overwrite").partitionBy("table").parquet(root)
    return f"{root}/table=clean", f"{root}/table=quarantine"


def read_checked(spark: SparkSession, root: str, schema: StructType, table: str) -> DataFrame:
    """One of the two tables written by ``write_checked``; empty when it received no rows."""
    stored = spark.read.schema(StructType([*schema.fields, StructField("table", StringType())]))
    return stored.parquet(root).where(F.col("table") == table).select(*schema.fieldNames())


def quarantine_orders(spark: SparkSession, orders: DataFrame, root: str) -> DataFrame:
    """Write clean and quarantined orders below ``root``; return the quarantine."""
    valid, quarantined = quality.validate_orders(orders)
    write_checked(valid, quarantined, root)
    return read_checked(spark, root, quarantined.schema, "quarantine")


def quarantine_order_items(spark: SparkSession, items: DataFrame, orders: DataFrame,
                           products: DataFrame, root: str) -> DataFrame:
    """Write clean and quarantined order lines below ``root``; return the quarantine."""
    valid, quarantined = quality.validate_order_items(items, orders, products)
    write_checked(valid, quarantined, root)
    return read_checked(spark, root, quarantined.schema, "quarantine")


def quarantine_payments(spark: SparkSession, payments: DataFrame, root: str) -> DataFrame:
    """Write payments with readable amounts and, as a quarantine, those without; return all rows.

    One job writes both tables below ``root``: ``parsed=true`` and ``parsed=false``.
    """
    parsed = payment_ops.parse_payment_values(payments)
    parsed.write.mode("overwrite").partitionBy("parsed").parquet(root)
    return spark.read.schema(parsed.schema).parquet(root).select(*parsed.columns)


def dedupe_tables(spark: SparkSession, tables: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Write each table without exact repeated rows to ``<target_root>/<table>``.

    Returns one row per table with the rows read and the rows written, counted on the stored
    copies.
    """
    for name, df in tables.items():
        _write(quality.dedupe(df), f"{target_root}/{name}")
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("table_name"),
            "rows_in",
            spark.read.schema(df.schema).parquet(f"{target_root}/{name}")
            .agg(F.count(F.lit(1))).scalar().alias("rows_out"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL of the deduplication report over the nine raw tables.
DEDUPE_RAW_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out"
    for t in RAW_TABLES
)
