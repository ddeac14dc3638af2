"""Data-quality checks of the raw exports: quarantine with reasons, NULL and duplicate profiles,
referential integrity and exact deduplication.

Repeated rows are found by grouping on every column. Partial aggregation combines copies in the
task that read them, so even a group of copies holding a large share of a table costs one small
shuffle record per task.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import KNOWN_STATUSES
from salesmart.functions.money import strip_space
from salesmart.operators.rows import replicate_rows
from salesmart.schemas import RAW_COLUMNS


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _split_repeats(tagged: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows tagged with a ``reason`` (NULL when every rule passes) into valid and quarantined.

    Of ``n`` equal rows passing every rule, one is valid and ``n - 1`` are quarantined as
    ``repeated_row``; rows breaking a rule are all quarantined. The input is read once: equal
    rows are counted in one aggregation (combined in the task that read them), and both outputs
    expand those counts again, spreading large counts over tasks.
    """
    counted = tagged.groupBy(*cols, "reason").agg(F.count(F.lit(1)).alias("_n"))
    passing = counted.where(F.col("reason").isNull())
    valid = passing.select(*cols)
    broken = replicate_rows(counted.where(F.col("reason").isNotNull()), F.col("_n")).select(
        *cols, "reason"
    )
    repeats = replicate_rows(passing.where(F.col("_n") > 1), F.col("_n") - 1).select(
        *cols, F.lit("repeated_row").alias("reason")
    )
    return valid, broken.unionByName(repeats)


def validate_orders(orders: DataFrame,
                    known_statuses: Iterable[str] = KNOWN_STATUSES) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined orders; quarantined rows carry the first rule they break.

    Rules in order: ``null_order_id``, ``null_customer_id``, ``null_status``, ``unknown_status``
    (the status, trimmed and lower-cased, is not a known lifecycle status),
    ``null_purchase_time``, ``repeated_row``.
    """
    status = F.lower(strip_space(F.col("order_status")))
    rules = [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_status", F.col("order_status").isNull()),
        ("unknown_status", ~status.isin(list(known_statuses))),
        ("null_purchase_time", F.col("order_purchase_timestamp").isNull()),
    ]
    return _split_repeats(orders.withColumn("reason", _first_reason(rules)), orders.columns)


def _flag_known(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate_order_items(items: DataFrame, orders: DataFrame,
                         products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined order lines; quarantined rows carry the first rule they break.

    Rules in order: ``null_key``, ``unknown_order``, ``unknown_product``, ``null_price``,
    ``negative_price`` (0.0 is valid), ``null_freight``, ``repeated_row``.
    """
    cols = items.columns
    flagged = _flag_known(
        _flag_known(items, orders, "order_id", "_order_known"), products, "product_id",
        "_product_known",
    )
    rules = [
        ("null_key", F.col("order_id").isNull() | F.col("order_item_id").isNull()
         | F.col("product_id").isNull()),
        ("unknown_order", ~F.col("_order_known")),
        ("unknown_product", ~F.col("_product_known")),
        ("null_price", F.col("price").isNull()),
        ("negative_price", F.col("price") < 0),
        ("null_freight", F.col("freight_value").isNull()),
    ]
    return _split_repeats(flagged.withColumn("reason", _first_reason(rules)), cols)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of every table; empty strings are not NULL."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        parts.append(
            counts.unpivot("rows", df.columns, "column_name", "nulls").select(
                F.lit(name).alias("table_name"), "column_name", "rows",
                F.col("nulls").cast("bigint").alias("nulls"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows and first-column keys whose rows differ, per table."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = variants.groupBy(key).agg(
            F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("rows")
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col(key).isNotNull()).cast("bigint").alias("distinct_keys"),
                F.count_if(F.col("variants") > 1).cast("bigint").alias("keys_with_conflict"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "distinct_keys",
                "keys_with_conflict",
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Relations between the raw tables: child table, child column, parent table, parent column.
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("purchase_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("payments", "order_id", "purchase_orders", "order_id"),
    ("reviews", "order_id", "purchase_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translations", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def referential_integrity_report(
        tables: dict[str, DataFrame],
        relations: Iterable[tuple[str, str, str, str]] = RELATIONS) -> DataFrame:
    """Child rows whose reference is NULL or finds no parent, per relation.

    All relations are checked together: child references of every relation are tagged with the
    relation's name and counted per value in one aggregation, so a hot reference costs one row
    afterwards; parent keys are tagged the same way, and one join and one aggregation give every
    relation's counts.
    """
    relations = list(relations)
    names = [f"{child}.{ccol}->{parent}.{pcol}" for child, ccol, parent, pcol in relations]
    refs = reduce(DataFrame.unionByName, [
        tables[child].select(F.lit(name).alias("relation"), F.lit(f"{parent}.{pcol}").alias("_key"),
                             F.col(ccol).cast("string").alias("_ref"))
        for name, (child, ccol, parent, pcol) in zip(names, relations)
    ]).groupBy("relation", "_key", "_ref").agg(F.count(F.lit(1)).alias("n"))
    # Each parent key column is read once, however many relations point to it.
    parent_keys = sorted({(parent, pcol) for _, _, parent, pcol in relations})
    parents = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(f"{parent}.{pcol}").alias("_key"),
                              F.col(pcol).cast("string").alias("_ref"))
        for parent, pcol in parent_keys
    ]).where(F.col("_ref").isNotNull()).distinct().withColumn("_found", F.lit(True))
    n = F.col("n")
    counts = refs.join(parents, ["_key", "_ref"], "left").groupBy("relation").agg(
        F.sum(n).alias("child_rows"),
        F.sum(F.when(F.col("_ref").isNull(), n)).alias("null_rows"),
        F.sum(F.when(F.col("_ref").isNotNull() & F.col("_found").isNull(), n)).alias("orphan_rows"),
    )
    spark = refs.sparkSession
    every = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("relation"))
    # One row per relation, also for an empty child table; the counts hold one row per relation.
    return every.join(F.broadcast(counts), "relation", "left").select(
        "relation",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("child_rows", "null_rows", "orphan_rows")],
    )


def dedupe(df: DataFrame) -> DataFrame:
    """One row for each set of rows equal in every column (NULL equal to NULL)."""
    return df.distinct()


# Reference SQL of the checks over the nine raw tables, for checking the Spark plans on an
# independent engine.
def _null_profile_sql() -> str:
    parts = []
    for table, columns in RAW_COLUMNS.items():
        for column, _ in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {column} IS NULL) AS nulls FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


def _duplicate_row_report_sql() -> str:
    parts = []
    for table, columns in RAW_COLUMNS.items():
        key = columns[0][0]
        parts.append(
            f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM "
            f"{table})) AS repeated_rows, "
            f"(SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) "
            f"GROUP BY {key} HAVING count(*) > 1) WHERE {key} IS NOT NULL) AS keys_with_conflict"
        )
    return "\nUNION ALL ".join(parts)


def _referential_integrity_sql() -> str:
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        parts.append(
            f"SELECT '{child}.{ccol}->{parent}.{pcol}' AS relation, count(*) AS child_rows, "
            f"count(*) FILTER (WHERE {ccol} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE {ccol} IS NOT NULL AND {ccol} NOT IN "
            f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows "
            f"FROM {child}"
        )
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
DUPLICATE_ROW_REPORT_SQL = _duplicate_row_report_sql()
REFERENTIAL_INTEGRITY_REPORT_SQL = _referential_integrity_sql()

_ORDER_COLUMNS = ", ".join(c for c, _ in RAW_COLUMNS["purchase_orders"])
_ITEM_COLUMNS = ", ".join(c for c, _ in RAW_COLUMNS["order_items"])
_STATUS_LIST = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)

VALIDATE_ORDERS_SQL = f"""
WITH tagged AS (
  SELECT *, CASE
      WHEN order_id IS NULL THEN 'null_order_id'
      WHEN customer_id IS NULL THEN 'null_customer_id'
      WHEN order_status IS NULL THEN 'null_status'
      WHEN lower(trim(order_status, ' \t\n\r\f\v')) NOT IN ({_STATUS_LIST}) THEN 'unknown_status'
      WHEN order_purchase_timestamp IS NULL THEN 'null_purchase_time' END AS reason
  FROM purchase_orders)
SELECT {_ORDER_COLUMNS}, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT {_ORDER_COLUMNS}, 'repeated_row' FROM (
  SELECT *, row_number() OVER (PARTITION BY {_ORDER_COLUMNS}) AS copy
  FROM tagged WHERE reason IS NULL) WHERE copy > 1
"""

VALIDATE_ORDER_ITEMS_SQL = f"""
WITH tagged AS (
  SELECT *, CASE
      WHEN order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL THEN 'null_key'
      WHEN order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL)
        THEN 'unknown_order'
      WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
        THEN 'unknown_product'
      WHEN price IS NULL THEN 'null_price'
      WHEN price < 0 THEN 'negative_price'
      WHEN freight_value IS NULL THEN 'null_freight' END AS reason
  FROM order_items)
SELECT {_ITEM_COLUMNS}, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT {_ITEM_COLUMNS}, 'repeated_row' FROM (
  SELECT *, row_number() OVER (PARTITION BY {_ITEM_COLUMNS}) AS copy
  FROM tagged WHERE reason IS NULL) WHERE copy > 1
"""
