"""Diagnostics of the weekly sales table and its build: key skew, group sizes, value domains,
rows lost at each step and the reasons behind them.

Everything stays lazy and distributed: group counts are aggregated again in Spark, and scalars
such as a minimum enter other expressions as scalar subqueries, never through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status
from salesmart.operators import sales
from salesmart.schemas import WEEK

KeySet = str | Sequence[str]

# The key sets whose skew the weekly sales table reports.
DEFAULT_SKEW_KEY_SETS: tuple[tuple[str, ...], ...] = (
    ("product_id",),
    ("product_category_name_english",),
    (WEEK,),
    (WEEK, "product_category_name_english"),
)

SIZE_GROUPINGS: tuple[str, ...] = ("product_id", "product_category_name_english")


def _keys(keys: KeySet) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_counts(df: DataFrame, keys: KeySet = "product_category_name_english") -> DataFrame:
    """Rows per value of one or more keys; NULL is a value of its own."""
    return df.groupBy(*_keys(keys)).count()


def _key_set_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per key set: its index and its name, built in the JVM."""
    labels = F.array(*[F.lit(n) for n in names])
    return spark.range(len(names)).select(
        F.col("id").cast("int").alias("set_id"),
        F.element_at(labels, (F.col("id") + 1).cast("int")).alias("key_set"),
    )


def _grouped_sizes(df: DataFrame, key_sets: list[list[str]]) -> DataFrame:
    """Group sizes of several key sets in one pass, tagged with the index of their key set.

    ``groupingSets`` expands each row once per key set and aggregates all of them together, so the
    input is read and shuffled once instead of once per key set.
    """
    columns = sorted({c for ks in key_sets for c in ks})
    sets = [[F.col(c) for c in ks] for ks in key_sets]
    gid = F.grouping_id(*[F.col(c) for c in columns])
    counted = df.groupingSets(sets, *columns).agg(gid.alias("_gid"), F.count(F.lit(1)).alias("n"))
    # grouping_id sets a bit for each column left out of the grouping; map that back to the set.
    ids = {}
    for i, ks in enumerate(key_sets):
        bits = 0
        for pos, c in enumerate(columns):
            if c not in ks:
                bits |= 1 << (len(columns) - 1 - pos)
        ids[bits] = i
    set_id = reduce(
        lambda acc, kv: acc.when(F.col("_gid") == kv[0], F.lit(kv[1])),
        list(ids.items())[1:],
        F.when(F.col("_gid") == list(ids)[0], F.lit(list(ids.values())[0])),
    )
    return counted.select(set_id.alias("set_id"), "n")


def _key_sets(key_sets) -> list[list[str]]:
    """A column name or a list of names is one key set; a list of those is several."""
    if isinstance(key_sets, str):
        return [[key_sets]]
    items = list(key_sets)
    if items and all(isinstance(k, str) for k in items):
        return [items]
    return [_keys(k) for k in items]


def partition_skew(df: DataFrame,
                   key_sets: KeySet | Iterable[KeySet] = DEFAULT_SKEW_KEY_SETS) -> DataFrame:
    """Largest key group divided by the mean group size, one row per key set.

    ``key_sets`` is a column name, a list of names forming one key, or a list of such keys.
    Columns: ``key_set`` (column names joined by commas), ``rows``, ``groups``, ``max_group``,
    ``mean_group`` and ``skew``. This describes key groups, not Spark tasks, and is not the
    statistical skewness. With no rows, ``groups`` and ``max_group`` are 0 and the ratios NULL.
    """
    sets = _key_sets(key_sets)
    names = [",".join(k) for k in sets]
    sizes = _grouped_sizes(df, sets).groupBy("set_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"), F.max("n").alias("max_group")
    )
    out = _key_set_frame(df.sparkSession, names).join(F.broadcast(sizes), "set_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    groups = F.coalesce(F.col("groups"), F.lit(0)).cast("bigint")
    mean = F.when(groups > 0, rows / groups)
    return out.select(
        "key_set",
        rows.alias("rows"),
        groups.alias("groups"),
        F.coalesce(F.col("max_group"), F.lit(0)).cast("bigint").alias("max_group"),
        mean.alias("mean_group"),
        F.when(groups > 0, F.col("max_group") / mean).alias("skew"),
    )


def group_size_summary(df: DataFrame,
                       groupings: str | Iterable[str] = SIZE_GROUPINGS) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of group sizes per grouping column."""
    names = [groupings] if isinstance(groupings, str) else list(groupings)
    sizes = _grouped_sizes(df, [[g] for g in names]).groupBy("set_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg("n").alias("mean"),
        F.stddev_samp("n").alias("stddev"),
        F.min("n").alias("min"),
        F.max("n").alias("max"),
    )
    out = _key_set_frame(df.sparkSession, names).withColumnRenamed("key_set", "grouping")
    return out.join(F.broadcast(sizes), "set_id", "left").select(
        "grouping",
        F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"),
        "mean",
        "stddev",
        F.col("min").cast("bigint").alias("min"),
        F.col("max").cast("bigint").alias("max"),
    )


def group_size_histogram(df: DataFrame, keys: KeySet = "product_id", bins: int = 10) -> DataFrame:
    """Equal-width histogram of group sizes with ``bins`` bins, empty bins included.

    Bins are closed on the left and the last one on both sides. When every group has the same
    size, one bin holds them all with equal bounds.
    """
    sizes = key_counts(df, keys).select(F.col("count").alias("n"))
    # One scalar subquery carries both bounds into the expressions below.
    bounds = sizes.agg(F.struct(F.min("n").alias("lo"), F.max("n").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(float(bins))
    binned = sizes.select(
        F.when(lo == hi, F.lit(0))
        .otherwise(F.least(F.floor((F.col("n") - lo) / width), F.lit(bins - 1)))
        .cast("int")
        .alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("groups"))
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = all_bins.where(lo.isNotNull() & ((F.col("bin") == 0) | (lo != hi)))
    lower = F.when(lo == hi, lo.cast("double")).otherwise(lo + F.col("bin") * width)
    upper = F.when(lo == hi, hi.cast("double")).otherwise(lo + (F.col("bin") + 1) * width)
    return frame.join(F.broadcast(binned), "bin", "left").select(
        "bin",
        lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"),
        F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The domain of a column exactly as stored; NULL, if present, is one row."""
    return df.select(column).distinct()


def stage_row_counts(orders: DataFrame, items: DataFrame, products: DataFrame,
                     translations: DataFrame, customers: DataFrame,
                     excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Rows left after the status filter and after each inner join of the weekly sales build."""
    kept = sales.kept_order_weeks(orders, excluded)
    lines = kept.join(sales.order_product_totals(items), "order_id")
    with_products = lines.join(sales.products_english(products, translations), "product_id")
    with_customers = with_products.join(sales.customer_locations(customers), "customer_id")
    weekly = sales.weekly_totals(with_customers)
    # Rows read and rows kept come from one pass over the orders.
    order_counts = orders.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(is_kept_status("order_status", excluded)).alias("kept"),
    ).select(F.explode(F.array(
        F.struct(F.lit("orders_read").alias("stage"), F.col("read").alias("rows")),
        F.struct(F.lit("orders_kept").alias("stage"), F.col("kept").alias("rows")),
    )).alias("s")).select("s.stage", "s.rows")
    stages = [
        ("order_lines_joined", lines),
        ("products_joined", with_products),
        ("customers_joined", with_customers),
        ("weekly_rows", weekly),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        for name, df in stages
    ]
    return reduce(DataFrame.unionByName, [order_counts, *counts])


def join_loss_report(orders: DataFrame, items: DataFrame, products: DataFrame,
                     translations: DataFrame, customers: DataFrame,
                     excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Why order-product pairs of kept orders are missing from weekly sales.

    Each distinct pair gets the first reason that applies: ``unknown_product``,
    ``null_category``, ``untranslated_category``, ``unknown_customer``, else ``kept``. One row per
    reason with the number of pairs and of order lines behind them.
    """
    kept = orders.where(is_kept_status("order_status", excluded)).select(
        "order_id", "customer_id"
    ).distinct()
    known_customers = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    order_flags = kept.join(known_customers, "customer_id", "left").groupBy("order_id").agg(
        F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("customer_known")
    )
    categories = translations.select("product_category_name").distinct().withColumn(
        "_translated", F.lit(True)
    )
    product_flags = (
        products.select("product_id", "product_category_name")
        .join(categories, "product_category_name", "left")
        .groupBy("product_id")
        .agg(
            F.max(F.col("product_category_name").isNotNull()).alias("has_category"),
            F.max(F.coalesce(F.col("_translated"), F.lit(False))).alias("translated"),
        )
    )
    pairs = (
        items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
        .join(order_flags, "order_id")
        .join(product_flags, "product_id", "left")
    )
    reason = (
        F.when(F.col("has_category").isNull(), "unknown_product")
        .when(~F.col("has_category"), "null_category")
        .when(~F.col("translated"), "untranslated_category")
        .when(~F.col("customer_known"), "unknown_customer")
        .otherwise("kept")
    )
    return pairs.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("lines").cast("bigint").alias("lines")
    )


def orders_without_items(orders: DataFrame, items: DataFrame,
                         excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Kept orders with no order lines, once per order id."""
    return (
        orders.where(is_kept_status("order_status", excluded))
        .join(items.select("order_id"), "order_id", "left_anti")
        .select("order_id", "order_status", "order_purchase_timestamp")
        .distinct()
    )


def untranslated_categories(products: DataFrame, translations: DataFrame,
                            items: DataFrame) -> DataFrame:
    """Non-NULL local categories without an exact translation, with products and order lines."""
    missing = (
        products.where(F.col("product_category_name").isNotNull())
        .select("product_id", "product_category_name")
        .join(translations.select("product_category_name"), "product_category_name", "left_anti")
        .distinct()
    )
    per_category = missing.groupBy("product_category_name").agg(
        F.countDistinct("product_id").alias("products")
    )
    # Lines are counted per product before the join, so a hot product is one row there.
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    lines = per_product.join(missing, "product_id").groupBy("product_category_name").agg(
        F.sum("_lines").alias("lines")
    )
    return per_category.join(lines, "product_category_name", "left").select(
        "product_category_name",
        "products",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


# Reference SQL of the diagnostics, for checking the Spark plans on an independent engine.
_WEEKLY = f"({sales.WEEKLY_SALES_SQL})"

KEY_COUNTS_SQL = f"""
SELECT product_category_name_english, count(*) AS count
FROM {_WEEKLY} w GROUP BY 1
"""

PARTITION_SKEW_SQL = f"""
WITH w AS {_WEEKLY},
sizes AS (
  SELECT 'product_id' AS key_set, count(*) AS n FROM w GROUP BY product_id
  UNION ALL SELECT 'product_category_name_english', count(*) FROM w
    GROUP BY product_category_name_english
  UNION ALL SELECT 'order_purchase_week_end_sunday', count(*) FROM w
    GROUP BY order_purchase_week_end_sunday
  UNION ALL SELECT 'order_purchase_week_end_sunday,product_category_name_english', count(*)
    FROM w GROUP BY order_purchase_week_end_sunday, product_category_name_english)
SELECT key_set, CAST(sum(n) AS BIGINT) AS rows, count(*) AS groups, max(n) AS max_group,
       sum(n) / count(*) AS mean_group, max(n) / (sum(n) / count(*)) AS skew
FROM sizes GROUP BY key_set
"""

GROUP_SIZE_SUMMARY_SQL = f"""
WITH w AS {_WEEKLY},
sizes AS (
  SELECT 'product_id' AS grouping, count(*) AS n FROM w GROUP BY product_id
  UNION ALL SELECT 'product_category_name_english', count(*) FROM w
    GROUP BY product_category_name_english)
SELECT grouping, count(*) AS groups, avg(n) AS mean, stddev_samp(n) AS stddev,
       min(n) AS min, max(n) AS max
FROM sizes GROUP BY grouping
"""

GROUP_SIZE_HISTOGRAM_SQL = f"""
WITH sizes AS (SELECT count(*) AS n FROM {_WEEKLY} w GROUP BY product_id),
b AS (SELECT min(n) AS lo, max(n) AS hi, (max(n) - min(n)) / 10.0 AS width FROM sizes),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i)),
binned AS (
  SELECT CASE WHEN b.lo = b.hi THEN 0
              ELSE CAST(least(floor((n - b.lo) / b.width), 9) AS INTEGER) END AS bin,
         count(*) AS groups
  FROM sizes, b GROUP BY 1)
SELECT bins.bin,
       CASE WHEN b.lo = b.hi THEN CAST(b.lo AS DOUBLE) ELSE b.lo + bins.bin * b.width END AS lower,
       CASE WHEN b.lo = b.hi THEN CAST(b.hi AS DOUBLE)
            ELSE b.lo + (bins.bin + 1) * b.width END AS upper,
       coalesce(binned.groups, 0) AS groups
FROM bins CROSS JOIN b LEFT JOIN binned ON bins.bin = binned.bin
WHERE b.lo IS NOT NULL AND (bins.bin = 0 OR b.lo <> b.hi)
"""

ORDER_STATUS_VALUES_SQL = "SELECT DISTINCT order_status FROM purchase_orders"

PAYMENT_TYPE_VALUES_SQL = "SELECT DISTINCT payment_type FROM payments"

STAGE_ROW_COUNTS_SQL = f"""
WITH kept AS ({sales.KEPT_ORDERS_SQL}), lines AS ({sales.ORDER_PRODUCT_TOTALS_SQL}),
     products_en AS ({sales.PRODUCTS_ENGLISH_SQL}),
     j1 AS (SELECT k.*, l.product_id FROM kept k JOIN lines l USING (order_id)),
     j2 AS (SELECT j1.* FROM j1 JOIN products_en e USING (product_id)),
     j3 AS (SELECT j2.* FROM j2 JOIN customers c USING (customer_id))
SELECT 'orders_read' AS stage, count(*) AS rows FROM purchase_orders
UNION ALL SELECT 'orders_kept', count(*) FROM kept
UNION ALL SELECT 'order_lines_joined', count(*) FROM j1
UNION ALL SELECT 'products_joined', count(*) FROM j2
UNION ALL SELECT 'customers_joined', count(*) FROM j3
UNION ALL SELECT 'weekly_rows', count(*) FROM {_WEEKLY} w
"""

JOIN_LOSS_REPORT_SQL = """
WITH kept AS (
  SELECT DISTINCT order_id, customer_id FROM purchase_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
pairs AS (
  SELECT i.order_id, i.product_id, count(*) AS lines FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM kept) GROUP BY 1, 2),
pf AS (
  SELECT p.product_id, bool_or(p.product_category_name IS NOT NULL) AS has_category,
         bool_or(p.product_category_name IN (SELECT product_category_name
                                             FROM category_translations)) AS translated
  FROM products p GROUP BY 1),
of AS (
  SELECT order_id, bool_or(customer_id IN (SELECT customer_id FROM customers)) AS known
  FROM kept GROUP BY 1),
r AS (
  SELECT CASE WHEN pf.product_id IS NULL THEN 'unknown_product'
              WHEN NOT pf.has_category THEN 'null_category'
              WHEN NOT coalesce(pf.translated, false) THEN 'untranslated_category'
              WHEN NOT of.known THEN 'unknown_customer'
              ELSE 'kept' END AS reason, lines
  FROM pairs JOIN of USING (order_id) LEFT JOIN pf USING (product_id))
SELECT reason, count(*) AS pairs, CAST(sum(lines) AS BIGINT) AS lines FROM r GROUP BY reason
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT order_id, order_status, order_purchase_timestamp FROM purchase_orders o
WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
  AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""

UNTRANSLATED_CATEGORIES_SQL = """
WITH missing AS (
  SELECT DISTINCT product_id, product_category_name FROM products
  WHERE product_category_name IS NOT NULL
    AND product_category_name NOT IN (SELECT product_category_name FROM category_translations))
SELECT m.product_category_name, count(DISTINCT m.product_id) AS products,
       coalesce((SELECT count(*) FROM order_items i JOIN missing m2 USING (product_id)
                 WHERE m2.product_category_name = m.product_category_name), 0) AS lines
FROM missing m GROUP BY 1
"""
