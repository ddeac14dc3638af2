"""A clean sales history from raw exports, and the stock that it calls for."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status, week_end_sunday
from salesmart.functions.text import fold_spelling
from salesmart.operators.series import CATEGORY
from salesmart.schemas import SERIES_GRAIN, WEEK

# Stock covers the demand of this many weeks in this percentage of the periods of the last year.
COVERED_WEEKS = 4
COVERED_PERCENT = 95
PERIOD_ENDS = 52


def _one_row_per(df: DataFrame, key: str, *values: Column) -> DataFrame:
    """One row per ``key``; repeats are copies, and should they differ, the greatest one counts."""
    names = [f"_{i}" for i in range(len(values))]
    row = F.max(F.struct(*[v.alias(n) for v, n in zip(values, names, strict=True)]))
    return df.groupBy(key).agg(row.alias("row")).select(key, "row.*")


def classified_lines(orders: DataFrame, items: DataFrame, products: DataFrame,
                     translations: DataFrame, customers: DataFrame,
                     excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Every distinct order line with week, category and buyer place, and why it does not count.

    ``reason`` is NULL for lines that count, else the first that holds: ``unknown_order``,
    ``not_sold``, ``no_purchase_time``, ``no_price``, ``unknown_product``, ``no_category``,
    ``unknown_customer``. Statuses, categories and cities are compared without regard to case,
    accents and spacing. All joins keep the line, so none is lost.
    """
    sold = is_kept_status(fold_spelling("order_status"), excluded)
    known_orders = _one_row_per(
        orders, "order_id", F.col("customer_id"), sold, week_end_sunday("order_purchase_timestamp")
    ).toDF("order_id", "customer_id", "is_sold", WEEK).withColumn("has_order", F.lit(True))
    english = translations.groupBy(fold_spelling("product_category_name").alias("folded")).agg(
        F.min(CATEGORY).alias(CATEGORY))
    known_products = (
        _one_row_per(products, "product_id", fold_spelling("product_category_name"))
        .toDF("product_id", "folded").join(english, "folded", "left")
        .select("product_id", CATEGORY, F.lit(True).alias("has_product")))
    known_customers = _one_row_per(
        customers, "customer_id", fold_spelling("customer_city"), F.col("customer_state")
    ).toDF("customer_id", "customer_city", "customer_state").withColumn("has_customer", F.lit(True))
    lines = (
        items.distinct().join(known_orders, "order_id", "left")
        .join(known_products, "product_id", "left").join(known_customers, "customer_id", "left"))
    rules = (
        ("unknown_order", F.col("has_order").isNull()),
        ("not_sold", ~F.col("is_sold")),
        ("no_purchase_time", F.col(WEEK).isNull()),
        ("no_price", F.col("price").isNull()),
        ("unknown_product", F.col("has_product").isNull()),
        ("no_category", F.col(CATEGORY).isNull()),
        ("unknown_customer", F.col("has_customer").isNull()),
    )
    reason = F.coalesce(*[F.when(broken, name) for name, broken in rules])
    return lines.select(*items.columns, WEEK, CATEGORY, "customer_city", "customer_state",
                        reason.alias("reason"))


def clean_history(lines: DataFrame) -> DataFrame:
    """Units, sales value and freight of the lines that count, per week, product and buyer place."""
    return lines.where(F.col("reason").isNull()).groupBy(*SERIES_GRAIN).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("sales_value"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("shipping_cost"),
    )


def product_stock_targets(history: DataFrame, weeks: int = COVERED_WEEKS,
                          percent: int = COVERED_PERCENT) -> DataFrame:
    """Units of each product to hold so that stock covers ``weeks`` weeks in ``percent`` of cases.

    Cases are all periods of that length, not before the product's first sale, that end in one of the
    last 52 weeks of the table; products without such a period have no row. The target is the smallest
    demand that enough of them do not exceed. One row per product holds its weeks, at most one per
    calendar week.
    """
    per_week = history.groupBy("product_id", WEEK).agg(F.sum("units").alias("units"))
    series = per_week.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct(WEEK, "units"))).alias("sold"), F.min(WEEK).alias("first")
    ).withColumn("latest", history.agg(F.max(WEEK)).scalar())
    first_end = F.greatest(F.date_add("first", 7 * (weeks - 1)), F.date_sub("latest", 7 * (PERIOD_ENDS - 1)))

    def demand(end: Column) -> Column:
        units = [F.coalesce(F.try_element_at("sold", F.date_sub(end, 7 * k)), F.lit(0)) for k in range(weeks)]
        return sum(units[1:], units[0])

    ends = F.sequence(first_end, "latest", F.lit(dt.timedelta(days=7)))
    periods = series.where(first_end <= F.col("latest")).select(
        "product_id", F.transform(ends, demand).alias("demand"))
    n = F.size("demand")
    covering = F.floor((n * percent + 99) / 100).cast("int")
    total = F.aggregate("demand", F.lit(0).cast("bigint"), lambda a, d: a + d)
    return periods.select(
        "product_id", n.alias("periods"), (total / n).alias("avg_demand"),
        F.element_at(F.array_sort("demand"), covering).alias("stock_target"),
        F.element_at("demand", -1).alias("last_demand"))


# Reference SQL, for checking the Spark plans on an independent engine. It folds spellings on its own.
def _folded_sql(column: str) -> str:
    return f"trim(regexp_replace(strip_accents(lower({column})), '\\s+', ' ', 'g'))"


CLEAN_SALES_HISTORY_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, customer_id, {_folded_sql("order_status")} AS status,
         CAST(date_trunc('week', order_purchase_timestamp) AS DATE) + 6 AS order_purchase_week_end_sunday
  FROM purchase_orders),
t AS (
  SELECT {_folded_sql("product_category_name")} AS category,
         min(product_category_name_english) AS product_category_name_english
  FROM category_translations GROUP BY 1),
p AS (SELECT DISTINCT product_id, {_folded_sql("product_category_name")} AS category FROM products),
c AS (
  SELECT DISTINCT customer_id, {_folded_sql("customer_city")} AS customer_city, customer_state
  FROM customers)
SELECT order_purchase_week_end_sunday, product_id, product_category_name_english, customer_city,
       customer_state, count(*) AS units, sum(price) AS sales_value,
       coalesce(sum(freight_value), 0.0) AS shipping_cost
FROM (SELECT DISTINCT * FROM order_items) i
JOIN o USING (order_id) JOIN p USING (product_id) JOIN t USING (category) JOIN c USING (customer_id)
WHERE status NOT IN ('canceled', 'unavailable') AND order_purchase_week_end_sunday IS NOT NULL
  AND price IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

PRODUCT_STOCK_TARGETS_SQL = f"""
WITH u AS (
  SELECT product_id, order_purchase_week_end_sunday AS w, sum(units) AS units
  FROM ({CLEAN_SALES_HISTORY_SQL}) h GROUP BY 1, 2),
l AS (SELECT max(w) AS latest FROM u),
f AS (SELECT product_id, min(w) AS first FROM u GROUP BY 1),
e AS (
  SELECT product_id, latest - 7 * CAST(k AS INTEGER) AS last, latest
  FROM f CROSS JOIN l CROSS JOIN range(52) r(k) WHERE latest - 7 * CAST(k AS INTEGER) - 21 >= first),
d AS (
  SELECT e.product_id, e.last, latest, coalesce(sum(units), 0) AS demand
  FROM e LEFT JOIN u ON u.product_id = e.product_id AND u.w BETWEEN e.last - 21 AND e.last
  GROUP BY 1, 2, 3)
SELECT product_id, CAST(count(*) AS INTEGER) AS periods, avg(demand) AS avg_demand,
       quantile_disc(demand, 0.95) AS stock_target, max(demand) FILTER (WHERE last = latest) AS last_demand
FROM d GROUP BY 1
"""
