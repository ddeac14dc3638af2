"""What buyers do after and besides a purchase: coming back, and buying products together."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status
from salesmart.workspace import cut_lineage


def buyer_cohort_retention(orders: DataFrame, customers: DataFrame,
                           excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Share of the persons who first bought in a month that buy again in each later month.

    A person may hold several buyer accounts. Orders without a purchase time or with an unknown
    account do not count; repeated rows change nothing. Every cohort has one row per month up to
    the latest purchase month of all, months without buyers included.
    """
    bought = orders.where(
        is_kept_status("order_status", excluded) & F.col("order_purchase_timestamp").isNotNull()
    ).select("customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
    persons = bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy(
        "customer_unique_id"
    ).agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = persons.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", "month"
    ).agg(F.count(F.lit(1)).alias("buyers"))
    # One row per cohort from here on, so a window over all of them is short.
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "buyers"))).alias("by_month"),
        F.max("month").alias("last"),
    ).withColumn("latest", F.max("last").over(Window.partitionBy(F.lit(0))))
    months = F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))
    cohort_buyers = F.col("by_month")[F.col("cohort_month")]
    return cohorts.select(
        "cohort_month", "by_month", F.posexplode(months).alias("months_since", "month")
    ).select(
        "cohort_month", "months_since", cohort_buyers.alias("cohort_buyers"),
        F.coalesce(F.try_element_at("by_month", "month"), F.lit(0)).cast("bigint").alias("buyers"),
    ).withColumn("retention", F.col("buyers") / F.col("cohort_buyers"))


def products_bought_together(orders: DataFrame, items: DataFrame,
                             excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    ``orders`` counts the baskets that hold both, ``orders_a`` and ``orders_b`` those that hold
    each; ``lift`` is 1 for products bought independently. Each pair appears once, the smaller id
    first. Quantities and repeated rows do not matter. Pairs are formed inside single orders only
    and counted in the tasks that form them.
    """
    kept = orders.where(is_kept_status("order_status", excluded)).select("order_id")
    # Stored once: the pairs, the counts per product and the number of baskets all read it.
    baskets = cut_lineage(
        items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
        .join(kept, "order_id", "left_semi")
    )
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(
        baskets.withColumnRenamed("product_id", "product_b"), "order_id"
    ).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders")
    )
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(held.toDF("product_a", "orders_a"), "product_a")
        .join(held.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders").cast("double") * n_baskets
             / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def repeat_purchase_survival(orders: DataFrame, customers: DataFrame,
                             excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Estimated share of buyers without a new order after so many days (Kaplan-Meier).

    Every day on which a person ordered begins a wait until the next such day. Waits that are still
    open count as observed until the latest purchase day of all, so recent buyers do not look lost.
    One row per length at which a wait ended. Lengths are bounded by the days of the table, so the
    window over them is short.
    """
    days = orders.where(
        is_kept_status("order_status", excluded) & F.col("order_purchase_timestamp").isNotNull()
    ).select("customer_id", F.to_date("order_purchase_timestamp").alias("day")).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    ).select("customer_unique_id", "day").distinct()
    person = Window.partitionBy("customer_unique_id").orderBy("day")
    # Stored once: the latest day and the waits both need it.
    waits = cut_lineage(days.withColumn("next", F.lead("day").over(person)))
    length = F.datediff(F.coalesce("next", waits.agg(F.max("day")).scalar()), "day")
    lengths = waits.groupBy(length.alias("days")).agg(
        F.count("next").alias("returned"), F.count(F.lit(1)).alias("lasted"))
    longer = Window.partitionBy(F.lit(0)).orderBy(F.desc("days"))
    shorter = Window.partitionBy(F.lit(0)).orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("lasted").over(longer)).where("returned > 0")
    return at_risk.select(
        "days", "at_risk", "returned",
        F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("survival"))


# Reference SQL, for checking the Spark plans on an independent engine.
BUYER_COHORT_RETENTION_SQL = """
WITH b AS (
  SELECT DISTINCT customer_unique_id AS person,
         CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM purchase_orders JOIN customers USING (customer_id)
  WHERE order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL),
p AS (SELECT person, min(month) AS cohort_month FROM b GROUP BY 1),
c AS (SELECT cohort_month, count(*) AS cohort_buyers FROM p GROUP BY 1),
g AS (
  SELECT cohort_month, cohort_buyers,
         unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM b)) + 1)) AS k
  FROM c),
a AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS k, count(*) AS buyers
  FROM b JOIN p USING (person) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(g.k AS INTEGER) AS months_since, cohort_buyers,
       coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / cohort_buyers AS retention
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.k = g.k
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IN (SELECT order_id FROM purchase_orders
                     WHERE order_status NOT IN ('canceled', 'unavailable'))),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, i.n AS orders_a, j.n AS orders_b,
       orders * (SELECT count(DISTINCT order_id) FROM b) / (i.n * j.n) AS lift
FROM p JOIN n i ON i.product_id = product_a JOIN n j ON j.product_id = product_b
"""

REPEAT_PURCHASE_SURVIVAL_SQL = """
WITH d AS (
  SELECT DISTINCT customer_unique_id AS person, CAST(order_purchase_timestamp AS DATE) AS day
  FROM purchase_orders JOIN customers USING (customer_id)
  WHERE order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL),
w AS (SELECT day, lead(day) OVER (PARTITION BY person ORDER BY day) AS next FROM d),
l AS (SELECT coalesce(next, (SELECT max(day) FROM d)) - day AS days, next IS NOT NULL AS ended FROM w),
r AS (
  SELECT e.days, (SELECT count(*) FROM l WHERE l.days >= e.days) AS at_risk, e.returned
  FROM (SELECT days, count(*) AS returned FROM l WHERE ended GROUP BY 1) e)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS survival
FROM r
"""
