"""How demand answers to prices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status, week_end_sunday
from salesmart.schemas import WEEK
from salesmart.workspace import cut_lineage

# Weeks of demand compared on each side of a price change.
COMPARED_WEEKS = 4


def price_change_response(orders: DataFrame, items: DataFrame, weeks: int = COMPARED_WEEKS,
                          excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Units a product sold in the weeks before and after each change of its weekly price.

    A week's price is the lower median of its prices, and it is compared with the last earlier week
    that has one. Units are NULL where the weeks reach beyond the product's first week or the latest
    week of the table. Exact repeated rows count once. Windows run over weekly totals, so a product
    has at most one row per calendar week in them.
    """
    kept = orders.where(
        is_kept_status("order_status", excluded) & F.col("order_purchase_timestamp").isNotNull()
    ).select("order_id", week_end_sunday("order_purchase_timestamp").alias(WEEK)).distinct()
    weekly = items.distinct().join(kept, "order_id").groupBy("product_id", WEEK).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("new_price"),
        F.count(F.lit(1)).alias("units"),
    )
    # Stored once: the latest week and the windows both need it.
    weekly = cut_lineage(weekly.withColumn("number", F.floor(F.unix_date(WEEK) / 7)))
    by_week = Window.partitionBy("product_id").orderBy("number")
    first = F.min("number").over(Window.partitionBy("product_id"))
    old_price = F.last("new_price", ignorenulls=True).over(
        by_week.rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("units").over(by_week.rangeBetween(-weeks, -1)), F.lit(0))
    after = F.sum("units").over(by_week.rangeBetween(0, weeks - 1))
    return weekly.select(
        "product_id", WEEK, old_price.alias("old_price"), "new_price",
        F.when(F.col("number") - weeks >= first, before).alias("units_before"),
        after.alias("after"), "number",
    ).where("new_price != old_price").select(
        "product_id", WEEK, "old_price", "new_price", "units_before",
        F.when(F.col("number") + weeks - 1 <= weekly.agg(F.max("number")).scalar(), F.col("after"))
        .alias("units_after"))


# Reference SQL, for checking the Spark plan on an independent engine.
PRICE_CHANGE_RESPONSE_SQL = """
WITH l AS (
  SELECT product_id, price, w
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN (SELECT DISTINCT order_id, CAST(date_trunc('week', order_purchase_timestamp) AS DATE) + 6 AS w
        FROM purchase_orders WHERE order_status NOT IN ('canceled', 'unavailable')
          AND order_purchase_timestamp IS NOT NULL) o USING (order_id)),
p AS (SELECT product_id, w, quantile_disc(price, 0.5) AS price, count(*) AS units FROM l GROUP BY 1, 2),
c AS (
  SELECT n.product_id, n.w, n.price AS new_price,
         (SELECT arg_max(o.price, o.w) FROM p o
          WHERE o.product_id = n.product_id AND o.w < n.w AND o.price IS NOT NULL) AS old_price
  FROM p n WHERE n.price IS NOT NULL)
SELECT product_id, w AS order_purchase_week_end_sunday, old_price, new_price,
       CASE WHEN w - 28 >= (SELECT min(w) FROM p f WHERE f.product_id = c.product_id)
            THEN coalesce((SELECT sum(units) FROM p b WHERE b.product_id = c.product_id
                           AND b.w BETWEEN c.w - 28 AND c.w - 7), 0) END AS units_before,
       CASE WHEN w + 21 <= (SELECT max(w) FROM p)
            THEN (SELECT sum(units) FROM p a WHERE a.product_id = c.product_id
                  AND a.w BETWEEN c.w AND c.w + 21) END AS units_after
FROM c WHERE old_price != new_price
"""
