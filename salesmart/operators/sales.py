"""The weekly sales build: kept orders, order-product totals, dimension joins and weekly totals.

Each step is a plain function from DataFrames to a DataFrame, so steps compose, can be inspected
on their own, and leave planning to Catalyst. Every join is an inner equi-join on one exactly
matching key, so orders without lines, unknown products or buyers, and products whose category is
NULL or untranslated drop out; a repeated dimension row multiplies the measures it joins to.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status, week_end_sunday
from salesmart.operators.joins import broadcast_if_small
from salesmart.schemas import SERIES_GRAIN, SERIES_ORDER, WEEK

# The translation lookup has one row per local category; a lookup estimated above this size is
# joined with a shuffle instead of being broadcast.
TRANSLATION_BROADCAST_BYTES = 8 * 1024 * 1024


def exclude_statuses(orders: DataFrame, excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Orders whose status counts as a sale: not NULL and not exactly one of ``excluded``."""
    return orders.where(is_kept_status("order_status", excluded))


def kept_order_weeks(orders: DataFrame, excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Kept orders with their buyer and the Sunday closing the purchase week.

    A NULL purchase time keeps the order with a NULL week; repeated rows stay repeated.
    """
    return exclude_statuses(orders, excluded).select(
        "order_id",
        "customer_id",
        week_end_sunday("order_purchase_timestamp").alias(WEEK),
    )


def _line_totals(items: DataFrame, keys: list[str]) -> DataFrame:
    # Partial aggregation runs before the shuffle, so repeated (order, product) lines, however
    # many, are combined in the task that read them.
    return items.groupBy(*keys).agg(
        F.sum("price").alias("sales_value"),
        F.count("price").alias("sales_items"),
        F.sum("freight_value").alias("shipping_cost"),
    )


def order_product_totals(items: DataFrame) -> DataFrame:
    """Per order and product: price sum, count of priced lines, freight sum.

    Sums skip NULLs and are NULL when nothing is left; the count can be 0.
    """
    return _line_totals(items, ["order_id", "product_id"])


def order_product_seller_totals(items: DataFrame) -> DataFrame:
    """As ``order_product_totals`` with the seller as a third key."""
    return _line_totals(items, ["order_id", "product_id", "seller_id"])


def products_english(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Each product with its English category; one row per matching product-translation pair.

    Categories match exactly (case and trailing spaces matter) and a NULL category matches
    nothing. The translation lookup is broadcast once its size has been checked.
    """
    lookup = translations.select("product_category_name", "product_category_name_english")
    return (
        products.select("product_id", "product_category_name")
        .join(broadcast_if_small(lookup, TRANSLATION_BROADCAST_BYTES), "product_category_name")
        .select("product_id", "product_category_name_english")
    )


def customer_locations(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_city", "customer_state")


def join_order_lines(order_weeks: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Kept orders with their order-product totals (one order, many lines)."""
    return order_weeks.join(order_lines, "order_id")


def join_products(facts: DataFrame, products_en: DataFrame) -> DataFrame:
    """Facts with the English category of their product; untranslated products drop out."""
    return facts.join(products_en, "product_id")


def join_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts with the buyer's city and state; orders of unknown buyers drop out."""
    return facts.join(customer_locations(customers), "customer_id")


def join_sellers(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Facts at order-product-seller grain with the seller's city and state."""
    return facts.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")


def join_payments(order_weeks: DataFrame, payments: DataFrame) -> DataFrame:
    """Kept orders with their payments, at order grain so that each payment counts once."""
    return order_weeks.join(payments, "order_id")


def sales_facts(orders: DataFrame, items: DataFrame, products: DataFrame,
                translations: DataFrame, customers: DataFrame,
                excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Denormalised sales at order-product grain.

    Joins run left-deep in a fixed order: kept orders to line totals on ``order_id``, then
    products with English categories on ``product_id``, then buyers on ``customer_id``. Spark
    chooses each join strategy; adaptive execution broadcasts a side that turns out small and
    splits a partition that one hot product makes too large.
    """
    facts = join_customers(
        join_products(
            join_order_lines(kept_order_weeks(orders, excluded), order_product_totals(items)),
            products_english(products, translations),
        ),
        customers,
    )
    return (
        facts.select(
            "order_id",
            "customer_id",
            WEEK,
            "product_id",
            "product_category_name_english",
            "customer_city",
            "customer_state",
            "sales_value",
            "sales_items",
            "shipping_cost",
        )
    )


def weekly_totals(facts: DataFrame, grain: Iterable[str] = SERIES_GRAIN) -> DataFrame:
    """Sum facts to a weekly grain: value and freight sums, and the number of fact rows.

    ``sales_items`` counts order-product rows, not units: three units of a product in one order
    count once here. NULL keys form their own groups.
    """
    return facts.groupBy(*grain).agg(
        F.sum("sales_value").alias("sales_value"),
        F.count(F.lit(1)).alias("sales_items"),
        F.sum("shipping_cost").alias("shipping_cost"),
    )


def sort_series(weekly: DataFrame) -> DataFrame:
    """Series-reading order: category, product, state, city, week; NULLs first."""
    return weekly.orderBy(*[F.col(c).asc_nulls_first() for c in SERIES_ORDER])


def _located_lines(orders: DataFrame, items: DataFrame, customers: DataFrame,
                   excluded: Iterable[str], line_keys: list[str]) -> DataFrame:
    """Line totals of kept orders with the order's week and buyer location.

    Buyers join at order grain, before the lines multiply the rows; for inner equi-joins the
    order of joining does not change the result.
    """
    located = kept_order_weeks(orders, excluded).join(customer_locations(customers), "customer_id")
    return located.join(_line_totals(items, line_keys), "order_id")


def _pre_aggregate(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("sales_value").alias("sales_value"),
        F.count(F.lit(1)).alias("sales_items"),
        F.sum("shipping_cost").alias("shipping_cost"),
    )


def _re_aggregate(rows: DataFrame, grain: Iterable[str]) -> DataFrame:
    return rows.groupBy(*grain).agg(
        F.sum("sales_value").alias("sales_value"),
        F.sum("sales_items").alias("sales_items"),
        F.sum("shipping_cost").alias("shipping_cost"),
    )


def weekly_sales(orders: DataFrame, items: DataFrame, products: DataFrame,
                 translations: DataFrame, customers: DataFrame,
                 excluded: Iterable[str] = EXCLUDED_STATUSES, sort: bool = True) -> DataFrame:
    """Weekly sales per product, English category, buyer city and state.

    Columns: week, product_id, category, city, state, ``sales_value`` (sum of item prices),
    ``sales_items`` (order-product pairs) and ``shipping_cost`` (sum of freight). With ``sort``
    the rows come in series-reading order; jobs that aggregate further pass ``sort=False``.

    The result equals grouping ``sales_facts`` by the grain. To keep a hot product from
    overloading one task, order-product rows are first summed per week, product and buyer
    location, and only those sums meet the product join: a product's rows there are bounded by
    weeks times locations, not by its sales. A product row matching several translation rows still
    multiplies all three measures, as in the fact table.
    """
    lines = _located_lines(orders, items, customers, excluded, ["order_id", "product_id"])
    per_product = _pre_aggregate(
        lines, [WEEK, "product_id", "customer_city", "customer_state"]
    )
    weekly = _re_aggregate(
        per_product.join(products_english(products, translations), "product_id"), SERIES_GRAIN
    ).select(*SERIES_GRAIN, "sales_value", "sales_items", "shipping_cost")
    return sort_series(weekly) if sort else weekly


def weekly_sales_from(tables: dict[str, DataFrame], sort: bool = True) -> DataFrame:
    """``weekly_sales`` over a mapping of raw table names to DataFrames."""
    return weekly_sales(
        tables["purchase_orders"],
        tables["order_items"],
        tables["products"],
        tables["category_translations"],
        tables["customers"],
        sort=sort,
    )


def preview_series(weekly: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in series-reading order; Spark plans this as a top-k, not a sort."""
    return sort_series(weekly).limit(n)


def weekly_sales_by_seller(orders: DataFrame, items: DataFrame, products: DataFrame,
                           translations: DataFrame, customers: DataFrame, sellers: DataFrame,
                           excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Weekly sales with the seller's city and state added to the grain.

    Line totals are per order, product and seller. As in ``weekly_sales``, rows are summed per
    week, product, seller and buyer location before the product and seller joins.
    """
    lines = _located_lines(orders, items, customers, excluded,
                           ["order_id", "product_id", "seller_id"])
    per_seller = _pre_aggregate(
        lines, [WEEK, "product_id", "seller_id", "customer_city", "customer_state"]
    )
    joined = join_sellers(
        join_products(per_seller, products_english(products, translations)), sellers
    )
    grain = [*SERIES_GRAIN, "seller_city", "seller_state"]
    return _re_aggregate(joined, grain).select(
        *grain, "sales_value", "sales_items", "shipping_cost"
    )


# Reference SQL of the weekly sales table, for checking the Spark plan on an independent engine.
KEPT_ORDERS_SQL = """
SELECT order_id, customer_id,
       CAST(date_trunc('week', order_purchase_timestamp) AS DATE) + 6
         AS order_purchase_week_end_sunday
FROM purchase_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
"""

ORDER_PRODUCT_TOTALS_SQL = """
SELECT order_id, product_id, sum(price) AS sales_value, count(price) AS sales_items,
       sum(freight_value) AS shipping_cost
FROM order_items GROUP BY order_id, product_id
"""

PRODUCTS_ENGLISH_SQL = """
SELECT p.product_id, t.product_category_name_english
FROM products p JOIN category_translations t
  ON p.product_category_name = t.product_category_name
"""

SALES_FACTS_SQL = f"""
WITH kept AS ({KEPT_ORDERS_SQL}), lines AS ({ORDER_PRODUCT_TOTALS_SQL}),
     products_en AS ({PRODUCTS_ENGLISH_SQL})
SELECT k.order_id, k.customer_id, k.order_purchase_week_end_sunday, l.product_id,
       e.product_category_name_english, c.customer_city, c.customer_state,
       l.sales_value, l.sales_items, l.shipping_cost
FROM kept k
JOIN lines l ON k.order_id = l.order_id
JOIN products_en e ON l.product_id = e.product_id
JOIN customers c ON k.customer_id = c.customer_id
"""

WEEKLY_SALES_SQL = f"""
SELECT order_purchase_week_end_sunday, product_id, product_category_name_english,
       customer_city, customer_state,
       sum(sales_value) AS sales_value, count(*) AS sales_items,
       sum(shipping_cost) AS shipping_cost
FROM ({SALES_FACTS_SQL}) facts
GROUP BY ALL
ORDER BY product_category_name_english NULLS FIRST, product_id NULLS FIRST,
         customer_state NULLS FIRST, customer_city NULLS FIRST,
         order_purchase_week_end_sunday NULLS FIRST
"""

WEEKLY_SALES_PREVIEW_SQL = f"SELECT * FROM ({WEEKLY_SALES_SQL}) w LIMIT 20"

ORDER_PRODUCT_SELLER_TOTALS_SQL = """
SELECT order_id, product_id, seller_id, sum(price) AS sales_value,
       count(price) AS sales_items, sum(freight_value) AS shipping_cost
FROM order_items GROUP BY order_id, product_id, seller_id
"""

WEEKLY_SALES_BY_SELLER_SQL = f"""
WITH kept AS ({KEPT_ORDERS_SQL}), lines AS ({ORDER_PRODUCT_SELLER_TOTALS_SQL}),
     products_en AS ({PRODUCTS_ENGLISH_SQL})
SELECT k.order_purchase_week_end_sunday, l.product_id, e.product_category_name_english,
       c.customer_city, c.customer_state, s.seller_city, s.seller_state,
       sum(l.sales_value) AS sales_value, count(*) AS sales_items,
       sum(l.shipping_cost) AS shipping_cost
FROM kept k
JOIN lines l ON k.order_id = l.order_id
JOIN products_en e ON l.product_id = e.product_id
JOIN customers c ON k.customer_id = c.customer_id
JOIN sellers s ON l.seller_id = s.seller_id
GROUP BY ALL
"""

WEEKLY_SALES_RANGE_SQL = f"""
SELECT * FROM ({WEEKLY_SALES_SQL}) w
WHERE order_purchase_week_end_sunday BETWEEN DATE '2023-01-01' AND DATE '2023-03-26'
"""

EXCLUDE_STATUSES_SQL = """
SELECT * FROM purchase_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
"""

ORDER_WEEK_START_SQL = """
SELECT order_id, order_purchase_timestamp, date_trunc('week', order_purchase_timestamp) AS week_start
FROM purchase_orders
"""

ORDER_WEEK_END_SUNDAY_SQL = """
SELECT order_id, order_purchase_timestamp,
       CAST(date_trunc('week', order_purchase_timestamp) AS DATE) + 6 AS week_end_sunday
FROM purchase_orders
"""

JOIN_ORDER_LINES_SQL = f"""
SELECT l.order_id, k.customer_id, k.order_purchase_week_end_sunday, l.product_id,
       l.sales_value, l.sales_items, l.shipping_cost
FROM ({KEPT_ORDERS_SQL}) k JOIN ({ORDER_PRODUCT_TOTALS_SQL}) l ON k.order_id = l.order_id
"""

JOIN_PRODUCTS_SQL = f"""
SELECT j.product_id, j.order_id, j.customer_id, j.order_purchase_week_end_sunday,
       j.sales_value, j.sales_items, j.shipping_cost, e.product_category_name_english
FROM ({JOIN_ORDER_LINES_SQL}) j JOIN ({PRODUCTS_ENGLISH_SQL}) e ON j.product_id = e.product_id
"""

JOIN_SELLERS_SQL = f"""
SELECT l.seller_id, l.order_id, k.customer_id, k.order_purchase_week_end_sunday, l.product_id,
       l.sales_value, l.sales_items, l.shipping_cost, s.seller_city, s.seller_state
FROM ({KEPT_ORDERS_SQL}) k JOIN ({ORDER_PRODUCT_SELLER_TOTALS_SQL}) l ON k.order_id = l.order_id
JOIN sellers s ON l.seller_id = s.seller_id
"""

JOIN_PAYMENTS_SQL = f"""
SELECT k.order_id, k.customer_id, k.order_purchase_week_end_sunday, p.payment_sequential,
       p.payment_type, p.payment_installments, p.payment_value
FROM ({KEPT_ORDERS_SQL}) k JOIN payments p ON k.order_id = p.order_id
"""
