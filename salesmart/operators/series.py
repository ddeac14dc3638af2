"""Series derived from weekly sales and the raw tables: category, state and seller series,
hierarchical totals, dense and rolling series, lags, rankings and demand classes.

Windows are always partitioned by a series key after aggregation to weekly grain, so a window
group holds at most one row per calendar week, however large the raw tables grow. Orderings over
all products use a distributed running sum instead of a window without partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status, week_end_sunday
from salesmart.operators.sales import WEEKLY_SALES_SQL
from salesmart.schemas import SERIES_KEYS, WEEK
from salesmart.workspace import cut_lineage

CATEGORY = "product_category_name_english"

# Sums that decide an order or a tie are taken in exact decimal arithmetic: double sums of the
# same values differ in their last bits with the order of addition, which would make rankings
# depend on partitioning. Six decimals hold money exactly.
EXACT = "decimal(38,6)"


def _exact_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(EXACT))


def _week_number(week: Column | str) -> Column:
    """Days since 1970-01-01 of a week's Sunday; consecutive weeks differ by 7."""
    c = F.col(week) if isinstance(week, str) else week
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


# ---------------------------------------------------------------------------------------------
# Aggregated series


def weekly_category_sales(weekly: DataFrame) -> DataFrame:
    """Weekly totals per English category, with the rows and distinct products behind them."""
    return weekly.groupBy(WEEK, CATEGORY).agg(
        F.sum("sales_value").alias("sales_value"),
        F.sum("sales_items").alias("sales_items"),
        F.sum("shipping_cost").alias("shipping_cost"),
        F.count(F.lit(1)).alias("series"),
        F.countDistinct("product_id").alias("products"),
    )


def weekly_state_sales(weekly: DataFrame) -> DataFrame:
    """Weekly totals per buyer state, with the distinct cities as stored."""
    return weekly.groupBy(WEEK, "customer_state").agg(
        F.sum("sales_value").alias("sales_value"),
        F.sum("sales_items").alias("sales_items"),
        F.sum("shipping_cost").alias("shipping_cost"),
        F.countDistinct("customer_city").alias("cities"),
    )


def weekly_sales_rollup(weekly: DataFrame) -> DataFrame:
    """Totals per (week, category, state) with subtotals per (week, category), per week and overall.

    ``level`` 0 is the full grain and 3 the grand total; it tells a subtotal from a NULL value.
    All levels come from one aggregation over the input.
    """
    gid = F.grouping_id(WEEK, CATEGORY, "customer_state")
    rolled = weekly.rollup(WEEK, CATEGORY, "customer_state").agg(
        gid.alias("_gid"),
        F.sum("sales_value").alias("sales_value"),
        F.sum("sales_items").alias("sales_items"),
        F.sum("shipping_cost").alias("shipping_cost"),
    )
    return rolled.select(
        F.bit_count(F.col("_gid")).cast("int").alias("level"),
        WEEK,
        CATEGORY,
        "customer_state",
        "sales_value",
        "sales_items",
        "shipping_cost",
    )


def category_share_of_week(weekly: DataFrame) -> DataFrame:
    """Each category's share of its week's sales value; shares of a week add up to 1."""
    per_cell = weekly.where(F.col(WEEK).isNotNull()).groupBy(WEEK, CATEGORY).agg(
        F.coalesce(F.sum("sales_value"), F.lit(0.0)).alias("sales_value")
    )
    total = F.sum("sales_value").over(Window.partitionBy(WEEK))
    return per_cell.select(
        WEEK, CATEGORY, "sales_value", total.alias("week_total")
    ).withColumn(
        "share", F.when(F.col("week_total") != 0, F.col("sales_value") / F.col("week_total"))
    )


def seller_weekly_sales(orders: DataFrame, items: DataFrame,
                        excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Lines, distinct orders, sales value and freight per seller and purchase week."""
    kept = orders.where(is_kept_status("order_status", excluded)).select(
        "order_id", week_end_sunday("order_purchase_timestamp").alias(WEEK)
    )
    return items.join(kept, "order_id").groupBy("seller_id", WEEK).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("sales_value"),
        F.sum("freight_value").alias("shipping_cost"),
    )


def weekly_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders and rows per purchase week and stored status."""
    return orders.groupBy(
        week_end_sunday("order_purchase_timestamp").alias(WEEK), "order_status"
    ).agg(F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows"))


def weekly_new_returning_buyers(orders: DataFrame, customers: DataFrame,
                                excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Distinct buying persons per purchase week, split into first-time and returning ones."""
    person_weeks = (
        orders.where(is_kept_status("order_status", excluded)
                     & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", week_end_sunday("order_purchase_timestamp").alias(WEEK))
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", WEEK)
        .distinct()
    )
    first = person_weeks.groupBy("customer_unique_id").agg(F.min(WEEK).alias("_first"))
    flagged = person_weeks.join(first, "customer_unique_id")
    return flagged.groupBy(WEEK).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col(WEEK) == F.col("_first")).alias("new_buyers"),
    ).withColumn("returning_buyers", F.col("buyers") - F.col("new_buyers"))


def weekly_review_scores(reviews: DataFrame) -> DataFrame:
    """Reviews, scored reviews, mean score, share of low scores and commented reviews per week."""
    score = F.col("review_score")
    return reviews.groupBy(
        week_end_sunday("review_creation_date").alias("review_week_end_sunday")
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(score).alias("scored"),
        F.avg(score).alias("avg_score"),
        F.try_divide(F.count_if(score.isin(1, 2)), F.count(score)).alias("low_share"),
        F.count_if(F.col("review_comment_message").rlike(r"\S")).alias("commented"),
    ).withColumn("low_share", F.when(F.col("scored") > 0, F.col("low_share")))


# ---------------------------------------------------------------------------------------------
# Series over calendar weeks


def weekly_sales_dense(weekly: DataFrame, keys: Iterable[str] = SERIES_KEYS) -> DataFrame:
    """Each series with zero rows for the weeks missing between its first and last sale.

    Every row brings the weeks up to the series' next row, found with ``lead`` over the series:
    itself unchanged, then a zero row per missing week. One window pass and one explode produce
    the dense series; no join is needed and a window group is one series.
    """
    keys = list(keys)
    rows = weekly.where(F.col(WEEK).isNotNull())
    nxt = F.lead(WEEK).over(Window.partitionBy(*keys).orderBy(WEEK))

    def entry(week: Column, value: Column, items: Column, freight: Column, filled: bool) -> Column:
        return F.struct(week.alias("w"), value.alias("v"), items.alias("i"), freight.alias("f"),
                        F.lit(filled).alias("filled"))

    present = F.array(entry(F.col(WEEK), F.col("sales_value"), F.col("sales_items"),
                            F.col("shipping_cost"), False))
    missing = F.when(
        F.datediff(F.col("_next"), F.col(WEEK)) > 7,
        F.transform(
            F.sequence(F.date_add(F.col(WEEK), 7), F.date_sub(F.col("_next"), 7),
                       F.expr("INTERVAL 7 DAYS")),
            lambda d: entry(d, F.lit(0.0), F.lit(0).cast("bigint"), F.lit(0.0), True),
        ),
    ).otherwise(F.array().cast(
        "array<struct<w:date,v:double,i:bigint,f:double,filled:boolean>>"))
    expanded = rows.withColumn("_next", nxt).select(
        *keys, F.explode(F.concat(present, missing)).alias("_e")
    )
    return expanded.select(
        F.col("_e.w").alias(WEEK), *keys,
        F.col("_e.v").alias("sales_value"), F.col("_e.i").alias("sales_items"),
        F.col("_e.f").alias("shipping_cost"), F.col("_e.filled").alias("filled"),
    )


def rolling_sales_4w(weekly: DataFrame, keys: Iterable[str] = SERIES_KEYS) -> DataFrame:
    """Trailing four-calendar-week sums per series; missing weeks contribute nothing."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(_week_number(WEEK)).rangeBetween(-21, 0)
    return weekly.where(F.col(WEEK).isNotNull()).select(
        WEEK,
        *keys,
        F.sum("sales_value").over(w).alias("sales_value_4w"),
        F.sum("sales_items").over(w).alias("sales_items_4w"),
        F.count(F.lit(1)).over(w).cast("int").alias("weeks_4w"),
    )


def _category_series(weekly_categories: DataFrame) -> DataFrame:
    """(category, week, value) for known weeks and categories, NULL values read as 0.0."""
    return weekly_categories.where(
        F.col(WEEK).isNotNull() & F.col(CATEGORY).isNotNull()
    ).select(CATEGORY, WEEK, F.coalesce(F.col("sales_value"), F.lit(0.0)).alias("sales_value"))


def dense_category_series(weekly_categories: DataFrame) -> DataFrame:
    """Category series with 0.0 in the weeks between its first and last week that had no row."""
    series = _category_series(weekly_categories)
    dense = weekly_sales_dense(
        series.withColumn("sales_items", F.lit(0).cast("bigint"))
        .withColumn("shipping_cost", F.lit(0.0)),
        [CATEGORY],
    )
    return dense.select(CATEGORY, WEEK, "sales_value")


def category_lag_features(weekly_categories: DataFrame,
                          lags: Iterable[int] = (1, 2, 4, 52)) -> DataFrame:
    """Per category and week, sales value and its values 1, 2, 4 and 52 weeks earlier.

    A lag inside the series span without sales is 0.0; one before the first week is NULL.
    """
    dense = dense_category_series(weekly_categories)
    w = Window.partitionBy(CATEGORY).orderBy(WEEK)
    return dense.select(
        CATEGORY, WEEK, "sales_value",
        *[F.lag("sales_value", k).over(w).alias(f"lag_{k}") for k in lags],
    )


def top_products_per_category_week(weekly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each category and week, ties at the border included.

    ``rank`` is 1 plus the number of products with strictly higher sales. The filter on the rank
    lets Spark keep only the leading rows of each group before the shuffle.
    """
    per_product = weekly.where(F.col(WEEK).isNotNull()).groupBy(WEEK, CATEGORY, "product_id").agg(
        F.coalesce(_exact_sum("sales_value"), F.lit(0).cast(EXACT)).alias("_exact")
    )
    rank = F.rank().over(Window.partitionBy(WEEK, CATEGORY).orderBy(F.col("_exact").desc()))
    return per_product.withColumn("rank", rank).where(F.col("rank") <= k).select(
        WEEK, CATEGORY, "product_id", F.col("_exact").cast("double").alias("sales_value"),
        F.col("rank").cast("int").alias("rank"),
    )


def _running_share(per_key: DataFrame, key: str, value: str) -> DataFrame:
    """Rank and running share of ``value`` in descending order (ties by ``key``).

    The ordered table is range-partitioned and stored, then each stored partition gets a local
    running sum and rank; offsets come from the per-partition totals, whose number is bounded by
    the partition count. No task ever holds more than one partition.
    """
    ordered = cut_lineage(
        per_key.repartitionByRange(F.col(value).desc(), F.col(key).asc())
        .withColumn("_part", F.spark_partition_id())
    )
    order = [F.col(value).desc(), F.col(key).asc()]
    local = Window.partitionBy("_part").orderBy(*order)
    within = ordered.select(
        key, value, "_part",
        F.row_number().over(local).alias("_local_rank"),
        F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, 0)).alias("_local_sum"),
    )
    parts = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_offset"),
    )
    total = ordered.agg(F.sum(value)).scalar()
    return within.join(F.broadcast(offsets), "_part").select(
        key,
        value,
        (F.col("_rank_offset") + F.col("_local_rank")).cast("bigint").alias("rank"),
        F.try_divide((F.col("_sum_offset") + F.col("_local_sum")).cast("double"),
                     total.cast("double")).alias("cum_share"),
    )


def abc_product_classes(weekly: DataFrame, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """ABC classes of products by cumulative share of total sales value.

    Products are ordered by sales value descending, ties by product id; class A holds the products
    up to a cumulative share of ``a``, B up to ``b`` and C the rest.
    """
    per_product = weekly.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(_exact_sum("sales_value"), F.lit(0).cast(EXACT)).alias("sales_value")
    )
    ranked = _running_share(per_product, "product_id", "sales_value").withColumn(
        "sales_value", F.col("sales_value").cast("double")
    )
    return ranked.withColumn(
        "abc_class",
        F.when(F.col("cum_share") <= a, "A").when(F.col("cum_share") <= b, "B").otherwise("C"),
    )


# Thresholds of the demand classes: average demand interval and squared coefficient of variation.
ADI_CUTOFF = 1.32
CV2_CUTOFF = 0.49


def product_demand_profile(weekly: DataFrame) -> DataFrame:
    """Demand class of each product from the interval and variability of its weekly sales.

    smooth: regular and stable; erratic: regular and variable; intermittent: sparse and stable;
    lumpy: sparse and variable.
    """
    per_week = weekly.where(F.col(WEEK).isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "product_id", WEEK
    ).agg(F.sum("sales_items").alias("x"))
    stats = per_week.groupBy("product_id").agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("active_weeks"),
        F.sum("x").cast("bigint").alias("total_items"),
        F.stddev_pop("x").alias("_sd"),
        F.avg("x").alias("_mean"),
    )
    span = (F.datediff(F.col("last_week"), F.col("first_week")) / 7 + 1).cast("int")
    adi = F.col("span_weeks") / F.col("active_weeks")
    cv2 = F.pow(F.try_divide(F.col("_sd"), F.col("_mean")), 2)
    out = stats.withColumn("span_weeks", span).withColumn("adi", adi).withColumn("cv2", cv2)
    demand = (
        F.when((F.col("adi") < ADI_CUTOFF) & (F.col("cv2") < CV2_CUTOFF), "smooth")
        .when(F.col("adi") < ADI_CUTOFF, "erratic")
        .when(F.col("cv2") < CV2_CUTOFF, "intermittent")
        .otherwise("lumpy")
    )
    return out.select(
        "product_id", "first_week", "last_week", "span_weeks", "active_weeks", "total_items",
        "adi", "cv2", demand.alias("demand_class"),
    )


def category_outlier_weeks(weekly_categories: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Category weeks more than ``threshold`` sample deviations away from the category mean."""
    series = _category_series(weekly_categories)
    w = Window.partitionBy(CATEGORY)
    scored = series.select(
        CATEGORY, WEEK, "sales_value",
        F.avg("sales_value").over(w).alias("mean"),
        F.stddev_samp("sales_value").over(w).alias("stddev"),
    )
    return scored.where(
        F.col("stddev").isNotNull() & (F.col("stddev") > 0)
        & (F.abs(F.col("sales_value") - F.col("mean")) > F.lit(threshold) * F.col("stddev"))
    ).withColumn("z", F.try_divide(F.col("sales_value") - F.col("mean"), F.col("stddev")))


def weekly_product_prices(orders: DataFrame, items: DataFrame,
                          excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Units and item prices per product and purchase week of kept orders.

    Price is the strongest driver of demand after seasonality; these columns are the price
    features of a forecasting model. ``units`` counts order lines (one line per unit sold);
    prices skip NULLs.
    """
    kept = orders.where(is_kept_status("order_status", excluded)).select(
        "order_id", week_end_sunday("order_purchase_timestamp").alias(WEEK)
    )
    return items.join(kept, "order_id").groupBy("product_id", WEEK).agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def weekly_delivery_performance(orders: DataFrame) -> DataFrame:
    """Delivery speed and punctuality of delivered orders per purchase week.

    Late deliveries depress later demand and reviews. Per week: delivered orders (distinct ids
    with a delivery time), mean days from purchase to delivery, and the share delivered after
    the estimated date (compared by calendar day).
    """
    delivered = orders.where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
    ).select(
        "order_id",
        week_end_sunday("order_purchase_timestamp").alias(WEEK),
        # Wall-clock difference, independent of the session time zone.
        (F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"),
                          F.col("order_delivered_customer_date"))
         / F.lit(86_400_000_000.0)).alias("days"),
        (F.to_date("order_delivered_customer_date")
         > F.to_date("order_estimated_delivery_date")).alias("late"),
    ).distinct()
    return delivered.groupBy(WEEK).agg(
        F.countDistinct("order_id").alias("delivered_orders"),
        F.avg("days").alias("avg_days_to_deliver"),
        F.avg(F.col("late").cast("double")).alias("late_share"),
    )


# Reference SQL, for checking the Spark plans on an independent engine.
_W = f"({WEEKLY_SALES_SQL})"

WEEKLY_CATEGORY_SALES_SQL = f"""
SELECT order_purchase_week_end_sunday, product_category_name_english,
       sum(sales_value) AS sales_value, CAST(sum(sales_items) AS BIGINT) AS sales_items,
       sum(shipping_cost) AS shipping_cost, count(*) AS series,
       count(DISTINCT product_id) AS products
FROM {_W} w GROUP BY 1, 2
"""

WEEKLY_STATE_SALES_SQL = f"""
SELECT order_purchase_week_end_sunday, customer_state,
       sum(sales_value) AS sales_value, CAST(sum(sales_items) AS BIGINT) AS sales_items,
       sum(shipping_cost) AS shipping_cost, count(DISTINCT customer_city) AS cities
FROM {_W} w GROUP BY 1, 2
"""

WEEKLY_SALES_ROLLUP_SQL = f"""
SELECT CAST(bit_count(grouping(order_purchase_week_end_sunday, product_category_name_english,
                               customer_state)) AS INTEGER) AS level,
       order_purchase_week_end_sunday, product_category_name_english, customer_state,
       sum(sales_value) AS sales_value, CAST(sum(sales_items) AS BIGINT) AS sales_items,
       sum(shipping_cost) AS shipping_cost
FROM {_W} w
GROUP BY ROLLUP (order_purchase_week_end_sunday, product_category_name_english, customer_state)
"""

CATEGORY_SHARE_OF_WEEK_SQL = f"""
WITH c AS (
  SELECT order_purchase_week_end_sunday, product_category_name_english,
         coalesce(sum(sales_value), 0.0) AS sales_value
  FROM {_W} w WHERE order_purchase_week_end_sunday IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN week_total <> 0 THEN sales_value / week_total END AS share
FROM (SELECT *, sum(sales_value) OVER (PARTITION BY order_purchase_week_end_sunday) AS week_total
      FROM c)
"""

SELLER_WEEKLY_SALES_SQL = """
SELECT i.seller_id,
       CAST(date_trunc('week', o.order_purchase_timestamp) AS DATE) + 6
         AS order_purchase_week_end_sunday,
       count(*) AS lines, count(DISTINCT i.order_id) AS orders,
       sum(i.price) AS sales_value, sum(i.freight_value) AS shipping_cost
FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id
WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
"""

WEEKLY_STATUS_COUNTS_SQL = """
SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) + 6
         AS order_purchase_week_end_sunday,
       order_status, count(DISTINCT order_id) AS orders, count(*) AS rows
FROM purchase_orders GROUP BY 1, 2
"""

WEEKLY_NEW_RETURNING_BUYERS_SQL = """
WITH pw AS (
  SELECT DISTINCT c.customer_unique_id,
         CAST(date_trunc('week', o.order_purchase_timestamp) AS DATE) + 6 AS week
  FROM purchase_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
    AND o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT customer_unique_id, min(week) AS first_week FROM pw GROUP BY 1)
SELECT week AS order_purchase_week_end_sunday, count(*) AS buyers,
       count(*) FILTER (WHERE week = first_week) AS new_buyers,
       count(*) - count(*) FILTER (WHERE week = first_week) AS returning_buyers
FROM pw JOIN f USING (customer_unique_id) GROUP BY 1
"""

WEEKLY_REVIEW_SCORES_SQL = """
SELECT CAST(date_trunc('week', review_creation_date) AS DATE) + 6 AS review_week_end_sunday,
       count(*) AS reviews, count(review_score) AS scored, avg(review_score) AS avg_score,
       CASE WHEN count(review_score) > 0
            THEN count(*) FILTER (WHERE review_score IN (1, 2)) / count(review_score) END
         AS low_share,
       count(*) FILTER (WHERE regexp_matches(review_comment_message, '[^ \t\n\r\f\v]'))
         AS commented
FROM reviews GROUP BY 1
"""

_SERIES_KEYS_SQL = "product_id, product_category_name_english, customer_city, customer_state"

WEEKLY_SALES_DENSE_SQL = f"""
WITH w AS (SELECT * FROM {_W} x WHERE order_purchase_week_end_sunday IS NOT NULL),
s AS (SELECT {_SERIES_KEYS_SQL}, min(order_purchase_week_end_sunday) AS lo,
             max(order_purchase_week_end_sunday) AS hi FROM w GROUP BY ALL),
g AS (SELECT s.*, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS wk FROM s)
SELECT g.wk AS order_purchase_week_end_sunday, g.product_id, g.product_category_name_english,
       g.customer_city, g.customer_state,
       CASE WHEN w.order_purchase_week_end_sunday IS NULL THEN 0.0 ELSE w.sales_value END
         AS sales_value,
       CASE WHEN w.order_purchase_week_end_sunday IS NULL THEN 0 ELSE w.sales_items END
         AS sales_items,
       CASE WHEN w.order_purchase_week_end_sunday IS NULL THEN 0.0 ELSE w.shipping_cost END
         AS shipping_cost,
       w.order_purchase_week_end_sunday IS NULL AS filled
FROM g LEFT JOIN w ON g.wk = w.order_purchase_week_end_sunday
  AND g.product_id IS NOT DISTINCT FROM w.product_id
  AND g.product_category_name_english IS NOT DISTINCT FROM w.product_category_name_english
  AND g.customer_city IS NOT DISTINCT FROM w.customer_city
  AND g.customer_state IS NOT DISTINCT FROM w.customer_state
"""

ROLLING_SALES_4W_SQL = f"""
SELECT order_purchase_week_end_sunday, {_SERIES_KEYS_SQL},
       sum(sales_value) OVER r AS sales_value_4w,
       CAST(sum(sales_items) OVER r AS BIGINT) AS sales_items_4w,
       CAST(count(*) OVER r AS INTEGER) AS weeks_4w
FROM {_W} w WHERE order_purchase_week_end_sunday IS NOT NULL
WINDOW r AS (PARTITION BY {_SERIES_KEYS_SQL} ORDER BY order_purchase_week_end_sunday
             RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW)
"""

CATEGORY_SERIES_SQL = f"""
SELECT product_category_name_english, order_purchase_week_end_sunday,
       coalesce(sum(sales_value), 0.0) AS sales_value
FROM {_W} w
WHERE order_purchase_week_end_sunday IS NOT NULL AND product_category_name_english IS NOT NULL
GROUP BY 1, 2
"""

DENSE_CATEGORY_SERIES_SQL = f"""
WITH c AS ({CATEGORY_SERIES_SQL}),
s AS (SELECT product_category_name_english, min(order_purchase_week_end_sunday) AS lo,
             max(order_purchase_week_end_sunday) AS hi FROM c GROUP BY 1),
g AS (SELECT product_category_name_english,
             CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS wk FROM s)
SELECT g.product_category_name_english, g.wk AS order_purchase_week_end_sunday,
       coalesce(c.sales_value, 0.0) AS sales_value
FROM g LEFT JOIN c ON g.product_category_name_english = c.product_category_name_english
  AND g.wk = c.order_purchase_week_end_sunday
"""

CATEGORY_LAG_FEATURES_SQL = f"""
SELECT product_category_name_english, order_purchase_week_end_sunday, sales_value,
       lag(sales_value, 1) OVER o AS lag_1, lag(sales_value, 2) OVER o AS lag_2,
       lag(sales_value, 4) OVER o AS lag_4, lag(sales_value, 52) OVER o AS lag_52
FROM ({DENSE_CATEGORY_SERIES_SQL}) d
WINDOW o AS (PARTITION BY product_category_name_english ORDER BY order_purchase_week_end_sunday)
"""

TOP_PRODUCTS_PER_CATEGORY_WEEK_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY order_purchase_week_end_sunday,
                                           product_category_name_english
                              ORDER BY sales_value DESC) AS INTEGER) AS rank
  FROM (SELECT order_purchase_week_end_sunday, product_category_name_english, product_id,
               CAST(coalesce(sum(CAST(sales_value AS DECIMAL(38, 6))), 0) AS DOUBLE)
                 AS sales_value
        FROM {_W} w WHERE order_purchase_week_end_sunday IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5
"""

ABC_PRODUCT_CLASSES_SQL = f"""
WITH p AS (SELECT product_id,
                  coalesce(sum(CAST(sales_value AS DECIMAL(38, 6))), 0) AS sales_value
           FROM {_W} w WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT product_id, sales_value,
             row_number() OVER (ORDER BY sales_value DESC, product_id) AS rank,
             CAST(sum(sales_value) OVER (ORDER BY sales_value DESC, product_id
                                         ROWS UNBOUNDED PRECEDING) AS DOUBLE)
               / CAST(sum(sales_value) OVER () AS DOUBLE) AS cum_share
      FROM p)
SELECT product_id, CAST(sales_value AS DOUBLE) AS sales_value, rank, cum_share,
       CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END
         AS abc_class
FROM r
"""

PRODUCT_DEMAND_PROFILE_SQL = f"""
WITH x AS (SELECT product_id, order_purchase_week_end_sunday AS wk, sum(sales_items) AS x
           FROM {_W} w
           WHERE order_purchase_week_end_sunday IS NOT NULL AND product_id IS NOT NULL
           GROUP BY 1, 2),
s AS (SELECT product_id, min(wk) AS first_week, max(wk) AS last_week,
             CAST((max(wk) - min(wk)) / 7 + 1 AS INTEGER) AS span_weeks,
             CAST(count(*) AS INTEGER) AS active_weeks, CAST(sum(x) AS BIGINT) AS total_items,
             stddev_pop(x) AS sd, avg(x) AS mean FROM x GROUP BY 1)
SELECT product_id, first_week, last_week, span_weeks, active_weeks, total_items,
       span_weeks / active_weeks AS adi, pow(sd / mean, 2) AS cv2,
       CASE WHEN span_weeks / active_weeks < 1.32 AND pow(sd / mean, 2) < 0.49 THEN 'smooth'
            WHEN span_weeks / active_weeks < 1.32 THEN 'erratic'
            WHEN pow(sd / mean, 2) < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS demand_class
FROM s
"""

CATEGORY_OUTLIER_WEEKS_SQL = f"""
SELECT *, (sales_value - mean) / stddev AS z FROM (
  SELECT product_category_name_english, order_purchase_week_end_sunday, sales_value,
         avg(sales_value) OVER c AS mean, stddev_samp(sales_value) OVER c AS stddev
  FROM ({CATEGORY_SERIES_SQL}) s
  WINDOW c AS (PARTITION BY product_category_name_english))
WHERE stddev IS NOT NULL AND stddev > 0 AND abs(sales_value - mean) > 3 * stddev
"""


WEEKLY_PRODUCT_PRICES_SQL = """
SELECT i.product_id,
       CAST(date_trunc('week', o.order_purchase_timestamp) AS DATE) + 6
         AS order_purchase_week_end_sunday,
       count(*) AS units, avg(i.price) AS avg_price, min(i.price) AS min_price,
       max(i.price) AS max_price
FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id
WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
"""

WEEKLY_DELIVERY_PERFORMANCE_SQL = """
WITH d AS (
  SELECT DISTINCT order_id,
         CAST(date_trunc('week', order_purchase_timestamp) AS DATE) + 6
           AS order_purchase_week_end_sunday,
         epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0
           AS days,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
           AS late
  FROM purchase_orders
  WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL)
SELECT order_purchase_week_end_sunday, count(DISTINCT order_id) AS delivered_orders,
       avg(days) AS avg_days_to_deliver, avg(CAST(late AS DOUBLE)) AS late_share
FROM d GROUP BY 1
"""
