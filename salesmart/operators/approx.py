"""Approximate answers that cost less than exact ones: sketches, quantiles and samples.

Distinct counts use HyperLogLog++ and quantiles Spark's approximate percentile, both merged from
per-task partial states without shuffling the raw values. Order samples filter by a seeded hash of
the order id, so a sample is reproducible and independent of partitioning; only the sampled orders
and their lines then go through the expensive joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status, week_end_sunday
from salesmart.operators.sales import products_english, sales_facts
from salesmart.schemas import WEEK

CATEGORY = "product_category_name_english"

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Relative rank error of approximate percentiles is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
DEFAULT_SEED = 20240101


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the given columns and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def approx_weekly_buyers(orders: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD,
                         excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Estimated distinct buying persons per purchase week of kept orders."""
    return (
        orders.where(is_kept_status("order_status", excluded)
                     & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", week_end_sunday("order_purchase_timestamp").alias(WEEK))
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy(WEEK)
        .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers_estimate"))
    )


def approx_weekly_products(weekly: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct products sold per week and English category."""
    return weekly.where(F.col(WEEK).isNotNull()).groupBy(WEEK, CATEGORY).agg(
        F.approx_count_distinct("product_id", rsd).alias("products_estimate")
    )


def approx_price_quantiles(items: DataFrame, products: DataFrame, translations: DataFrame,
                           accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item price per English category."""
    priced = items.where(F.col("price").isNotNull()).select("product_id", "price").join(
        products_english(products, translations), "product_id"
    )
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    ).select(
        CATEGORY, "lines",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def sample_orders_by_week(orders: DataFrame, items: DataFrame, fraction: float = 0.1,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """A sample of whole orders with their purchase week and line count.

    Every order with a purchase time is chosen independently with probability ``fraction``, by a
    seeded hash of its id, so the same seed gives the same sample at any partitioning.
    """
    chosen = orders.where(
        F.col("order_purchase_timestamp").isNotNull() & (hash_uniform(seed, "order_id") < fraction)
    ).select("order_id", week_end_sunday("order_purchase_timestamp").alias(WEEK)).distinct()
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return chosen.join(lines, "order_id", "left").select(
        "order_id", WEEK, F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")
    )


def approx_weekly_category_sales(orders: DataFrame, items: DataFrame, products: DataFrame,
                                 translations: DataFrame, customers: DataFrame,
                                 fraction: float = 0.1, seed: int = DEFAULT_SEED,
                                 excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Weekly sales value per category estimated from a sample of orders, scaled up.

    Every order is drawn with probability ``fraction`` by a hash of its id, which filters orders
    and lines where they are read. Orders fall into classes of similar value, and each class is
    scaled up by the inverse of the share of its value that was drawn; few very large orders
    therefore do not distort the totals.
    """
    drawn = hash_uniform(seed, "order_id") < fraction
    values = items.groupBy("order_id").agg(F.sum("price").alias("_v")).withColumn(
        "_class", F.floor(4 * F.log1p(F.greatest(F.col("_v"), F.lit(0.0))))
    )
    scales = values.groupBy("_class").agg(
        F.try_divide(F.sum("_v"), F.sum(F.when(drawn, F.col("_v")))).alias("_scale")
    )
    sampled = items.where(drawn)
    classes = sampled.groupBy("order_id").agg(F.sum("price").alias("_v")).select(
        "order_id", F.floor(4 * F.log1p(F.greatest(F.col("_v"), F.lit(0.0)))).alias("_class")
    ).join(F.broadcast(scales), "_class")  # a few dozen classes, whatever the table's size
    facts = sales_facts(orders.where(drawn), sampled, products, translations, customers, excluded)
    return facts.join(classes, "order_id").groupBy(WEEK, CATEGORY).agg(
        F.sum(F.col("sales_value") * F.coalesce("_scale", F.lit(1 / fraction)))
        .alias("sales_value_estimate")
    )


# Share of rows drawn for estimating key skew: a group of 400 rows is then estimated within 5% with
# probability 0.99. Larger tables allow a smaller share.
SKEW_SAMPLE_FRACTION = 0.9


def approx_partition_skew(items: DataFrame, key: str = "product_id",
                          fraction: float = SKEW_SAMPLE_FRACTION, seed: int = DEFAULT_SEED,
                          rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimate rows, largest key group and max-over-mean key skew of a table from a sample.

    Every row is drawn with probability ``fraction``. Group sizes are counted on the sample and
    scaled up; the number of groups comes from a HyperLogLog sketch, which needs no shuffle.
    """
    sample = items.sample(withReplacement=False, fraction=fraction, seed=seed)
    groups = items.agg(F.approx_count_distinct(key, rsd)).scalar()
    sizes = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    est = sizes.agg(F.sum("n").alias("_rows"), F.max("n").alias("_max"))
    rows = F.round(F.col("_rows") / F.lit(fraction)).cast("bigint")
    max_group = F.round(F.col("_max") / F.lit(fraction)).cast("bigint")
    return est.select(
        F.lit(fraction).alias("sample_fraction"),
        rows.alias("rows_estimate"),
        max_group.alias("max_group_estimate"),
        F.try_divide(max_group * groups, rows).alias("skew_estimate"),
    )


# Counters of the frequent-items sketch; more counters make its counts more exact.
HEAVY_HITTER_COUNTERS = 10_000


def heavy_hitter_products(items: DataFrame, share: float = 0.01, key: str = "product_id") -> DataFrame:
    """Products holding at least ``share`` of all rows, with their line counts.

    One pass with bounded memory: a frequent-items sketch keeps the largest ``2 / share`` keys next
    to the count of all rows.
    """
    largest = F.expr(f"approx_top_k({key}, {round(2 / share)}, {HEAVY_HITTER_COUNTERS})")
    counted = items.where(F.col(key).isNotNull()).agg(largest.alias("top"), F.count(F.lit(1)).alias("n"))
    return counted.select("n", F.explode("top").alias("t")).where(
        F.col("t.count") >= F.lit(share) * F.col("n")
    ).select(F.col("t.item").alias(key), F.col("t.count").alias("lines_estimate"))
