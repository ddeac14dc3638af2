"""Approximate queries against exact answers computed the long way."""

import math
import os

import pytest
from pyspark.sql import functions as F

from salesmart.functions import is_kept_status, week_end_sunday
from salesmart.operators import series
from salesmart.plans import catalog
from salesmart.schemas import WEEK
from salesmart.sources.tables import read_table

CAT = "product_category_name_english"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def loc(request, data_root):
    return os.path.join(data_root, request.param)


def _within(est, exact, rel, small_abs=2, small=40):
    if exact < small:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


def test_weekly_buyers_estimate(spark, loc):
    orders = read_table(spark, loc, "purchase_orders")
    customers = read_table(spark, loc, "customers")
    exact = dict(
        orders.where(is_kept_status() & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", week_end_sunday("order_purchase_timestamp").alias(WEEK))
        .join(customers, "customer_id").groupBy(WEEK)
        .agg(F.countDistinct("customer_unique_id")).collect()
    )
    est = dict(catalog.approx_weekly_buyers(spark, loc).collect())
    assert est.keys() == exact.keys()
    good = sum(_within(est[k], exact[k], 0.05) for k in exact)
    assert good >= 0.95 * len(exact)
    assert all(abs(est[k] - exact[k]) <= 0.15 * exact[k] + 2 for k in exact)


def test_weekly_products_estimate(spark, loc):
    weekly = catalog._weekly_unsorted(spark, loc).where(F.col(WEEK).isNotNull())
    exact = {(r[0], r[1]): r[2] for r in weekly.groupBy(WEEK, CAT).agg(
        F.countDistinct("product_id")).collect()}
    est = {(r[0], r[1]): r[2] for r in catalog.approx_weekly_products(spark, loc).collect()}
    assert est.keys() == exact.keys()
    good = sum(_within(est[k], exact[k], 0.05) for k in exact)
    assert good >= 0.95 * len(exact)


def test_price_quantiles_rank_error(spark, loc):
    got = {r[0]: r for r in catalog.approx_price_quantiles(spark, loc).collect()}
    pdf = (read_table(spark, loc, "order_items").where(F.col("price").isNotNull())
           .join(catalog.products_english(spark, loc), "product_id")
           .select(CAT, "price").toPandas())
    for cat, grp in pdf.groupby(CAT):
        prices = sorted(grp.price)
        n = len(prices)
        assert got[cat].lines == n
        for q, value in [(0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)]:
            target = math.ceil(q * n)
            lo = sum(p < value for p in prices) + 1
            hi = sum(p <= value for p in prices)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, loc):
    items = read_table(spark, loc, "order_items")
    total = items.count()
    exact = dict(items.groupBy("product_id").count().collect())
    got = dict(catalog.heavy_hitter_products(spark, loc).collect())
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def test_skew_estimate(spark, loc):
    items = read_table(spark, loc, "order_items")
    sizes = items.groupBy("product_id").count()
    rows, groups, biggest = sizes.agg(F.sum("count"), F.count("*"), F.max("count")).first()
    got = catalog.approx_partition_skew(spark, loc).first()
    assert abs(got.rows_estimate - rows) <= 0.05 * rows
    assert abs(got.max_group_estimate - biggest) <= 0.05 * biggest
    assert abs(got.skew_estimate - biggest * groups / rows) <= 0.15 * biggest * groups / rows


def test_order_sample_shares(spark, loc):
    sample = catalog.sample_orders_by_week(spark, loc)
    orders = read_table(spark, loc, "purchase_orders").where(
        F.col("order_purchase_timestamp").isNotNull())
    population = orders.select("order_id", week_end_sunday("order_purchase_timestamp").alias(WEEK)
                               ).distinct()
    per_week = dict(population.groupBy(WEEK).count().collect())
    chosen = dict(sample.groupBy(WEEK).count().collect())
    n, k = sum(per_week.values()), sum(chosen.values())
    assert 0.095 <= k / n <= 0.105
    for week, size in per_week.items():
        if size >= 1000:
            assert 0.08 <= chosen.get(week, 0) / size <= 0.12
    # Every sampled order is real, with its exact week and line count.
    lines = dict(read_table(spark, loc, "order_items").groupBy("order_id").count().collect())
    weeks = dict(population.collect())
    for r in sample.collect():
        assert weeks[r.order_id] == r[WEEK]
        assert r.lines == lines.get(r.order_id, 0)
    assert catalog.sample_orders_by_week(spark, loc).orderBy("order_id").collect() == \
        sample.orderBy("order_id").collect()


def test_sampled_category_sales_total(spark, loc):
    # Few orders leave a 10% draw its standard error: 3 times the root of their squared values.
    per_order = catalog.sales_facts(spark, loc).groupBy("order_id").agg(F.sum("sales_value").alias("v"))
    exact, squares, n = per_order.agg(F.sum("v"), F.sum(F.col("v") * F.col("v")), F.count("*")).first()
    est = catalog.approx_weekly_category_sales(spark, loc).agg(
        F.sum("sales_value_estimate")).first()[0]
    allowed = 0.03 * exact if n >= 30_000 else 3 * 3 * math.sqrt(squares)
    assert abs(est - exact) <= allowed


def test_heavy_hitters_take_one_scan(spark, data_root):
    hitters = catalog.heavy_hitter_products(spark, os.path.join(data_root, "sf0.01"))
    plan = hitters._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
