"""Ready-to-run jobs over a folder of raw tables stored as ``<table>.parquet``.

Each function takes a Spark session and the folder, opens the tables it needs with their declared
schemas and returns the job's result as a DataFrame. Jobs that must write (partitioned outputs,
quarantine tables, merges) write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import (
    approx,
    buyers,
    delivery,
    forecast,
    history,
    levels,
    models,
    payments,
    planning,
    pricing,
    profiling,
    quality,
    recommend,
    reconcile,
    sales,
    sellers,
    series,
)
from salesmart.functions import week_end_sunday, week_start
from salesmart.plans import dimensions, exports, job, quality_jobs
from salesmart.sources import sinks, tables
from salesmart.sources.tables import read_table
from salesmart.schemas import RAW_TABLES, SALES_INPUTS, weekly_sales_schema
from salesmart.workspace import cut_lineage, scratch_dir


def _sales_inputs(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return tables.load_tables(spark, location, SALES_INPUTS)


def weekly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Weekly sales per product and buyer location, in series-reading order."""
    return sales.weekly_sales_from(_sales_inputs(spark, location))


def weekly_sales_preview(spark: SparkSession, location: str) -> DataFrame:
    """The first twenty weekly sales rows in series-reading order."""
    return sales.preview_series(sales.weekly_sales_from(_sales_inputs(spark, location), sort=False))


def order_product_totals(spark: SparkSession, location: str) -> DataFrame:
    """Price sum, priced-line count and freight sum per order and product."""
    return sales.order_product_totals(read_table(spark, location, "order_items"))


def order_product_seller_totals(spark: SparkSession, location: str) -> DataFrame:
    """Price sum, priced-line count and freight sum per order, product and seller."""
    return sales.order_product_seller_totals(read_table(spark, location, "order_items"))


def kept_order_weeks(spark: SparkSession, location: str) -> DataFrame:
    """Orders that count as sales, with buyer and closing Sunday of the purchase week."""
    return sales.kept_order_weeks(read_table(spark, location, "purchase_orders"))


def products_english(spark: SparkSession, location: str) -> DataFrame:
    """Each product with its English category."""
    return sales.products_english(
        read_table(spark, location, "products"),
        read_table(spark, location, "category_translations"),
    )


def sales_facts(spark: SparkSession, location: str) -> DataFrame:
    """Sales at order-product grain with week, English category and buyer location."""
    t = _sales_inputs(spark, location)
    return sales.sales_facts(
        t["purchase_orders"], t["order_items"], t["products"], t["category_translations"],
        t["customers"],
    )


def weekly_sales_by_seller(spark: SparkSession, location: str) -> DataFrame:
    """Weekly sales with the seller city and state added to the grain."""
    t = _sales_inputs(spark, location)
    return sales.weekly_sales_by_seller(
        t["purchase_orders"], t["order_items"], t["products"], t["category_translations"],
        t["customers"], read_table(spark, location, "sellers"),
    )


def _weekly_unsorted(spark: SparkSession, location: str) -> DataFrame:
    return sales.weekly_sales_from(_sales_inputs(spark, location), sort=False)


def key_counts(spark: SparkSession, location: str) -> DataFrame:
    """Weekly sales rows per English category."""
    return profiling.key_counts(_weekly_unsorted(spark, location), "product_category_name_english")


def partition_skew(spark: SparkSession, location: str) -> DataFrame:
    """Largest group over mean group of the weekly sales for four key sets."""
    return profiling.partition_skew(_weekly_unsorted(spark, location))


def group_size_summary(spark: SparkSession, location: str) -> DataFrame:
    """Statistics of weekly-sales group sizes by product and by category."""
    return profiling.group_size_summary(_weekly_unsorted(spark, location))


def group_size_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Ten-bin histogram of weekly-sales rows per product."""
    return profiling.group_size_histogram(_weekly_unsorted(spark, location), "product_id", 10)


def order_status_values(spark: SparkSession, location: str) -> DataFrame:
    """Order statuses exactly as stored."""
    return profiling.distinct_values(read_table(spark, location, "purchase_orders"), "order_status")


def payment_type_values(spark: SparkSession, location: str) -> DataFrame:
    """Payment types exactly as stored."""
    return profiling.distinct_values(read_table(spark, location, "payments"), "payment_type")


def stage_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows left after the status filter and each join of the weekly build."""
    t = _sales_inputs(spark, location)
    return profiling.stage_row_counts(
        t["purchase_orders"], t["order_items"], t["products"], t["category_translations"],
        t["customers"],
    )


def join_loss_report(spark: SparkSession, location: str) -> DataFrame:
    """Why order-product pairs of kept orders miss from weekly sales."""
    t = _sales_inputs(spark, location)
    return profiling.join_loss_report(
        t["purchase_orders"], t["order_items"], t["products"], t["category_translations"],
        t["customers"],
    )


def orders_without_items(spark: SparkSession, location: str) -> DataFrame:
    """Kept orders without order lines."""
    return profiling.orders_without_items(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "order_items")
    )


def untranslated_categories(spark: SparkSession, location: str) -> DataFrame:
    """Categories without an English name, with their products and lines."""
    return profiling.untranslated_categories(
        read_table(spark, location, "products"),
        read_table(spark, location, "category_translations"),
        read_table(spark, location, "order_items"),
    )


def load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the five sales inputs, each bound to its declared schema."""
    return tables.table_row_counts(tables.load_tables(spark, location, SALES_INPUTS))


def _raw(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return tables.load_tables(spark, location, RAW_TABLES)


def null_profile(spark: SparkSession, location: str) -> DataFrame:
    """NULLs per column of the nine raw tables."""
    return quality.null_profile(_raw(spark, location))


def duplicate_row_report(spark: SparkSession, location: str) -> DataFrame:
    """Exact repeated rows and conflicting first-column keys per raw table."""
    return quality.duplicate_row_report(_raw(spark, location))


def referential_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    """NULL and orphan references for every relation between raw tables."""
    return quality.referential_integrity_report(_raw(spark, location))


def validate_orders(spark: SparkSession, location: str) -> DataFrame:
    """Quarantined orders with their reason; valid orders go to a clean table beside them."""
    return quality_jobs.quarantine_orders(
        spark, read_table(spark, location, "purchase_orders"), scratch_dir(spark, "orders_checked")
    )


def validate_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Quarantined order lines with their reason; valid lines go to a clean table beside them."""
    return quality_jobs.quarantine_order_items(
        spark,
        read_table(spark, location, "order_items"),
        read_table(spark, location, "purchase_orders"),
        read_table(spark, location, "products"),
        scratch_dir(spark, "order_items_checked"),
    )


def parse_payment_values(spark: SparkSession, location: str) -> DataFrame:
    """Payments with their amount read as a number; unreadable ones are stored apart."""
    return quality_jobs.quarantine_payments(
        spark, read_table(spark, location, "payments"), scratch_dir(spark, "payments_checked")
    )


def dedupe_raw_tables(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicated copies of the nine raw tables, with rows in and out per table."""
    return quality_jobs.dedupe_tables(spark, _raw(spark, location),
                                      scratch_dir(spark, "dedupe_raw_tables"))


def weekly_payments(spark: SparkSession, location: str) -> DataFrame:
    """Payments and revenue paid per purchase week of kept orders."""
    return payments.weekly_payments(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "payments")
    )


def weekly_payment_mix(spark: SparkSession, location: str) -> DataFrame:
    """Payments, revenue and installments per purchase week and payment type."""
    return payments.weekly_payment_mix(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "payments")
    )


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Paid against invoiced totals per order, with a matched flag."""
    return payments.payment_reconciliation(
        read_table(spark, location, "purchase_orders"),
        read_table(spark, location, "order_items"),
        read_table(spark, location, "payments"),
    )


def weekly_category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Weekly totals per English category: the input of the category forecasts."""
    return series.weekly_category_sales(_weekly_unsorted(spark, location))


def weekly_state_sales(spark: SparkSession, location: str) -> DataFrame:
    """Weekly totals per buyer state."""
    return series.weekly_state_sales(_weekly_unsorted(spark, location))


def weekly_sales_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Weekly totals with subtotals over week, category and state."""
    return series.weekly_sales_rollup(_weekly_unsorted(spark, location))


def category_share_of_week(spark: SparkSession, location: str) -> DataFrame:
    """Each category's share of its week's sales value."""
    return series.category_share_of_week(_weekly_unsorted(spark, location))


def seller_weekly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Lines, orders, sales and freight per seller and purchase week."""
    return series.seller_weekly_sales(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "order_items")
    )


def weekly_status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Orders and rows per purchase week and stored status."""
    return series.weekly_status_counts(read_table(spark, location, "purchase_orders"))


def weekly_new_returning_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Buying persons per week, split into first-time and returning."""
    return series.weekly_new_returning_buyers(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "customers")
    )


def weekly_review_scores(spark: SparkSession, location: str) -> DataFrame:
    """Review volume, mean score, low-score share and comments per week."""
    return series.weekly_review_scores(read_table(spark, location, "reviews"))


def weekly_sales_dense(spark: SparkSession, location: str) -> DataFrame:
    """Weekly sales series with zero rows for missing weeks."""
    return series.weekly_sales_dense(_weekly_unsorted(spark, location))


def rolling_sales_4w(spark: SparkSession, location: str) -> DataFrame:
    """Trailing four-week sums per series."""
    return series.rolling_sales_4w(_weekly_unsorted(spark, location))


def category_lag_features(spark: SparkSession, location: str) -> DataFrame:
    """Category sales with their values 1, 2, 4 and 52 weeks earlier."""
    return series.category_lag_features(weekly_category_sales(spark, location))


def top_products_per_category_week(spark: SparkSession, location: str) -> DataFrame:
    """The five best-selling products per category and week, ties included."""
    return series.top_products_per_category_week(_weekly_unsorted(spark, location))


def abc_product_classes(spark: SparkSession, location: str) -> DataFrame:
    """ABC classes of products by cumulative share of sales value."""
    return series.abc_product_classes(_weekly_unsorted(spark, location))


def product_demand_profile(spark: SparkSession, location: str) -> DataFrame:
    """Demand class of each product from interval and variability."""
    return series.product_demand_profile(_weekly_unsorted(spark, location))


def category_outlier_weeks(spark: SparkSession, location: str) -> DataFrame:
    """Category weeks more than three deviations from the category mean."""
    return series.category_outlier_weeks(weekly_category_sales(spark, location))


def category_ses_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Four-week exponential smoothing forecast per category."""
    return forecast.ses_forecast(weekly_category_sales(spark, location))


def category_holt_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Four-week Holt linear-trend forecast per category."""
    return forecast.holt_forecast(weekly_category_sales(spark, location))


def product_croston_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Croston forecast of weekly order-product counts per product."""
    return forecast.croston_forecast(_weekly_unsorted(spark, location))


def category_seasonal_naive_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Next four weeks per category equal to the same weeks a year earlier."""
    return forecast.seasonal_naive_forecast(weekly_category_sales(spark, location))


def category_forecast_backtest(spark: SparkSession, location: str) -> DataFrame:
    """Naive and seasonal naive errors over the last eight weeks per category."""
    return forecast.forecast_backtest(weekly_category_sales(spark, location))


def category_linear_trend(spark: SparkSession, location: str) -> DataFrame:
    """Least-squares trend of weekly sales per category."""
    return forecast.linear_trend(weekly_category_sales(spark, location))


def write_partitioned(spark: SparkSession, location: str) -> DataFrame:
    """Weekly sales written as Parquet partitioned by product, read back with declared types."""
    out = scratch_dir(spark, "write_partitioned")
    sinks.write_partitioned(_weekly_unsorted(spark, location), out, "product_id")
    return sinks.read_partitioned(spark, out, weekly_sales_schema())


def weekly_sales_job(spark: SparkSession, location: str) -> DataFrame:
    """The end-to-end job writing weekly sales partitioned by week, read back."""
    return job.weekly_sales_job(spark, location, scratch_dir(spark, "weekly_sales_job"))


def products_dimension_merge(spark: SparkSession, location: str) -> DataFrame:
    """A product dimension after upserting the products file twice."""
    path = scratch_dir(spark, "products_dimension")
    delivery = read_table(spark, location, "products")
    dimensions.upsert_dimension(spark, path, delivery, "product_id")
    return dimensions.upsert_dimension(spark, path, delivery, "product_id")


def customers_dimension_merge(spark: SparkSession, location: str) -> DataFrame:
    """A buyer dimension after upserting the customers file twice."""
    path = scratch_dir(spark, "customers_dimension")
    delivery = read_table(spark, location, "customers")
    dimensions.upsert_dimension(spark, path, delivery, "customer_id")
    return dimensions.upsert_dimension(spark, path, delivery, "customer_id")


def csv_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Every raw table exported as CSV and compared with what reads back."""
    return exports.csv_round_trip(spark, _raw(spark, location), scratch_dir(spark, "csv_export"))


def scan_payments(spark: SparkSession, location: str) -> DataFrame:
    """Payments bound to the declared schema, amounts left as text."""
    return read_table(spark, location, "payments")


def approx_weekly_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct buying persons per week."""
    return approx.approx_weekly_buyers(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "customers")
    )


def approx_weekly_products(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct products per week and category."""
    return approx.approx_weekly_products(_weekly_unsorted(spark, location))


def approx_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate price percentiles per category."""
    return approx.approx_price_quantiles(
        read_table(spark, location, "order_items"),
        read_table(spark, location, "products"),
        read_table(spark, location, "category_translations"),
    )


def approx_partition_skew(spark: SparkSession, location: str) -> DataFrame:
    """Product-key skew of order lines estimated from a sample."""
    return approx.approx_partition_skew(read_table(spark, location, "order_items"))


def heavy_hitter_products(spark: SparkSession, location: str) -> DataFrame:
    """Products holding at least one percent of all order lines."""
    return approx.heavy_hitter_products(read_table(spark, location, "order_items"))


def sample_orders_by_week(spark: SparkSession, location: str) -> DataFrame:
    """A ten percent sample of orders, stratified by purchase week."""
    return approx.sample_orders_by_week(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "order_items")
    )


def approx_weekly_category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Weekly category sales estimated from a ten percent order sample."""
    t = _sales_inputs(spark, location)
    return approx.approx_weekly_category_sales(
        t["purchase_orders"], t["order_items"], t["products"], t["category_translations"],
        t["customers"],
    )


def demand_forecast_model(spark: SparkSession, location: str) -> DataFrame:
    """Next four weeks of sales for every product-location series from one global model."""
    return models.demand_forecast_model(_weekly_unsorted(spark, location))


def product_demand_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Products clustered by the shape of their weekly demand."""
    return models.product_demand_clusters(_weekly_unsorted(spark, location))


def weekly_product_prices(spark: SparkSession, location: str) -> DataFrame:
    """Units and item prices per product and purchase week: price features for forecasting."""
    return series.weekly_product_prices(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "order_items")
    )


def weekly_delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    """Delivered orders, days to deliver and late share per purchase week."""
    return series.weekly_delivery_performance(read_table(spark, location, "purchase_orders"))


def seller_delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    """Late share and mean delay of delivered orders per seller and purchase week."""
    return delivery.seller_delivery_performance(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "order_items")
    )


def review_score_by_delivery_delay(spark: SparkSession, location: str) -> DataFrame:
    """Mean review score by how early or late the reviewed order was delivered."""
    return delivery.review_score_by_delivery_delay(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "reviews")
    )


def exclude_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose status counts as a sale, all columns."""
    return sales.exclude_statuses(read_table(spark, location, "purchase_orders"))


def order_week_start(spark: SparkSession, location: str) -> DataFrame:
    """Each order with Monday 00:00 of its purchase week."""
    orders = read_table(spark, location, "purchase_orders")
    return orders.select("order_id", "order_purchase_timestamp",
                         week_start("order_purchase_timestamp").alias("week_start"))


def order_week_end_sunday(spark: SparkSession, location: str) -> DataFrame:
    """Each order with the Sunday closing its purchase week."""
    orders = read_table(spark, location, "purchase_orders")
    return orders.select("order_id", "order_purchase_timestamp",
                         week_end_sunday("order_purchase_timestamp").alias("week_end_sunday"))


def join_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Kept orders with their order-product totals."""
    return sales.join_order_lines(
        sales.kept_order_weeks(read_table(spark, location, "purchase_orders")),
        sales.order_product_totals(read_table(spark, location, "order_items")),
    )


def join_products(spark: SparkSession, location: str) -> DataFrame:
    """Kept order lines with the English category of their product."""
    return sales.join_products(join_order_lines(spark, location), products_english(spark, location))


def join_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Kept orders' order-product-seller totals with the seller's city and state."""
    facts = sales.join_order_lines(
        sales.kept_order_weeks(read_table(spark, location, "purchase_orders")),
        sales.order_product_seller_totals(read_table(spark, location, "order_items")),
    )
    return sales.join_sellers(facts, read_table(spark, location, "sellers"))


def join_payments(spark: SparkSession, location: str) -> DataFrame:
    """Kept orders with their payments, at order grain."""
    return sales.join_payments(
        sales.kept_order_weeks(read_table(spark, location, "purchase_orders")),
        read_table(spark, location, "payments"),
    )


def weekly_totals(spark: SparkSession, location: str) -> DataFrame:
    """Weekly sales in no particular order, the input of the derived series."""
    return _weekly_unsorted(spark, location)


def category_forecast_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """Held-out error of naive, seasonal naive, smoothing and Holt forecasts per category."""
    return forecast.forecast_accuracy(weekly_category_sales(spark, location))


def buyer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Share of each month's first-time buyers who buy again in later months."""
    return buyers.buyer_cohort_retention(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "customers"))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift."""
    return buyers.products_bought_together(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "order_items"))


def freight_by_distance(spark: SparkSession, location: str) -> DataFrame:
    """Mean freight and delivery days by distance between seller and buyer."""
    return delivery.freight_by_distance(*[read_table(spark, location, t) for t in (
        "purchase_orders", "order_items", "customers", "sellers", "geolocation")])


def product_forecast_features(spark: SparkSession, location: str) -> DataFrame:
    """Weekly demand per product with features for training forecasting models."""
    return planning.product_forecast_features(_weekly_unsorted(spark, location))


def sales_forecast_job(spark: SparkSession, location: str) -> DataFrame:
    """Next four weeks' sales of each category by its best method, stored and read back."""
    return job.sales_forecast_job(spark, location, scratch_dir(spark, "sales-forecast"))


def total_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Total revenue of the next four weeks from last year's season and current growth."""
    return planning.total_revenue_forecast(weekly_payments(spark, location))


def clean_sales_history_job(spark: SparkSession, location: str) -> DataFrame:
    """Clean weekly history from the raw exports, stored by week beside the lines that do not count."""
    return job.clean_history_job(spark, location, scratch_dir(spark, "clean-history"))


def product_stock_targets(spark: SparkSession, location: str) -> DataFrame:
    """Units of each product that cover four weeks' demand in 95 percent of cases."""
    return history.product_stock_targets(cut_lineage(history.clean_history(history.classified_lines(
        *[read_table(spark, location, t) for t in SALES_INPUTS]))))


def channel_sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Next four weeks' sales of each sales channel by its best method."""
    return planning.channel_sales_forecast(*[read_table(spark, location, t) for t in (
        "purchase_orders", "order_items", "order_channels")])


def reconciled_sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Next four weeks' sales in total, per category, per state and per both, adding up."""
    return reconcile.reconciled_sales_forecast(_weekly_unsorted(spark, location))


def category_level_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Weeks in which a category's sales moved to a lasting new level."""
    return levels.category_level_shifts(weekly_category_sales(spark, location))


def price_change_response(spark: SparkSession, location: str) -> DataFrame:
    """Units sold before and after each change of a product's price."""
    return pricing.price_change_response(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "order_items"))


def orders_in_transit(spark: SparkSession, location: str) -> DataFrame:
    """Orders under way to their buyers on each day, and how many are overdue."""
    return delivery.orders_in_transit(read_table(spark, location, "purchase_orders"))


def nearest_sellers(spark: SparkSession, location: str) -> DataFrame:
    """The five sellers closest to each buyer zip prefix."""
    return sellers.nearest_sellers(*[read_table(spark, location, t) for t in (
        "customers", "sellers", "geolocation")])


def seller_active_spells(spark: SparkSession, location: str) -> DataFrame:
    """Periods in which each seller kept selling."""
    return sellers.seller_active_spells(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "order_items"))


def repeat_purchase_survival(spark: SparkSession, location: str) -> DataFrame:
    """Share of buyers without a new order by days since their last one."""
    return buyers.repeat_purchase_survival(
        read_table(spark, location, "purchase_orders"), read_table(spark, location, "customers"))


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Ten products for each buyer, learned from all purchases."""
    return recommend.product_recommendations(*[read_table(spark, location, t) for t in (
        "purchase_orders", "order_items", "customers")])
