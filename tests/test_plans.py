"""Physical plans: built-in expressions only, pushed-down filters, pruned columns, bounded
broadcasts and top-k before the shuffle."""

import os

import pytest

from salesmart.operators import sales, series
from salesmart.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loc(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flagship_runs_without_python(spark, loc):
    plan = _plan(catalog.weekly_sales(spark, loc))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_status_filter_and_columns_reach_the_scan(spark, loc):
    plan = _plan(catalog.weekly_sales(spark, loc))
    assert "PushedFilters: [IsNotNull(order_status), Not(In(order_status, [canceled,unavailable]))" in plan
    # The plan text abbreviates long schemas, so only their start is compared.
    assert ("ReadSchema: struct<order_id:string,customer_id:string,order_status:string,"
            "order_purchase_timestamp:timestamp_") in plan
    assert "ReadSchema: struct<order_id:string,product_id:string,price:double,freight_value:double>" in plan


def test_translation_lookup_is_broadcast_after_a_size_check(spark, loc):
    from salesmart.sources.tables import read_table

    joined = sales.products_english(read_table(spark, loc, "products"),
                                    read_table(spark, loc, "category_translations"))
    assert "BroadcastHashJoin" in _plan(joined)


def test_top_products_limit_before_shuffle(spark, loc):
    df = series.top_products_per_category_week(catalog._weekly_unsorted(spark, loc))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_preview_is_a_top_k(spark, loc):
    plan = _plan(catalog.weekly_sales_preview(spark, loc))
    assert "TakeOrderedAndProject" in plan


def test_skew_report_scans_weekly_sales_once(spark, loc):
    plan = catalog.partition_skew(spark, loc)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand") == 1


def test_results_do_not_depend_on_the_session_time_zone(spark, loc):
    def run():
        return (sorted(map(tuple, catalog.weekly_sales(spark, loc).collect()), key=str),
                sorted(map(tuple, catalog.weekly_delivery_performance(spark, loc).collect()),
                       key=str),
                sorted(map(tuple, catalog.kept_order_weeks(spark, loc).collect()), key=str))

    before = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_product_join_receives_pre_aggregated_rows(spark, loc):
    plan = catalog.weekly_totals(spark, loc)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join Inner, (product_id" in line)
    assert "Aggregate [order_purchase_week_end_sunday" in lines[join + 1]


def test_week_refresh_reads_orders_by_purchase_time(spark, loc):
    from salesmart.plans.job import purchase_time_in_weeks
    from salesmart.sources.tables import read_table

    orders = read_table(spark, loc, "purchase_orders").where(
        purchase_time_in_weeks(["2022-11-27", "2022-12-04"]))
    plan = _plan(orders)
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(order_purchase_timestamp" in plan
    from salesmart.functions import week_end_sunday
    weeks = {r[0].isoformat() for r in orders.select(
        week_end_sunday("order_purchase_timestamp")).distinct().collect()}
    assert weeks <= {"2022-11-27", "2022-12-04"}


@pytest.mark.parametrize("name", ["weekly_sales", "partition_skew", "validate_orders",
                                  "category_holt_forecast", "product_croston_forecast",
                                  "abc_product_classes", "sample_orders_by_week",
                                  "approx_weekly_category_sales", "weekly_sales_dense",
                                  "demand_forecast_model", "product_demand_clusters"])
def test_jobs_run_no_python_in_tasks(spark, loc, name):
    plan = _plan(getattr(catalog, name)(spark, loc))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "PythonUDF", "MapInArrow"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["weekly_sales", "abc_product_classes", "sample_orders_by_week",
                                  "top_products_per_category_week", "validate_orders"])
def test_results_do_not_depend_on_shuffle_partitions(spark, loc, name):
    from sql_check import assert_same_rows

    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        return getattr(catalog, name)(spark, loc).collect()

    try:
        few, many = run(3), run(17)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Doubles may differ in the last bits with the order of addition.
    assert_same_rows(few, many, rel=1e-9, abs_=1e-9)
