"""The weekly sales build on hand-made edge tables, and properties of the week label."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import week_end_sunday
from salesmart.operators import profiling, sales
from salesmart.schemas import WEEK

from made_up_tables import EDGE_EXPECTED, edge_tables


def _weekly(tables, sort=True):
    return sales.weekly_sales_from(tables, sort=sort)


def test_edge_rows_in_series_order(spark):
    rows = [tuple(r) for r in _weekly(edge_tables(spark)).collect()]
    assert rows == EDGE_EXPECTED


def test_output_schema(spark):
    schema = _weekly(edge_tables(spark)).schema.simpleString()
    assert schema == (
        "struct<order_purchase_week_end_sunday:date,product_id:string,"
        "product_category_name_english:string,customer_city:string,customer_state:string,"
        "sales_value:double,sales_items:bigint,shipping_cost:double>"
    )


def test_repeated_translation_doubles_measures(spark):
    t = edge_tables(spark)
    t["category_translations"] = t["category_translations"].unionByName(
        t["category_translations"].where(F.col("product_category_name") == "livros")
    )
    rows = {(r[0], r[1], r[3]): r for r in _weekly(t).collect()}
    base = {(r[0], r[1], r[3]): r for r in EDGE_EXPECTED}
    for key, row in rows.items():
        expected = base[key]
        if key[1] == "p1":
            assert row[6] == 2 * expected[6]
            assert row[5] == (None if expected[5] is None else 2 * expected[5])
        else:
            assert row == expected


def test_empty_exclusion_list_still_drops_null_status(spark):
    t = edge_tables(spark)
    kept = sales.kept_order_weeks(t["purchase_orders"], excluded=()).collect()
    ids = {r.order_id for r in kept}
    assert "o6" not in ids and {"o4", "o5"} <= ids


def test_skew_of_edge_table(spark):
    weekly = _weekly(edge_tables(spark), sort=False)
    got = {r.key_set: r for r in profiling.partition_skew(
        weekly, [("product_id",), (WEEK,), ("customer_state",)]).collect()}
    assert abs(got["product_id"].skew - 5 / 3) < 1e-12
    assert abs(got[WEEK].skew - 5 / 3) < 1e-12
    assert abs(got["customer_state"].skew - 1.5) < 1e-12


def test_stage_counts_of_edge_tables(spark):
    t = edge_tables(spark)
    got = {r.stage: r.rows for r in profiling.stage_row_counts(
        t["purchase_orders"], t["order_items"], t["products"], t["category_translations"],
        t["customers"]).collect()}
    assert got == {
        "orders_read": 11, "orders_kept": 8, "order_lines_joined": 11,
        "products_joined": 8, "customers_joined": 7, "weekly_rows": 6,
    }


@settings(max_examples=60, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2100, 12, 31)))
def test_week_label_is_the_closing_sunday(spark, moment):
    label = spark.createDataFrame([(moment,)], "t TIMESTAMP_NTZ").select(
        week_end_sunday("t")
    ).first()[0]
    assert label.weekday() == 6
    assert 0 <= (label - moment.date()).days <= 6


def test_week_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "t TIMESTAMP_NTZ")
    assert df.select(week_end_sunday("t")).first()[0] is None


def test_repartitioning_changes_nothing(spark):
    t = edge_tables(spark)
    shuffled = {k: v.repartition(5) for k, v in t.items()}
    assert sorted(map(tuple, _weekly(shuffled, False).collect()), key=str) == sorted(
        EDGE_EXPECTED, key=str)



def test_units_of_one_order_count_once(spark):
    from made_up_tables import frame, ts

    # Made up for this test: three lamps and a rug in one order on a Sunday night.
    lines = [("lamp", 40.0, 5.0), ("lamp", 40.0, 5.0), ("lamp", 38.5, 0.0), ("rug", 200.0, 31.0)]
    t = {
        "purchase_orders": frame(spark, "purchase_orders", [dict(
            order_id="night-order", customer_id="buyer", order_status="shipped",
            order_purchase_timestamp=ts("2022-10-09 23:59:59"))]),
        "order_items": frame(spark, "order_items", [dict(
            order_id="night-order", order_item_id=i, product_id=p, seller_id="shop", price=price,
            freight_value=freight) for i, (p, price, freight) in enumerate(lines, 1)]),
        "products": frame(spark, "products", [
            dict(product_id=p, product_category_name="lar") for p in ("lamp", "rug")]),
        "category_translations": frame(spark, "category_translations", [dict(
            product_category_name="lar", product_category_name_english="home")]),
        "customers": frame(spark, "customers", [dict(
            customer_id="buyer", customer_unique_id="person", customer_city="Vila Nova",
            customer_state="XY")]),
    }
    week = dt.date(2022, 10, 9)
    assert [tuple(r) for r in _weekly(t).collect()] == [
        (week, "lamp", "home", "Vila Nova", "XY", 118.5, 1, 10.0),
        (week, "rug", "home", "Vila Nova", "XY", 200.0, 1, 31.0),
    ]
