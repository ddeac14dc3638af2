"""Small hand-made tables that pin the rules of the weekly sales build.

All rows are made up for the tests. Each row's comment says which rule it exercises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import schema_of


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows],
                                 schema)


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    orders = [
        dict(order_id="o1", customer_id="c1", order_status="delivered",
             order_purchase_timestamp=ts("2024-01-01 00:00:00")),  # first second of a week
        dict(order_id="o2", customer_id="c2", order_status="shipped",
             order_purchase_timestamp=ts("2024-01-07 23:59:59")),  # last second of that week
        dict(order_id="o3", customer_id="c1", order_status="delivered",
             order_purchase_timestamp=ts("2024-01-08 00:00:00")),  # next week
        dict(order_id="o4", customer_id="c1", order_status="canceled",
             order_purchase_timestamp=ts("2024-01-02 09:00:00")),  # dropped
        dict(order_id="o5", customer_id="c1", order_status="unavailable",
             order_purchase_timestamp=ts("2024-01-02 09:00:00")),  # dropped
        dict(order_id="o6", customer_id="c1", order_status=None,
             order_purchase_timestamp=ts("2024-01-02 09:00:00")),  # dropped: no status
        dict(order_id="o7", customer_id="c3", order_status="Canceled",
             order_purchase_timestamp=ts("2024-12-30 08:00:00")),  # kept: case differs
        dict(order_id="o8", customer_id="c4", order_status="delivered",
             order_purchase_timestamp=None),  # kept with no week
        dict(order_id="o9", customer_id="c9", order_status="delivered",
             order_purchase_timestamp=ts("2024-01-02 09:00:00")),  # unknown customer
        dict(order_id="o10", customer_id="c1", order_status="delivered",
             order_purchase_timestamp=ts("2024-01-02 09:00:00")),  # no items
        dict(order_id="o11", customer_id="c4", order_status="delivered",
             order_purchase_timestamp=ts("2024-02-29 12:00:00")),  # leap day
    ]
    items = [
        ("o1", "p1", 10.0, 1.0),  # first of two units
        ("o1", "p1", 10.0, 1.0),  # second unit does not raise sales_items
        ("o2", "p1", 5.0, 0.5),
        ("o2", "p4", 3.0, 0.25),
        ("o3", "p1", None, 2.0),  # no price but still counted
        ("o4", "p1", 99.0, 9.0),
        ("o5", "p1", 99.0, 9.0),
        ("o6", "p1", 99.0, 9.0),
        ("o7", "p1", 7.0, 1.0),
        ("o8", "p1", 8.0, None),  # no freight
        ("o9", "p1", 99.0, 9.0),
        ("o11", "p1", 4.0, 0.5),
        ("o1", "p2", 99.0, 9.0),  # untranslated category
        ("o1", "p3", 99.0, 9.0),  # no category
        ("o1", "p9", 99.0, 9.0),  # unknown product
    ]
    item_rows = [
        dict(order_id=o, order_item_id=i + 1, product_id=p, seller_id="s1", price=pr,
             freight_value=fr)
        for i, (o, p, pr, fr) in enumerate(items)
    ]
    customers = [
        dict(customer_id="c1", customer_unique_id="u1", customer_city="recife",
             customer_state="PE"),
        dict(customer_id="c2", customer_unique_id="u2", customer_city="recife",
             customer_state="PE"),
        dict(customer_id="c3", customer_unique_id="u3", customer_city=None, customer_state="BA"),
        dict(customer_id="c4", customer_unique_id="u4", customer_city="vicosa",
             customer_state="AL"),
    ]
    products = [
        dict(product_id="p1", product_category_name="livros"),
        dict(product_id="p2", product_category_name="sem_traducao"),
        dict(product_id="p3", product_category_name=None),
        dict(product_id="p4", product_category_name="abajures"),
    ]
    translations = [
        dict(product_category_name="livros", product_category_name_english="reading"),
        dict(product_category_name="abajures", product_category_name_english="lamps"),
    ]
    return {
        "purchase_orders": frame(spark, "purchase_orders", orders),
        "order_items": frame(spark, "order_items", item_rows),
        "customers": frame(spark, "customers", customers),
        "products": frame(spark, "products", products),
        "category_translations": frame(spark, "category_translations", translations),
    }


# The expected weekly sales of the edge tables, in series-reading order.
EDGE_EXPECTED = [
    (dt.date(2024, 1, 7), "p4", "lamps", "recife", "PE", 3.0, 1, 0.25),
    (None, "p1", "reading", "vicosa", "AL", 8.0, 1, None),
    (dt.date(2024, 3, 3), "p1", "reading", "vicosa", "AL", 4.0, 1, 0.5),
    (dt.date(2025, 1, 5), "p1", "reading", None, "BA", 7.0, 1, 1.0),
    (dt.date(2024, 1, 7), "p1", "reading", "recife", "PE", 25.0, 2, 2.5),
    (dt.date(2024, 1, 14), "p1", "reading", "recife", "PE", None, 1, 2.0),
]
