"""Declared schemas of the raw marketplace exports and of the weekly sales table.

Every reader binds its input to these schemas, so column names, order and types never depend on
what a file happens to contain. Timestamps are wall-clock times without a zone, hence
``TimestampNTZType``. Zip prefixes are strings so that leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S, _I, _D, _T = StringType(), IntegerType(), DoubleType(), TimestampNTZType()

# Raw tables and their columns, in delivered column order.
RAW_COLUMNS: dict[str, tuple[tuple[str, DataType], ...]] = {
    "customers": (
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "purchase_orders": (
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _T),
        ("order_approved_at", _T),
        ("order_delivered_carrier_date", _T),
        ("order_delivered_customer_date", _T),
        ("order_estimated_delivery_date", _T),
    ),
    "order_items": (
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _T),
        ("price", _D),
        ("freight_value", _D),
    ),
    "products": (
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _I),
        ("product_description_lenght", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _D),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "category_translations": (
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "sellers": (
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "payments": (
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _S),
    ),
    "reviews": (
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _T),
        ("review_answer_timestamp", _T),
    ),
    "geolocation": (
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Tables kept beside the raw exports; the quality reports do not cover them.
SIDE_COLUMNS: dict[str, tuple[tuple[str, DataType], ...]] = {
    "order_channels": (("order_id", _S), ("sales_channel", _S)),
}

# The five tables the weekly sales build reads.
SALES_INPUTS: tuple[str, ...] = (
    "purchase_orders",
    "order_items",
    "products",
    "category_translations",
    "customers",
)

WEEK = "order_purchase_week_end_sunday"

# Grain of the weekly sales table, in column order.
SERIES_GRAIN: tuple[str, ...] = (
    WEEK,
    "product_id",
    "product_category_name_english",
    "customer_city",
    "customer_state",
)

# A series is one grain without its week.
SERIES_KEYS: tuple[str, ...] = SERIES_GRAIN[1:]

# Series-reading order: category, product, state, city, then week.
SERIES_ORDER: tuple[str, ...] = (
    "product_category_name_english",
    "product_id",
    "customer_state",
    "customer_city",
    WEEK,
)

MEASURES: tuple[str, ...] = ("sales_value", "sales_items", "shipping_cost")

WEEKLY_SALES_COLUMNS: tuple[tuple[str, DataType], ...] = (
    (WEEK, DateType()),
    ("product_id", _S),
    ("product_category_name_english", _S),
    ("customer_city", _S),
    ("customer_state", _S),
    ("sales_value", _D),
    ("sales_items", LongType()),
    ("shipping_cost", _D),
)


def _struct(columns) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


def schema_of(table: str) -> StructType:
    """The declared schema of a raw table or a table beside them."""
    return _struct((RAW_COLUMNS | SIDE_COLUMNS)[table])


def columns_of(table: str) -> list[str]:
    return schema_of(table).fieldNames()


def weekly_sales_schema() -> StructType:
    return _struct(WEEKLY_SALES_COLUMNS)
