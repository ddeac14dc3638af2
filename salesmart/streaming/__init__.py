"""Structured Streaming jobs over orders and order lines arriving as new files."""

from salesmart.streaming.orders import (
    daily_orders_stream,
    orders_stream_dedup,
    read_daily_orders,
    read_deduplicated_orders,
)
from salesmart.streaming.weekly import weekly_sales_stream

__all__ = [
    "daily_orders_stream",
    "orders_stream_dedup",
    "read_daily_orders",
    "read_deduplicated_orders",
]
