"""Readers of the raw exports and writers of the weekly sales table."""

from salesmart.sources.csv import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    read_csv_table,
    scan_customers,
    scan_order_items,
    scan_orders,
    scan_payments_csv,
    scan_products,
    scan_table_csv,
    scan_translations,
    scan_untyped_csv,
    write_csv_table,
)
from salesmart.sources.tables import load_tables, read_table, table_row_counts

__all__ = [
    "CSV_READ_OPTIONS",
    "CSV_WRITE_OPTIONS",
    "load_tables",
    "read_csv_table",
    "read_table",
    "scan_customers",
    "scan_order_items",
    "scan_orders",
    "scan_payments_csv",
    "scan_products",
    "scan_table_csv",
    "scan_translations",
    "scan_untyped_csv",
    "table_row_counts",
    "write_csv_table",
]
