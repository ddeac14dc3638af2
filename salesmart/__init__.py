"""Weekly sales analytics for an online marketplace, built on Spark DataFrames.

Raw order, line, product, category and buyer exports become weekly sales series per product and
buyer location, ready for demand forecasting, together with data-quality checks, diagnostics of
key skew and join losses, derived series, forecasts and incremental and streaming maintenance.
"""

from salesmart.operators.sales import (
    kept_order_weeks,
    order_product_totals,
    products_english,
    sales_facts,
    weekly_sales,
)
from salesmart.sources.tables import load_tables, read_table

__version__ = "0.1.0"

__all__ = [
    "__version__",
    "kept_order_weeks",
    "load_tables",
    "order_product_totals",
    "products_english",
    "read_table",
    "sales_facts",
    "weekly_sales",
]
