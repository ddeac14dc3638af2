"""Which order statuses count as sales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses whose orders do not count as sales. Matching is exact: case and white space matter.
EXCLUDED_STATUSES: tuple[str, ...] = ("canceled", "unavailable")

# The eight lifecycle statuses the marketplace uses.
KNOWN_STATUSES: tuple[str, ...] = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)


def is_kept_status(status: Column | str = "order_status",
                   excluded: Iterable[str] = EXCLUDED_STATUSES) -> Column:
    """True when an order with this status counts as a sale.

    A NULL status never counts, whatever the deny list holds; unknown values count.
    """
    c = F.col(status) if isinstance(status, str) else status
    excluded = list(excluded)
    cond = c.isNotNull()
    if excluded:
        cond = cond & ~c.isin(excluded)
    return cond
