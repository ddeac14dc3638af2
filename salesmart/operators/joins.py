"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a lookup that is broadcast to every task.
DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024


def estimated_size(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, from file sizes and the plan; no job runs."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(lookup: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``lookup`` for broadcasting only when its estimated size is at most ``max_bytes``.

    The estimate comes from the optimizer's statistics (for a file scan, the size of the files
    read), so checking costs no Spark job. A larger or unknown lookup is returned unmarked and
    Spark picks the join, revised by adaptive execution from runtime sizes.
    """
    size = estimated_size(lookup)
    if size is not None and size <= max_bytes:
        return F.broadcast(lookup)
    return lookup
