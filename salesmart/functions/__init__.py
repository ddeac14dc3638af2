"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""
from salesmart.functions.status import EXCLUDED_STATUSES, KNOWN_STATUSES, is_kept_status
from salesmart.functions.weeks import week_end_sunday, week_start

__all__ = [
    "EXCLUDED_STATUSES",
    "KNOWN_STATUSES",
    "is_kept_status",
    "week_end_sunday",
    "week_start",
]
