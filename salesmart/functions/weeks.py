"""Calendar weeks running Monday to Sunday, labelled by their closing Sunday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts: ColumnOrName) -> Column:
    """Monday 00:00 of the week holding ``ts`` (same type as the input)."""
    return F.date_trunc("week", _col(ts))


def week_end_sunday(ts: ColumnOrName) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``ts``, as a date.

    A Sunday 23:59:59 maps to that same Sunday; NULL stays NULL. ``weekday`` is 0 on Monday and
    6 on Sunday, so adding ``6 - weekday`` days to the calendar date lands on the closing Sunday.
    It works for zoned and zone-less timestamps and for dates alike.
    """
    c = _col(ts)
    return F.date_add(F.to_date(c), F.lit(6) - F.weekday(c))
