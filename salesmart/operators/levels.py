"""Lasting changes in the level of a weekly series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.forecast import category_maps
from salesmart.operators.series import CATEGORY

# Fewest weeks of a level, and the price of a cut in units of ln(n) times the variance of the noise.
SHORTEST_LEVEL = 8
CUT_PRICE = 3.0


def level_cuts(x: np.ndarray, shortest: int = SHORTEST_LEVEL, price: float = CUT_PRICE) -> list[int]:
    """Positions at which a new level begins in the cheapest division of ``x``.

    A division costs the squared distances from the means of its stretches, plus a price for every cut
    that grows with the noise between neighbouring values. The cheapest division up to each position
    extends the cheapest one up to an earlier position, so all divisions are covered in quadratic
    time. On a tie, fewer and earlier cuts win; differences of rounding size are ties.
    """
    n = len(x)
    if n < 2 * shortest:
        return []
    per_cut = price * log(n) * np.mean(np.diff(x) ** 2) / 2
    centred = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    slack = 1e-12 * float(x @ x)
    cost, cuts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    for end in range(shortest, n + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        before = np.where(starts > 0, cost[starts] + per_cut, 0.0)
        total = before + np.maximum(spread, 0.0)
        least = total.min()
        ties = starts[total <= least + slack].tolist()
        cost[end] = least
        cuts[end] = min(([*cuts[s], s] if s else [] for s in ties), key=lambda c: (len(c), c))
    return cuts[n]


def category_level_shifts(weekly_categories: DataFrame) -> DataFrame:
    """Weeks in which a category's sales moved to a lasting new level, with the means on both sides.

    Weeks without sales between a category's first and last one count as 0.0. Categories that stayed
    at one level have no row. One row per category holds its whole series, at most one value per
    calendar week.
    """
    weeks = F.sequence(F.lit(1), F.col("n"))
    series = category_maps(weekly_categories).select(
        CATEGORY, "first",
        F.transform(weeks, lambda t: F.coalesce(F.try_element_at("x", t), F.lit(0.0))).alias("x"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for category, first, x in batch.itertuples(index=False):
                x = np.asarray(x, float)
                bounds = [0, *level_cuts(x), len(x)]
                means = [x[a:b].mean() for a, b in zip(bounds, bounds[1:])]
                rows += [(category, first + dt.timedelta(weeks=cut), before, after)
                         for cut, before, after in zip(bounds[1:-1], means, means[1:])]
            yield pd.DataFrame(rows, columns=[CATEGORY, "shift_week", "level_before", "level_after"])

    return series.mapInPandas(
        find, f"{CATEGORY} string, shift_week date, level_before double, level_after double")
