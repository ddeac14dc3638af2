"""Forecasts of categories, states and the total that add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.planning import best_forecast
from salesmart.operators.series import CATEGORY
from salesmart.schemas import WEEK
from salesmart.workspace import cut_lineage

STATE = "customer_state"
SERIES = ["level", CATEGORY, STATE]

# Levels by the number that GROUPING_ID gives to the columns summed over.
LEVELS = ("category_state", "category", "state", "total")


def weekly_levels(weekly: DataFrame) -> DataFrame:
    """Weekly sales value of every category within a state, every category, every state and in total.

    Buyers without a state form a state of their own.
    """
    level = F.get(F.array(*map(F.lit, LEVELS)), F.grouping_id().cast("int"))
    return weekly.where(F.col(WEEK).isNotNull()).groupingSets(
        [[WEEK, CATEGORY, STATE], [WEEK, CATEGORY], [WEEK, STATE], [WEEK]], WEEK, CATEGORY, STATE
    ).agg(level.alias("level"), F.sum("sales_value").alias("sales_value"))


def reconcile(forecasts: pd.DataFrame) -> pd.DataFrame:
    """Least-squares reconciliation of the base forecasts of one horizon.

    Each pair of category and state moves by one correction of its category, one of its state and one
    of the total. The corrections solve a linear system with one equation per category, per state and
    for the total, so its size does not depend on the number of pairs.
    """
    level = forecasts["level"].to_numpy()
    base = forecasts["base_forecast"].to_numpy(float)
    category = pd.factorize(forecasts[CATEGORY])[0]
    state = pd.factorize(forecasts[STATE])[0] + 1  # 0 is the NULL state
    pairs = level == "category_state"
    shape = category.max() + 1, state.max() + 1
    at = category[pairs], state[pairs]
    exists, values = np.zeros(shape), np.zeros(shape)
    exists[at], values[at] = 1, base[pairs]

    of_category, of_state = np.zeros(shape[0]), np.zeros(shape[1])
    of_category[category[level == "category"]] = base[level == "category"]
    of_state[state[level == "state"]] = base[level == "state"]
    per_category, per_state = exists.sum(1), exists.sum(0)
    system = np.eye(sum(shape) + 1) + np.block([
        [np.diag(per_category), exists, per_category[:, None]],
        [exists.T, np.diag(per_state), per_state[:, None]],
        [per_category[None], per_state[None], exists.sum().reshape(1, 1)]])
    gap = np.concatenate([values.sum(1) - of_category, values.sum(0) - of_state,
                          values.sum() - base[level == "total"]])
    moves = np.linalg.solve(system, gap)
    by_category, by_state, overall = np.split(moves, [shape[0], sum(shape)])
    values = exists * (values - by_category[:, None] - by_state - overall)

    result = np.full(len(base), values.sum())
    result[pairs] = values[at]
    result[level == "category"] = values.sum(1)[category[level == "category"]]
    result[level == "state"] = values.sum(0)[state[level == "state"]]
    return forecasts.assign(forecast=result)


def reconciled_sales_forecast(weekly: DataFrame) -> DataFrame:
    """Sales of the next weeks at four levels, changed as little as possible so that they add up.

    Every series is first forecast on its own (``base_forecast``). ``forecast`` has the smallest sum of
    squared differences from these among all numbers in which pairs of category and state add up to
    their category, their state and the total. One task reconciles one horizon; it gets one row per
    category and state, whatever the number of sales.
    """
    levels = cut_lineage(weekly_levels(weekly))
    base = best_forecast(levels, SERIES).select(
        *SERIES, "horizon", "forecast_week", F.col("forecast").alias("base_forecast"))
    return base.groupBy("horizon").applyInPandas(
        reconcile, f"level string, {CATEGORY} string, {STATE} string, horizon int, forecast_week date, "
                   "base_forecast double, forecast double")
