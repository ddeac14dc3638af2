"""The best forecast per category against direct recursions on small series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import planning
from salesmart.operators.planning import best_category_forecast, total_revenue_forecast
from salesmart.plans import job
from salesmart.schemas import WEEK

LATEST = dt.date(2023, 12, 31)


def methods(x, steps):
    """Forecasts of every method for the weeks after ``x``, in order of preference."""
    found = {"naive": [x[-1]] * steps}
    if len(x) >= 52:
        found["seasonal_naive"] = [x[len(x) + h - 52] for h in range(steps)]
    level = x[0]
    for v in x[1:]:
        level = 0.3 * v + 0.7 * level
    found["ses"] = [level] * steps
    if len(x) >= 2:
        level, trend = x[0], x[1] - x[0]
        for v in x[1:]:
            new = 0.3 * v + 0.7 * (level + trend)
            level, trend = new, 0.1 * (new - level) + 0.9 * trend
        found["holt"] = [level + h * trend for h in range(1, steps + 1)]
    return found


def expected(x):
    before, held = x[:-8], x[-8:]
    if not before:
        return "naive", None, methods(x, 4)["naive"]
    errors = {m: sum(abs(a - b) for a, b in zip(f, held)) / 8 for m, f in methods(before, 8).items()}
    best = next(m for m, e in errors.items() if e <= min(errors.values()) + 1e-9)
    return best, errors[best], methods(x, 4)[best]


SERIES = {
    "seasonal": [float(50 + 40 * (i % 52 > 40) + i % 3) for i in range(130)],
    "growing": [10.0 * i for i in range(1, 31)],
    "flat": [3.3] * 20,  # all methods tie
    "noisy": [float(20 + (i * 7919) % 13) for i in range(40)],
    "late": [5.0, 0.0, 7.0],  # begins in the holdout
    "eight": [1.0] * 7 + [4.0],
    "nine": [2.0] + [float(i) for i in range(8)],  # one week before the holdout
    "ended": [9.0] * 20 + [0.0] * 10,
}
COLUMNS = "product_category_name_english string, order_purchase_week_end_sunday date, sales_value double"


def test_best_method_matches_recursions(spark):
    rows = [(name, LATEST - dt.timedelta(weeks=len(x) - 1 - i), v)
            for name, x in SERIES.items() for i, v in enumerate(x) if v]
    rows += [("growing", None, 1e9), (None, LATEST, 1e9)]
    got = {}
    for r in best_category_forecast(spark.createDataFrame(rows, COLUMNS)).collect():
        assert r.forecast_week == LATEST + dt.timedelta(weeks=r.horizon)
        got.setdefault(r.product_category_name_english, {})[r.horizon] = r
    assert set(got) == set(SERIES)
    for name, x in SERIES.items():
        method, mae, ahead = expected(x)
        assert {r.method for r in got[name].values()} == {method}, name
        assert got[name][1].mae == (None if mae is None else pytest.approx(mae, abs=1e-9))
        assert [got[name][h].forecast for h in range(1, 5)] == pytest.approx(ahead)


def test_forecasts_of_empty_tables_are_empty(spark):
    assert best_category_forecast(spark.createDataFrame([], COLUMNS)).count() == 0
    payments = spark.createDataFrame([], "order_purchase_week_end_sunday date, revenue double")
    assert total_revenue_forecast(payments).count() == 0


def test_a_rerun_replaces_the_stored_forecasts(spark, small_tables, workdir):
    first = job.sales_forecast_job(spark, small_tables, workdir + "/out").collect()
    again = job.sales_forecast_job(spark, small_tables, workdir + "/out").collect()
    assert first and sorted(map(str, again)) == sorted(map(str, first))


def _made_up_weekly(spark):
    # Made-up demand: a gap, a week without counted items, rows without product, category or week.
    sold = [("p", "books", 0, 3), ("p", "books", 0, 1), ("p", "books", 3, 0), ("p", "books", 4, 2),
            ("q", "books", 2, 5), (None, "toys", 4, 1), ("r", None, 3, 7), ("q", "books", None, 9)]
    first = dt.date(2024, 1, 7)
    rows = [(p, c, None if w is None else first + dt.timedelta(weeks=w), n) for p, c, w, n in sold]
    return spark.createDataFrame(
        rows, f"product_id STRING, product_category_name_english STRING, {WEEK} DATE, sales_items BIGINT")


@pytest.mark.parametrize("most_rows", [planning.MOST_CATEGORY_WEEKS, 0])
def test_forecast_features_of_gaps_and_missing_keys(spark, monkeypatch, most_rows):
    monkeypatch.setattr(planning, "MOST_CATEGORY_WEEKS", most_rows)
    got = planning.product_forecast_features(_made_up_weekly(spark), test_weeks=1).select(
        "product_id", F.weekofyear(WEEK) - 1, "target", "lag_1", "lag_2", "lag_4", "lag_52", "mean_4w",
        "weeks_since_sale", "category_lag_1", "split").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("p", 0, 4, None, None, None, None, None, None, 0, "train"),
        ("p", 1, 0, 4, None, None, None, 4.0, 1, 4, "train"),
        ("p", 2, 0, 0, 4, None, None, 2.0, 2, 0, "train"),
        ("p", 3, 0, 0, 0, None, None, 4 / 3, 3, 5, "train"),
        ("p", 4, 2, 0, 0, 4, None, 1.0, 4, 0, "test"),
        ("q", 2, 5, None, None, None, None, None, None, 0, "train"),
        ("q", 3, 0, 5, None, None, None, 5.0, 1, 5, "train"),
        ("q", 4, 0, 0, 5, None, None, 2.5, 2, 0, "test"),
        (None, 4, 1, None, None, None, None, None, None, 0, "test"),
        ("r", 3, 7, None, None, None, None, None, None, 0, "train"),
        ("r", 4, 0, 7, None, None, None, 7.0, 1, 0, "test"),
    ], key=str)


def test_forecast_features_do_not_sort_the_added_weeks(spark):
    features = planning.product_forecast_features(_made_up_weekly(spark))
    plan = features._jdf.queryExecution().executedPlan().toString()
    above_the_added_weeks = plan[:plan.index("Generate explode")]
    assert not any(x in above_the_added_weeks for x in ("Sort ", "Window ", "Exchange hashpartitioning"))
