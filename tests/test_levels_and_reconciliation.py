"""Level shifts against all divisions, and reconciled forecasts against plain least squares."""

import datetime as dt
import random

import numpy as np
import pytest

from salesmart.operators.levels import category_level_shifts, level_cuts
from salesmart.operators.reconcile import reconciled_sales_forecast

SUNDAY = dt.date(2023, 12, 31)
CATEGORIES = "product_category_name_english string, order_purchase_week_end_sunday date, sales_value double"


def cheapest_division(x, shortest, price):
    """By cost, then number of cuts, then the earlier first difference, over all divisions."""
    n = len(x)
    per_cut = price * np.log(n) * np.mean(np.diff(x) ** 2) / 2

    def divisions(start):
        yield []
        for cut in range(start + shortest, n - shortest + 1):
            for rest in divisions(cut):
                yield [cut, *rest]

    def cost(cuts):
        parts = np.split(np.asarray(x), cuts)
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + per_cut * len(cuts), 6)

    return min(divisions(0), key=lambda c: (cost(c), len(c), c))


def test_cuts_equal_the_cheapest_division():
    rng = random.Random(6)
    found = set()
    for n in (5, 15, 16, 24, 31, 40):
        for _ in range(12):
            level = 0.0
            x = np.array([level := level + rng.choice([0] * 9 + [30, -20]) for _ in range(n)])
            x = x + [rng.randrange(8) for _ in range(n)]
            expected = cheapest_division(x, 8, 3.0) if n >= 16 else []
            assert level_cuts(x) == expected
            assert level_cuts(x * 1000) == expected
            found.add(len(expected))
    assert {0, 1, 2} <= found
    assert level_cuts(np.full(60, 3.3)) == []


def test_shifts_of_a_category(spark):
    rng = random.Random(1)
    weeks = [SUNDAY - dt.timedelta(weeks=59 - i) for i in range(60)]
    rows = [("moved", w, float(rng.randrange(90, 110) + (300 if i >= 25 else 0))) for i, w in enumerate(weeks)]
    rows += [("stopped", w, 100.0 + i % 2) for i, w in enumerate(weeks) if i < 20 or i == 59]
    rows += [("steady", w, 5.0) for w in weeks] + [("short", SUNDAY, 1.0), (None, SUNDAY, 9.0)]
    found = {r.product_category_name_english: r
             for r in category_level_shifts(spark.createDataFrame(rows, CATEGORIES)).collect()}
    assert found.keys() == {"moved", "stopped"}
    assert found["moved"].shift_week == weeks[25]
    assert found["moved"].level_after - found["moved"].level_before == pytest.approx(300, abs=10)
    assert found["stopped"].shift_week == weeks[20] and found["stopped"].level_after < 5


WEEKLY = ("order_purchase_week_end_sunday date, product_category_name_english string, "
          "customer_state string, sales_value double")


def sales(seed, weeks=30):
    rng = random.Random(seed)
    pairs = [(c, s) for c in "abcd" for s in ("X", "Y", "Z", None) if rng.random() < 0.7]
    return [(SUNDAY - dt.timedelta(weeks=k), c, s, float(rng.randrange(100)))
            for c, s in pairs for k in range(weeks) if rng.random() < 0.6]


def test_reconciled_forecasts_equal_least_squares(spark):
    rows = reconciled_sales_forecast(spark.createDataFrame(sales(3), WEEKLY)).collect()
    for horizon in range(1, 5):
        series = {(r.level, r.product_category_name_english, r.customer_state): r
                  for r in rows if r.horizon == horizon}
        pairs = [k for k in series if k[0] == "category_state"]
        assert ("state", None, None) in series and ("total", None, None) in series
        sums = np.zeros((len(series), len(pairs)))
        for i, (level, c, s) in enumerate(series):
            for j, (_, pc, ps) in enumerate(pairs):
                sums[i, j] = (level in ("state", "total") or c == pc) and (
                    level in ("category", "total") or s == ps)
        base = np.array([r.base_forecast for r in series.values()])
        best = sums @ np.linalg.lstsq(sums, base, rcond=None)[0]
        assert [r.forecast for r in series.values()] == pytest.approx(best, abs=1e-6)


def test_forecasts_that_add_up_stay(spark):
    """Constant series are forecast exactly, so nothing is left to reconcile."""
    steady = [(SUNDAY - dt.timedelta(weeks=k), c, s, v) for k in range(20)
              for c, s, v in (("a", "X", 5.0), ("a", None, 2.0), ("b", "X", 7.5))]
    for r in reconciled_sales_forecast(spark.createDataFrame(steady, WEEKLY)).collect():
        assert r.forecast == pytest.approx(r.base_forecast)
    assert reconciled_sales_forecast(spark.createDataFrame([], WEEKLY)).collect() == []
