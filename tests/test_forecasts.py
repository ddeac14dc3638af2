"""Forecasts and rankings against straightforward Python versions of the same definitions."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators import forecast, series
from salesmart.plans import catalog
from salesmart.schemas import WEEK

CAT = "product_category_name_english"


def _weekly_categories(spark, rows):
    """Made-up category weekly sales: (category, week, value)."""
    return spark.createDataFrame(
        [(w, c, v, 1, 0.0, 1, 1) for c, w, v in rows],
        f"{WEEK} DATE, {CAT} STRING, sales_value DOUBLE, sales_items BIGINT, "
        "shipping_cost DOUBLE, series BIGINT, products BIGINT",
    )


def _dense(points):
    first, last = min(points), max(points)
    n = (last - first).days // 7 + 1
    return first, last, [points.get(first + dt.timedelta(days=7 * i), 0.0) for i in range(n)]


ROWS = [
    ("a", dt.date(2024, 1, 7), 10.0), ("a", dt.date(2024, 1, 21), 4.0),
    ("a", dt.date(2024, 2, 4), None), ("a", dt.date(2024, 2, 11), 8.0),
    ("b", dt.date(2024, 3, 3), 5.0),
    ("c", dt.date(2023, 1, 1), 1.0), ("c", dt.date(2023, 1, 8), 3.0), ("c", dt.date(2024, 1, 7), 2.0),
]


def _series_of(cat):
    return {w: (v or 0.0) for c, w, v in ROWS if c == cat}


def test_ses_and_holt_match_recursions(spark):
    wc = _weekly_categories(spark, ROWS)
    ses = {(r[0], r.horizon): r for r in forecast.ses_forecast(wc).collect()}
    holt = {(r[0], r.horizon): r for r in forecast.holt_forecast(wc).collect()}
    for cat in "abc":
        first, last, x = _dense(_series_of(cat))
        level = x[0]
        for v in x[1:]:
            level = 0.3 * v + 0.7 * level
        for h in range(1, 5):
            assert ses[(cat, h)].forecast == pytest.approx(level, rel=1e-12)
            assert ses[(cat, h)].forecast_week == last + dt.timedelta(days=7 * h)
        if len(x) < 2:
            assert (cat, 1) not in holt
            continue
        lv, tr = x[0], x[1] - x[0]
        for v in x[1:]:
            new = 0.3 * v + 0.7 * (lv + tr)
            tr = 0.1 * (new - lv) + 0.9 * tr
            lv = new
        for h in range(1, 5):
            assert holt[(cat, h)].forecast == pytest.approx(lv + h * tr, rel=1e-9, abs=1e-9)


def test_seasonal_naive_and_trend(spark):
    wc = _weekly_categories(spark, ROWS)
    sn = {(r[0], r.horizon): r.forecast for r in forecast.seasonal_naive_forecast(wc).collect()}
    # c spans 2023-01-01 .. 2024-01-07; a year before 2024-01-14 is 2023-01-15: inside, no row.
    assert sn[("c", 1)] == 0.0
    assert sn[("a", 1)] is None
    trend = {r[0]: r for r in forecast.linear_trend(wc).collect()}
    _, _, x = _dense(_series_of("a"))
    n = len(x)
    t = list(range(1, n + 1))
    tb, xb = sum(t) / n, sum(x) / n
    slope = sum((a - tb) * (b - xb) for a, b in zip(t, x)) / sum((a - tb) ** 2 for a in t)
    assert trend["a"].slope == pytest.approx(slope)
    assert trend["a"].intercept == pytest.approx(xb - slope * tb)
    assert "b" not in trend


def test_constant_series_has_no_r2(spark):
    wc = _weekly_categories(spark, [("k", dt.date(2024, 1, 7), 2.0), ("k", dt.date(2024, 1, 14), 2.0)])
    row = forecast.linear_trend(wc).first()
    assert row.r2 is None and row.slope == pytest.approx(0.0)


def test_croston_matches_recursion(spark):
    weekly = spark.createDataFrame(
        [(dt.date(2024, 1, 7), "p", 2), (dt.date(2024, 1, 28), "p", 1), (dt.date(2024, 2, 4), "p", 4),
         (dt.date(2024, 1, 7), "q", 3)],
        f"{WEEK} DATE, product_id STRING, sales_items BIGINT",
    )
    got = {r.product_id: r for r in forecast.croston_forecast(weekly).collect()}
    z, p, s = 2.0, 1.0, 1
    for t, x in [(4, 1.0), (5, 4.0)]:
        z += 0.1 * (x - z)
        p += 0.1 * ((t - s) - p)
        s = t
    assert got["p"].demand_size == pytest.approx(z)
    assert got["p"].interval == pytest.approx(p)
    assert got["p"].forecast == pytest.approx(z / p)
    assert (got["q"].demand_size, got["q"].interval) == (3.0, 1.0)


@pytest.fixture(scope="module")
def weekly_pdf(spark, data_root):
    loc = os.path.join(data_root, "sf0.01")
    return loc, catalog._weekly_unsorted(spark, loc).toPandas()


def test_abc_classes_match_a_sequential_pass(spark, weekly_pdf):
    from decimal import Decimal

    loc, pdf = weekly_pdf
    # Exact sums, so that equal totals tie whatever the order of addition.
    values = pdf[pdf.product_id.notna()].assign(
        exact=lambda d: [Decimal(0) if v != v else Decimal(f"{v:.6f}") for v in d.sales_value])
    per = values.groupby("product_id").exact.sum().reset_index()
    per = per.sort_values(["exact", "product_id"], ascending=[False, True])
    total = float(per.exact.sum())
    cum = [float(c) / total for c in per.exact.cumsum()]
    expected = {pid: (i + 1, c) for i, (pid, c) in enumerate(zip(per.product_id, cum))}
    got = catalog.abc_product_classes(spark, loc).collect()
    assert len(got) == len(expected)
    for r in got:
        rank, share = expected[r.product_id]
        assert r.rank == rank and r.cum_share == pytest.approx(share, rel=1e-9)
        assert r.abc_class == ("A" if share <= 0.8 else "B" if share <= 0.95 else "C")


def test_top_products_keep_ties(spark):
    weekly = spark.createDataFrame(
        [(dt.date(2024, 1, 7), "cat", f"p{i}", v) for i, v in
         enumerate([9.0, 8.0, 8.0, 7.0, 6.0, 6.0, 5.0, None])],
        f"{WEEK} DATE, {CAT} STRING, product_id STRING, sales_value DOUBLE",
    )
    got = sorted((r.rank, r.product_id) for r in series.top_products_per_category_week(weekly).collect())
    assert got == [(1, "p0"), (2, "p1"), (2, "p2"), (4, "p3"), (5, "p4"), (5, "p5")]


def test_dense_series_fill_gaps_only(spark, weekly_pdf):
    loc, pdf = weekly_pdf
    dense = catalog.weekly_sales_dense(spark, loc)
    assert dense.where(~F.col("filled")).count() == int(pdf[WEEK].notna().sum())
    spans = pdf[pdf[WEEK].notna()].groupby(
        ["product_id", CAT, "customer_city", "customer_state"], dropna=False)[WEEK].agg(
        ["min", "max"])
    expected = int(sum((b - a).days // 7 + 1 for a, b in zip(spans["min"], spans["max"])))
    assert dense.count() == expected


def test_forecast_accuracy_matches_a_direct_computation(spark):
    rows = [("a", dt.date(2024, 1, 7) + dt.timedelta(days=7 * i), float(v))
            for i, v in enumerate([3, 5, 0, 4, 6, 2, 7, 1, 9, 4, 8, 6])]
    rows += [("b", dt.date(2024, 3, 10), 2.0), ("b", dt.date(2024, 3, 24), 5.0)]
    wc = _weekly_categories(spark, rows)
    got = {(r[0], r.model): r for r in forecast.forecast_accuracy(wc, weeks=4).collect()}
    latest = max(w for _, w, _ in rows)
    start = latest - dt.timedelta(days=21)
    for cat in "ab":
        pts = {w: v for c, w, v in rows if c == cat}
        train = {w: v for w, v in pts.items() if w < start}
        if not train:
            assert (cat, "naive") not in got
            continue
        first, last, x = _dense(train)
        weeks = [start + dt.timedelta(days=7 * i) for i in range(4)]
        actual = [pts.get(w, 0.0) for w in weeks]
        level = x[0]
        for v in x[1:]:
            level = 0.3 * v + 0.7 * level
        naive = pts.get(start - dt.timedelta(days=7), 0.0)
        seasonal = [pts.get(w - dt.timedelta(days=364), 0.0) for w in weeks]
        mae = {
            "naive": sum(abs(a - naive) for a in actual) / 4,
            "seasonal_naive": sum(abs(a - s) for a, s in zip(actual, seasonal)) / 4,
            "ses": sum(abs(a - level) for a in actual) / 4,
        }
        if len(x) >= 2:
            lv, tr = x[0], x[1] - x[0]
            for v in x[1:]:
                new = 0.3 * v + 0.7 * (lv + tr)
                tr = 0.1 * (new - lv) + 0.9 * tr
                lv = new
            mae["holt"] = sum(abs(a - (lv + ((w - last).days / 7) * tr))
                              for a, w in zip(actual, weeks)) / 4
        for model, value in mae.items():
            assert got[(cat, model)].mae == pytest.approx(value)
            assert got[(cat, model)].actual_total == pytest.approx(sum(actual))
        best = min(mae.values())
        assert {m for m, v in mae.items() if v == pytest.approx(best)} == {
            m for (c, m), r in got.items() if c == cat and r.best}
