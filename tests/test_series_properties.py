"""Dense and rolling series against plain Python on generated series."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.operators import series
from salesmart.schemas import WEEK, weekly_sales_schema

BASE = dt.date(2024, 1, 7)

points = st.lists(
    st.tuples(st.sampled_from(["p1", "p2", None]), st.integers(0, 12),
              st.one_of(st.none(), st.floats(0, 100, allow_nan=False))),
    min_size=1, max_size=25, unique_by=lambda p: (p[0], p[1]),
)


def _frame(spark, pts):
    rows = [(BASE + dt.timedelta(days=7 * w), p, "cat", "city", "st", v, 1, 0.5)
            for p, w, v in pts]
    return spark.createDataFrame(rows, weekly_sales_schema())


@settings(max_examples=20, deadline=None)
@given(points)
def test_dense_fills_exactly_the_gaps(spark, pts):
    got = {(r.product_id, r[WEEK]): r for r in series.weekly_sales_dense(_frame(spark, pts)).collect()}
    expected = {}
    for prod in {p for p, _, _ in pts}:
        weeks = {w: v for p, w, v in pts if p == prod}
        for w in range(min(weeks), max(weeks) + 1):
            expected[(prod, BASE + dt.timedelta(days=7 * w))] = (w not in weeks, weeks.get(w, 0.0))
    assert set(got) == set(expected)
    for key, (filled, value) in expected.items():
        assert got[key].filled == filled
        assert got[key].sales_value == value


@settings(max_examples=20, deadline=None)
@given(points)
def test_rolling_sums_cover_four_calendar_weeks(spark, pts):
    got = {(r.product_id, r[WEEK]): r for r in series.rolling_sales_4w(_frame(spark, pts)).collect()}
    assert len(got) == len(pts)
    for prod, w, _ in pts:
        window = [v for p, x, v in pts if p == prod and w - 3 <= x <= w]
        present = [v for v in window if v is not None]
        row = got[(prod, BASE + dt.timedelta(days=7 * w))]
        assert row.weeks_4w == len(window)
        assert row.sales_items_4w == len(window)
        if present:
            assert abs(row.sales_value_4w - sum(present)) < 1e-9
        else:
            assert row.sales_value_4w is None
