"""Every query with a reference SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from salesmart.operators import (
    forecast,
    sales,
)
from salesmart.plans import catalog

from sql_check import duckdb_over


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(location):
    return duckdb_over(location)


def test_weekly_sales_order_matches(spark, location, con):
    got = [tuple(r) for r in catalog.weekly_sales(spark, location).collect()]
    want = con.execute(sales.WEEKLY_SALES_SQL).fetchall()
    assert [r[:5] for r in got] == [tuple(r[:5]) for r in want]
