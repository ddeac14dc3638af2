"""Incremental merges, week refreshes, dimension upserts and streaming jobs with restarts.

Orders and products built here are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from salesmart.operators.sales import weekly_sales_from
from salesmart.plans import dimensions, job
from salesmart.schemas import WEEK
from salesmart.sources.tables import load_tables
from salesmart.streaming import orders as order_streams

from made_up_tables import frame, ts
from sql_check import assert_same_rows


def _rows(df):
    return df.collect()


def test_refresh_rewrites_only_listed_weeks(spark, small_tables, workdir):
    out = os.path.join(workdir, "weekly")
    job.weekly_sales_job(spark, small_tables, out)
    untouched = sorted(f for f in os.listdir(out) if f.startswith(WEEK)
                       and f not in (f"{WEEK}=2022-11-27", f"{WEEK}=2022-12-04"))
    before = {f: sorted(os.listdir(os.path.join(out, f))) for f in untouched}
    tables = load_tables(spark, small_tables)
    result = job.refresh_weeks(spark, tables, out, ["2022-11-27", "2022-12-04", "1999-01-03"])
    assert_same_rows(_rows(result), _rows(weekly_sales_from(tables, sort=False)))
    assert {f: sorted(os.listdir(os.path.join(out, f))) for f in untouched} == before


def test_dimension_upsert_is_idempotent(spark, workdir):
    path = os.path.join(workdir, "dim")
    first = frame(spark, "products", [dict(product_id="p1", product_category_name="a "),
                                      dict(product_id="p1", product_category_name="a "),
                                      dict(product_id="p2", product_category_name="B")])
    one = _rows(dimensions.upsert_dimension(spark, path, first, "product_id"))
    two = _rows(dimensions.upsert_dimension(spark, path, first, "product_id"))
    assert sorted(one) == sorted(two) and len(one) == 2
    update = frame(spark, "products", [dict(product_id="p2", product_category_name="c")])
    three = {r.product_id: r.product_category_name
             for r in dimensions.upsert_dimension(spark, path, update, "product_id").collect()}
    assert three == {"p1": "a ", "p2": "c"}


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_order_streams_survive_restart(spark, workdir):
    base = dict(customer_id="c", order_status="delivered")

    def day(d):
        return ts(f"2024-03-{d:02d} 10:00:00")

    batch1 = [dict(base, order_id="o1", order_purchase_timestamp=day(10)),
              dict(base, order_id="o1", order_purchase_timestamp=day(10)),
              dict(base, order_id="o2", order_purchase_timestamp=day(20), order_status="canceled")]
    # o3 arrives 30 days after later-dated rows; o1 arrives again after the restart.
    batch2 = [dict(base, order_id="o3", order_purchase_timestamp=ts("2024-02-19 09:00:00")),
              dict(base, order_id="o1", order_purchase_timestamp=day(10)),
              dict(base, order_id="o4", order_purchase_timestamp=None)]
    src, out, ck = (os.path.join(workdir, x) for x in ("in", "out", "ck"))
    dsrc, dout, dck = (os.path.join(workdir, x) for x in ("din", "dout", "dck"))
    for rows in (batch1, batch2):
        _land(frame(spark, "purchase_orders", rows), src)
        _land(frame(spark, "purchase_orders", rows), dsrc)
        order_streams.orders_stream_dedup(spark, src, out, ck).awaitTermination()
        order_streams.daily_orders_stream(spark, dsrc, dout, dck).awaitTermination()
    deduped = sorted(r.order_id for r in order_streams.read_deduplicated_orders(spark, out).collect())
    assert deduped == ["o1", "o2", "o3", "o4"]
    daily = sorted(tuple(r) for r in order_streams.read_daily_orders(spark, dout).collect())
    assert daily == [(dt.date(2024, 2, 19), True, 1), (dt.date(2024, 3, 10), True, 1),
                     (dt.date(2024, 3, 20), False, 1)]


def test_bounded_lateness_counts_rows_within_the_bound(spark, workdir):
    base = dict(customer_id="c", order_status="delivered")
    first = [dict(base, order_id="o1", order_purchase_timestamp=ts("2024-03-10 10:00:00"))]
    # o2 is 30 days older than o1 and arrives after it; o2's copy arrives later still.
    late = [dict(base, order_id="o2", order_purchase_timestamp=ts("2024-02-09 10:00:00")),
            dict(base, order_id="o2", order_purchase_timestamp=ts("2024-02-09 10:00:00"))]
    src, out, ck = (os.path.join(workdir, x) for x in ("in", "out", "ck"))
    for rows in (first, late):
        _land(frame(spark, "purchase_orders", rows), src)
        order_streams.daily_orders_stream(
            spark, src, out, ck, lateness=order_streams.LATENESS_60_DAYS).awaitTermination()
    daily = sorted(tuple(r) for r in order_streams.read_daily_orders(spark, out).collect())
    assert daily == [(dt.date(2024, 2, 9), True, 1), (dt.date(2024, 3, 10), True, 1)]


def test_copies_collapse_before_the_stateful_step(spark, workdir):
    base = dict(order_id="o1", customer_id="c", order_status="delivered",
                order_purchase_timestamp=ts("2024-03-10 10:00:00"))
    copies = frame(spark, "purchase_orders", [base]).withColumn(
        "_k", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("_k")
    src, out, ck = (os.path.join(workdir, x) for x in ("in", "out", "ck"))
    _land(copies.unionByName(frame(spark, "purchase_orders", [dict(base, order_id="o2")])), src)
    order_streams.orders_stream_dedup(spark, src, out, ck).awaitTermination()
    assert spark.read.parquet(os.path.join(ck, "staged")).count() == 2
    assert order_streams.read_deduplicated_orders(spark, out).count() == 2


def test_refresh_rejects_a_week_that_is_not_a_sunday():
    import pytest

    from salesmart.plans.job import purchase_time_in_weeks

    with pytest.raises(ValueError):
        purchase_time_in_weeks(["2024-01-08"])
