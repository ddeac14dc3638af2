"""The clean sales history, channel forecasts and distances on made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from made_up_tables import frame, ts
from salesmart.functions.text import fold_spelling
from salesmart.operators.history import classified_lines, clean_history
from salesmart.operators.planning import channel_sales_forecast
from salesmart.operators.sellers import nearest_sellers
from salesmart.plans import job
from salesmart.schemas import SALES_INPUTS, WEEK
from salesmart.sources.tables import load_tables


def test_fold_spelling(spark):
    spellings = ["São  Paulo", " sao paulo", "SAO\tPAULO ", "são paulo", "Łódź", "ÅNGSTRÖM", "İzmir", None]
    rows = spark.createDataFrame([(s,) for s in spellings], "s string").select(fold_spelling("s")).collect()
    assert [r[0] for r in rows] == ["sao paulo"] * 4 + ["łodz", "angstrom", "izmir", None]


def made_up_sales(spark):
    """One line for every reason not to count, two that count, and spellings that differ."""
    time = ts("2024-01-03 10:00:00")
    orders = [
        dict(order_id="ok", customer_id="c1", order_status=" Delivered", order_purchase_timestamp=time),
        dict(order_id="ok", customer_id="c1", order_status=" Delivered", order_purchase_timestamp=time),
        dict(order_id="off", customer_id="c1", order_status="CANCELED ", order_purchase_timestamp=time),
        dict(order_id="none", customer_id="c1", order_status=None, order_purchase_timestamp=time),
        dict(order_id="when", customer_id="c1", order_status="shipped"),
        dict(order_id="who", customer_id="c9", order_status="shipped", order_purchase_timestamp=time)]
    lines = [("ok", "p1", 5.0), ("ok", "p2", 6.0), ("lost", "p1", 1.0), ("off", "p1", 1.0), ("none", "p1", 1.0),
             ("when", "p1", 1.0), ("ok", "p1", None), ("ok", "p9", 1.0), ("ok", "p3", 1.0), ("ok", "p4", 1.0),
             ("who", "p1", 1.0)]
    items = [dict(order_id=o, order_item_id=i, product_id=p, price=v) for i, (o, p, v) in enumerate(lines)]
    tables = {
        "purchase_orders": orders, "order_items": [*items, items[0]],
        "products": [dict(product_id="p1", product_category_name="Bebê"),
                     dict(product_id="p2", product_category_name="bebe "),
                     dict(product_id="p3"), dict(product_id="p4", product_category_name="unheard_of")],
        "category_translations": [
            dict(product_category_name="bebe", product_category_name_english="baby"),
            dict(product_category_name="BEBE", product_category_name_english="toddler")],
        "customers": [dict(customer_id="c1", customer_city="São  José", customer_state="SP")]}
    return {name: frame(spark, name, rows) for name, rows in tables.items()}


def test_lines_count_or_have_a_reason(spark):
    tables = made_up_sales(spark)
    lines = classified_lines(*[tables[t] for t in SALES_INPUTS])
    reasons = [r.reason for r in lines.orderBy("order_item_id").collect()]
    assert reasons == [None, None, "unknown_order", "not_sold", "not_sold", "no_purchase_time", "no_price",
                       "unknown_product", "no_category", "no_category", "unknown_customer"]
    history = clean_history(lines).orderBy("product_id").collect()
    assert [tuple(r) for r in history] == [
        (dt.date(2024, 1, 7), p, "baby", "sao jose", "SP", 1, v, 0.0) for p, v in (("p1", 5.0), ("p2", 6.0))]


def test_stored_history_and_quarantine_hold_every_line(spark, small_tables, workdir):
    for _ in range(2):  # a rerun replaces both
        history = job.clean_history_job(spark, small_tables, workdir)
    rejected = spark.read.parquet(f"{workdir}/quarantine")
    items = load_tables(spark, small_tables)["order_items"]
    assert history.agg(F.sum("units")).first()[0] + rejected.count() == items.distinct().count()
    assert rejected.where("reason IS NULL").isEmpty() and dict(history.dtypes)[WEEK] == "date"


def test_channels_count_as_one_whatever_their_spelling(spark):
    rng = random.Random(2)
    orders, items, channels = [], [], []
    for i in range(150):
        day = dt.datetime(2023, 12, 28) - dt.timedelta(days=7 * (i % 40))
        orders.append(dict(order_id=f"o{i}", order_status="shipped", order_purchase_timestamp=day))
        items.append(dict(order_id=f"o{i}", order_item_id=1, price=None if i == 5 else float(rng.randrange(50))))
        if i % 3:
            channels.append(dict(order_id=f"o{i}", sales_channel=rng.choice(["Phone", " phone", "PHONE", "web"])))
    tables = [frame(spark, "purchase_orders", orders), frame(spark, "order_items", [*items, items[3]])]
    found = channel_sales_forecast(*tables, frame(spark, "order_channels", channels)).collect()
    plain = [{**c, "sales_channel": c["sales_channel"].strip().lower()} for c in channels]
    again = channel_sales_forecast(*tables, frame(spark, "order_channels", plain)).collect()
    assert sorted(found, key=str) == sorted(again, key=str)
    assert {r.sales_channel for r in found} == {"phone", "web", None} and len(found) == 12
    assert {r.forecast_week for r in found if r.horizon == 1} == {dt.date(2024, 1, 7)}


def test_nearest_sellers_across_the_date_line_and_the_globe(spark):
    rng = random.Random(7)
    places = {"fiji": (-17.0, 179.9), "samoa": (-14.0, -172.0), "pole": (89.9, 10.0), "polar": (89.9, -170.0)}
    places |= {f"z{i}": (rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(60)}
    places |= {f"t{i}": (10 + rng.random() / 5, 20 + rng.random() / 5) for i in range(60)}
    geolocation = [dict(geolocation_zip_code_prefix=z, geolocation_lat=a, geolocation_lng=b)
                   for z, (a, b) in places.items()]
    sellers = [dict(seller_id=f"s{i:03d}", seller_zip_code_prefix=z) for i, z in enumerate([*places] * 2)]
    sellers += [dict(seller_id=f"a{i}", seller_zip_code_prefix="t1") for i in range(9)]
    customers = [dict(customer_id=z, customer_zip_code_prefix=z) for z in [*places, "nowhere"]]

    def km(p, q):
        (a, b), (c, d) = (tuple(map(math.radians, x)) for x in (p, q))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    found = {}
    for r in nearest_sellers(frame(spark, "customers", customers), frame(spark, "sellers", [*sellers, sellers[0]]),
                             frame(spark, "geolocation", geolocation)).collect():
        found.setdefault(r.customer_zip_code_prefix, {})[r["rank"]] = (r.distance_km, r.seller_id)
    assert found.keys() == places.keys()
    for z, ranked in found.items():
        nearest = sorted((round(km(places[z], places[s["seller_zip_code_prefix"]]), 6), s["seller_id"])
                         for s in sellers)[:5]
        assert [ranked[k][1] for k in range(1, 6)] == [s for _, s in nearest]
        assert [ranked[k][0] for k in range(1, 6)] == pytest.approx([d for d, _ in nearest], abs=1e-5)
