"""Recommendations stay within a buyer's interests and foresee later purchases."""

import os
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from made_up_tables import frame
from salesmart.operators import recommend
from salesmart.operators.recommend import product_recommendations, purchases
from salesmart.sources.tables import load_tables


def bought_by(spark, baskets):
    """Orders, lines and customers for made-up persons and the products they bought."""
    orders = [dict(order_id=f"o{p}", customer_id=f"c{p}", order_status="delivered") for p in baskets]
    items = [dict(order_id=f"o{p}", order_item_id=i, product_id=q, price=1.0)
             for p, products in baskets.items() for i, q in enumerate(products)]
    persons = [dict(customer_id=f"c{p}", customer_unique_id=p) for p in baskets]
    return (frame(spark, "purchase_orders", orders), frame(spark, "order_items", items),
            frame(spark, "customers", persons))


def test_recommendations_stay_in_the_group(spark):
    rng = random.Random(4)
    baskets = {f"{g}{i}": rng.sample([f"{g}-p{k}" for k in range(60)], rng.randrange(10, 21))
               for g in "ab" for i in range(120)}
    rows = product_recommendations(*bought_by(spark, baskets)).collect()
    assert len(rows) == 10 * len(baskets)
    inside = sum(r.product_id[0] == r.customer_unique_id[0] for r in rows)
    assert inside >= 0.9 * len(rows)
    offers = {}
    for r in rows:
        offers.setdefault(r.customer_unique_id, {})[r["rank"]] = r
        assert r.product_id not in baskets[r.customer_unique_id]
    for ranked in offers.values():
        scores = [ranked[k].score for k in range(1, 11)]
        assert scores == sorted(scores, reverse=True)
        assert len({r.product_id for r in ranked.values()}) == 10


def test_buyers_of_nearly_everything_get_what_is_left(spark):
    products = [f"p{k:03d}" for k in range(90)]
    baskets = {"all": products, "most": products[:85], "many": products[:70], "one": products[:1]}
    found = {}
    for r in product_recommendations(*bought_by(spark, baskets)).collect():
        found.setdefault(r.customer_unique_id, set()).add(r.product_id)
    assert "all" not in found and found["most"] == set(products[85:])
    assert len(found["many"]) == len(found["one"]) == 10 and found["many"] <= set(products[70:])


def test_few_products_are_scored_and_none_is_missed(spark, monkeypatch):
    """The search agrees with scoring every buyer with every product, but seldom looks at unpopular ones."""
    rng = np.random.default_rng(5)
    likes = rng.normal(size=(300, recommend.FACTORS)).astype("float32")
    traits = (rng.normal(size=(3000, recommend.FACTORS)) / np.arange(1, 3001)[:, None]).astype("float32")
    score = likes.astype("float64") @ traits.astype("float64").T
    # The first buyer owns all that suit well, the second all but three products.
    owned = [np.argsort(-score[0])[:1500], np.arange(2997)] + [rng.choice(40, 2, replace=False) for _ in likes[2:]]
    buyers = spark.createDataFrame(
        [(f"b{i}", likes[i].tolist(), [f"p{k:04d}" for k in owned[i]]) for i in range(300)],
        "customer_unique_id string, features array<float>, owned array<string>")
    products = spark.createDataFrame(
        [(f"p{k:04d}", traits[k].tolist()) for k in range(3000)], "product_id string, features array<float>")
    scored, shelf_offers = [], recommend._shelf_offers

    def counted(waiting, packs, shelf, pieces, count):
        scored.append(waiting.count() * shelf.count())
        return shelf_offers(waiting, packs, shelf, pieces, count)

    monkeypatch.setattr(recommend, "_shelf_offers", counted)
    monkeypatch.setattr(recommend, "FIRST_SHELF", 200)
    monkeypatch.setattr(recommend, "BLOCK", 128)
    found = {}
    for r in recommend.best_fits(buyers, products, 10).collect():
        found[r.customer_unique_id, r["rank"]] = r.product_id, round(r.score, 9)
    expected = {}
    for i, mine in enumerate(owned):
        score[i, mine] = -np.inf
        for rank, k in enumerate(np.argsort(-score[i])[:10 if i != 1 else 3], 1):
            expected[f"b{i}", rank] = f"p{k:04d}", round(score[i, k], 9)
    assert found == expected
    assert sum(scored) < score.size / 4


def test_later_purchases_are_foreseen(spark, data_root):
    """Without the latest order of every repeat buyer, its new products are found far above chance."""
    tables = load_tables(spark, os.path.join(data_root, "sf0.1"), ["purchase_orders", "order_items", "customers"])
    orders, items, customers = tables.values()
    person = Window.partitionBy("customer_unique_id")
    placed = orders.select("order_id", "customer_id", "order_purchase_timestamp").distinct().join(
        customers.select("customer_id", "customer_unique_id").distinct(), "customer_id")
    latest = placed.withColumn("n", F.count("*").over(person)).withColumn("place", F.row_number().over(
        person.orderBy(F.desc("order_purchase_timestamp"), "order_id"))).where("n > 1 AND place = 1").select("order_id")
    before = orders.join(latest, "order_id", "left_anti")
    known = purchases(before, items, customers)
    new = purchases(orders.join(latest, "order_id", "left_semi"), items, customers).join(
        known, ["customer_unique_id", "product_id"], "left_anti").join(
        known.select("customer_unique_id").distinct(), "customer_unique_id", "left_semi").cache()
    n_new, buyers = new.agg(F.count("*"), F.count_distinct("customer_unique_id")).first()
    offered = product_recommendations(before, items, customers)
    hits = offered.join(new, ["customer_unique_id", "product_id"]).select("customer_unique_id").distinct().count()
    by_chance = 10 * n_new / known.select("product_id").distinct().count()
    assert buyers > 1000
    assert hits >= 10 * by_chance, (hits, by_chance, buyers)
