"""Products that buyers may want next."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status
from salesmart.workspace import cut_lineage, scratch_dir

# Factors per buyer and product, and how much more a purchase counts than none.
FACTORS = 16
CONFIDENCE = 40.0
ROUNDS = 8

# Products with the longest factors that every buyer is scored with, and how many times as many follow
# for buyers whom a later product might still suit better.
FIRST_SHELF = 1024
SHELF_GROWTH = 8

# Buyers and products scored together in one piece of work, at most about so many of each.
BLOCK = 2048


def _number(key: str) -> Column:
    """A 31-bit number for an id, as the model needs one. Ids that share a number share their factors."""
    return F.xxhash64(key).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def purchases(orders: DataFrame, items: DataFrame, customers: DataFrame,
              excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Which person bought which product, once each."""
    persons = orders.where(is_kept_status("order_status", excluded)).select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id")
    return items.select("order_id", "product_id").distinct().join(persons, "order_id").select(
        "customer_unique_id", "product_id").distinct()


def _factors(table: pa.Table) -> np.ndarray:
    flat = table["features"].combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype("float64").reshape(-1, FACTORS)


def _best_of_block(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the ``count`` products of a block that suit each buyer of a block best and are new to them."""
    def best(buyers: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("product_id")
        ids = products["product_id"].combine_chunks()
        loss = -(_factors(buyers) @ _factors(products).T)
        owned = buyers["owned"].combine_chunks()
        place = pc.index_in(owned.flatten(), value_set=ids)
        here = place.is_valid()
        loss[pc.list_parent_indices(owned).filter(here).to_numpy(), place.filter(here).to_numpy()] = np.inf
        worst = np.partition(loss, count - 1)[:, count - 1:count] if len(ids) > count else np.inf
        buyer, product = np.nonzero((loss <= worst) & (loss < np.inf))
        order = np.lexsort((product, loss[buyer, product], buyer))
        buyer, product = buyer[order], product[order]
        found = np.bincount(buyer, minlength=len(loss))
        first = np.arange(len(buyer)) - np.repeat(np.cumsum(found) - found, found) < count
        buyer, product = buyer[first], product[first]
        ends = np.concatenate([[0], np.cumsum(np.minimum(found, count))]).astype("int32")
        offers = pa.StructArray.from_arrays(
            [pa.array(loss[buyer, product]), ids.take(pa.array(product))], ["loss", "product_id"])
        return pa.table({"customer_unique_id": buyers["customer_unique_id"], "reach": buyers["reach"],
                         "offers": pa.ListArray.from_arrays(pa.array(ends), offers)})
    return best


def _shelf_offers(buyers: DataFrame, packs: int, shelf: DataFrame, pieces: int, count: int) -> DataFrame:
    """The best products of a shelf for each buyer: a row per buyer and piece of the shelf."""

    def dealt(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = buyers.withColumn("pack", dealt("customer_unique_id", packs)).withColumn("piece", every(pieces))
    right = shelf.withColumn("piece", dealt("product_id", pieces)).withColumn("pack", every(packs))
    return left.groupBy("pack", "piece").cogroup(right.groupBy("pack", "piece")).applyInArrow(
        _best_of_block(count), "customer_unique_id string, reach double, "
        "offers array<struct<loss: double, product_id: string>>")


def best_fits(buyers: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """The ``count`` products whose factors give the highest products with a buyer's, best first.

    ``buyers`` has ``customer_unique_id``, ``features`` and the ``owned`` products, which are left out;
    ``products`` has ``product_id`` and ``features``. The result is that of scoring every buyer with every
    product. But no score exceeds the length of the buyer's factors times that of the product's, so
    products are taken from the longest to the shortest, shelf by shelf, and a buyer is done when the
    next shelf cannot hold a better one.
    """
    spark = buyers.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    buyers = buyers.withColumn("reach", length)
    products = cut_lineage(products.withColumn("length", length))
    available, n_open = products.count(), buyers.count()
    sizes, size = [], FIRST_SHELF
    while size < available:
        sizes.append(size)
        size *= SHELF_GROWTH
    cuts = products.approxQuantile("length", [1 - s / available for s in sizes], 1e-4) if sizes else []
    shelf, waiting, carried, found = products, buyers, None, []
    for least in sorted({*cuts, 0.0}, reverse=True):
        top = shelf.where(F.col("length") >= least)
        pieces = max(1, -(-top.count() // BLOCK))
        offers = _shelf_offers(waiting, -(-n_open // BLOCK), top, pieces, count)
        if carried is not None:
            offers = offers.unionByName(carried)
        if carried is not None or pieces > 1:
            offers = offers.groupBy("customer_unique_id", "reach").agg(F.slice(F.array_sort(
                F.flatten(F.collect_list("offers"))), 1, count).alias("offers"))
        path = scratch_dir(spark, "best_fits")
        offers.write.parquet(path)
        offers = spark.read.schema(offers.schema).parquet(path)
        done = F.coalesce(F.get("offers", F.lit(count - 1))["loss"] <= -F.col("reach") * least, F.lit(False))
        found.append(offers.where(done) if least else offers)
        carried = offers.where(~done)
        n_open = carried.count() if least else 0
        if not n_open:
            break
        waiting = buyers.join(carried.select("customer_unique_id"), "customer_unique_id", "left_semi")
        shelf = products.where(F.col("length") < least)
    return reduce(DataFrame.unionByName, found).select(
        "customer_unique_id", F.posexplode("offers").alias("place", "offer")).select(
        "customer_unique_id", (F.col("place") + 1).alias("rank"), "offer.product_id",
        (0.0 - F.col("offer.loss")).alias("score"))


def product_recommendations(orders: DataFrame, items: DataFrame, customers: DataFrame, count: int = 10,
                            excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """``count`` products for each buyer that others bought and this one did not, best first.

    A factorisation of all purchases gives every buyer and product a few numbers whose product tells
    how well they fit. Buyers get fewer products only if they bought nearly all there are.
    """
    bought = cut_lineage(
        purchases(orders, items, customers, excluded)
        .withColumns({"buyer": _number("customer_unique_id"), "product": _number("product_id")}))
    if bought.isEmpty():
        return bought.select("customer_unique_id", F.lit(0).alias("rank"), "product_id",
                             F.lit(0.0).alias("score"))
    model = ALS(
        rank=FACTORS, maxIter=ROUNDS, alpha=CONFIDENCE, implicitPrefs=True, seed=1, userCol="buyer",
        itemCol="product", ratingCol="weight", checkpointInterval=2,
    ).fit(bought.select("buyer", "product", F.lit(1.0).alias("weight")).distinct())
    persons = bought.groupBy("customer_unique_id", "buyer").agg(F.collect_list("product_id").alias("owned"))
    products = bought.select("product", "product_id").distinct()
    return best_fits(
        persons.join(model.userFactors.withColumnRenamed("id", "buyer"), "buyer").drop("buyer"),
        products.join(model.itemFactors.withColumnRenamed("id", "product"), "product").drop("product"), count)
