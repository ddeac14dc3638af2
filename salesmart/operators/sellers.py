"""When sellers are active, and which of them are near a buyer."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import product
from math import asin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status
from salesmart.operators.delivery import EARTH_RADIUS_KM, great_circle_km, zip_places
from salesmart.workspace import cut_lineage

# Days without a sale that a spell survives.
QUIET_DAYS = 30

# Widths of the grids that are searched one after the other, as shares of the earth's radius: about 25,
# 200 and 1,600 km, and the whole globe.
GRID_WIDTHS = (2.0**-8, 2.0**-5, 2.0**-2, 2.0)


def seller_active_spells(orders: DataFrame, items: DataFrame, quiet_days: int = QUIET_DAYS,
                         excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Periods in which each seller kept selling, with sale days, orders and sales value.

    Sale days up to ``quiet_days`` days apart belong to one spell; it has ended if the table goes on
    for longer than that without another sale. Exact repeated rows count once. Lines are summed per
    order and then per day, so a spell is put together from at most one row per day.
    """
    kept = orders.where(
        is_kept_status("order_status", excluded) & F.col("order_purchase_timestamp").isNotNull()
    ).select("order_id", F.to_date("order_purchase_timestamp").alias("day")).distinct()
    sold = items.distinct().groupBy("order_id", "seller_id").agg(F.sum("price").alias("value"))
    # Stored once: the latest day and the spells both need it.
    days = cut_lineage(sold.join(kept, "order_id").groupBy("seller_id", "day").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("value").alias("value")))
    # Days are whole, so half a day more keeps the last allowed distance inside the session.
    session = F.session_window(F.col("day").cast("timestamp_ntz"), f"{quiet_days * 24 + 12} hours")
    spells = days.groupBy("seller_id", session).agg(
        F.min("day").alias("spell_start"), F.max("day").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("sale_days"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("sales_value"))
    return spells.select(
        "seller_id", "spell_start", "spell_end", "sale_days", "orders", "sales_value",
        (F.datediff(days.agg(F.max("day")).scalar(), "spell_end") > quiet_days).alias("ended"))


def _cells(width: float, neighbours: bool) -> Column:
    """Number of the cube of space that a place lies in, or of all 27 around it."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    places = [F.floor(a / width).cast("int") for a in axes]
    steps = product((-1, 0, 1), repeat=3) if neighbours else [(0, 0, 0)]
    return F.explode(F.array(*[F.struct(*[(p + s).alias(a) for p, s, a in zip(places, step, "xyz")])
                               for step in steps]))


def nearest_sellers(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame,
                    count: int = 5) -> DataFrame:
    """The ``count`` sellers closest to each zip prefix of a buyer, with their distance.

    Prefixes lie at the medians of their distinct points; those without points have no place. Equal
    distances are ranked by seller id.

    Places are put on a grid of cubes in space, which has neither poles nor a date line. A place can
    only be missed by the 27 cubes around another one if it is farther away than a cube is wide. So
    prefixes with enough sellers within that distance are done, and the others try a wider grid. Of the
    sellers at one prefix, only the first ``count`` can be among the closest.
    """
    places = cut_lineage(zip_places(geolocation).where(F.col("zip").isNotNull()))
    by_id = Window.partitionBy("zip").orderBy("seller_id")
    shops = cut_lineage(
        sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).distinct()
        .join(places, "zip").withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= count)
        .select("seller_id", "lat", "lng"))
    open_zips = cut_lineage(
        customers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(places, "zip"))
    by_distance = Window.partitionBy("zip").orderBy("distance_km", "seller_id")
    found = []
    for width in GRID_WIDTHS:
        reach_km = 2 * EARTH_RADIUS_KM * asin(width / 2)
        near = open_zips.withColumn("cell", _cells(width, neighbours=True)).join(
            shops.select("seller_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"),
                         _cells(width, neighbours=False).alias("cell")), "cell")
        distance = great_circle_km(*map(F.col, ("lat", "lng", "to_lat", "to_lng")))
        ranked = near.select("zip", "seller_id", distance.alias("distance_km")).where(
            F.lit(width == GRID_WIDTHS[-1]) | (F.col("distance_km") <= reach_km)
        ).withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= count)
        ranked = cut_lineage(ranked)
        if width == GRID_WIDTHS[-1]:
            found.append(ranked)
            break
        done = ranked.where(F.col("rank") == count).select("zip")
        found.append(ranked.join(done, "zip", "left_semi"))
        open_zips = cut_lineage(open_zips.join(done, "zip", "left_anti"))
        if open_zips.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select(
        F.col("zip").alias("customer_zip_code_prefix"), "rank", "seller_id", "distance_km")


# Reference SQL, for checking the Spark plans on an independent engine.
SELLER_ACTIVE_SPELLS_SQL = """
WITH l AS (
  SELECT seller_id, order_id, price, day
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS day FROM purchase_orders
        WHERE order_status NOT IN ('canceled', 'unavailable')
          AND order_purchase_timestamp IS NOT NULL) o USING (order_id)),
d AS (
  SELECT seller_id, day, day - lag(day) OVER (PARTITION BY seller_id ORDER BY day) AS gap
  FROM (SELECT DISTINCT seller_id, day FROM l)),
s AS (
  SELECT seller_id, day,
         count(*) FILTER (WHERE gap > 30) OVER (PARTITION BY seller_id ORDER BY day) AS spell
  FROM d)
SELECT seller_id, min(day) AS spell_start, max(day) AS spell_end,
       CAST(count(DISTINCT day) AS INTEGER) AS sale_days, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0.0) AS sales_value, (SELECT max(day) FROM l) - max(day) > 30 AS ended
FROM l JOIN s USING (seller_id, day) GROUP BY seller_id, spell
"""

NEAREST_SELLERS_SQL = """
WITH z AS (
  SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM geolocation) g GROUP BY 1),
b AS (SELECT DISTINCT customer_zip_code_prefix AS zip FROM customers),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip FROM sellers),
d AS (
  SELECT b.zip, seller_id,
         2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(t.lat - f.lat) / 2), 2)
           + cos(radians(f.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lng - f.lng) / 2), 2)))) AS km
  FROM b JOIN z f ON f.zip = b.zip CROSS JOIN s JOIN z t ON t.zip = s.zip),
r AS (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY km, seller_id) AS rank FROM d)
SELECT zip AS customer_zip_code_prefix, CAST(rank AS INTEGER) AS rank, seller_id, km AS distance_km
FROM r WHERE rank <= 5
"""
