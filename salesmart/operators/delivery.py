"""Deliveries: orders under way, punctuality of sellers, review scores by delay, freight by distance."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status, week_end_sunday
from salesmart.schemas import WEEK

# Buckets of days late and the first day of each; earlier than the first is "early".
DELAY_BUCKETS = (("on_day", 0), ("late_1_3", 1), ("late_4_7", 4), ("late_8_14", 8), ("late_15_plus", 15))

EARTH_RADIUS_KM = 6371.0
DISTANCE_STEP_KM = 100


def delivery_delays(orders: DataFrame, excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Delivered kept orders, once each, with purchase week and whole calendar days of ``delay``.

    Days are counted from the estimated to the actual delivery date, negative if early.
    """
    return orders.where(
        is_kept_status("order_status", excluded) & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id", week_end_sunday("order_purchase_timestamp").alias(WEEK),
        F.datediff(F.to_date("order_delivered_customer_date"),
                   F.to_date("order_estimated_delivery_date")).alias("delay"),
    ).distinct()


def seller_delivery_performance(orders: DataFrame, items: DataFrame,
                                excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per seller and purchase week: delivered orders, how many were late, and their mean delay.

    An order counts once for every seller with a line in it.
    """
    sold = items.select("order_id", "seller_id").distinct()
    late = F.count_if(F.col("delay") > 0)
    return delivery_delays(orders, excluded).join(sold, "order_id").groupBy("seller_id", WEEK).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        late.alias("late_orders"),
        (late / F.count(F.lit(1))).alias("late_share"),
        F.avg("delay").alias("avg_delay_days"),
    )


def review_score_by_delivery_delay(orders: DataFrame, reviews: DataFrame,
                                   excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Reviews, scored reviews and mean score per bucket of delivery delay."""
    bucket = F.lit("early")
    for name, first_day in DELAY_BUCKETS:
        bucket = F.when(F.col("delay") >= first_day, name).otherwise(bucket)
    delays = delivery_delays(orders, excluded).select("order_id", bucket.alias("delay_bucket"))
    return reviews.select("order_id", "review_score").join(delays, "order_id").groupBy(
        "delay_bucket"
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored"),
        F.avg("review_score").alias("avg_score"),
    )


def orders_in_transit(orders: DataFrame, excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per calendar day: orders handed over, delivered, under way, overdue, and without a delivery date.

    An order is under way from its hand-over to the carrier until the day before it arrives; without
    a delivery date it stays under way. Repeated rows count once.

    Every order adds a few changes on single days, which are summed per day in the tasks that read
    them. Running sums over the days then count the orders under way, so no order is copied to each
    of its days. One row per calendar day is left for the window.
    """
    spans = orders.where(
        is_kept_status("order_status", excluded) & F.col("order_delivered_carrier_date").isNotNull()
    ).select(
        "order_id", F.to_date("order_delivered_carrier_date").alias("start"),
        F.to_date("order_delivered_customer_date").alias("end"),
        F.date_add(F.to_date("order_estimated_delivery_date"), 1).alias("late"),
    ).distinct()
    start, end = F.col("start"), F.col("end")
    late = F.greatest("start", "late")
    names = ("handed_over", "delivered", "in_transit", "overdue", "undated")

    def change(day: Column, when: Column, **amounts: int) -> Column:
        values = [F.lit(amounts.get(n, 0)).alias(n) for n in names]
        return F.struct(F.when(when, day).alias("day"), *values)

    moves = end.isNull() | (end > start)
    overdue = F.col("late").isNotNull() & (end.isNull() | (end > late))
    changes = F.array(
        change(start, F.lit(True), handed_over=1), change(end, F.lit(True), delivered=1),
        change(start, moves, in_transit=1), change(end, moves, in_transit=-1),
        change(late, overdue, overdue=1), change(end, overdue, overdue=-1),
        change(start, end.isNull(), undated=1))
    per_day = spans.select(F.inline(changes)).where(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.sum(n).alias(n) for n in names])
    # One row per calendar day from here on.
    bounds = per_day.agg(
        F.min(F.when(F.col("handed_over") > 0, F.col("day"))).alias("first"),
        F.max(F.when((F.col("handed_over") > 0) | (F.col("delivered") > 0), F.col("day"))).alias("last"))
    calendar = bounds.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("day")
    counts = calendar.join(per_day, "day", "left").select(
        "day", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])
    return counts.select("day", *names[:2], *[F.sum(n).over(so_far).alias(n) for n in names[2:]])


def zip_places(geolocation: DataFrame) -> DataFrame:
    """One place per zip prefix: the medians of its distinct points, so stray points don't move it."""
    return geolocation.distinct().groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.median("geolocation_lat").alias("lat"), F.median("geolocation_lng").alias("lng")
    )


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Haversine distance between two points given in degrees; NULL if one is unknown."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)) * F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def freight_by_distance(orders: DataFrame, items: DataFrame, customers: DataFrame,
                        sellers: DataFrame, geolocation: DataFrame,
                        excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Shipments, mean freight and mean delivery days per 100 km between seller and buyer.

    A shipment is what one seller sends for one kept order. Distance runs between the places of
    their zip prefixes and is NULL where either is unknown. Exact repeated rows count once. Lines
    are summed per shipment before any join.
    """
    shipments = items.distinct().groupBy("order_id", "seller_id").agg(
        F.sum("freight_value").alias("freight"))
    sent = orders.where(is_kept_status("order_status", excluded)).select(
        "order_id", "customer_id",
        F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp"))
        .alias("days"),
    ).distinct()
    places = zip_places(geolocation)
    buyers = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip")).distinct()
    shops = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).distinct()
    located = (
        shipments.join(sent, "order_id")
        .join(buyers.join(places, "zip").select(
            "customer_id", F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a")), "customer_id", "left")
        .join(shops.join(places, "zip").select(
            "seller_id", F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b")), "seller_id", "left")
    )
    km = great_circle_km(*map(F.col, ("lat_a", "lng_a", "lat_b", "lng_b")))
    step = (F.floor(km / DISTANCE_STEP_KM) * DISTANCE_STEP_KM).cast("int")
    return located.groupBy(step.alias("distance_from_km")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("freight").alias("avg_freight"),
        F.avg("days").alias("avg_delivery_days"),
    )


# Reference SQL, for checking the Spark plans on an independent engine.
_DELAYS_SQL = """
SELECT DISTINCT order_id,
       CAST(date_trunc('week', order_purchase_timestamp) AS DATE) + 6 AS order_purchase_week_end_sunday,
       date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                 CAST(order_delivered_customer_date AS DATE)) AS delay
FROM purchase_orders
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_delivered_customer_date IS NOT NULL
"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""
SELECT seller_id, order_purchase_week_end_sunday, count(*) AS delivered_orders,
       count(*) FILTER (WHERE delay > 0) AS late_orders,
       count(*) FILTER (WHERE delay > 0) / count(*) AS late_share, avg(delay) AS avg_delay_days
FROM ({_DELAYS_SQL}) d JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) i USING (order_id)
GROUP BY 1, 2
"""

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = f"""
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_day' WHEN delay <= 3 THEN 'late_1_3'
            WHEN delay <= 7 THEN 'late_4_7' WHEN delay <= 14 THEN 'late_8_14'
            ELSE 'late_15_plus' END AS delay_bucket,
       count(*) AS reviews, count(review_score) AS scored, avg(review_score) AS avg_score
FROM reviews JOIN ({_DELAYS_SQL}) d USING (order_id) GROUP BY 1
"""

FREIGHT_BY_DISTANCE_SQL = """
WITH z AS (
  SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM geolocation) g GROUP BY 1),
s AS (
  SELECT order_id, seller_id, sum(freight_value) AS freight
  FROM (SELECT DISTINCT * FROM order_items) i GROUP BY 1, 2),
o AS (
  SELECT DISTINCT * FROM purchase_orders WHERE order_status NOT IN ('canceled', 'unavailable')),
d AS (
  SELECT freight, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                            CAST(order_delivered_customer_date AS DATE)) AS days,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS km
  FROM s JOIN o USING (order_id)
  LEFT JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id)
  LEFT JOIN (SELECT DISTINCT * FROM sellers) v USING (seller_id)
  LEFT JOIN z a ON a.zip = customer_zip_code_prefix LEFT JOIN z b ON b.zip = seller_zip_code_prefix)
SELECT CAST(floor(km / 100) * 100 AS INTEGER) AS distance_from_km, count(*) AS shipments,
       avg(freight) AS avg_freight, avg(days) AS avg_delivery_days
FROM d GROUP BY 1
"""

ORDERS_IN_TRANSIT_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, CAST(order_delivered_carrier_date AS DATE) AS handed,
         CAST(order_delivered_customer_date AS DATE) AS done,
         CAST(order_estimated_delivery_date AS DATE) AS due
  FROM purchase_orders
  WHERE order_status NOT IN ('canceled', 'unavailable') AND order_delivered_carrier_date IS NOT NULL),
d AS (
  SELECT CAST(unnest(range(min(handed), greatest(max(handed), max(done)) + INTERVAL 1 DAY,
                           INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(*) FILTER (WHERE handed = day) AS handed_over,
       count(*) FILTER (WHERE done = day) AS delivered,
       count(*) FILTER (WHERE handed <= day AND (done IS NULL OR done > day)) AS in_transit,
       count(*) FILTER (WHERE handed <= day AND (done IS NULL OR done > day) AND due < day) AS overdue,
       count(*) FILTER (WHERE handed <= day AND done IS NULL) AS undated
FROM d JOIN o ON true GROUP BY day
"""
