"""Inputs and results of sales planning: model features per product, the best simple forecast of
each category or channel, and total revenue ahead."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import EXCLUDED_STATUSES, is_kept_status, week_end_sunday
from salesmart.functions.money import strip_space
from salesmart.operators.forecast import HOLT_ALPHA, HOLT_BETA, SEASON_DAYS, SES_ALPHA
from salesmart.operators.payments import WEEKLY_PAYMENTS_SQL
from salesmart.operators.sales import WEEKLY_SALES_SQL
from salesmart.operators.series import CATEGORY
from salesmart.schemas import WEEK
from salesmart.workspace import cut_lineage

HOLDOUT_WEEKS = 8
HORIZONS = 4
LAGS = (1, 2, 4, 52)
GROWTH_WEEKS = 13
SEASON_WEEKS = SEASON_DAYS // 7

EVERY_WEEK = dt.timedelta(days=7)

# Category totals per week are sent to all tasks up to so many rows, about 8 MB: 190 categories over ten
# years. Above, Spark picks the join.
MOST_CATEGORY_WEEKS = 100_000


def product_forecast_features(weekly: DataFrame, test_weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Weekly demand per product with features known before the week begins, for training models.

    Every product has a row for each week from its first sale to the latest week of the table.
    ``target`` is its order-product count. Lags, the mean of the four weeks before, the weeks since
    the last sale and last week's demand of the whole category look back only. The last
    ``test_weeks`` weeks are marked ``test``, so a split never trains on the future.
    """
    # Stored once: the category totals and the series both need it.
    sold = cut_lineage(
        weekly.where(F.col(WEEK).isNotNull()).groupBy("product_id", CATEGORY, WEEK)
        .agg(F.sum("sales_items").alias("target"))
    )
    category_weeks = cut_lineage(
        sold.groupBy(CATEGORY, WEEK).agg(F.sum("target").alias("category_lag_1"))
    )
    latest, rows = category_weeks.agg(F.max(WEEK), F.count(F.lit(1))).first()
    category_before = category_weeks.withColumn(WEEK, F.date_add(WEEK, 7))
    if rows <= MOST_CATEGORY_WEEKS:
        category_before = F.broadcast(category_before)

    spans = sold.groupBy("product_id", CATEGORY).agg(
        F.map_from_entries(F.collect_list(F.struct(WEEK, "target"))).alias("sold"),
        F.min(WEEK).alias("first"),
    ).select(
        "product_id", CATEGORY, "first",
        F.transform(
            F.sequence("first", F.lit(latest), F.lit(EVERY_WEEK)),
            lambda week: F.coalesce(F.try_element_at("sold", week), F.lit(0)),
        ).alias("demand"),
        F.array_sort(F.map_keys(F.map_filter("sold", lambda week, y: y > 0))).alias("sales"),
    )
    # The weeks up to the first sale, then those after each sale up to the next one. All features come
    # from the product's own row, so the far more rows of the result are neither sorted nor held.
    stretches = spans.select(
        "*", F.posexplode(F.concat(F.array(F.lit(None).cast("date")), "sales")).alias("n", "last_sale")
    )
    begin = F.coalesce(F.date_add("last_sale", 7), "first")
    end = F.coalesce(F.get("sales", F.col("n")), F.lit(latest))
    dense = stretches.withColumn(
        WEEK, F.explode(F.when(begin <= end, F.sequence(begin, end, F.lit(EVERY_WEEK))))
    )
    age = (F.datediff(WEEK, "first") / 7).cast("int")

    def back(weeks: int) -> Column:
        """Demand so many weeks earlier, NULL before the first week."""
        return F.get("demand", age - weeks)

    four_weeks = sum((F.coalesce(back(k), F.lit(0)) for k in range(1, 5)), F.lit(0))
    return dense.select(
        "product_id", WEEK, CATEGORY, back(0).alias("target"),
        *[back(k).alias(f"lag_{k}") for k in LAGS],
        F.when(age > 0, four_weeks / F.least(age, F.lit(4))).alias("mean_4w"),
        (F.datediff(WEEK, "last_sale") / 7).cast("int").alias("weeks_since_sale"),
        F.when(F.col(WEEK) > F.date_sub(F.lit(latest), 7 * test_weeks), "test").otherwise("train")
        .alias("split"),
    ).join(category_before, [CATEGORY, WEEK], "left").select(
        "product_id", WEEK, CATEGORY, "target", *[f"lag_{k}" for k in LAGS], "mean_4w",
        "weeks_since_sale", F.coalesce("category_lag_1", F.lit(0)).alias("category_lag_1"), "split",
    )


def _smoothed(x: Column) -> Column:
    """Level after simple exponential smoothing of the array ``x``."""
    return F.aggregate(
        F.slice(x, 2, F.size(x)), F.get(x, 0),
        lambda level, v: F.lit(SES_ALPHA) * v + F.lit(1 - SES_ALPHA) * level,
    )


def _trended(x: Column) -> Column:
    """Level and trend after Holt's smoothing of the array ``x`` of two or more values."""

    def step(at: Column, v: Column) -> Column:
        level = F.lit(HOLT_ALPHA) * v + F.lit(1 - HOLT_ALPHA) * (at["level"] + at["trend"])
        trend = F.lit(HOLT_BETA) * (level - at["level"]) + F.lit(1 - HOLT_BETA) * at["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    start = F.struct(F.get(x, 0).alias("level"), (F.get(x, 1) - F.get(x, 0)).alias("trend"))
    return F.aggregate(F.slice(x, 2, F.size(x)), start, step)


def _forecasts(x: Column, steps: int) -> Column:
    """What each method expects for the ``steps`` weeks after ``x``; NULL where it cannot tell."""
    n = F.size(x)
    level, trend = F.col("_level"), F.col("_trend")
    ahead = F.sequence(F.lit(1), F.lit(steps))
    methods = (
        ("naive", F.transform(ahead, lambda h: F.get(x, n - 1))),
        ("seasonal_naive", F.when(n >= SEASON_WEEKS, F.transform(
            ahead, lambda h: F.get(x, n + h - 1 - SEASON_WEEKS)))),
        ("ses", F.transform(ahead, lambda h: level)),
        ("holt", F.when(n >= 2, F.transform(ahead, lambda h: trend["level"] + h * trend["trend"]))),
    )
    return F.array(*[F.struct(F.lit(m).alias("method"), f.alias("ahead")) for m, f in methods])


def _with_forecasts(series: DataFrame, values: str, steps: int, name: str) -> DataFrame:
    x = F.col(values)
    fitted = series.withColumns({"_level": _smoothed(x), "_trend": _trended(x)})
    return fitted.withColumn(name, _forecasts(x, steps)).drop("_level", "_trend")


def best_forecast(weekly: DataFrame, keys: Sequence[str], horizons: int = HORIZONS,
                  holdout: int = HOLDOUT_WEEKS) -> DataFrame:
    """The next weeks' ``sales_value`` of each series by the method that did best on its last weeks.

    ``weekly`` has one row per week and value of ``keys``, NULL being a value; there must be few
    series, such as categories or channels. They run to the latest week of the table, with 0.0 for
    weeks without a row. Naive, seasonal naive, exponential smoothing and Holt's trend forecast the
    ``holdout`` from the weeks before it; the lowest mean absolute error wins, the first on a tie
    (differences of rounding size are ties). The winner then forecasts from all weeks. A series that
    began in the holdout gets the naive forecast and no error.
    """
    known = weekly.where(F.col(WEEK).isNotNull())
    # One row per series, so a window over all of them is short.
    series = known.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(WEEK, F.coalesce("sales_value", F.lit(0.0)))))
        .alias("sold"),
        F.min(WEEK).alias("first"), F.max(WEEK).alias("last"),
    ).withColumn("latest", F.max("last").over(Window.partitionBy(F.lit(0))))
    weeks = F.sequence("first", "latest", F.lit(EVERY_WEEK))
    series = series.select(*keys, "latest", F.transform(
        weeks, lambda w: F.coalesce(F.try_element_at("sold", w), F.lit(0.0))).alias("x"))
    n = F.size("x")
    series = series.withColumn("before", F.slice("x", 1, F.greatest(n - holdout, F.lit(0)))).withColumn(
        "held", F.slice("x", F.greatest(n - holdout + 1, F.lit(1)), holdout))
    tried = _with_forecasts(series, "before", holdout, "tried")

    def error(m: Column) -> Column:
        off = F.zip_with(m["ahead"], "held", lambda f, actual: F.abs(f - actual))
        return F.struct(m["method"].alias("method"), (F.aggregate(
            off, F.lit(0.0), lambda total, e: total + e) / holdout).alias("mae"))

    errors = F.when(F.size("before") > 0, F.filter(
        F.transform("tried", error), lambda e: e["mae"].isNotNull())).otherwise(F.array(
            F.struct(F.lit("naive").alias("method"), F.lit(None).cast("double").alias("mae"))))
    scored = tried.withColumn("errors", errors).withColumn(
        "least", F.array_min(F.transform("errors", lambda e: e["mae"])))
    best = F.get(F.filter("errors", lambda e: e["mae"].isNull() | (
        e["mae"] <= F.col("least") * (1 + 1e-9) + 1e-9)), 0)
    chosen = _with_forecasts(scored.withColumn("best", best), "x", horizons, "next")
    ahead = F.get(F.filter("next", lambda m: m["method"] == F.col("best")["method"]), 0)["ahead"]
    return chosen.select(*keys, "latest", "best", F.posexplode(ahead).alias("i", "forecast")).select(
        *keys, (F.col("i") + 1).alias("horizon"),
        F.date_add("latest", (F.col("i") + 1) * 7).alias("forecast_week"),
        "best.method", "best.mae", "forecast",
    )


def best_category_forecast(weekly_categories: DataFrame, horizons: int = HORIZONS,
                           holdout: int = HOLDOUT_WEEKS) -> DataFrame:
    """The next weeks' sales of each category by the method that did best on its last weeks."""
    named = weekly_categories.where(F.col(CATEGORY).isNotNull())
    return best_forecast(named, [CATEGORY], horizons, holdout)


def channel_sales_forecast(orders: DataFrame, items: DataFrame, channels: DataFrame,
                           excluded: Iterable[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The next weeks' sales of each sales channel by the method that did best on its last weeks.

    Channels count as equal whatever their case and outer white space; orders without one form the
    channel NULL. A channel's series begins with its first week with an order, priced or not. Exact
    repeated rows count once. Prices are summed per order before the join.
    """
    kept = orders.where(
        is_kept_status("order_status", excluded) & F.col("order_purchase_timestamp").isNotNull()
    ).distinct().select("order_id", week_end_sunday("order_purchase_timestamp").alias(WEEK))
    sold = items.distinct().groupBy("order_id").agg(F.sum("price").alias("price"))
    named = channels.select("order_id", F.lower(strip_space(F.col("sales_channel"))).alias("sales_channel"))
    weekly = kept.join(sold, "order_id", "left").join(named.distinct(), "order_id", "left").groupBy(
        "sales_channel", WEEK).agg(F.sum("price").alias("sales_value"))
    return best_forecast(weekly, ["sales_channel"])


def total_revenue_forecast(weekly_payments: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """Total revenue of the next weeks: the same weeks a year ago times the current growth.

    Growth compares the last 13 weeks with the same weeks a year earlier. It is NULL if the table
    does not reach back that far or nothing was paid then. Weeks without payments count as 0.0.
    """
    known = weekly_payments.where(F.col(WEEK).isNotNull())
    # The whole history is one row with one entry per calendar week.
    history = known.agg(
        F.map_from_entries(F.collect_list(F.struct(WEEK, F.coalesce("revenue", F.lit(0.0)))))
        .alias("paid"),
        F.min(WEEK).alias("first"), F.max(WEEK).alias("latest"),
    ).where(F.col("latest").isNotNull())

    def paid(week: Column) -> Column:
        return F.coalesce(F.try_element_at("paid", week), F.lit(0.0))

    def span(last: Column) -> Column:
        weeks = F.sequence(F.date_sub(last, 7 * (GROWTH_WEEKS - 1)), last, F.lit(EVERY_WEEK))
        return F.aggregate(weeks, F.lit(0.0), lambda total, week: total + paid(week))

    year_ago = F.date_sub("latest", SEASON_DAYS)
    reaches = F.date_sub(year_ago, 7 * (GROWTH_WEEKS - 1)) >= F.col("first")
    grown = history.withColumn(
        "growth", F.when(reaches, F.try_divide(span(F.col("latest")), span(year_ago))))
    ahead = grown.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons)))).withColumn(
        "forecast_week", F.date_add("latest", F.col("horizon") * 7))
    same_week = F.date_sub("forecast_week", SEASON_DAYS)
    return ahead.select(
        "horizon", "forecast_week",
        F.when(same_week >= F.col("first"), paid(same_week)).alias("last_year_revenue"), "growth",
    ).withColumn("forecast", F.col("last_year_revenue") * F.col("growth"))


# Reference SQL, for checking the Spark plans on an independent engine.
PRODUCT_FORECAST_FEATURES_SQL = f"""
WITH s AS (
  SELECT product_id AS p, product_category_name_english AS c, order_purchase_week_end_sunday AS w,
         CAST(sum(sales_items) AS BIGINT) AS y
  FROM ({WEEKLY_SALES_SQL}) q WHERE order_purchase_week_end_sunday IS NOT NULL GROUP BY 1, 2, 3),
g AS (
  SELECT p, c, CAST(unnest(generate_series(min(w), (SELECT max(w) FROM s), INTERVAL 7 DAY)) AS DATE) AS w
  FROM s GROUP BY 1, 2),
d AS (SELECT g.*, coalesce(s.y, 0) AS y FROM g LEFT JOIN s USING (p, c, w)),
k AS (SELECT c, w + 7 AS w, CAST(sum(y) AS BIGINT) AS y FROM d GROUP BY 1, 2)
SELECT d.p AS product_id, d.w AS order_purchase_week_end_sunday, d.c AS product_category_name_english,
       d.y AS target, lag(d.y, 1) OVER o AS lag_1, lag(d.y, 2) OVER o AS lag_2,
       lag(d.y, 4) OVER o AS lag_4, lag(d.y, 52) OVER o AS lag_52,
       avg(d.y) OVER (o ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS mean_4w,
       CAST((d.w - max(CASE WHEN d.y > 0 THEN d.w END)
             OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 7 AS INTEGER) AS weeks_since_sale,
       coalesce(k.y, 0) AS category_lag_1,
       CASE WHEN d.w > (SELECT max(w) FROM s) - 56 THEN 'test' ELSE 'train' END AS split
FROM d LEFT JOIN k ON k.c = d.c AND k.w = d.w
WINDOW o AS (PARTITION BY d.p, d.c ORDER BY d.w)
"""

TOTAL_REVENUE_FORECAST_SQL = f"""
WITH r AS (
  SELECT order_purchase_week_end_sunday AS w, coalesce(revenue, 0.0) AS x
  FROM ({WEEKLY_PAYMENTS_SQL}) q WHERE order_purchase_week_end_sunday IS NOT NULL),
b AS (SELECT min(w) AS f, max(w) AS l FROM r),
g AS (
  SELECT f, l, CASE WHEN l - 364 - 84 >= f THEN
           (SELECT sum(x) FROM r WHERE w > l - 91)
           / nullif((SELECT sum(x) FROM r WHERE w > l - 364 - 91 AND w <= l - 364), 0) END AS growth
  FROM b WHERE l IS NOT NULL),
h AS (
  SELECT CAST(i AS INTEGER) AS horizon, l + CAST(7 * i AS INTEGER) AS forecast_week, growth, f
  FROM g, range(1, 5) t(i)),
y AS (
  SELECT h.*, CASE WHEN forecast_week - 364 >= f THEN coalesce(x, 0.0) END AS last_year_revenue
  FROM h LEFT JOIN r ON r.w = forecast_week - 364)
SELECT horizon, forecast_week, last_year_revenue, growth, last_year_revenue * growth AS forecast FROM y
"""
