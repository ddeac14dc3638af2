"""Classical forecasts of weekly series: exponential smoothing, Holt, Croston, seasonal naive,
backtests and linear trends.

A series first becomes one row per key holding a map from week index to value, built from rows
already aggregated to weekly grain, so its size is bounded by the number of calendar weeks, not
by the data volume. Recursions then run as Spark higher-order functions (``aggregate`` over the
week indexes) inside the JVM; missing weeks read as 0.0 where the method asks for dense series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.sales import WEEKLY_SALES_SQL
from salesmart.operators.series import (
    CATEGORY,
    CATEGORY_SERIES_SQL,
    DENSE_CATEGORY_SERIES_SQL,
    _category_series,
)
from salesmart.schemas import WEEK

HORIZONS = 4
SES_ALPHA = 0.3
HOLT_ALPHA = 0.3
HOLT_BETA = 0.1
CROSTON_ALPHA = 0.1
SEASON_DAYS = 364


def series_maps(points: DataFrame, key: str, week: str = WEEK, value: str = "sales_value") -> DataFrame:
    """One row per key: ``first``, ``last``, ``n`` weeks spanned and ``x`` mapping 1..n to values.

    ``points`` holds at most one row per key and week.
    """
    grouped = points.groupBy(key).agg(
        F.min(week).alias("first"),
        F.max(week).alias("last"),
        F.collect_list(F.struct(F.col(week).alias("w"), F.col(value).alias("v"))).alias("_pts"),
    )
    def index(w: Column) -> Column:
        return (F.datediff(w, F.col("first")) / 7 + 1).cast("int")

    return grouped.select(
        key,
        "first",
        "last",
        index(F.col("last")).alias("n"),
        F.map_from_entries(
            F.transform("_pts", lambda p: F.struct(index(p["w"]), p["v"]))
        ).alias("x"),
        F.array_sort(F.transform("_pts", lambda p: F.struct(index(p["w"]).alias("t"),
                                                             p["v"].alias("v")))).alias("pts"),
    )


def _x(t: Column) -> Column:
    return F.coalesce(F.try_element_at(F.col("x"), t), F.lit(0.0))


def _steps(start: int) -> Column:
    """Week indexes ``start``..n, empty when the series is shorter."""
    return F.when(F.col("n") >= start, F.sequence(F.lit(start), F.col("n"))).otherwise(
        F.array().cast("array<int>")
    )


def _horizons(value: Column) -> list[Column]:
    return [
        F.col(CATEGORY),
        F.col("h").alias("horizon"),
        F.date_add(F.col("last"), F.col("h") * 7).alias("forecast_week"),
        value.alias("forecast"),
    ]


def _with_horizons(df: DataFrame, horizons: int) -> DataFrame:
    return df.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizons))))


def category_maps(weekly_categories: DataFrame) -> DataFrame:
    return series_maps(_category_series(weekly_categories), CATEGORY)


def ses_state(weekly_categories: DataFrame, alpha: float = SES_ALPHA) -> DataFrame:
    """Per category: last week and the smoothed level after it."""
    maps = category_maps(weekly_categories)
    level = F.aggregate(
        _steps(2), _x(F.lit(1)), lambda acc, t: F.lit(alpha) * _x(t) + F.lit(1 - alpha) * acc
    )
    return maps.select(CATEGORY, "first", "last", level.alias("level"),
                       F.lit(0.0).alias("trend"))


def holt_state(weekly_categories: DataFrame, alpha: float = HOLT_ALPHA,
               beta: float = HOLT_BETA) -> DataFrame:
    """Per category with at least two weeks: last week, level and trend after it."""
    maps = category_maps(weekly_categories).where(F.col("n") >= 2)
    init = F.struct(_x(F.lit(1)).alias("level"), (_x(F.lit(2)) - _x(F.lit(1))).alias("trend"))

    def step(acc: Column, t: Column) -> Column:
        level = F.lit(alpha) * _x(t) + F.lit(1 - alpha) * (acc["level"] + acc["trend"])
        trend = F.lit(beta) * (level - acc["level"]) + F.lit(1 - beta) * acc["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    state = F.aggregate(_steps(2), init, step)
    return maps.select(CATEGORY, "first", "last", state["level"].alias("level"),
                       state["trend"].alias("trend"))


def ses_forecast(weekly_categories: DataFrame, alpha: float = SES_ALPHA,
                 horizons: int = HORIZONS) -> DataFrame:
    """Simple exponential smoothing per category; the forecast is flat at the last level."""
    return _with_horizons(ses_state(weekly_categories, alpha), horizons).select(
        *_horizons(F.col("level"))
    )


def holt_forecast(weekly_categories: DataFrame, alpha: float = HOLT_ALPHA,
                  beta: float = HOLT_BETA, horizons: int = HORIZONS) -> DataFrame:
    """Holt's linear trend per category (series of at least two weeks); may go negative."""
    fitted = _with_horizons(holt_state(weekly_categories, alpha, beta), horizons)
    return fitted.select(*_horizons(F.col("level") + F.col("h") * F.col("trend")))


def croston_forecast(weekly: DataFrame, alpha: float = CROSTON_ALPHA) -> DataFrame:
    """Croston's method per product on weekly order-product counts, for intermittent demand.

    Only weeks with demand update the smoothed demand size and the smoothed interval between
    demands; the forecast is their ratio, the expected count per week.
    """
    per_week = weekly.where(F.col(WEEK).isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "product_id", WEEK
    ).agg(F.sum("sales_items").cast("double").alias("items"))
    maps = series_maps(per_week, "product_id", value="items")
    first = F.col("pts")[0]
    init = F.struct(first["v"].alias("z"), F.lit(1.0).alias("p"), F.lit(1).alias("s"))

    def step(acc: Column, pt: Column) -> Column:
        demand = pt["v"] > 0
        z = F.when(demand, acc["z"] + F.lit(alpha) * (pt["v"] - acc["z"])).otherwise(acc["z"])
        p = F.when(demand, acc["p"] + F.lit(alpha) * ((pt["t"] - acc["s"]) - acc["p"])).otherwise(
            acc["p"]
        )
        s = F.when(demand, pt["t"]).otherwise(acc["s"])
        return F.struct(z.alias("z"), p.alias("p"), s.alias("s"))

    state = F.aggregate(F.slice("pts", 2, F.greatest(F.size("pts") - 1, F.lit(0))), init, step)
    return maps.withColumn("c", state).select(
        "product_id",
        F.col("last").alias("last_week"),
        F.col("c.z").alias("demand_size"),
        F.col("c.p").alias("interval"),
        (F.col("c.z") / F.col("c.p")).alias("forecast"),
    )


def seasonal_naive_forecast(weekly_categories: DataFrame, horizons: int = HORIZONS,
                            season_days: int = SEASON_DAYS) -> DataFrame:
    """Each category's next weeks equal the same weeks one season earlier.

    0.0 where that week lies in the series span without a row, NULL before the first week.
    """
    maps = _with_horizons(category_maps(weekly_categories), horizons)
    target = F.date_add(F.col("last"), F.col("h") * 7 - season_days)
    t = (F.datediff(target, F.col("first")) / 7 + 1).cast("int")
    return maps.select(*_horizons(F.when(target >= F.col("first"), _x(t))))


BACKTEST_WEEKS = 8


def forecast_backtest(weekly_categories: DataFrame, weeks: int = BACKTEST_WEEKS,
                      season_days: int = SEASON_DAYS) -> DataFrame:
    """Mean absolute error of naive and seasonal naive forecasts over the last ``weeks`` weeks.

    The holdout ends at the latest week over all categories. The naive model repeats the week
    before the holdout; the seasonal naive model repeats the week one season earlier. Missing weeks
    count as 0.0. Only categories with a row before the holdout take part.
    """
    series = _category_series(weekly_categories)
    # The latest week enters as a column: higher-order functions cannot hold subqueries.
    by_week = series.groupBy(CATEGORY).agg(
        F.min(WEEK).alias("first"),
        F.map_from_entries(F.collect_list(F.struct(WEEK, "sales_value"))).alias("v"),
    ).withColumn("_latest", series.agg(F.max(WEEK)).scalar())
    latest = F.col("_latest")
    start = F.date_sub(latest, 7 * (weeks - 1))
    by_week = by_week.where(F.col("first") < start)
    holdout = F.sequence(start, latest, F.expr("INTERVAL 7 DAYS"))
    def value(d: Column) -> Column:
        return F.coalesce(F.try_element_at(F.col("v"), d), F.lit(0.0))

    naive_value = value(F.date_sub(start, 7))
    naive_err = F.aggregate(holdout, F.lit(0.0), lambda acc, d: acc + F.abs(value(d) - naive_value))
    seasonal_err = F.aggregate(
        holdout, F.lit(0.0),
        lambda acc, d: acc + F.abs(value(d) - value(F.date_sub(d, season_days))),
    )
    actual = F.aggregate(holdout, F.lit(0.0), lambda acc, d: acc + value(d))
    models = F.array(
        F.struct(F.lit("naive").alias("model"), (naive_err / weeks).alias("mae")),
        F.struct(F.lit("seasonal_naive").alias("model"), (seasonal_err / weeks).alias("mae")),
    )
    return by_week.select(CATEGORY, F.explode(models).alias("m"), actual.alias("actual_total")).select(
        CATEGORY, "m.model", "m.mae", "actual_total"
    )


def forecast_accuracy(weekly_categories: DataFrame, weeks: int = BACKTEST_WEEKS,
                      season_days: int = SEASON_DAYS) -> DataFrame:
    """Held-out error of four forecasting methods per category, to choose one per series.

    The holdout is the last ``weeks`` weeks before the latest week over all categories. Naive,
    seasonal naive, exponential smoothing and Holt's trend are fitted on each category's weeks
    before the holdout and forecast every holdout week (smoothing forecasts run on from the last
    fitted week). Missing weeks count as 0.0. Columns: category, ``model``, ``mae`` over the
    holdout, ``actual_total`` and ``best`` (lowest error of the category; ties all best, with
    differences of rounding size counted as ties).
    """
    series = _category_series(weekly_categories)
    latest = series.agg(F.max(WEEK)).scalar()
    start = F.date_sub(latest, 7 * (weeks - 1))
    train = series.where(F.col(WEEK) < start)
    values = series.groupBy(CATEGORY).agg(
        F.map_from_entries(F.collect_list(F.struct(WEEK, "sales_value"))).alias("v")
    )
    holdout = train.select(CATEGORY).distinct().select(
        CATEGORY,
        F.explode(F.sequence(start, latest, F.expr("INTERVAL 7 DAYS"))).alias(WEEK),
    ).join(values, CATEGORY)

    def value_at(d: Column) -> Column:
        return F.coalesce(F.try_element_at(F.col("v"), d), F.lit(0.0))

    grid = holdout.select(CATEGORY, WEEK, "v", value_at(F.col(WEEK)).alias("actual"))
    smooth = ses_state(train).withColumn("model", F.lit("ses")).unionByName(
        holt_state(train).withColumn("model", F.lit("holt"))
    )
    ahead = (F.datediff(F.col(WEEK), F.col("last")) / 7).cast("double")
    smoothed = grid.join(smooth, CATEGORY).select(
        CATEGORY, "model", "actual", (F.col("level") + ahead * F.col("trend")).alias("forecast")
    )
    naive = grid.select(
        CATEGORY, F.lit("naive").alias("model"), "actual",
        value_at(F.date_sub(start, 7)).alias("forecast"),
    )
    seasonal = grid.select(
        CATEGORY, F.lit("seasonal_naive").alias("model"), "actual",
        value_at(F.date_sub(F.col(WEEK), season_days)).alias("forecast"),
    )
    scored = naive.unionByName(seasonal).unionByName(smoothed).groupBy(CATEGORY, "model").agg(
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"),
        F.sum("actual").alias("actual_total"),
    )
    # Errors that differ only by rounding in the last bits count as ties.
    best = F.min("mae").over(Window.partitionBy(CATEGORY))
    return scored.withColumn("best", F.col("mae") <= best * F.lit(1 + 1e-9) + F.lit(1e-9))


def linear_trend(weekly_categories: DataFrame) -> DataFrame:
    """Least-squares line through each category's dense weekly series (index 1..n)."""
    maps = category_maps(weekly_categories).where(F.col("n") >= 2)
    steps = _steps(1)
    n = F.col("n").cast("double")
    tbar = (n + 1) / 2
    sums = maps.select(
        CATEGORY, "n", "x",
        (F.aggregate(steps, F.lit(0.0), lambda acc, t: acc + _x(t)) / n).alias("xbar"),
        F.array_max(F.map_values("x")).alias("_max"),
        F.array_min(F.map_values("x")).alias("_min"),
        F.size(F.map_keys("x")).alias("_present"),
    )
    xbar = F.col("xbar")
    moments = sums.select(
        "*",
        F.aggregate(steps, F.lit(0.0), lambda acc, t: acc + (t - tbar) * (_x(t) - xbar)).alias("sxy"),
        F.aggregate(steps, F.lit(0.0), lambda acc, t: acc + (t - tbar) * (t - tbar)).alias("sxx"),
        F.aggregate(steps, F.lit(0.0), lambda acc, t: acc + (_x(t) - xbar) * (_x(t) - xbar))
        .alias("sst"),
    )
    slope = F.col("sxy") / F.col("sxx")
    fitted = moments.withColumn("slope", slope).withColumn("intercept", xbar - F.col("slope") * tbar)
    sse = F.aggregate(
        steps, F.lit(0.0),
        lambda acc, t: acc + F.pow(_x(t) - F.col("intercept") - F.col("slope") * t, 2),
    )
    constant = (F.col("_max") == F.col("_min")) & (
        (F.col("_present") == F.col("n")) | (F.col("_max") == 0.0)
    )
    return fitted.select(
        CATEGORY,
        F.col("n").cast("int").alias("weeks"),
        "intercept",
        "slope",
        F.when(~constant, F.lit(1.0) - sse / F.col("sst")).alias("r2"),
    )


# Reference SQL, for checking the Spark plans on an independent engine. Recursions are written
# as recursive common table expressions over the dense series.
def _dense_sql() -> str:
    return f"""
d AS (
  SELECT product_category_name_english AS c, order_purchase_week_end_sunday AS wk,
         sales_value AS x,
         CAST((order_purchase_week_end_sunday
               - min(order_purchase_week_end_sunday) OVER (PARTITION BY
                   product_category_name_english)) / 7 + 1 AS INTEGER) AS t
  FROM ({DENSE_CATEGORY_SERIES_SQL}) s),
last AS (SELECT c, max(t) AS n, max(wk) AS last_week, min(wk) AS first_week FROM d GROUP BY c),
h AS (SELECT CAST(i AS INTEGER) AS horizon FROM range(1, 5) r(i))"""


_D = _dense_sql()

CATEGORY_SES_FORECAST_SQL = f"""
WITH RECURSIVE {_D},
r(c, t, level) AS (
  SELECT c, t, x FROM d WHERE t = 1
  UNION ALL
  SELECT d.c, d.t, 0.3 * d.x + 0.7 * r.level FROM r JOIN d ON d.c = r.c AND d.t = r.t + 1)
SELECT r.c AS product_category_name_english, h.horizon,
       CAST(last.last_week + 7 * h.horizon AS DATE) AS forecast_week, r.level AS forecast
FROM r JOIN last ON r.c = last.c AND r.t = last.n CROSS JOIN h
"""

CATEGORY_HOLT_FORECAST_SQL = f"""
WITH RECURSIVE {_D},
r(c, t, level, trend) AS (
  SELECT d1.c, 1, d1.x, d2.x - d1.x FROM d d1 JOIN d d2 ON d1.c = d2.c AND d2.t = 2
  WHERE d1.t = 1
  UNION ALL
  SELECT d.c, d.t, 0.3 * d.x + 0.7 * (r.level + r.trend),
         0.1 * ((0.3 * d.x + 0.7 * (r.level + r.trend)) - r.level) + 0.9 * r.trend
  FROM r JOIN d ON d.c = r.c AND d.t = r.t + 1)
SELECT r.c AS product_category_name_english, h.horizon,
       CAST(last.last_week + 7 * h.horizon AS DATE) AS forecast_week,
       r.level + h.horizon * r.trend AS forecast
FROM r JOIN last ON r.c = last.c AND r.t = last.n CROSS JOIN h
WHERE last.n >= 2
"""

CATEGORY_SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {_D}
SELECT last.c AS product_category_name_english, h.horizon,
       CAST(last.last_week + 7 * h.horizon AS DATE) AS forecast_week,
       CASE WHEN last.last_week + 7 * h.horizon - 364 >= last.first_week
            THEN coalesce(d.x, 0.0) END AS forecast
FROM last CROSS JOIN h
LEFT JOIN d ON d.c = last.c AND d.wk = last.last_week + 7 * h.horizon - 364
"""

CATEGORY_FORECAST_BACKTEST_SQL = f"""
WITH {_D},
wmax AS (SELECT max(wk) AS w FROM d),
cats AS (SELECT c FROM last, wmax WHERE first_week < w - 49),
hw AS (SELECT CAST(w - CAST(7 * i AS INTEGER) AS DATE) AS wk FROM wmax, range(0, 8) r(i)),
grid AS (
  SELECT cats.c, hw.wk, coalesce(a.x, 0.0) AS actual, coalesce(nv.x, 0.0) AS naive,
         coalesce(sv.x, 0.0) AS seasonal
  FROM cats CROSS JOIN hw CROSS JOIN wmax
  LEFT JOIN d a ON a.c = cats.c AND a.wk = hw.wk
  LEFT JOIN d nv ON nv.c = cats.c AND nv.wk = wmax.w - 56
  LEFT JOIN d sv ON sv.c = cats.c AND sv.wk = hw.wk - 364)
SELECT c AS product_category_name_english, 'naive' AS model, avg(abs(actual - naive)) AS mae,
       sum(actual) AS actual_total FROM grid GROUP BY c
UNION ALL
SELECT c, 'seasonal_naive', avg(abs(actual - seasonal)), sum(actual) FROM grid GROUP BY c
"""

CATEGORY_LINEAR_TREND_SQL = f"""
WITH {_D},
f AS (SELECT c, regr_slope(x, t) AS slope, regr_intercept(x, t) AS intercept,
             count(*) AS n, min(x) AS lo, max(x) AS hi FROM d GROUP BY c)
SELECT f.c AS product_category_name_english, CAST(f.n AS INTEGER) AS weeks, f.intercept,
       f.slope,
       CASE WHEN f.lo = f.hi THEN NULL
            ELSE 1 - sum(pow(d.x - f.intercept - f.slope * d.t, 2))
                     / sum(pow(d.x - (SELECT avg(x) FROM d d2 WHERE d2.c = f.c), 2)) END AS r2
FROM f JOIN d ON d.c = f.c WHERE f.n >= 2
GROUP BY f.c, f.n, f.intercept, f.slope, f.lo, f.hi
"""


def _croston_sql() -> str:
    return f"""
WITH RECURSIVE p AS (
  SELECT product_id, order_purchase_week_end_sunday AS wk, sum(sales_items) AS x
  FROM ({WEEKLY_SALES_SQL}) w
  WHERE order_purchase_week_end_sunday IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
q AS (
  SELECT product_id, wk, CAST(x AS DOUBLE) AS x,
         CAST((wk - min(wk) OVER (PARTITION BY product_id)) / 7 + 1 AS INTEGER) AS t,
         row_number() OVER (PARTITION BY product_id ORDER BY wk) AS k
  FROM p WHERE x > 0),
r(product_id, k, z, p, s) AS (
  SELECT product_id, k, x, CAST(1.0 AS DOUBLE), t FROM q WHERE k = 1
  UNION ALL
  SELECT q.product_id, q.k, r.z + 0.1 * (q.x - r.z), r.p + 0.1 * ((q.t - r.s) - r.p), q.t
  FROM r JOIN q ON q.product_id = r.product_id AND q.k = r.k + 1)
SELECT r.product_id, m.last_week, r.z AS demand_size, r.p AS interval, r.z / r.p AS forecast
FROM r JOIN (SELECT product_id, max(k) AS kk, max(wk) AS last_week FROM q GROUP BY 1) m
  ON r.product_id = m.product_id AND r.k = m.kk
"""


PRODUCT_CROSTON_FORECAST_SQL = _croston_sql()


def _accuracy_sql() -> str:
    return f"""
WITH RECURSIVE {_D},
cs AS ({CATEGORY_SERIES_SQL}),
wmax AS (SELECT max(wk) AS w FROM d),
lw AS (SELECT cs.product_category_name_english AS c, max(cs.order_purchase_week_end_sunday) AS lw
       FROM cs, wmax WHERE cs.order_purchase_week_end_sunday < wmax.w - 49 GROUP BY 1),
tr AS (SELECT d.* FROM d JOIN lw ON d.c = lw.c WHERE d.wk <= lw.lw),
n AS (SELECT c, max(t) AS n FROM tr GROUP BY c),
ses(c, t, level) AS (
  SELECT c, t, x FROM tr WHERE t = 1
  UNION ALL
  SELECT tr.c, tr.t, 0.3 * tr.x + 0.7 * ses.level FROM ses JOIN tr ON tr.c = ses.c
    AND tr.t = ses.t + 1),
holt(c, t, level, trend) AS (
  SELECT a.c, 1, a.x, b.x - a.x FROM tr a JOIN tr b ON a.c = b.c AND b.t = 2 WHERE a.t = 1
  UNION ALL
  SELECT tr.c, tr.t, 0.3 * tr.x + 0.7 * (holt.level + holt.trend),
         0.1 * ((0.3 * tr.x + 0.7 * (holt.level + holt.trend)) - holt.level) + 0.9 * holt.trend
  FROM holt JOIN tr ON tr.c = holt.c AND tr.t = holt.t + 1),
hw AS (SELECT CAST(w - CAST(7 * i AS INTEGER) AS DATE) AS wk FROM wmax, range(0, 8) r(i)),
grid AS (
  SELECT lw.c, lw.lw, hw.wk, coalesce(a.sales_value, 0.0) AS actual,
         coalesce(nv.sales_value, 0.0) AS naive, coalesce(sv.sales_value, 0.0) AS seasonal
  FROM lw CROSS JOIN hw CROSS JOIN wmax
  LEFT JOIN cs a ON a.product_category_name_english = lw.c
    AND a.order_purchase_week_end_sunday = hw.wk
  LEFT JOIN cs nv ON nv.product_category_name_english = lw.c
    AND nv.order_purchase_week_end_sunday = wmax.w - 56
  LEFT JOIN cs sv ON sv.product_category_name_english = lw.c
    AND sv.order_purchase_week_end_sunday = hw.wk - 364),
scored AS (
  SELECT c, 'naive' AS model, avg(abs(actual - naive)) AS mae, sum(actual) AS actual_total
  FROM grid GROUP BY c
  UNION ALL
  SELECT c, 'seasonal_naive', avg(abs(actual - seasonal)), sum(actual) FROM grid GROUP BY c
  UNION ALL
  SELECT g.c, 'ses', avg(abs(g.actual - s.level)), sum(g.actual)
  FROM grid g JOIN n ON g.c = n.c JOIN ses s ON s.c = g.c AND s.t = n.n GROUP BY g.c
  UNION ALL
  SELECT g.c, 'holt', avg(abs(g.actual - (h.level + ((g.wk - g.lw) / 7.0) * h.trend))),
         sum(g.actual)
  FROM grid g JOIN n ON g.c = n.c JOIN holt h ON h.c = g.c AND h.t = n.n GROUP BY g.c)
SELECT c AS product_category_name_english, model, mae, actual_total,
       mae <= min(mae) OVER (PARTITION BY c) * (1 + 1e-9) + 1e-9 AS best
FROM scored
"""


CATEGORY_FORECAST_ACCURACY_SQL = _accuracy_sql()
