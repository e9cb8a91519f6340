"""Forecasting jobs: monthly revenue per country and the lifecycle spend curve.

Country series come from the clean transaction lines (monthly revenue per
non-null country, gaps between months ignored).  The lifecycle series is
the mean spend by whole tenure month of the prepared snapshot.  Both run
through the same keyed Holt operators; the lifecycle curve is simply a
table with one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions import attach_scalars, round_half_even
from shopsight.operators import forecast, profile
from shopsight.plans import snapshot as snap
from shopsight.plans import transactions as tx
from shopsight.sources.tables import write_small_json

COUNTRY = ["country"]
ONE_SERIES = ["series"]


def country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country: its months and monthly revenue (as doubles), in order."""
    monthly = (
        tx.clean_lines(spark, data_dir)
        .filter(F.col("Country").isNotNull())
        .groupBy(F.col("Country").alias("country"), F.col("InvoiceMonth").alias("month"))
        .agg(F.sum("Revenue").cast("double").alias("y"))
    )
    # One row per country, read by both the grid search and the refit.
    return forecast.series_arrays(monthly, COUNTRY, "month", "y").cache()


def holt_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.holt_points(country_series(spark, data_dir), COUNTRY)


def holt_grid_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.grid_search(country_series(spark, data_dir), COUNTRY)


def naive_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.naive_forecast(country_series(spark, data_dir), COUNTRY)


def damped_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned damped-trend forecast of every country's monthly revenue."""
    return forecast.damped_forecast(country_series(spark, data_dir), COUNTRY)


def forecast_errors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_errors(country_series(spark, data_dir), COUNTRY)


def forecast_backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.backtest(country_series(spark, data_dir), COUNTRY)


def country_revenue_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = forecast.tuned_forecast(country_series(spark, data_dir), COUNTRY)
    return fc.select(
        "country",
        F.add_months(F.element_at("xs", -1), F.col("h").cast("int")).alias("month"),
        round_half_even("forecast", 2).alias("forecast"),
        round_half_even(F.col("forecast") - F.col("band"), 2).alias("lower"),
        round_half_even(F.col("forecast") + F.col("band"), 2).alias("upper"),
        "alpha",
        "beta",
    )


# --- lifecycle curve ---------------------------------------------------------


class SeriesTooShortError(ValueError):
    """Raised when a series has fewer points than the backtest needs."""


def lifecycle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    curve = profile.lifecycle_curve(snap.prepared_table(spark, data_dir))
    return forecast.series_arrays(curve.withColumn("series", F.lit("lifecycle")), ONE_SERIES, "TenureMonth", "AvgMonetary")


def _checked_lifecycle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    series = lifecycle_series(spark, data_dir).cache()
    row = series.select("n").first()
    n = row["n"] if row else 0
    if n < forecast.MIN_POINTS:
        raise SeriesTooShortError(
            f"the lifecycle curve has {n} points; at least {forecast.MIN_POINTS} are needed"
        )
    return series


def lifecycle_forecasting_query(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = forecast.tuned_forecast(_checked_lifecycle_series(spark, data_dir), ONE_SERIES)
    return fc.select(
        (F.element_at("xs", -1) + F.col("h")).cast("int").alias("TenureMonth"),
        round_half_even("forecast", 2).alias("predicted_avg_monetary"),
        round_half_even(F.col("forecast") - F.col("band"), 2).alias("lower_ci"),
        round_half_even(F.col("forecast") + F.col("band"), 2).alias("upper_ci"),
        "alpha",
        "beta",
    )


def lifecycle_parameters(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """The tuned (alpha, beta) of the lifecycle curve (two numbers)."""
    best = forecast.grid_search(_checked_lifecycle_series(spark, data_dir), ONE_SERIES).first()
    return float(best["alpha"]), float(best["beta"])


def forecast_timeline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    curve = profile.lifecycle_curve(snap.prepared_table(spark, data_dir))
    last = curve.agg(F.max("TenureMonth").alias("_last"))
    history = attach_scalars(curve, last).select(
        F.col("TenureMonth").cast("int").alias("TenureMonth"),
        round_half_even("AvgMonetary", 2).alias("actual"),
        F.when(F.col("TenureMonth") == F.col("_last"), round_half_even("AvgMonetary", 2)).alias("forecast"),
    )
    future = lifecycle_forecasting_query(spark, data_dir).select(
        "TenureMonth", F.lit(None).cast("double").alias("actual"), F.col("predicted_avg_monetary").alias("forecast")
    )
    return history.unionByName(future).orderBy("TenureMonth")


def run_forecast_stage(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the lifecycle report: curve, backtest of naive and tuned Holt, forecast."""
    out = out_dir.rstrip("/")
    series = _checked_lifecycle_series(spark, data_dir)
    curve = [r.asDict() for r in profile.lifecycle_curve(snap.prepared_table(spark, data_dir)).collect()]
    tests = [r.asDict() for r in forecast.backtest(series, ONE_SERIES).collect()]
    fc = [r.asDict() for r in lifecycle_forecasting_query(spark, data_dir).collect()]
    from shopsight.plans import segmentation

    alpha, beta = lifecycle_parameters(spark, data_dir)
    prepared = snap.prepared_table(spark, data_dir)
    named = prepared.join(segmentation.named_segments(spark, data_dir, prepared), "CustomerID")
    trend = forecast.segment_trend(named, "SegmentName", alpha, beta)
    report = {"curve": curve, "backtest": tests, "forecast": fc,
              "segment_trend": [r.asDict() for r in trend.collect()]}
    write_small_json(spark, f"{out}/lifecycle_forecast.json", report)
    return report


# --- The same results in plain SQL over the raw tables ------------------------

NAIVE_FORECAST_SQL = tx.CLEAN_LINES_SQL + """
, monthly AS (
    SELECT Country AS country, InvoiceMonth AS month, CAST(sum(Revenue) AS DOUBLE) AS y
    FROM clean WHERE Country IS NOT NULL GROUP BY 1, 2
),
last AS (SELECT country, arg_max(y, month) AS value FROM monthly GROUP BY country)
SELECT country, CAST(step AS INTEGER) AS step, value FROM last CROSS JOIN range(1, 7) AS s(step)
"""

_RECURSIVE_CLEAN = tx.CLEAN_LINES_SQL.replace("WITH coerced AS", "WITH RECURSIVE coerced AS", 1)

_COUNTRY_SERIES_CTE = """
, monthly AS (
    SELECT Country AS country, InvoiceMonth AS month, CAST(sum(Revenue) AS DOUBLE) AS y
    FROM clean WHERE Country IS NOT NULL GROUP BY 1, 2
),
series AS (
    SELECT country, month, y, CAST(row_number() OVER (PARTITION BY country ORDER BY month) - 1 AS INTEGER) AS t,
           count(*) OVER (PARTITION BY country) AS n,
           lead(y) OVER (PARTITION BY country ORDER BY month) AS y_next
    FROM monthly
)
"""


def _holt_recursion(params: str, upto: str, prefix: str = "", series: str = "series") -> str:
    """Recursive Holt states per (country, alpha, beta) over t = 0 .. ``upto``."""
    return f"""
, {prefix}params AS ({params}),
{prefix}rec AS (
    SELECT s.country, p.a, p.c, s.t, s.y AS l, coalesce(s.y_next - s.y, 0.0) AS b, s.y AS fit
    FROM {series} s JOIN {prefix}params p ON p.country = s.country WHERE s.t = 0
    UNION ALL
    SELECT r.country, r.a, r.c, s.t,
           r.a * s.y + (1.0 - r.a) * (r.l + r.b),
           r.c * ((r.a * s.y + (1.0 - r.a) * (r.l + r.b)) - r.l) + (1.0 - r.c) * r.b,
           r.l + r.b
    FROM {prefix}rec r JOIN {series} s ON s.country = r.country AND s.t = r.t + 1
    WHERE s.t <= {upto}
)
"""


HOLT_FORECAST_SQL = _RECURSIVE_CLEAN + _COUNTRY_SERIES_CTE + _holt_recursion(
    "SELECT DISTINCT country, 0.5::DOUBLE AS a, 0.3::DOUBLE AS c FROM series", "s.n - 1"
) + """
, last AS (SELECT r.* FROM rec r JOIN series s ON s.country = r.country AND s.t = r.t WHERE r.t = s.n - 1)
SELECT country, t, 'fitted' AS kind, fit AS value FROM rec
UNION ALL
SELECT l.country, CAST(l.t + h AS INTEGER), 'forecast', l.l + CAST(h AS DOUBLE) * l.b
FROM last l CROSS JOIN range(1, 7) r(h)
"""

_TRAIN_END = "s.n - 7"

HOLT_GRID_SEARCH_SQL = _RECURSIVE_CLEAN + _COUNTRY_SERIES_CTE + _holt_recursion(
    "SELECT DISTINCT s.country, CAST(i AS DOUBLE) / 10.0 AS a, CAST(j AS DOUBLE) / 10.0 AS c "
    "FROM series s CROSS JOIN range(1, 10) x(i) CROSS JOIN range(1, 10) y(j) WHERE s.n >= 10",
    _TRAIN_END,
) + """
, fitted_end AS (SELECT r.* FROM rec r JOIN series s ON s.country = r.country AND r.t = s.n - 7),
errors AS (
    SELECT f.country, f.a, f.c,
           sqrt(avg((s.y - (f.l + CAST(s.t - f.t AS DOUBLE) * f.b)) * (s.y - (f.l + CAST(s.t - f.t AS DOUBLE) * f.b))))
               AS rmse
    FROM fitted_end f JOIN series s ON s.country = f.country AND s.t > f.t
    GROUP BY f.country, f.a, f.c
),
best AS (
    SELECT country, a, c, rmse, row_number() OVER (PARTITION BY country ORDER BY rmse, a, c) AS r
    FROM errors WHERE isfinite(rmse)
)
SELECT d.country, coalesce(b.a, 0.5) AS alpha, coalesce(b.c, 0.3) AS beta, b.rmse
FROM (SELECT DISTINCT country FROM series WHERE n >= 10) d LEFT JOIN best b ON b.country = d.country AND b.r = 1
"""

FORECAST_ERRORS_SQL = _RECURSIVE_CLEAN + _COUNTRY_SERIES_CTE + _holt_recursion(
    "SELECT DISTINCT country, 0.5::DOUBLE AS a, 0.3::DOUBLE AS c FROM series WHERE n >= 10", _TRAIN_END
) + """
, fitted_end AS (SELECT r.* FROM rec r JOIN series s ON s.country = r.country AND r.t = s.n - 7),
pairs AS (
    SELECT f.country, s.y AS actual, f.l + CAST(s.t - f.t AS DOUBLE) * f.b AS pred
    FROM fitted_end f JOIN series s ON s.country = f.country AND s.t > f.t
)
SELECT country,
       round_even(avg(CASE WHEN actual <> 0 THEN 100.0 * abs(actual - pred) / abs(actual) END), 2) AS mape,
       round_even(sqrt(avg((actual - pred) * (actual - pred))), 2) AS rmse
FROM pairs GROUP BY country
"""


_GRID_CTES = _holt_recursion(
    "SELECT DISTINCT s.country, CAST(i AS DOUBLE) / 10.0 AS a, CAST(j AS DOUBLE) / 10.0 AS c "
    "FROM series s CROSS JOIN range(1, 10) x(i) CROSS JOIN range(1, 10) y(j) WHERE s.n >= 10",
    _TRAIN_END,
    "g_",
) + """
, g_end AS (SELECT r.* FROM g_rec r JOIN series s ON s.country = r.country AND r.t = s.n - 7),
g_errors AS (
    SELECT f.country, f.a, f.c,
           sqrt(avg((s.y - (f.l + CAST(s.t - f.t AS DOUBLE) * f.b)) * (s.y - (f.l + CAST(s.t - f.t AS DOUBLE) * f.b))))
               AS rmse
    FROM g_end f JOIN series s ON s.country = f.country AND s.t > f.t
    GROUP BY f.country, f.a, f.c
),
g_best AS (
    SELECT country, a, c FROM (
        SELECT country, a, c, row_number() OVER (PARTITION BY country ORDER BY rmse, a, c) AS r
        FROM g_errors WHERE isfinite(rmse)) WHERE r = 1
),
tuned AS (
    SELECT d.country, coalesce(b.a, 0.5) AS a, coalesce(b.c, 0.3) AS c
    FROM (SELECT DISTINCT country FROM series) d LEFT JOIN g_best b ON b.country = d.country
)
"""

# Holdout predictions of tuned Holt fitted on the training points (series with 10+ points).
_TUNED_BACKTEST_CTES = _holt_recursion(
    "SELECT t.* FROM tuned t WHERE t.country IN (SELECT country FROM series WHERE n >= 10)", _TRAIN_END, "b_"
) + """
, b_end AS (SELECT r.* FROM b_rec r JOIN series s ON s.country = r.country AND r.t = s.n - 7),
holdout AS (
    SELECT f.country, s.y AS actual, f.l + CAST(s.t - f.t AS DOUBLE) * f.b AS holt_pred,
           (SELECT x.y FROM series x WHERE x.country = f.country AND x.t = f.t) AS naive_pred
    FROM b_end f JOIN series s ON s.country = f.country AND s.t > f.t
)
"""

FORECAST_BACKTEST_SQL = _RECURSIVE_CLEAN + _COUNTRY_SERIES_CTE + _GRID_CTES + _TUNED_BACKTEST_CTES + """
, scored AS (
    SELECT country, 'naive' AS model, 0 AS ord,
           round_even(avg(CASE WHEN actual <> 0 THEN 100.0 * abs(actual - naive_pred) / abs(actual) END), 2) AS mape,
           round_even(sqrt(avg((actual - naive_pred) * (actual - naive_pred))), 2) AS rmse
    FROM holdout GROUP BY country
    UNION ALL
    SELECT country, 'holt', 1,
           round_even(avg(CASE WHEN actual <> 0 THEN 100.0 * abs(actual - holt_pred) / abs(actual) END), 2),
           round_even(sqrt(avg((actual - holt_pred) * (actual - holt_pred))), 2)
    FROM holdout GROUP BY country
)
SELECT country, model, mape, rmse,
       row_number() OVER (PARTITION BY country ORDER BY mape IS NULL, rmse NULLS LAST, ord) = 1 AS best
FROM scored
"""

COUNTRY_REVENUE_FORECAST_SQL = _RECURSIVE_CLEAN + _COUNTRY_SERIES_CTE + _GRID_CTES + _TUNED_BACKTEST_CTES + (
    _holt_recursion("SELECT * FROM tuned", "s.n - 1", "f_")
) + """
, bands AS (SELECT country, 1.96 * stddev_pop(actual - holt_pred) AS band FROM holdout GROUP BY country),
last AS (
    SELECT r.*, s.month FROM f_rec r JOIN series s ON s.country = r.country AND s.t = r.t WHERE r.t = s.n - 1
)
SELECT l.country, CAST(l.month + to_months(CAST(h AS INTEGER)) AS DATE) AS month,
       round_even(l.l + CAST(h AS DOUBLE) * l.b, 2) AS forecast,
       round_even(l.l + CAST(h AS DOUBLE) * l.b - b.band, 2) AS lower,
       round_even(l.l + CAST(h AS DOUBLE) * l.b + b.band, 2) AS upper,
       l.a AS alpha, l.c AS beta
FROM last l CROSS JOIN range(1, 7) r(h) LEFT JOIN bands b ON b.country = l.country
"""

_LIFECYCLE_SERIES_CTE = """
, curve AS (
    SELECT CAST(round_even(Tenure, 0) AS INTEGER) AS TenureMonth, avg(Monetary) AS y
    FROM prepared WHERE Tenure IS NOT NULL GROUP BY 1 HAVING count(*) >= 3
),
series AS (
    SELECT 'lifecycle' AS country, TenureMonth AS month, y,
           CAST(row_number() OVER (ORDER BY TenureMonth) - 1 AS INTEGER) AS t,
           count(*) OVER () AS n, lead(y) OVER (ORDER BY TenureMonth) AS y_next
    FROM curve
)
"""

_LIFECYCLE_FORECAST_CTES = (
    snap.PREPARED_SNAPSHOT_CTES.replace("WITH loaded AS", "WITH RECURSIVE loaded AS", 1)
    + _LIFECYCLE_SERIES_CTE
    + _GRID_CTES
    + _TUNED_BACKTEST_CTES
    + _holt_recursion("SELECT * FROM tuned", "s.n - 1", "f_")
    + """
, bands AS (SELECT country, 1.96 * stddev_pop(actual - holt_pred) AS band FROM holdout GROUP BY country),
last AS (
    SELECT r.*, s.month FROM f_rec r JOIN series s ON s.country = r.country AND s.t = r.t WHERE r.t = s.n - 1
),
lifecycle_fc AS (
    SELECT CAST(l.month + h AS INTEGER) AS TenureMonth,
           round_even(l.l + CAST(h AS DOUBLE) * l.b, 2) AS predicted_avg_monetary,
           round_even(l.l + CAST(h AS DOUBLE) * l.b - b.band, 2) AS lower_ci,
           round_even(l.l + CAST(h AS DOUBLE) * l.b + b.band, 2) AS upper_ci,
           l.a AS alpha, l.c AS beta
    FROM last l CROSS JOIN range(1, 7) r(h) LEFT JOIN bands b ON b.country = l.country
)
"""
)

LIFECYCLE_FORECASTING_SQL = _LIFECYCLE_FORECAST_CTES + "SELECT * FROM lifecycle_fc"

FORECAST_TIMELINE_SQL = _LIFECYCLE_FORECAST_CTES + """
SELECT TenureMonth, round_even(y, 2) AS actual,
       CASE WHEN TenureMonth = (SELECT max(TenureMonth) FROM curve) THEN round_even(y, 2) END AS forecast
FROM curve
UNION ALL
SELECT TenureMonth, NULL::DOUBLE, predicted_avg_monetary FROM lifecycle_fc
ORDER BY TenureMonth
"""
