"""Holt's linear-trend forecasting for many series at once.

A series is one row: its keys, the sorted x labels (months, tenure months)
and the sorted values.  The recurrence runs inside ``aggregate`` (a
higher-order SQL function), so each series is processed by the executor
that holds it and only the per-series rows are shuffled, once, by
``groupBy(keys)``.  The collected array per series has one entry per
period (bounded by the calendar span), never one per input row.

Holt's method with smoothing a (level) and c (trend):

    l0 = y0, b0 = y1 - y0 (0 for a single point)
    l_t = a y_t + (1 - a)(l_t-1 + b_t-1)
    b_t = c (l_t - l_t-1) + (1 - c) b_t-1
    fitted_0 = y0, fitted_t = l_t-1 + b_t-1, forecast h = l + h b
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions import round_half_even
from shopsight.operators.profile import lifecycle_curve

HOLDOUT = 6
MIN_POINTS = 10
HORIZON = 6
DEFAULT_ALPHA = 0.5
DEFAULT_BETA = 0.3
GRID_STEPS = 9  # a and c each in 0.1, 0.2, ... 0.9


def series_arrays(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """One row per series: keys, ``xs`` and ``ys`` sorted by x, and ``n``."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).cast("double").alias("y"))))
    return (
        df.groupBy(*keys)
        .agg(pairs.alias("_p"))
        .select(
            *keys,
            F.transform("_p", lambda p: p["x"]).alias("xs"),
            F.transform("_p", lambda p: p["y"]).alias("ys"),
            F.size("_p").alias("n"),
        )
    )


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def holt_state(ys: Column, alpha, beta) -> Column:
    """Final struct(l, b, fits) of Holt's recurrence over ``ys``."""
    a, c = _lit(alpha), _lit(beta)
    y0 = F.element_at(ys, 1)
    b0 = F.coalesce(F.try_element_at(ys, F.lit(2)) - y0, F.lit(0.0))
    init = F.named_struct(F.lit("l"), y0, F.lit("b"), b0, F.lit("fits"), F.array(y0))

    def step(s, y):
        level = a * y + (F.lit(1.0) - a) * (s["l"] + s["b"])
        trend = c * (level - s["l"]) + (F.lit(1.0) - c) * s["b"]
        return F.named_struct(
            F.lit("l"), level, F.lit("b"), trend, F.lit("fits"), F.concat(s["fits"], F.array(s["l"] + s["b"]))
        )

    rest = F.slice(ys, 2, F.greatest(F.size(ys) - 1, F.lit(1)))
    rest = F.when(F.size(ys) > 1, rest).otherwise(F.array().cast("array<double>"))
    return F.aggregate(rest, init, step)


def forecast_values(state: Column, horizon: int = HORIZON) -> Column:
    """array of l + h b for h = 1..horizon."""
    return F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: state["l"] + h.cast("double") * state["b"])


def split_holdout(series: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """Add ``train`` (all but the last ``holdout`` values) and ``test`` (the last ones)."""
    return series.withColumns(
        {
            "train": F.slice("ys", 1, F.greatest(F.col("n") - holdout, F.lit(1))),
            "test": F.slice("ys", F.greatest(F.col("n") - holdout + 1, F.lit(1)), holdout),
        }
    )


def rmse(actual: Column, predicted: Column) -> Column:
    sq = F.zip_with(actual, predicted, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v) / F.size(actual))


def mape(actual: Column, predicted: Column) -> Column:
    """Mean of 100 |a - f| / |a| over non-zero actuals; null when all are 0."""
    terms = F.filter(
        F.zip_with(actual, predicted, lambda x, y: F.when(x != 0, 100.0 * F.abs(x - y) / F.abs(x))),
        lambda v: v.isNotNull(),
    )
    return F.when(F.size(terms) > 0, F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v) / F.size(terms))


def pop_std(values: Column) -> Column:
    n = F.size(values)
    mean = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / n
    var = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean)) / n
    return F.sqrt(var)


def holt_points(series: DataFrame, keys: Sequence[str], alpha=DEFAULT_ALPHA, beta=DEFAULT_BETA, horizon=HORIZON) -> DataFrame:
    """Fitted values for t < n and forecasts for t = n .. n + horizon - 1 (unrounded)."""
    st = series.withColumn("_s", holt_state(F.col("ys"), alpha, beta))
    fitted = st.select(*keys, F.posexplode(F.col("_s")["fits"]).alias("t", "value")).withColumn(
        "kind", F.lit("fitted")
    )
    fc = st.select(*keys, "n", F.posexplode(forecast_values(F.col("_s"), horizon)).alias("h", "value")).select(
        *keys, (F.col("n") + F.col("h")).alias("t"), "value", F.lit("forecast").alias("kind")
    )
    return fitted.unionByName(fc).select(*keys, F.col("t").cast("int"), "kind", "value")


def grid_search(series: DataFrame, keys: Sequence[str], min_points: int = MIN_POINTS, holdout: int = HOLDOUT) -> DataFrame:
    """Best (alpha, beta) per series by holdout RMSE over the 9 x 9 grid.

    Only series with at least ``min_points`` values take part.  Ties go to
    the lower alpha, then the lower beta; if no RMSE is finite the defaults
    (0.5, 0.3) are returned with a null RMSE.
    """
    eligible = split_holdout(series.filter(F.col("n") >= min_points), holdout)
    steps = F.sequence(F.lit(1), F.lit(GRID_STEPS))
    grid = (
        eligible.select(*keys, "train", "test", F.explode(steps).alias("_ai"))
        .select("*", F.explode(steps).alias("_ci"))
        .withColumns({"alpha": F.col("_ai") / 10.0, "beta": F.col("_ci") / 10.0})
    )
    scored = grid.withColumn(
        "rmse", rmse(F.col("test"), forecast_values(holt_state(F.col("train"), F.col("alpha"), F.col("beta")), holdout))
    )
    finite = F.col("rmse").isNotNull() & ~F.isnan("rmse") & (F.abs("rmse") != float("inf"))
    best = scored.groupBy(*keys).agg(
        F.min(F.when(finite, F.struct("rmse", "alpha", "beta"))).alias("_best")
    )
    return best.select(
        *keys,
        F.coalesce(F.col("_best.alpha"), F.lit(DEFAULT_ALPHA)).alias("alpha"),
        F.coalesce(F.col("_best.beta"), F.lit(DEFAULT_BETA)).alias("beta"),
        F.col("_best.rmse").alias("rmse"),
    )


def naive_forecast(series: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """Repeat the last observed value for steps 1..horizon."""
    return series.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        F.element_at("ys", -1).alias("value"),
    ).select(*keys, F.col("step").cast("int"), "value")


def forecast_errors(series: DataFrame, keys: Sequence[str], alpha=DEFAULT_ALPHA, beta=DEFAULT_BETA,
                    min_points: int = MIN_POINTS, holdout: int = HOLDOUT) -> DataFrame:
    """Holdout MAPE and RMSE (2 places) of Holt with fixed parameters."""
    s = split_holdout(series.filter(F.col("n") >= min_points), holdout)
    pred = forecast_values(holt_state(F.col("train"), alpha, beta), holdout)
    return s.select(
        *keys,
        round_half_even(mape(F.col("test"), pred), 2).alias("mape"),
        round_half_even(rmse(F.col("test"), pred), 2).alias("rmse"),
    )


def backtest(series: DataFrame, keys: Sequence[str], min_points: int = MIN_POINTS, holdout: int = HOLDOUT) -> DataFrame:
    """Naive and tuned Holt on each series' holdout; flags the best model per series.

    Best = lowest (rounded) RMSE among models with a MAPE; models without a
    MAPE rank last; ties go to the first listed (naive).
    """
    params = grid_search(series, keys, min_points, holdout)
    s = split_holdout(series.filter(F.col("n") >= min_points), holdout).join(params.drop("rmse"), list(keys))
    naive_pred = F.array_repeat(F.element_at("train", -1), holdout)
    holt_pred = forecast_values(holt_state(F.col("train"), F.col("alpha"), F.col("beta")), holdout)
    models = s.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("naive").alias("model"), F.lit(0).alias("ord"),
                         round_half_even(mape(F.col("test"), naive_pred), 2).alias("mape"),
                         round_half_even(rmse(F.col("test"), naive_pred), 2).alias("rmse")),
                F.struct(F.lit("holt").alias("model"), F.lit(1).alias("ord"),
                         round_half_even(mape(F.col("test"), holt_pred), 2).alias("mape"),
                         round_half_even(rmse(F.col("test"), holt_pred), 2).alias("rmse")),
            )
        ),
    )
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("mape").isNull(), F.asc_nulls_last("rmse"), "ord")
    return models.withColumn("best", F.row_number().over(w) == 1).select(*keys, "model", "mape", "rmse", "best")


def tuned_forecast(series: DataFrame, keys: Sequence[str], horizon: int = HORIZON, min_points: int = MIN_POINTS,
                   holdout: int = HOLDOUT) -> DataFrame:
    """Refit Holt on every point with tuned parameters; band from holdout residuals.

    Parameters come from ``grid_search`` for series with at least
    ``min_points`` values, else the defaults.  The band is 1.96 times the
    population deviation of the tuned backtest's holdout residuals (null
    for short series).  Adds ``alpha``, ``beta``, ``h``, ``forecast`` and ``band``.
    """
    params = grid_search(series, keys, min_points, holdout).drop("rmse")
    s = split_holdout(series, holdout).join(params, list(keys), "left").withColumns(
        {
            "alpha": F.coalesce("alpha", F.lit(DEFAULT_ALPHA)),
            "beta": F.coalesce("beta", F.lit(DEFAULT_BETA)),
        }
    )
    test_pred = forecast_values(holt_state(F.col("train"), F.col("alpha"), F.col("beta")), holdout)
    residuals = F.zip_with(F.col("test"), test_pred, lambda a, f: a - f)
    band = F.when(F.col("n") >= min_points, 1.96 * pop_std(residuals))
    full = forecast_values(holt_state(F.col("ys"), F.col("alpha"), F.col("beta")), horizon)
    return s.select(
        *keys, "xs", "n", "alpha", "beta", band.alias("band"), F.posexplode(full).alias("h0", "forecast")
    ).withColumn("h", F.col("h0") + 1).drop("h0")


def segment_trend(df: DataFrame, segment_col: str, alpha: float, beta: float, min_points: int = 4) -> DataFrame:
    """Per segment: last lifecycle-curve value, one-step Holt projection and its direction."""
    curve = lifecycle_curve(df, keys=[segment_col])
    series = series_arrays(curve, [segment_col], "TenureMonth", "AvgMonetary").filter(F.col("n") >= min_points)
    st = series.withColumn("_s", holt_state(F.col("ys"), alpha, beta))
    proj = F.col("_s")["l"] + F.col("_s")["b"]
    cur = F.element_at("ys", -1)
    return st.select(
        F.col(segment_col).alias("SegmentName"),
        round_half_even(cur, 2).alias("current_avg_monetary"),
        round_half_even(proj, 2).alias("next_month_projection"),
        F.when(proj > cur, "up").otherwise("down").alias("trend"),
    )


DAMPING = (0.80, 0.85, 0.90, 0.95)


def damped_state(ys: Column, a: Column, c: Column, p: Column) -> Column:
    """Level, trend and sum of squared one-step errors of a damped trend after the last value of ``ys``."""
    y0 = F.element_at(ys, 1)
    init = F.named_struct(F.lit("l"), y0, F.lit("b"), F.coalesce(F.try_element_at(ys, F.lit(2)) - y0, F.lit(0.0)), F.lit("sse"), F.lit(0.0))

    def step(s, y):
        expected = s["l"] + p * s["b"]
        level = a * y + (1.0 - a) * expected
        trend = c * (level - s["l"]) + (1.0 - c) * p * s["b"]
        return F.named_struct(F.lit("l"), level, F.lit("b"), trend, F.lit("sse"), s["sse"] + (y - expected) * (y - expected))

    return F.aggregate(F.slice(ys, F.lit(2), F.size(ys)), init, step)


def damped_values(state: Column, p: Column, horizon: int = HORIZON) -> Column:
    """array of l + (p + p^2 + ... + p^h) b for h = 1..horizon."""
    weight = lambda h: F.aggregate(F.sequence(F.lit(1), h), F.lit(0.0), lambda total, i: total + F.pow(p, i))
    return F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: state["l"] + weight(h) * state["b"])


def tune_damped(series: DataFrame, keys: Sequence[str], values: str) -> DataFrame:
    """Per series, the alpha, beta and phi with the least squared one-step error; ties go to the lower ones in that order."""
    steps = F.sequence(F.lit(1), F.lit(GRID_STEPS))
    grid = series.select(*keys, values, F.explode(steps).alias("_a")).select("*", F.explode(steps).alias("_c"))
    grid = grid.select(*keys, values, (F.col("_a") / 10.0).alias("alpha"), (F.col("_c") / 10.0).alias("beta"), F.explode(F.array(*map(F.lit, DAMPING))).alias("phi"))
    error = damped_state(F.col(values), F.col("alpha"), F.col("beta"), F.col("phi"))["sse"]
    best = grid.groupBy(*keys).agg(F.min(F.struct(error.alias("sse"), "alpha", "beta", "phi")).alias("_best"))
    return best.select(*keys, "_best.alpha", "_best.beta", "_best.phi")


def damped_forecast(series: DataFrame, keys: Sequence[str], min_points: int = MIN_POINTS, holdout: int = HOLDOUT) -> DataFrame:
    """Forecasts of a tuned damped trend for steps 1..6, with the errors of one tuned without the last values."""
    keys = list(keys)
    a, c, p = F.col("alpha"), F.col("beta"), F.col("phi")
    held = split_holdout(series.filter(F.col("n") >= min_points), holdout)
    tried = held.join(tune_damped(held, keys, "train"), keys)
    expected = damped_values(damped_state(F.col("train"), a, c, p), p, holdout)
    errors = tried.select(
        *keys,
        round_half_even(mape(F.col("test"), expected), 2).alias("mape"),
        round_half_even(rmse(F.col("test"), expected), 2).alias("rmse"),
    )
    fitted = series.join(tune_damped(series, keys, "ys"), keys).select(*keys, "alpha", "beta", "phi", damped_state(F.col("ys"), a, c, p).alias("_s"))
    steps = fitted.select(*keys, "alpha", "beta", "phi", F.posexplode(damped_values(F.col("_s"), p)).alias("_h", "value"))
    return steps.join(errors, keys, "left").select(*keys, (F.col("_h") + 1).cast("int").alias("step"), "value", "alpha", "beta", "phi", "mape", "rmse")
