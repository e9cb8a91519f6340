"""Forecasting: keyed Holt operators against a plain-Python recurrence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shopsight.operators import forecast
from shopsight.plans import forecasting as plan


def holt(ys, a, c):
    level, trend = ys[0], (ys[1] - ys[0]) if len(ys) > 1 else 0.0
    fits = [ys[0]]
    for y in ys[1:]:
        fits.append(level + trend)
        new_level = a * y + (1 - a) * (level + trend)
        trend = c * (new_level - level) + (1 - c) * trend
        level = new_level
    return level, trend, fits


def rmse(actual, pred):
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(actual, pred)) / len(actual))


def _series(spark, values):
    rows = [("k", i, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "country string, t int, y double")
    return forecast.series_arrays(df, ["country"], "t", "y")


def test_hand_case(spark):
    pts = forecast.holt_points(_series(spark, [10, 12, 15]), ["country"], 0.5, 0.5).orderBy("t").collect()
    assert [r.value for r in pts] == [10.0, 12.0, 14.0, 16.75, 19.0, 21.25, 23.5, 25.75, 28.0]
    assert [r.kind for r in pts][:4] == ["fitted", "fitted", "fitted", "forecast"]


def test_single_point_series(spark):
    pts = forecast.holt_points(_series(spark, [7]), ["country"]).orderBy("t").collect()
    assert [r.value for r in pts] == [7.0] * 7


def test_errors_hand_case(spark):
    got = spark.range(1).select(
        forecast.mape(F.array(F.lit(0.0), F.lit(10.0)), F.array(F.lit(3.0), F.lit(14.0))).alias("m"),
        forecast.rmse(F.array(F.lit(0.0), F.lit(10.0)), F.array(F.lit(3.0), F.lit(14.0))).alias("r"),
    ).first()
    assert got.m == pytest.approx(40.0) and round(got.r, 2) == 3.54


def test_grid_search_matches_brute_force(spark, sf001):
    series = plan.country_series(spark, sf001).collect()
    best = {r.country: r for r in plan.holt_grid_search_query(spark, sf001).collect()}
    checked = 0
    for s in series:
        ys = list(s.ys)
        if len(ys) < 10:
            assert s.country not in best
            continue
        train, test = ys[:-6], ys[-6:]
        cands = []
        for i in range(1, 10):
            for j in range(1, 10):
                level, trend, _ = holt(train, i / 10, j / 10)
                cands.append((rmse(test, [level + h * trend for h in range(1, 7)]), i / 10, j / 10))
        r, a, c = min(cands)
        assert (best[s.country].alpha, best[s.country].beta) == (a, c)
        assert best[s.country].rmse == pytest.approx(r, rel=1e-9)
        checked += 1
    assert checked > 0


def test_country_forecast_band(spark, sf001):
    rows = plan.country_revenue_forecast_query(spark, sf001).collect()
    series = {s.country: s for s in plan.country_series(spark, sf001).collect()}
    by_country = {}
    for r in rows:
        by_country.setdefault(r.country, []).append(r)
    for country, fc in by_country.items():
        assert len(fc) == 6
        ys = list(series[country].ys)
        level, trend, _ = holt(ys, fc[0].alpha, fc[0].beta)
        fc.sort(key=lambda r: r.month)
        assert fc[0].forecast == pytest.approx(round(level + trend, 2), abs=0.011)
        if len(ys) < 10:
            assert fc[0].lower is None


def test_backtest_names_one_best(spark, sf001):
    rows = plan.forecast_backtest_query(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault(r.country, []).append(r)
    assert per and all(sum(r.best for r in v) == 1 and len(v) == 2 for v in per.values())


def test_lifecycle_forecast(spark, sf001):
    rows = plan.lifecycle_forecasting_query(spark, sf001).orderBy("TenureMonth").collect()
    assert len(rows) == 6
    assert all(r.lower_ci <= r.predicted_avg_monetary <= r.upper_ci for r in rows)
    timeline = plan.forecast_timeline_query(spark, sf001).collect()
    assert [r.TenureMonth for r in timeline] == sorted(r.TenureMonth for r in timeline)
    joined = [r for r in timeline if r.actual is not None and r.forecast is not None]
    assert len(joined) == 1


def test_short_lifecycle_series_fails(spark, sf0001, tmp_path):
    snapshot = spark.read.parquet(f"{sf0001}/customer_snapshot.parquet")
    snapshot.where("Tenure in (1, 2)").write.parquet(f"{tmp_path}/customer_snapshot.parquet")
    for name in ("city_tiers", "customer_cities"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(plan.SeriesTooShortError):
        plan.lifecycle_forecasting_query(spark, str(tmp_path)).collect()
