"""The damped trend against a plain loop."""

from __future__ import annotations

import itertools

import pytest

from shopsight.operators import forecast


def plain(ys, a, c, p, steps):
    level, trend, error = ys[0], ys[1] - ys[0] if len(ys) > 1 else 0.0, 0.0
    for y in ys[1:]:
        expected = level + p * trend
        before, level = level, a * y + (1 - a) * expected
        trend, error = c * (level - before) + (1 - c) * p * trend, error + (y - expected) ** 2
    return error, [level + sum(p**i for i in range(1, h + 1)) * trend for h in range(1, steps + 1)]


def test_damped_forecast_matches_plain_loop(spark):
    series = {"a": [10.0, 12.0, 15.0], "b": [5.0], "c": [float(3 * i + (i % 3) * 7) for i in range(14)]}
    rows = spark.createDataFrame([(k, ys, len(ys)) for k, ys in series.items()], "country string, ys array<double>, n int")
    got = {(r.country, r.step): r for r in forecast.damped_forecast(rows, ["country"]).collect()}
    assert len(got) == 18
    grid = list(itertools.product([i / 10 for i in range(1, 10)], [i / 10 for i in range(1, 10)], forecast.DAMPING))
    for country, ys in series.items():
        best = min(grid, key=lambda g: (plain(ys, *g, 6)[0], *g))
        row = got[country, 1]
        assert plain(ys, row.alpha, row.beta, row.phi, 6)[0] == pytest.approx(plain(ys, *best, 6)[0])
        assert [got[country, h].value for h in range(1, 7)] == pytest.approx(plain(ys, row.alpha, row.beta, row.phi, 6)[1])
        assert (row.rmse is None) == (len(ys) < 10)
    assert plain(series["a"], 0.5, 0.5, 0.8, 1)[1] == pytest.approx([15.536])
