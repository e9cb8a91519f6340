"""More SQL cross-checks: sampling, split, weights, naive forecast, month-over-month."""

from __future__ import annotations

import pytest

from shopsight.plans import churn, forecasting, snapshot, transactions
from tests.oracle import assert_same_rows

CASES = [
    ("sample_rows", snapshot.sample_rows_query, snapshot.SAMPLE_ROWS_SQL),
    ("stratified_split", churn.stratified_split_query, churn.STRATIFIED_SPLIT_SQL),
    ("class_weights", churn.class_weights_query, churn.CLASS_WEIGHTS_SQL),
    ("naive_forecast", forecasting.naive_forecast_query, forecasting.NAIVE_FORECAST_SQL),
    ("holt_forecast", forecasting.holt_forecast_query, forecasting.HOLT_FORECAST_SQL),
    ("holt_grid_search", forecasting.holt_grid_search_query, forecasting.HOLT_GRID_SEARCH_SQL),
    ("forecast_errors", forecasting.forecast_errors_query, forecasting.FORECAST_ERRORS_SQL),
    ("forecast_backtest", forecasting.forecast_backtest_query, forecasting.FORECAST_BACKTEST_SQL),
    ("country_revenue_forecast", forecasting.country_revenue_forecast_query, forecasting.COUNTRY_REVENUE_FORECAST_SQL),
    ("lifecycle_forecasting", forecasting.lifecycle_forecasting_query, forecasting.LIFECYCLE_FORECASTING_SQL),
    ("forecast_timeline", forecasting.forecast_timeline_query, forecasting.FORECAST_TIMELINE_SQL),
    ("mom_delta", transactions.mom_delta_query, transactions.MOM_DELTA_SQL),
    ("eda_insights", snapshot.eda_insights_query, snapshot.EDA_INSIGHTS_SQL),
    ("histogram", snapshot.histogram_query, snapshot.HISTOGRAM_SQL),
    ("kernel_density", snapshot.kernel_density_query, snapshot.KERNEL_DENSITY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    data = f"{data_root}/{folder}"
    assert assert_same_rows(query(spark, data), data, sql) > 0
