"""Snapshot branch: SQL cross-checks at sf0.01 and small hand-built cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsight.operators import prepare, profile
from shopsight.plans import snapshot as plan
from shopsight.sources import MissingColumnsError
from tests.oracle import assert_same_rows

CASES = [
    ("snapshot_load", plan.snapshot_load_query, plan.SNAPSHOT_LOAD_SQL),
    ("snapshot_prepare", plan.snapshot_prepare_query, plan.SNAPSHOT_PREPARE_SQL),
    ("null_profile", plan.null_profile_query, plan.NULL_PROFILE_SQL),
    ("outlier_profile", plan.outlier_profile_query, plan.OUTLIER_PROFILE_SQL),
    ("correlation_matrix", plan.correlation_matrix_query, plan.CORRELATION_MATRIX_SQL),
    ("churn_drivers", plan.churn_drivers_query, plan.CHURN_DRIVERS_SQL),
    ("value_counts", plan.value_counts_query, plan.VALUE_COUNTS_SQL),
    ("churn_rate", plan.churn_rate_query, plan.CHURN_RATE_SQL),
    ("churn_by_group", plan.churn_by_group_query, plan.CHURN_BY_GROUP_SQL),
    ("spend_by_group", plan.spend_by_group_query, plan.SPEND_BY_GROUP_SQL),
    ("churn_crosstab", plan.churn_crosstab_query, plan.CHURN_CROSSTAB_SQL),
    ("top_values", plan.top_values_query, plan.TOP_VALUES_SQL),
    ("lifecycle_curve", plan.lifecycle_curve_query, plan.LIFECYCLE_CURVE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, query, sql):
    assert assert_same_rows(query(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name,query,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, data_root, name, query, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(query(spark, odd), odd, sql)


def test_missing_snapshot_columns_are_named(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/customer_snapshot.parquet").drop("Tenure", "Gender")
    with pytest.raises(MissingColumnsError, match="Tenure.*Gender"):
        prepare.require_columns(raw, prepare.SNAPSHOT_COLUMNS)


def test_city_depends_only_on_customer(spark, sf001):
    loaded = plan.load_snapshot(spark, sf001)
    per_key = loaded.groupBy("CustomerID").agg(F.count_distinct("City").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    assert loaded.filter(F.col("City").isNull()).count() == 0
    spread = loaded.groupBy("CityTier").agg(F.count_distinct("City").alias("n")).collect()
    assert all(r.n == 6 for r in spread if r.CityTier in (1, 2, 3))


def test_impute_and_cap_hand_cases(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "b"), (2, 2.0, "b"), (3, 4.0, "a"), (4, 10.0, "a"), (5, None, None)],
        "CustomerID long, Tenure double, Gender string",
    )
    stats = prepare.fit_prep_stats(df, numeric=["Tenure"], categorical=["Gender"])
    assert stats.medians["Tenure"] == 3.0
    assert stats.modes["Gender"] == "a"
    capped = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "Tenure double")
    st = prepare.fit_prep_stats(capped, numeric=["Tenure"], categorical=[])
    assert st.fences["Tenure"] == (-1.0, 7.0)
    out = [r.Tenure for r in prepare.cap(capped, st.fences).collect()]
    assert out == [1.0, 2.0, 3.0, 4.0, 7.0]


def test_features_hand_cases(spark):
    df = spark.createDataFrame(
        [(0.0, 120.5, 2.0, 3.0, 5.0, 1, 2.0, 1.0), (4.0, 1.0, 4.0, 6.0, 1.0, 1, 2.0, 1.0)],
        "OrderCount double, CashbackAmount double, HourSpendOnApp double, NumberOfDeviceRegistered double, "
        "SatisfactionScore double, Complain int, Tenure double, DaySinceLastOrder double",
    )
    out = prepare.derive_features(df, {"HourSpendOnApp": 4.0, "NumberOfDeviceRegistered": 6.0}).collect()
    assert out[0].EstimatedAnnualSpendINR == 10242.5
    assert out[0].EngagementScore == 70.0
    assert (out[0].HighComplaintRisk, out[1].HighComplaintRisk) == (0, 1)


def test_tenure_buckets(spark):
    vals = [-1.0, 3.0, 3.5, 12.0, 24.0, 999.0, 1000.0]
    df = spark.createDataFrame([(v, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 1.0) for v in vals],
                               "Tenure double, OrderCount double, CashbackAmount double, HourSpendOnApp double, "
                               "NumberOfDeviceRegistered double, SatisfactionScore double, Complain int, "
                               "DaySinceLastOrder double")
    got = [r.TenureBucket for r in prepare.derive_features(df, {}).collect()]
    assert got == [None, "New (0-3mo)", "Growing (4-12mo)", "Growing (4-12mo)", "Established (1-2yr)",
                   "Loyal (2yr+)", None]


def test_zscore_population(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    row = df.agg(F.avg("a"), F.stddev_pop("a")).first()
    got = [r[0] for r in df.select(prepare.zscore("a", row[0], row[1])).collect()]
    assert got == [-1.0, 1.0]
    assert [r[0] for r in df.select(prepare.zscore("b", 5.0, 0.0)).collect()] == [0.0, 0.0]


def test_dedupe_keeps_first_export(spark):
    df = spark.createDataFrame([(1, 3, "late"), (1, 2, "early"), (2, 5, "only")], "CustomerID long, file_row long, v string")
    got = {r.CustomerID: r.v for r in prepare.dedupe_customers(df).collect()}
    assert got == {1: "early", 2: "only"}


def test_sample_rows_is_exact_and_stable(spark, sf001):
    prepared = plan.prepared_table(spark, sf001)
    a = plan.sample_rows_query(spark, sf001)
    ids = sorted(r.CustomerID for r in a.collect())
    assert len(ids) == 800 and len(set(ids)) == 800
    again = profile.sample_rows(prepared.repartition(7), 800, 42)
    assert sorted(r.CustomerID for r in again.collect()) == ids


def test_histogram_matches_numpy(spark, sf001):
    prepared = plan.prepared_table(spark, sf001)
    pdf = prepared.select("Tenure", "CashbackAmount").toPandas()
    got = plan.histogram_query(spark, sf001).toPandas()
    for feature, bins in (("Tenure", 30), ("CashbackAmount", "auto")):
        counts, edges = np.histogram(pdf[feature].dropna().to_numpy(), bins=bins)
        mine = got[got.feature == feature].sort_values("bin")
        assert list(mine["count"]) == list(counts)
        assert np.allclose(mine["lower"].to_numpy(), edges[:-1])


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "Tenure double")
    rows = profile.histogram(df, {"Tenure": 30}).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(0, 4.5, 5.5, 2)]


def test_kernel_density_integrates_to_one(spark, sf001):
    got = plan.kernel_density_query(spark, sf001).toPandas()
    prepared = plan.prepared_table(spark, sf001).select("CashbackAmount").toPandas()["CashbackAmount"].to_numpy()
    overall = got[got.churn.isna()].sort_values("point")
    assert len(overall) == 200
    area = np.trapezoid(overall.density, overall.x)
    assert abs(area - 1.0) < 1e-3
    h = prepared.std(ddof=1) * len(prepared) ** -0.2
    x = overall.x.iloc[57]
    expected = np.mean(np.exp(-0.5 * ((x - prepared) / h) ** 2)) / (h * math.sqrt(2 * math.pi))
    assert abs(overall.density.iloc[57] - expected) < 1e-12
    assert set(got.feature) == {"CashbackAmount", "Tenure", "OrderCount", "SatisfactionScore"}


def test_eda_insights_rows(spark, sf001):
    rows = {r.finding: r for r in plan.eda_insights_query(spark, sf001).collect()}
    assert set(rows) == {"churn_rate", "top_city", "top_category", "top_payment", "top_spending_state"}
    assert rows["churn_rate"].value is None


def test_correlation_methods_agree(spark, sf0001):
    prepared = plan.prepared_table(spark, sf0001)
    cols = plan.correlation_columns(prepared)
    a = {(r.x, r.y): r.r for r in profile.correlation_matrix(prepared, cols).collect()}
    b = {(r.x, r.y): r.r for r in profile.correlation_matrix_sql_aggregates(prepared, cols).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None) == (b[k] is None)
        if a[k] is not None:
            assert math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-12)
