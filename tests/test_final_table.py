"""The published customer table, with stand-in scores instead of a trained model."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shopsight.functions import hash_fraction
from shopsight.operators import actions
from shopsight.plans import churn, snapshot


@pytest.fixture
def scored(monkeypatch):
    def scores(model, customers):
        rows = customers.select("CustomerID", hash_fraction(1, "CustomerID").alias("ChurnProbability"))
        return rows.withColumn("ChurnRiskBand", actions.risk_band("ChurnProbability"))

    monkeypatch.setattr(churn, "load_or_train", lambda *a, **k: None)
    monkeypatch.setattr(churn, "score_customers", scores)


def test_export_holds_every_customer_and_column(spark, sf0001, scored):
    prepared = snapshot.snapshot_prepare_query(spark, sf0001)
    rows = churn.customer_export_query(spark, sf0001).collect()
    records = {r.CustomerID: json.loads(r.record) for r in rows}
    assert len(rows) == len(records) == prepared.count()
    wanted = {*prepared.columns, "Segment_KMeans", "Segment_DBSCAN", "Segment_Hierarchical", "SegmentName", "ChurnProbability", "ChurnRiskBand", "RecommendedAction"}
    cities = {r.CustomerID: r.City for r in spark.read.parquet(f"{sf0001}/customer_cities.parquet").collect()}
    for customer, record in records.items():
        assert set(record) == wanted and record["CustomerID"] == customer
        assert record["City"] == cities.get(customer, "Unknown")


def test_counts_agree(spark, sf0001, scored):
    customers = snapshot.snapshot_prepare_query(spark, sf0001).count()
    pairs = churn.band_segment_summary_query(spark, sf0001)
    assert pairs.agg(F.sum("customers")).first()[0] == customers
    counts = churn.final_value_counts_query(spark, sf0001).groupBy("column").agg(F.sum("count").alias("n"), F.sum("pct").alias("p")).collect()
    assert {r.column: r.n for r in counts} == dict.fromkeys(["City", "SegmentName", "ChurnRiskBand"], customers)
    assert all(r.p == pytest.approx(100) for r in counts)
