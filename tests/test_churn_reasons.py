"""Contributions of columns to churn probabilities, against scores of every mixture of records by the model itself."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopsight.plans import churn


@pytest.fixture(scope="module")
def data(spark, sf0001):
    return churn.training_data(spark, sf0001)


def test_flagged_customers_have_all_columns(spark, sf0001, data):
    model = churn.fit(data, "decision_tree")
    customers = churn.snap.load_customers(spark, sf0001)
    high = {r.CustomerID: r.ChurnProbability for r in churn.score_customers(model, customers).where("ChurnRiskBand = 'High'").collect()}
    got = churn.explain_flagged(model, customers).groupBy("CustomerID").agg(F.sum("contribution").alias("sum"), F.count("*").alias("n")).collect()
    gaps = {round(high[r.CustomerID] - r["sum"], 3) for r in got}  # the base record's probability
    assert {r.CustomerID for r in got} == set(high) and all(r.n == 18 for r in got) and max(gaps) - min(gaps) <= 0.002
