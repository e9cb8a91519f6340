"""Cohorts, product offers and feature drift against the same results in SQL and small hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from shopsight.operators import basket, drift, recommend
from shopsight.plans import churn
from shopsight.plans import transactions as tx
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (tx.cohort_retention_query, tx.COHORT_RETENTION_SQL),
    (tx.product_recommendations_query, tx.PRODUCT_RECOMMENDATIONS_SQL),
    (tx.customer_rfm_query, tx.CUSTOMER_RFM_SQL),
    (tx.mom_delta_query, tx.MOM_DELTA_SQL),
    (churn.feature_drift_query, churn.FEATURE_DRIFT_SQL),
])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sf001, sql)


def test_offers_leave_out_own_products_and_charges(spark):
    rows = [(f"i{n}", "x", p, 1) for n in range(5) for p in ("cup", "plate")] + [("i9", "x", "cup", 2)] * 2
    rows += [(f"i{n}", "POST", "postage", 1) for n in range(5)]
    lines = spark.createDataFrame(rows, "Invoice string, StockCode string, Description string, CustomerID long")
    got = [tuple(r) for r in basket.product_recommendations(lines).collect()]
    assert got == [(2, 1, "plate", pytest.approx(100 * 5 / 6), "cup")]


def test_drift_of_three_requests(spark):
    day = dt.datetime(2024, 5, 3)
    new = spark.createDataFrame([(day, 1.0, None), (day, 2.0, None), (day, 3.0, float("nan"))], "t timestamp, v double, w double")
    old = spark.createDataFrame([(2.0, 1.0), (3.0, 1.0), (4.0, None)], "v double, w double")
    got = {r.feature: tuple(r)[2:] for r in drift.feature_drift(new, old, ["v", "w"], "t").collect()}
    assert got["v"] == (3, 0, 0, pytest.approx(1 / 3))
    assert got["w"] == (3, 100, pytest.approx(100 / 3), None)


def test_offers_beyond_the_first_companions(spark):
    """Buyers who own the best companions of all their products still get the best of the rest."""
    rng = random.Random(5)
    lines = [(rng.randrange(40), f"i{i}", "1", f"p{int(rng.random() ** 2 * 14):02}") for i in range(150) for _ in range(6)]
    clean = spark.createDataFrame(lines, "CustomerID long, Invoice string, StockCode string, Description string")
    baskets, owned = defaultdict(set), defaultdict(set)
    for customer, invoice, _, product in lines:
        baskets[invoice].add(product)
        owned[customer].add(product)
    invoices = Counter(p for b in baskets.values() for p in b)
    support = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b)
    want = set()
    for customer, have in owned.items():
        best = {}
        for (a, b), n in support.items():
            if n >= 5 and a in have and b not in have:
                best[b] = min(best.get(b, (0.0, "")), (-100.0 * n / invoices[a], a))
        for rank, (b, (less, a)) in enumerate(sorted(best.items(), key=lambda o: (o[1][0], o[0]))[:5], 1):
            want.add((customer, rank, b, -less, a))
    assert len(want) > 12
    for first in (1, 3, 50):
        assert {tuple(r) for r in basket.product_recommendations(clean, first=first).collect()} == want


def test_votes_are_dealt_by_customer_once(spark, capsys):
    rows = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(6)], "CustomerID long, PreferedOrderCat string")
    near = spark.createDataFrame([(i, (i + n) % 6) for i in range(6) for n in (1, 2, 3)], "CustomerID long, neighbor_id long")
    votes = recommend.neighbor_votes(near, rows)
    assert {tuple(r) for r in votes.collect()} == {(i, 1, "ba"[i % 2], 2, 66.7) for i in range(6)}
    votes.explain()
    assert "hashpartitioning(CustomerID" in (plan := capsys.readouterr().out) and ", category" not in "".join(
        line.split("hashpartitioning")[1] for line in plan.splitlines() if "hashpartitioning" in line)
