"""Transaction branch: SQL cross-checks at sf0.01 and small hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopsight.operators import basket, transactions
from shopsight.plans import transactions as plan
from shopsight.sources import MissingColumnsError, resolve_columns, union_extracts
from tests.oracle import assert_same_rows

CASES = [
    ("transaction_ingest", plan.transaction_ingest_query, plan.TRANSACTION_INGEST_SQL),
    ("cleaning_audit", plan.cleaning_audit_query, plan.CLEANING_AUDIT_SQL),
    ("customer_rfm", plan.customer_rfm_query, plan.CUSTOMER_RFM_SQL),
    ("monthly_revenue", plan.monthly_revenue_query, plan.MONTHLY_REVENUE_SQL),
    ("dataset_summary", plan.dataset_summary_query, plan.DATASET_SUMMARY_SQL),
    ("partial_month", plan.partial_month_query, plan.PARTIAL_MONTH_SQL),
    ("top_product_lines", plan.top_product_lines_query, plan.TOP_PRODUCT_LINES_SQL),
    ("basket_pairs", plan.basket_pairs_query, plan.BASKET_PAIRS_SQL),
    ("basket_affinity", plan.basket_affinity_query, plan.BASKET_AFFINITY_SQL),
    ("country_stats", plan.country_stats_query, plan.COUNTRY_STATS_SQL),
    ("market_index", plan.market_index_query, plan.MARKET_INDEX_SQL),
    ("trailing_series", plan.trailing_series_query, plan.TRAILING_SERIES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, query, sql):
    assert assert_same_rows(query(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name,query,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, data_root, name, query, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(query(spark, odd), odd, sql)


def _raw(spark, rows):
    cols = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"]
    return spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))


def test_cancellations_and_null_invoice(spark):
    rows = [
        ("C1", "s", "A", "1", "2020-01-01 10:00:00", "1.00", "1", "X"),
        ("c2", "s", "A", "1", "2020-01-01 10:00:00", "1.00", "1", "X"),
        ("3", "s", "A", "1", "2020-01-01 10:00:00", "1.00", "1", "X"),
        (None, "s", "A", "1", "2020-01-01 10:00:00", "1.00", "1", "X"),
    ]
    clean = transactions.clean_transactions(union_extracts([_raw(spark, rows)]))
    assert sorted(r.Invoice or "" for r in clean.collect()) == ["", "3"]


def test_coercion_rules(spark):
    rows = [
        # Invented dirty values: bad dates, quantities, prices and customer numbers.
        ("1", "s", "A", "2", "2024-02-30 11:15:00", "1.00", "17850.0", "X"),
        ("2", "s", "A", "NaN", "2024-02-03 11:15:00", "1.00", "17850", "X"),
        ("3", "s", "A", "2", "13/07/2023 09:40", "1.00", "17850", "X"),
        ("4", "s", "A", "3", "2024-02-03 11:15:00", "n/a", "17850", "X"),
        ("5", "s", "A", "3", "2024-02-03 11:15:00", "0.125", "17850.0", "X"),
    ]
    coerced = union_extracts([_raw(spark, rows)])
    got = {r.Invoice: r for r in coerced.collect()}
    assert got["1"].InvoiceDate is None and got["1"].CustomerID == 17850
    assert got["2"].Quantity is None
    assert got["3"].InvoiceDate is None
    assert got["4"].Price is None
    clean = transactions.clean_transactions(coerced).collect()
    assert [r.Invoice for r in clean] == ["5"]
    assert clean[0].Revenue == Decimal("0.38")  # 0.375 rounds half to even
    assert clean[0].InvoiceMonth == dt.date(2024, 2, 1)


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("1", "2")], "InvoiceNo string, Foo string")
    with pytest.raises(MissingColumnsError, match="StockCode"):
        resolve_columns(df)


def test_aliases_ignore_case_and_blanks(spark):
    df = spark.createDataFrame(
        [("1", "s", "d", 1, "x", 1.5, 7.0, "c")],
        "` invoiceno ` string, STOCKCODE string, description string, quantity long, "
        "Date string, unitprice double, `Customer ID` double, country string",
    )
    assert resolve_columns(df).columns == [
        "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"
    ]


def test_rfm_hand_case(spark):
    rows = [
        ("1", "s", "A", "1", "2020-01-01 20:00:00", "10.00", "5", "B"),
        ("2", "s", "A", "1", "2020-01-03 08:00:00", "5.00", "5", "A"),
    ]
    clean = transactions.clean_transactions(union_extracts([_raw(spark, rows)]))
    r = transactions.customer_rfm(clean).first()
    assert (r.Recency, r.Frequency, r.Monetary, r.TenureDays, r.AvgOrderValue, r.Country) == (
        1, 2, Decimal("15.00"), 1, 7.5, "A"
    )


def test_partial_month_rule(spark):
    def flag(ts):
        df = spark.createDataFrame([(dt.datetime.fromisoformat(ts),)], "InvoiceDate timestamp_ntz")
        return transactions.partial_month(df).first().is_partial

    assert flag("2024-01-28 10:00:00") is True
    assert flag("2024-01-29 10:00:00") is False


def test_mom_delta_drops_partial_only_above_two_months(spark):
    def run(values, partial):
        months = [dt.date(2024, i + 1, 1) for i in range(len(values))]
        monthly = spark.createDataFrame(
            [(m, Decimal(v), 1, 1) for m, v in zip(months, values)],
            "month date, revenue decimal(28,2), orders long, customers long",
        )
        flag = spark.createDataFrame([(partial,)], "is_partial boolean")
        return transactions.mom_delta(monthly, flag).first()

    r = run([100, 150, 30], True)
    assert r.revenue_change_pct == 50.0 and r.partial_excluded is True
    r = run([100, 30], True)
    assert r.revenue_change_pct == -70.0 and r.partial_excluded is False


def test_affinity_hand_case(spark):
    # A in 10 invoices, B in 5 (all with A), C with A in 4.
    rows = []
    for i in range(10):
        rows.append((f"{i}", "A"))
        if i < 5:
            rows.append((f"{i}", "B"))
        if 5 <= i < 9:
            rows.append((f"{i}", "C"))
    clean = spark.createDataFrame(rows, "Invoice string, Description string")
    top = basket.top_product_lines(clean)
    aff = {(r.source, r.product): r.confidence for r in basket.basket_affinity(basket.basket_pairs(clean, top)).collect()}
    assert aff == {("A", "B"): 50.0, ("B", "A"): 100.0}


def test_result_does_not_depend_on_partitioning(spark, sf001):
    clean = plan.clean_lines(spark, sf001)
    a = transactions.customer_rfm(clean).orderBy("CustomerID").collect()
    b = transactions.customer_rfm(clean.repartition(13, F.rand(7))).orderBy("CustomerID").collect()
    assert a == b
