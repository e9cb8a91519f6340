"""Transaction jobs: from raw invoice-line extracts to clean lines and their reports.

Every ``*_query`` function takes a session and a data folder holding the
``invoice_lines`` and ``legacy_invoice_lines`` tables and returns a lazy
DataFrame.  ``run_transaction_stage`` writes the clean table partitioned by
month, reads it back (cutting the lineage at a fault-tolerant copy) and
writes every derived report next to it.

The ``*_SQL`` constants state the same results in plain SQL over the two raw
tables; the test-suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import basket, transactions
from shopsight.session import checkpoint_root, scratch_path
from shopsight.sources import read_extract_files, read_table, union_extracts, write_json_report, write_table
from shopsight.sources.tables import write_small_json
from shopsight.sources.transactions import TRANSACTION_COLUMNS

EXTRACT_TABLES = ("invoice_lines", "legacy_invoice_lines")


def coerced_lines(spark: SparkSession, data_dir: str, tables=EXTRACT_TABLES) -> DataFrame:
    """All extracts with headers resolved and types coerced, appended by name."""
    return union_extracts(read_table(spark, data_dir, t) for t in tables)


def clean_lines(spark: SparkSession, data_dir: str, tables=EXTRACT_TABLES) -> DataFrame:
    """The clean purchase lines of all extracts (transaction ingest's result)."""
    return transactions.clean_transactions(coerced_lines(spark, data_dir, tables))


def transaction_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(spark, data_dir)


def append_extracts(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Append all CSV extracts of a folder, each line with its extract's name and number of lines.

    Writes the appended lines (``extract_lines``) and the lines per extract
    (``extract_sizes``) to ``out_dir`` and returns both joined.
    """
    out = out_dir.rstrip("/")
    write_table(read_extract_files(spark, folder), f"{out}/extract_lines")
    lines = spark.read.parquet(f"{out}/extract_lines")
    write_table(lines.groupBy("file").agg(F.count(F.lit(1)).alias("file_rows")), f"{out}/extract_sizes")
    sizes = spark.read.parquet(f"{out}/extract_sizes")
    return lines.join(sizes, "file").select("file", "file_rows", *TRANSACTION_COLUMNS)


def customer_rfm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.customer_rfm(clean_lines(spark, data_dir))


def monthly_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.monthly_revenue(clean_lines(spark, data_dir))


def country_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.country_stats(customer_rfm_query(spark, data_dir))


def market_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.market_index(country_stats_query(spark, data_dir))


def dataset_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.dataset_summary(clean_lines(spark, data_dir))


def cleaning_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.cleaning_audit(coerced_lines(spark, data_dir))


def partial_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.partial_month(clean_lines(spark, data_dir))


def mom_delta_query(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    months = transactions.monthly_figures(clean_lines(spark, data_dir)).checkpoint()  # read twice below
    last = transactions.partial_month(months.select(F.col("last_invoice").alias("InvoiceDate")))
    return transactions.mom_delta(months, last)


def cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.cohort_retention(clean_lines(spark, data_dir))


def product_recommendations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five new products for every buyer, written as a table and read back."""
    path = scratch_path(spark, "product-recommendations")
    write_table(basket.product_recommendations(clean_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def trailing_series_query(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    return transactions.trailing_series(monthly_revenue_query(spark, data_dir), "month", months)


def top_product_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.top_product_lines(clean_lines(spark, data_dir))


def basket_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_lines(spark, data_dir)
    return basket.basket_pairs(clean, basket.top_product_lines(clean))


def basket_affinity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.basket_affinity(basket_pairs_query(spark, data_dir))


def affinity_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.affinity_document(basket_affinity_query(spark, data_dir))


def run_transaction_stage(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Run the transaction branch end to end and write its tables and reports.

    Writes ``clean_transactions`` partitioned by InvoiceMonth, then reads it
    back so every report starts from the stored copy instead of recomputing
    the cleaning.  Returns the cleaning audit counts, also written as JSON.
    """
    out = out_dir.rstrip("/")
    coerced = coerced_lines(spark, data_dir)
    audit = transactions.cleaning_audit(coerced).first().asDict()
    write_small_json(spark, f"{out}/cleaning_audit.json", audit)

    write_table(transactions.clean_transactions(coerced), f"{out}/clean_transactions", ["InvoiceMonth"])
    clean = spark.read.parquet(f"{out}/clean_transactions")

    rfm_path = f"{out}/customer_rfm"
    write_table(transactions.customer_rfm(clean), rfm_path)
    rfm = spark.read.parquet(rfm_path)
    write_table(transactions.monthly_revenue(clean), f"{out}/monthly_revenue")
    write_table(transactions.country_stats(rfm), f"{out}/country_stats")
    write_table(transactions.dataset_summary(clean), f"{out}/dataset_summary")
    top = basket.top_product_lines(clean)
    affinity = basket.basket_affinity(basket.basket_pairs(clean, top))
    write_json_report(basket.affinity_document(affinity), f"{out}/basket_affinity_json")
    return audit


# --- The same results in plain SQL over the raw tables ---------------------

CLEAN_LINES_SQL = r"""
WITH coerced AS (
    SELECT Invoice, StockCode, Description,
           TRY_CAST(trim(Quantity) AS BIGINT) AS Quantity,
           CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(InvoiceDate AS TIMESTAMP) END AS InvoiceDate,
           TRY_CAST(trim(Price) AS DECIMAL(18,4)) AS Price,
           CASE WHEN NOT isnan(TRY_CAST(trim(CustomerID) AS DOUBLE))
                THEN CAST(TRY_CAST(trim(CustomerID) AS DOUBLE) AS BIGINT) END AS CustomerID,
           Country
    FROM invoice_lines
    UNION ALL
    SELECT InvoiceNo, StockCode, Description, Quantity, CAST(InvoiceDate AS TIMESTAMP),
           CAST(UnitPrice AS DECIMAL(18,4)), CAST(CustomerID AS BIGINT), Country
    FROM legacy_invoice_lines
),
clean AS (
    SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country,
           CAST(round_even(CAST(Quantity AS DECIMAL(20,0)) * Price, 2) AS DECIMAL(18,2)) AS Revenue,
           CAST(date_trunc('month', InvoiceDate) AS DATE) AS InvoiceMonth
    FROM coerced
    WHERE NOT coalesce(upper(substr(Invoice, 1, 1)) = 'C', false)
      AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
      AND coalesce(Quantity > 0, false) AND coalesce(Price > 0, false)
)
"""

TRANSACTION_INGEST_SQL = CLEAN_LINES_SQL + "SELECT * FROM clean"

CLEANING_AUDIT_SQL = CLEAN_LINES_SQL.replace("),\nclean AS", "),\nunused AS") + r"""
, counts AS (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (WHERE coalesce(upper(substr(Invoice, 1, 1)) = 'C', false)) AS cancelled,
           count(*) FILTER (WHERE NOT coalesce(upper(substr(Invoice, 1, 1)) = 'C', false)
                            AND CustomerID IS NULL) AS no_customer,
           count(*) FILTER (WHERE NOT coalesce(upper(substr(Invoice, 1, 1)) = 'C', false)
                            AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
                            AND coalesce(Quantity > 0, false) AND coalesce(Price > 0, false)) AS clean_rows
    FROM coerced
)
SELECT raw_rows, cancelled, no_customer, raw_rows - cancelled - no_customer - clean_rows AS other_dropped, clean_rows
FROM counts
"""

CUSTOMER_RFM_SQL = CLEAN_LINES_SQL + r"""
, snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS snapshot_ts FROM clean),
country_counts AS (
    SELECT CustomerID, Country, count(*) AS n FROM clean WHERE Country IS NOT NULL GROUP BY 1, 2
),
main_country AS (
    SELECT CustomerID, Country FROM (
        SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, Country) AS r FROM country_counts
    ) WHERE r = 1
),
agg AS (
    SELECT CustomerID, count(DISTINCT Invoice) AS Frequency, sum(Revenue) AS Monetary,
           min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase, sum(Quantity) AS TotalItems
    FROM clean GROUP BY CustomerID
)
SELECT a.CustomerID,
       CAST(date_diff('microsecond', a.LastPurchase, s.snapshot_ts) // 86400000000 AS BIGINT) AS Recency,
       a.Frequency,
       CAST(a.Monetary AS DECIMAL(28,2)) AS Monetary,
       a.FirstPurchase, a.LastPurchase,
       CAST(a.TotalItems AS BIGINT) AS TotalItems,
       coalesce(m.Country, 'Unknown') AS Country,
       CAST(date_diff('microsecond', a.FirstPurchase, a.LastPurchase) // 86400000000 AS BIGINT) AS TenureDays,
       CASE WHEN a.Frequency > 0 THEN CAST(
            (CAST(a.Monetary * 100 AS BIGINT) // a.Frequency
             + CASE WHEN 2 * (CAST(a.Monetary * 100 AS BIGINT) % a.Frequency) > a.Frequency THEN 1
                    WHEN 2 * (CAST(a.Monetary * 100 AS BIGINT) % a.Frequency) = a.Frequency
                         AND (CAST(a.Monetary * 100 AS BIGINT) // a.Frequency) % 2 = 1 THEN 1
                    ELSE 0 END) AS DOUBLE) / 100
       END AS AvgOrderValue
FROM agg a CROSS JOIN snap s LEFT JOIN main_country m ON a.CustomerID = m.CustomerID
"""

MONTHLY_REVENUE_SQL = CLEAN_LINES_SQL + r"""
SELECT InvoiceMonth AS month, CAST(sum(Revenue) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT Invoice) AS orders, count(DISTINCT CustomerID) AS customers
FROM clean GROUP BY InvoiceMonth ORDER BY month
"""

COHORT_RETENTION_SQL = CLEAN_LINES_SQL + r"""
, firsts AS (SELECT CustomerID, min(InvoiceMonth) AS cohort FROM clean GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, InvoiceMonth) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT CustomerID) AS active,
       100.0::DOUBLE * count(DISTINCT CustomerID) / any_value(cohort_size) AS retention_pct,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS revenue
FROM clean JOIN firsts USING (CustomerID) JOIN sizes USING (cohort)
GROUP BY 1, 2
"""

PRODUCT_RECOMMENDATIONS_SQL = CLEAN_LINES_SQL + r"""
, bought AS (SELECT DISTINCT Invoice, CustomerID, Description AS p FROM clean
             WHERE Invoice IS NOT NULL AND Description IS NOT NULL AND StockCode NOT IN ('POST', 'M', 'ADJUST')),
items AS (SELECT DISTINCT Invoice, p FROM bought),
owned AS (SELECT DISTINCT CustomerID, p FROM bought),
per_product AS (SELECT p, count(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS support FROM items x JOIN items y ON x.Invoice = y.Invoice AND x.p <> y.p
          GROUP BY 1, 2 HAVING count(*) >= 5),
scores AS (SELECT a, b, 100.0::DOUBLE * support / n AS confidence FROM pairs JOIN per_product ON p = a),
offers AS (SELECT CustomerID, b AS product, confidence, a AS because,
                  row_number() OVER (PARTITION BY CustomerID, b ORDER BY confidence DESC, a) AS r
           FROM owned JOIN scores ON a = p
           WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.CustomerID = owned.CustomerID AND o.p = b)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY confidence DESC, product) AS rank FROM offers WHERE r = 1)
SELECT CustomerID, CAST(rank AS INTEGER) AS rank, product, confidence, because FROM ranked WHERE rank <= 5
"""

DATASET_SUMMARY_SQL = CLEAN_LINES_SQL + r"""
SELECT count(*) AS clean_rows, count(DISTINCT CustomerID) AS customers, count(DISTINCT Description) AS products,
       min(InvoiceDate) AS first_date, max(InvoiceDate) AS last_date,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS total_revenue,
       max(InvoiceDate) + INTERVAL 1 DAY AS snapshot_date
FROM clean
"""

PARTIAL_MONTH_SQL = CLEAN_LINES_SQL + r"""
SELECT CAST(date_trunc('month', L) AS DATE) AS last_month,
       CAST(day(L) AS INTEGER) AS last_day,
       CAST(day(last_day(L)) AS INTEGER) AS days_in_month,
       day(L) < day(last_day(L)) - 2 AS is_partial
FROM (SELECT max(InvoiceDate) AS L FROM clean)
"""

TOP_PRODUCT_LINES_SQL = CLEAN_LINES_SQL + r"""
SELECT description, lines, CAST(row_number() OVER (ORDER BY lines DESC, description) AS INTEGER) AS rank
FROM (SELECT Description AS description, count(*) AS lines FROM clean
      WHERE Description IS NOT NULL GROUP BY 1 ORDER BY lines DESC, description LIMIT 60)
"""

BASKET_PAIRS_SQL = CLEAN_LINES_SQL + r"""
, top AS (SELECT Description FROM clean WHERE Description IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, Description LIMIT 60),
items AS (SELECT DISTINCT Invoice, Description FROM clean
          WHERE Invoice IS NOT NULL AND Description IN (SELECT Description FROM top)),
per_product AS (SELECT Description, count(*) AS invoices FROM items GROUP BY 1),
pairs AS (SELECT x.Description AS product_a, y.Description AS product_b, count(*) AS support
          FROM items x JOIN items y ON x.Invoice = y.Invoice AND x.Description < y.Description
          GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.support, a.invoices AS invoices_a, b.invoices AS invoices_b
FROM pairs p JOIN per_product a ON a.Description = p.product_a JOIN per_product b ON b.Description = p.product_b
"""

BASKET_AFFINITY_SQL = BASKET_PAIRS_SQL.replace(
    "SELECT p.product_a, p.product_b, p.support, a.invoices AS invoices_a, b.invoices AS invoices_b\n"
    "FROM pairs p",
    ", bp AS (SELECT p.product_a, p.product_b, p.support, a.invoices AS invoices_a, b.invoices AS invoices_b\n"
    "FROM pairs p",
) + r"""),
both_ways AS (
    SELECT product_a AS source, product_b AS product, support,
           round_even(100.0 * support / invoices_a, 1) AS confidence FROM bp
    UNION ALL
    SELECT product_b, product_a, support, round_even(100.0 * support / invoices_b, 1) FROM bp
)
SELECT source, product, confidence, support, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY confidence DESC, product) AS rank FROM both_ways
) WHERE rank <= 5
"""

COUNTRY_STATS_SQL = CUSTOMER_RFM_SQL.replace(
    "SELECT a.CustomerID,\n       CAST(date_diff", ", rfm AS (SELECT a.CustomerID,\n       CAST(date_diff"
) + r"""),
stats AS (
    SELECT Country AS name, count(*) AS customers,
           CAST(round_even(avg(Monetary), 2) AS DOUBLE) AS avg_spend,
           CAST(round_even(sum(Monetary), 2) AS DOUBLE) AS total_revenue,
           round_even(avg(Recency), 1) AS avg_recency_days
    FROM rfm GROUP BY Country
)
SELECT * FROM stats ORDER BY customers DESC, name LIMIT 6
"""

MARKET_INDEX_SQL = COUNTRY_STATS_SQL.replace(
    "SELECT * FROM stats ORDER BY customers DESC, name LIMIT 6",
    r""", top AS (SELECT * FROM stats ORDER BY customers DESC, name LIMIT 6)
SELECT name, CAST(row_number() OVER (ORDER BY customers DESC, name) AS INTEGER) AS rank, customers,
       round_even(100.0 * customers / max(customers) OVER (), 1) AS pct_of_leader
FROM top""",
)

TRAILING_SERIES_SQL = MONTHLY_REVENUE_SQL.replace(
    "FROM clean GROUP BY InvoiceMonth ORDER BY month",
    "FROM clean GROUP BY InvoiceMonth ORDER BY month DESC LIMIT 12",
)

MOM_DELTA_SQL = CLEAN_LINES_SQL + r"""
, monthly AS (
    SELECT InvoiceMonth AS month, CAST(sum(Revenue) AS DOUBLE) AS revenue,
           count(DISTINCT Invoice) AS orders, count(DISTINCT CustomerID) AS customers
    FROM clean GROUP BY InvoiceMonth
),
last AS (SELECT max(InvoiceDate) AS L FROM clean),
flag AS (
    SELECT coalesce(day(L) < day(last_day(L)) - 2, false) AND (SELECT count(*) FROM monthly) > 2 AS drop_last FROM last
),
numbered AS (
    SELECT m.*, row_number() OVER (ORDER BY month DESC) - CASE WHEN f.drop_last THEN 1 ELSE 0 END AS pos, f.drop_last
    FROM monthly m CROSS JOIN flag f
),
cur AS (SELECT * FROM numbered WHERE pos = 1),
prev AS (SELECT * FROM numbered WHERE pos = 2)
SELECT c.month AS current_month, p.month AS previous_month,
       CASE WHEN p.revenue <> 0 THEN round_even(100.0 * (c.revenue - p.revenue) / p.revenue, 1) END AS revenue_change_pct,
       CASE WHEN p.orders <> 0 THEN round_even(100.0 * (c.orders - p.orders) / p.orders, 1) END AS orders_change_pct,
       CASE WHEN p.customers <> 0
            THEN round_even(100.0 * (c.customers - p.customers) / p.customers, 1) END AS customers_change_pct,
       (SELECT drop_last FROM flag) AS partial_excluded
FROM cur c LEFT JOIN prev p ON true
"""


# Results over the current extract (invoice_lines) alone, as kept by the
# streaming and incremental jobs.
_LEGACY_BRANCH = """    UNION ALL
    SELECT InvoiceNo, StockCode, Description, Quantity, CAST(InvoiceDate AS TIMESTAMP),
           CAST(UnitPrice AS DECIMAL(18,4)), CAST(CustomerID AS BIGINT), Country
    FROM legacy_invoice_lines
"""


def _current_extract_only(sql: str) -> str:
    assert _LEGACY_BRANCH in sql
    return sql.replace(_LEGACY_BRANCH, "")


CURRENT_CLEAN_LINES_SQL = _current_extract_only(TRANSACTION_INGEST_SQL)
CURRENT_MONTHLY_REVENUE_SQL = _current_extract_only(MONTHLY_REVENUE_SQL)
CURRENT_CUSTOMER_RFM_SQL = _current_extract_only(CUSTOMER_RFM_SQL)
