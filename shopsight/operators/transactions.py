"""Transaction cleaning and the customer / calendar aggregates built on it.

All functions take and return DataFrames.  Aggregations are plain
``groupBy`` aggregates, which Spark runs as a map-side partial aggregate
followed by a final one, so a customer holding a large share of all lines
(a wholesaler) costs no more shuffle than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import attach_scalars, round_half_even, safe_ratio, whole_days_between
from shopsight.session import checkpoint_root


def is_cancellation(invoice: Column) -> Column:
    """True when an invoice number marks a cancellation (prefix C or c).

    A null invoice is not a cancellation.
    """
    return F.coalesce(F.upper(F.substring(invoice, 1, 1)) == F.lit("C"), F.lit(False))


def is_purchase() -> Column:
    """The rule that keeps a coerced line as a clean purchase line."""
    return (
        ~is_cancellation(F.col("Invoice"))
        & F.col("CustomerID").isNotNull()
        & F.col("InvoiceDate").isNotNull()
        & F.coalesce(F.col("Quantity") > 0, F.lit(False))
        & F.coalesce(F.col("Price") > 0, F.lit(False))
    )


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Drop cancellations, customer-less and dateless lines, and non-positive amounts."""
    return lines.filter(is_purchase())


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add Revenue (exact quantity x price, half-even to cents) and InvoiceMonth."""
    revenue = round_half_even(F.col("Quantity").cast("decimal(20,0)") * F.col("Price"), 2)
    return lines.withColumns(
        {
            "Revenue": revenue.cast("decimal(18,2)"),
            "InvoiceMonth": F.trunc(F.to_date(F.col("InvoiceDate")), "month"),
        }
    )


def clean_transactions(coerced: DataFrame) -> DataFrame:
    """Coerced extract rows -> clean purchase lines with revenue and month."""
    return line_revenue(filter_purchases(coerced))


def cleaning_audit(coerced: DataFrame) -> DataFrame:
    """Counts of the cleaning in one pass: raw, cancelled, customer-less, other, clean."""
    cancelled = is_cancellation(F.col("Invoice"))
    agg = coerced.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(~cancelled & F.col("CustomerID").isNull()).alias("no_customer"),
        F.count_if(is_purchase()).alias("clean_rows"),
    )
    return agg.select(
        "raw_rows",
        "cancelled",
        "no_customer",
        (F.col("raw_rows") - F.col("cancelled") - F.col("no_customer") - F.col("clean_rows")).alias(
            "other_dropped"
        ),
        "clean_rows",
    )


def snapshot_date(clean: DataFrame) -> DataFrame:
    """One row: the latest invoice time plus one day (the RFM reference point)."""
    return clean.agg((F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).alias("snapshot_ts"))


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and purchase span per customer.

    Recency is counted in whole days from the customer's last purchase to the
    snapshot (latest purchase overall plus one day).  Country is the most
    frequent non-null country of the customer's lines, ties to the smallest
    text, ``Unknown`` when none is known.  The aggregate is checkpointed:
    the latest purchase of all then comes from one row per customer instead
    of a second scan of the lines.
    """
    checkpoint_root(clean.sparkSession)
    per_customer = clean.groupBy("CustomerID").agg(
        F.count_distinct("Invoice").alias("Frequency"),
        F.sum("Revenue").alias("Monetary"),
        F.min("InvoiceDate").alias("FirstPurchase"),
        F.max("InvoiceDate").alias("LastPurchase"),
        F.sum("Quantity").alias("TotalItems"),
        F.mode("Country", deterministic=True).alias("Country"),
    ).checkpoint()
    latest = snapshot_date(per_customer.select(F.col("LastPurchase").alias("InvoiceDate")))
    return attach_scalars(per_customer, latest).select(
        "CustomerID",
        whole_days_between("LastPurchase", "snapshot_ts").alias("Recency"),
        "Frequency",
        F.col("Monetary").cast("decimal(28,2)").alias("Monetary"),
        "FirstPurchase",
        "LastPurchase",
        F.col("TotalItems").cast("long").alias("TotalItems"),
        F.coalesce("Country", F.lit("Unknown")).alias("Country"),
        whole_days_between("FirstPurchase", "LastPurchase").alias("TenureDays"),
        round_half_even(safe_ratio(F.col("Monetary"), F.col("Frequency").cast("decimal(20,0)")), 2)
        .cast("double")
        .alias("AvgOrderValue"),
    )


def monthly_figures(clean: DataFrame) -> DataFrame:
    """Revenue, distinct orders and customers, and the latest invoice time per calendar month."""
    return (
        clean.groupBy(F.col("InvoiceMonth").alias("month"))
        .agg(
            F.sum("Revenue").cast("decimal(28,2)").alias("revenue"),
            F.count_distinct("Invoice").alias("orders"),
            F.count_distinct("CustomerID").alias("customers"),
            F.max("InvoiceDate").alias("last_invoice"),
        )
        .orderBy("month")
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per calendar month."""
    return monthly_figures(clean).drop("last_invoice")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month return in later months, and what they spend.

    One row per cohort and month since with any line.  Lines are summed per
    customer and month first, so the window that finds a customer's first
    month sees at most one row per calendar month, however many lines a
    wholesaler has.
    """
    monthly = clean.groupBy("CustomerID", "InvoiceMonth").agg(F.sum("Revenue").alias("revenue"))
    cohort = F.min("InvoiceMonth").over(Window.partitionBy("CustomerID"))
    since = F.months_between("InvoiceMonth", "cohort").cast("int")
    figures = (
        monthly.withColumn("cohort", cohort)
        .groupBy("cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )
    # One row per pair of calendar months; everybody is active in month 0.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return figures.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "active",
        (100.0 * F.col("active") / F.col("cohort_size")).alias("retention_pct"), "revenue",
    )


def dataset_summary(clean: DataFrame) -> DataFrame:
    """One-row overview of the clean lines."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("Description").alias("products"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
        F.sum("Revenue").cast("decimal(28,2)").alias("total_revenue"),
    ).withColumn("snapshot_date", F.col("last_date") + F.expr("INTERVAL 1 DAY"))


def country_stats(rfm: DataFrame, top_n: int = 6) -> DataFrame:
    """Customers, spend and recency of the ``top_n`` largest markets (by customers)."""
    return (
        rfm.groupBy(F.col("Country").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            round_half_even(F.avg("Monetary"), 2).cast("double").alias("avg_spend"),
            round_half_even(F.sum("Monetary"), 2).cast("double").alias("total_revenue"),
            round_half_even(F.avg("Recency"), 1).cast("double").alias("avg_recency_days"),
        )
        .orderBy(F.desc("customers"), F.asc("name"))
        .limit(top_n)
    )


def market_index(stats: DataFrame) -> DataFrame:
    """Rank markets and give each one's customers as a percentage of the leader's.

    ``stats`` is the bounded top-N output of ``country_stats``, so the
    unpartitioned window below runs over at most N rows.
    """
    w = Window.orderBy(F.desc("customers"), F.asc("name"))
    ranked = stats.select("name", "customers", F.row_number().over(w).alias("rank"))
    leader = F.first("customers").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.select(
        "name",
        F.col("rank").cast("int"),
        "customers",
        round_half_even(100.0 * F.col("customers") / leader, 1).alias("pct_of_leader"),
    )


def partial_month(clean: DataFrame, slack_days: int = 2) -> DataFrame:
    """Whether the last calendar month is complete.

    A month counts as complete when its latest invoice day is at least its
    length minus ``slack_days``.
    """
    last = clean.agg(F.max("InvoiceDate").alias("L"))
    return last.select(
        F.trunc(F.to_date("L"), "month").alias("last_month"),
        F.dayofmonth("L").cast("int").alias("last_day"),
        F.dayofmonth(F.last_day(F.to_date("L"))).cast("int").alias("days_in_month"),
    ).withColumn("is_partial", F.col("last_day") < F.col("days_in_month") - slack_days)


def _pct_change(cur: Column, prev: Column) -> Column:
    change = safe_ratio((cur - prev).cast("double") * 100.0, prev.cast("double"))
    return round_half_even(F.when(prev != 0, change), 1)


def mom_delta(monthly: DataFrame, partial: DataFrame) -> DataFrame:
    """Month-over-month change between the last two usable observed months.

    A partial last month is dropped only when more than two months exist.
    ``monthly`` has one row per month (bounded by the calendar span), so
    the numbering window below sorts a few hundred rows at most.
    """
    w = Window.orderBy(F.desc("month"))
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = monthly.select(
        "*",
        F.row_number().over(w).alias("back"),
        F.count(F.lit(1)).over(everything).alias("n_months"),
    )
    flagged = attach_scalars(numbered, partial.select("is_partial"))
    flagged = flagged.withColumn(
        "drop_last", F.coalesce(F.col("is_partial"), F.lit(False)) & (F.col("n_months") > 2)
    ).withColumn("pos", F.col("back") - F.when(F.col("drop_last"), 1).otherwise(0))

    def at(pos: int, c: str) -> Column:
        return F.max(F.when(F.col("pos") == pos, F.col(c)))

    picked = flagged.agg(
        at(1, "month").alias("current_month"),
        at(2, "month").alias("previous_month"),
        at(1, "revenue").alias("cur_rev"),
        at(2, "revenue").alias("prev_rev"),
        at(1, "orders").alias("cur_ord"),
        at(2, "orders").alias("prev_ord"),
        at(1, "customers").alias("cur_cus"),
        at(2, "customers").alias("prev_cus"),
        F.coalesce(F.max("drop_last"), F.lit(False)).alias("partial_excluded"),
    )
    return picked.select(
        "current_month",
        "previous_month",
        _pct_change(F.col("cur_rev"), F.col("prev_rev")).alias("revenue_change_pct"),
        _pct_change(F.col("cur_ord"), F.col("prev_ord")).alias("orders_change_pct"),
        _pct_change(F.col("cur_cus"), F.col("prev_cus")).alias("customers_change_pct"),
        "partial_excluded",
    )


def trailing_series(series: DataFrame, order_col: str, n: int) -> DataFrame:
    """The latest ``n`` points of a series, ascending (top-k then re-sort)."""
    return series.orderBy(F.desc(order_col)).limit(n).orderBy(order_col)
