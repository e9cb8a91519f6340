"""Retention actions and the customer directory built on the final customer table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import broadcast_checked, round_half_even

# Risk bands: the lowest probability of each band, highest band first.
RISK_BANDS = [(0.66, "High"), (0.33, "Medium")]
LOWEST_BAND = "Low"

DEFAULT_ACTION = "Monitor only; no action needed"

# Display columns of the customer directory, in order.
DIRECTORY_COLUMNS = [
    "CustomerID", "City", "State", "PreferedOrderCat", "SegmentName", "ChurnRiskBand", "EstimatedAnnualSpendINR",
]

PAGE_SIZES = (10, 25, 50, 100)


def risk_band(prob: Column | str) -> Column:
    """High at p >= 0.66, Medium at p >= 0.33, otherwise Low (null stays null)."""
    p = F.col(prob) if isinstance(prob, str) else prob
    expr = None
    for lo, name in RISK_BANDS:
        expr = F.when(p >= lo, F.lit(name)) if expr is None else expr.when(p >= lo, F.lit(name))
    return expr.when(p.isNotNull(), F.lit(LOWEST_BAND))


def next_best_action(
    df: DataFrame,
    rules: DataFrame,
    segment_col: str = "SegmentName",
    band_col: str = "ChurnRiskBand",
    category_col: str = "PreferedOrderCat",
    city_col: str = "City",
    out_col: str = "RecommendedAction",
) -> DataFrame:
    """The rule template for (segment, band), filled with the row's category and city.

    Templates may hold ``{category}`` and ``{city}``; pairs with no rule get
    the default action.  The rule table is a small lookup (segments x bands),
    broadcast after a size check.
    """
    lookup = broadcast_checked(
        rules.select(
            F.col("segment").alias("_seg"), F.col("band").alias("_band"), F.col("template").alias("_tpl")
        ).dropDuplicates(["_seg", "_band"])
    )
    joined = df.join(
        lookup, (F.col(segment_col) == F.col("_seg")) & (F.col(band_col) == F.col("_band")), "left"
    )
    filled = F.replace(
        F.replace(F.col("_tpl"), F.lit("{category}"), F.coalesce(F.col(category_col), F.lit(""))),
        F.lit("{city}"),
        F.coalesce(F.col(city_col), F.lit("")),
    )
    return joined.withColumn(out_col, F.coalesce(filled, F.lit(DEFAULT_ACTION))).drop("_seg", "_band", "_tpl")


def retention_extremes(
    df: DataFrame, groups: Sequence[str] = ("State", "PreferedOrderCat"), prob: str = "probability", n: int = 5
) -> DataFrame:
    """The ``n`` groups with the lowest and the ``n`` with the highest mean probability."""
    means = df.groupBy(*groups).agg(F.avg(prob).alias("mean_p"))
    state, category = groups

    def side(name: str, order: list[Column]) -> DataFrame:
        top = means.orderBy(*order).limit(n)
        w = Window.orderBy(*order)  # at most n rows
        return top.select(F.lit(name).alias("side"), F.row_number().over(w).cast("int").alias("rank"), "*")

    low = side("lowest", [F.asc("mean_p"), F.asc(state), F.asc(category)])
    high = side("highest", [F.desc("mean_p"), F.asc(state), F.asc(category)])
    both = low.unionByName(high)
    sentence = F.format_string(
        "%s customers who prefer %s have a mean churn probability of %s%%",
        F.col(state),
        F.col(category),
        F.format_number(round_half_even(100.0 * F.col("mean_p"), 1), 1),
    )
    return both.select(
        "side", "rank", F.col(state).alias("State"), F.col(category).alias("category"), "mean_p",
        sentence.alias("sentence"),
    )


def kpi_summary(
    df: DataFrame,
    label: str = "Churn",
    band_col: str = "ChurnRiskBand",
    segment_col: str = "SegmentName",
) -> DataFrame:
    """Headline figures of the final customer table; zeros on an empty table."""
    agg = df.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(label).alias("_churn"),
        F.avg("SatisfactionScore").alias("_sat"),
        F.count_distinct(segment_col).alias("segments"),
        F.count_if(F.col(band_col) == "High").alias("high_risk"),
        F.avg("EstimatedAnnualSpendINR").alias("_spend"),
    )
    return agg.select(
        "customers",
        F.coalesce(round_half_even(100.0 * F.col("_churn"), 1), F.lit(0.0)).alias("churn_pct"),
        F.coalesce(round_half_even(F.col("_sat"), 2), F.lit(0.0)).alias("avg_satisfaction"),
        F.col("segments").cast("long"),
        F.col("high_risk").cast("long"),
        F.coalesce(
            round_half_even(F.try_divide(100.0 * F.col("high_risk"), F.col("customers").cast("double")), 1), F.lit(0.0)
        ).alias("high_risk_pct"),
        F.coalesce(round_half_even(F.col("_spend"), 0), F.lit(0.0)).alias("avg_spend"),
    )


def customer_list(final: DataFrame, label: str = "Churn") -> DataFrame:
    """Directory rows: the display columns present, and churn shown as a word."""
    cols = [c for c in DIRECTORY_COLUMNS if c in final.columns]
    status = []
    if label in final.columns:
        status = [F.when(F.col(label) == 1, "Churned").otherwise("Retained").alias("ChurnStatus")]
    return final.select(*cols, *status)


def _as_text(name: str, dtype: str) -> Column:
    c = F.col(f"`{name}`")
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        # Plain decimal text, no exponent and no trailing zeros.
        text = F.regexp_replace(c.cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
        return F.when(F.isnan(c.cast("double")), F.lit("NaN")).otherwise(text)
    return c.cast("string")


def search_rows(df: DataFrame, query: str, literal: bool = False) -> DataFrame:
    """Rows where any column's text contains a case-insensitive match of ``query``.

    ``query`` is trimmed; an empty query keeps every row.  It is a regular
    expression unless ``literal`` is set.  Null values never match.
    """
    q = (query or "").strip()
    if not q:
        return df
    import re

    pattern = "(?i)" + (re.escape(q) if literal else q)
    texts = [_as_text(n, t) for n, t in df.dtypes]
    hit = None
    for t in texts:
        m = F.coalesce(t.rlike(pattern), F.lit(False))
        hit = m if hit is None else hit | m
    return df.filter(hit)


def page_rows(
    df: DataFrame, sort_col: str, ascending: bool = True, page_size: int = 25, page: int = 1, key: str = "CustomerID"
) -> DataFrame:
    """One page of rows sorted by ``sort_col`` (nulls last), ties by key.

    Planned as a top-(page x size) with an offset, so no full sort of the
    table is gathered anywhere; ``position`` is the 1-based place in order.
    """
    if page_size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    if page < 1:
        raise ValueError("pages are numbered from 1")
    order = [F.asc_nulls_last(sort_col) if ascending else F.desc_nulls_last(sort_col), F.asc(key)]
    start = (page - 1) * page_size
    rows = df.orderBy(*order).offset(start).limit(page_size)
    w = Window.orderBy(*order)  # at most page_size rows
    return rows.withColumn("position", (F.row_number().over(w) + F.lit(start)).cast("long"))
