"""Business segments from cluster labels: names, profiles and category affinity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions import attach_scalars, round_half_even

# The five segment names, in the order their rules are tried.
LOYAL = "Loyal High-Value"
AT_RISK = "At-Risk / Dormant"
BIG_SPENDERS = "Big Spenders"
NEW = "New / Recently Acquired"
OCCASIONAL = "Occasional Shoppers"
SEGMENT_NAMES = [LOYAL, AT_RISK, BIG_SPENDERS, NEW, OCCASIONAL]

SEGMENT_FEATURES = ["Recency", "Frequency", "Monetary", "EngagementScore", "SatisfactionScore"]


def name_segments(
    df: DataFrame,
    cluster_col: str,
    recency: str = "Recency",
    frequency: str = "Frequency",
    monetary: str = "Monetary",
) -> DataFrame:
    """Name each cluster from its mean recency, frequency and monetary value.

    Quantiles are taken over the cluster means (one value per cluster,
    linear interpolation).  First matching rule wins:

    1. F >= median F, M >= median M and R <= median R: Loyal High-Value
    2. R > median R and F < median F: At-Risk / Dormant
    3. M >= 75th percentile of M: Big Spenders
    4. F <= 25th percentile of F and R <= median R: New / Recently Acquired
    5. otherwise: Occasional Shoppers
    """
    means = (
        df.filter(F.col(cluster_col).isNotNull())
        .groupBy(F.col(cluster_col).cast("int").alias("cluster"))
        .agg(
            F.avg(recency).alias("Recency"),
            F.avg(frequency).alias("Frequency"),
            F.avg(monetary).alias("Monetary"),
        )
    )
    # One row per cluster: a handful of rows, aggregated into one row of cut points.
    cuts = means.agg(
        F.percentile("Recency", 0.5).alias("r50"),
        F.percentile("Frequency", 0.5).alias("f50"),
        F.percentile("Frequency", 0.25).alias("f25"),
        F.percentile("Monetary", 0.5).alias("m50"),
        F.percentile("Monetary", 0.75).alias("m75"),
    )
    r, f, m = F.col("Recency"), F.col("Frequency"), F.col("Monetary")
    name = (
        F.when((f >= F.col("f50")) & (m >= F.col("m50")) & (r <= F.col("r50")), F.lit(LOYAL))
        .when((r > F.col("r50")) & (f < F.col("f50")), F.lit(AT_RISK))
        .when(m >= F.col("m75"), F.lit(BIG_SPENDERS))
        .when((f <= F.col("f25")) & (r <= F.col("r50")), F.lit(NEW))
        .otherwise(F.lit(OCCASIONAL))
    )
    return attach_scalars(means, cuts).select("cluster", "Recency", "Frequency", "Monetary", name.alias("SegmentName"))


def attach_segment_names(df: DataFrame, names: DataFrame, cluster_col: str) -> DataFrame:
    """Join the (few-row) cluster name table onto rows by cluster id."""
    lookup = F.broadcast(names.select(F.col("cluster").alias("_c"), "SegmentName"))
    out = df.join(lookup, F.col(cluster_col).cast("int") == F.col("_c"), "left").drop("_c")
    return out


def segment_profile(
    df: DataFrame, cluster_col: str, name_col: str, features: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """Customers and mean segment features (2 places) per cluster and per segment name."""
    def level(tag: str, col: str) -> DataFrame:
        return df.groupBy(F.lit(tag).alias("level"), F.col(col).cast("string").alias("group")).agg(
            F.count(F.lit(1)).alias("customers"),
            *[round_half_even(F.avg(c), 2).alias(c) for c in features],
        )

    return level("cluster", cluster_col).unionByName(level("segment", name_col))


def segment_affinity(
    df: DataFrame, segment_col: str = "SegmentName", category_col: str = "PreferedOrderCat", max_levels: int = 10_000
) -> DataFrame:
    """Share of each segment preferring each category (1 place); 0 for absent pairs.

    The category vocabulary is gathered once (bounded by ``max_levels``) so
    that absent pairs can be filled without joining two data-derived sets.
    """
    counts = df.groupBy(F.col(segment_col).alias("SegmentName"), F.col(category_col).alias("category")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cats = [r[0] for r in df.select(category_col).distinct().limit(max_levels + 1).collect()]
    if len(cats) > max_levels:
        raise ValueError(f"{category_col} has more than {max_levels} values")
    cats = [c for c in cats if c is not None]
    sizes = counts.groupBy("SegmentName").agg(F.sum("n").alias("size"))
    grid = sizes.select("SegmentName", "size", F.explode(F.array(*[F.lit(c) for c in sorted(cats)])).alias("category"))
    return grid.join(counts, ["SegmentName", "category"], "left").select(
        "SegmentName",
        "category",
        round_half_even(100.0 * F.coalesce(F.col("n"), F.lit(0)) / F.col("size"), 1).alias("pct"),
    )
