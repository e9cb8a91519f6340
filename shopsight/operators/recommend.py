"""Category recommendation from the categories of each customer's nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import round_half_even
from shopsight.operators.neighbors import standardize

# Behaviour space of the neighbour search.
NEIGHBOR_FEATURES = ["CityTier", "Recency", "Frequency", "Monetary", "EngagementScore", "SatisfactionScore"]

NO_RECOMMENDATION = "No confident recommendation yet"


def knn_features(df: DataFrame, key: str = "CustomerID") -> DataFrame:
    """The z-scored behaviour features of every customer as an array."""
    return standardize(df, NEIGHBOR_FEATURES, keep=[key])


def behavior_features(
    df: DataFrame, segment_col: str = "SegmentName", key: str = "CustomerID", max_levels: int = 1000
) -> DataFrame:
    """Behaviour features plus one 0/1 indicator per segment; medians fill nulls; all z-scored.

    The preferred category is left out on purpose: it is what gets predicted.
    """
    levels = [r[0] for r in df.select(segment_col).distinct().limit(max_levels + 1).collect() if r[0] is not None]
    if len(levels) > max_levels:
        raise ValueError(f"{segment_col} has more than {max_levels} values")
    levels.sort()
    indicator_cols = {f"_seg_{i}": F.col(segment_col).eqNullSafe(F.lit(v)).cast("double") for i, v in enumerate(levels)}
    wide = df.select(key, *[F.col(c).cast("double").alias(c) for c in NEIGHBOR_FEATURES], *[e.alias(n) for n, e in indicator_cols.items()])
    cols = NEIGHBOR_FEATURES + list(indicator_cols)
    medians = wide.agg(*[F.median(c).alias(c) for c in NEIGHBOR_FEATURES]).first()
    filled = wide.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c])) for c in NEIGHBOR_FEATURES if medians[c] is not None})
    return standardize(filled, cols, keep=[key])


def neighbor_votes(
    knn: DataFrame, rows: DataFrame, key: str = "CustomerID", category_col: str = "PreferedOrderCat", top: int = 2
) -> DataFrame:
    """Top categories among a customer's neighbours, other than the customer's own.

    confidence = 100 x votes / all neighbours (own category included),
    rounded half to even to one place; ties by category text.
    """
    cats = rows.select(F.col(key).alias("_nid"), F.col(category_col).alias("category"))
    own = rows.select(F.col(key), F.col(category_col).alias("_own"))
    # Dealt by customer once: counting, ranking and the customer's own category need no other shuffle.
    found = knn.join(cats, F.col("neighbor_id") == F.col("_nid")).select(key, "category").repartition(key)
    votes = found.groupBy(key, "category").agg(F.count(F.lit(1)).alias("votes"))
    total = F.sum("votes").over(Window.partitionBy(key))
    counted = votes.withColumn("_all", total).join(own, key, "left")
    others = counted.filter(~F.col("category").eqNullSafe(F.col("_own")) & F.col("category").isNotNull())
    w = Window.partitionBy(key).orderBy(F.desc("votes"), F.asc("category"))
    return (
        others.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select(
            key, "rank", "category", "votes",
            round_half_even(100.0 * F.col("votes") / F.col("_all"), 1).alias("confidence"),
        )
    )


def _reasons(rows: DataFrame, votes: DataFrame, affinity: DataFrame, key: str, segment_col: str) -> DataFrame:
    seg = rows.select(key, F.col(segment_col).alias("_seg"))
    shares = affinity.select(F.col("SegmentName").alias("_seg"), "category", F.col("pct").alias("_share"))
    # The affinity table has segments x categories rows: broadcast.
    explained = votes.join(seg, key).join(F.broadcast(shares), ["_seg", "category"], "left")
    phrase = F.when(
        F.col("_share") > 0,
        F.format_string("%s: chosen by similar customers; %s%% of %s prefer it", F.col("category"),
                        F.format_number(F.col("_share"), 1), F.col("_seg")),
    ).otherwise(F.format_string("%s: chosen by similar customers", F.col("category")))
    per_customer = explained.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("rank", phrase.alias("text")))).alias("_parts")
    )
    return per_customer.select(key, F.array_join(F.transform("_parts", lambda p: p["text"]), "; ").alias("reason"))


def explain_recommendations(
    rows: DataFrame, votes: DataFrame, affinity: DataFrame, key: str = "CustomerID", segment_col: str = "SegmentName"
) -> DataFrame:
    """Per customer, why its categories were recommended (affinity never changes the ranking)."""
    reasons = _reasons(rows, votes, affinity, key, segment_col)
    return rows.select(key, segment_col).join(reasons, key, "left").select(
        key, segment_col, F.coalesce("reason", F.lit(NO_RECOMMENDATION)).alias("reason")
    )


def category_recommendations(
    rows: DataFrame,
    votes: DataFrame,
    affinity: DataFrame,
    key: str = "CustomerID",
    segment_col: str = "SegmentName",
    category_col: str = "PreferedOrderCat",
) -> DataFrame:
    """One row per customer: current category, two recommendations with confidences, a reason."""
    picks = votes.groupBy(key).agg(
        F.max(F.when(F.col("rank") == 1, F.col("category"))).alias("RecommendedCategory1"),
        F.max(F.when(F.col("rank") == 1, F.col("confidence"))).alias("Confidence1"),
        F.max(F.when(F.col("rank") == 2, F.col("category"))).alias("RecommendedCategory2"),
        F.max(F.when(F.col("rank") == 2, F.col("confidence"))).alias("Confidence2"),
    )
    reasons = _reasons(rows, votes, affinity, key, segment_col)
    base = rows.select(key, F.col(segment_col).alias("SegmentName"), F.col(category_col).alias("CurrentCategory"))
    out = base.join(picks, key, "left").join(reasons, key, "left")
    return out.select(
        key,
        "SegmentName",
        "CurrentCategory",
        F.coalesce("RecommendedCategory1", F.lit("")).alias("RecommendedCategory1"),
        "Confidence1",
        F.coalesce("RecommendedCategory2", F.lit("")).alias("RecommendedCategory2"),
        "Confidence2",
        F.coalesce("reason", F.lit(NO_RECOMMENDATION)).alias("Reason"),
    )
