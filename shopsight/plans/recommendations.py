"""Recommendation jobs: nearest customers and the categories they prefer.

``knn_join`` and ``neighbor_votes`` work in the behaviour space of the
prepared table alone; ``category_recommendations`` adds one indicator per
k-means segment name to that space and explains each pick by the
category's popularity in the customer's segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import neighbors, recommend, segments
from shopsight.plans import segmentation
from shopsight.plans import snapshot as snap
from shopsight.sources import write_table

NEIGHBOURS = 10


def knn_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = recommend.knn_features(snap.prepared_table(spark, data_dir))
    return neighbors.knn_join(feats, k=NEIGHBOURS)


def neighbor_votes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = snap.prepared_table(spark, data_dir)
    knn = neighbors.knn_join(recommend.knn_features(prepared), k=NEIGHBOURS)
    return recommend.neighbor_votes(knn, prepared)


def recommendations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(recommendation table, segment-by-category affinity)."""
    prepared = snap.prepared_table(spark, data_dir)
    rows = prepared.join(segmentation.named_segments(spark, data_dir, prepared), "CustomerID").cache()
    knn = neighbors.knn_join(recommend.behavior_features(rows), k=NEIGHBOURS)
    votes = recommend.neighbor_votes(knn, rows)
    affinity = segments.segment_affinity(rows, "SegmentName", "PreferedOrderCat")
    return recommend.category_recommendations(rows, votes, affinity), affinity


def category_recommendations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations(spark, data_dir)[0]


def run_recommendation_stage(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the recommendation table and the segment-by-category affinity report."""
    out = out_dir.rstrip("/")
    table, affinity = recommendations(spark, data_dir)
    write_table(table, f"{out}/category_recommendations")
    write_table(affinity, f"{out}/segment_affinity")
