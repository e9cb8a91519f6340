"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, data_dir),
works on all documents that the step before kept, and returns a DataFrame;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.llm.packing import pack_tokens
from shopsight.llm.quality import filter_quality
from shopsight.llm.simhash import drop_near_duplicates
from shopsight.llm.toxicity import drop_toxic
from shopsight.session import scratch_path
from shopsight.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return filter_quality(docs, read_table(spark, data_dir, "labels"))


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the documents in training sequences."""
    return pack_tokens(docs)


STAGES = [("quality rules", good_quality), ("toxicity", not_toxic), ("near duplicates", one_of_each), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
