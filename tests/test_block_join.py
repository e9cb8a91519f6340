"""Pairs of row blocks meet whatever the number of shuffle partitions."""

from __future__ import annotations

import pandas as pd

from shopsight.operators.neighbors import block_join


def test_every_pair_of_blocks_meets_without_merged_partitions(spark):
    rows = spark.range(60)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)

    def pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"pairs": [len(left) * len(right)]})

    spark.conf.set(merging, "false")
    try:
        met = block_join(rows, rows, "id", pairs, "pairs long", block_rows=10).toPandas()
    finally:
        spark.conf.set(merging, before)
    assert met["pairs"].sum() == 60 * 60
