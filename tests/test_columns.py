"""Numbering and running totals over many range slices."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsight.functions import distributed_row_number
from shopsight.operators.evaluation import cumulative_from_top, score_counts


def test_row_numbers_stay_unique_over_slices(spark):
    rows = spark.range(60_000).select("id", F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    numbered = distributed_row_number(rows.repartition(7), [F.col("k"), F.col("id")], buckets=6)
    got = numbered.orderBy("row_number").select("row_number", "k", "more").collect()
    assert [r.row_number for r in got] == list(range(1, 60_001))
    assert all(a.k <= b.k for a, b in zip(got, got[1:]))


def test_running_totals_over_slices(spark):
    rows = spark.range(20_000).select((F.col("id") % 2).alias("y"), (F.pmod(F.xxhash64("id"), F.lit(5000)) / 5000).alias("p"))
    got = cumulative_from_top(score_counts(rows, "y", "p"), buckets=6).orderBy("idx").collect()
    pos = 0
    for place, r in enumerate(got, 1):
        pos += r.pos
        assert (r.idx, r.cum_pos) == (place, pos)
