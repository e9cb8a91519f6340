"""How far new records have moved from the data a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import attach_scalars


def _value_counts(df: DataFrame, features: Sequence[str], keys: Sequence[str], count: str) -> DataFrame:
    """Rows per key, feature and value; NaN counts as null."""
    values = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in features]
    long = df.select(*keys, *values).unpivot(list(keys), list(features), "feature", "x")
    return long.groupBy(*keys, "feature", "x").agg(F.count(F.lit(1)).alias(count))


def feature_drift(records: DataFrame, baseline: DataFrame, features: Sequence[str], time: str) -> DataFrame:
    """Missing values and Kolmogorov-Smirnov distance to ``baseline`` per month of ``time`` and feature.

    Both sides are first reduced to counts per distinct value, so the
    running shares are taken over values instead of rows.  The distance is
    null where either side has no value at all.
    """
    new = _value_counts(records.withColumn("month", F.trunc(time, "month")), features, ["month"], "a")
    months = records.agg(F.collect_set(F.trunc(time, "month")).alias("months"))  # one array of calendar months
    old = attach_scalars(_value_counts(baseline, features, [], "b"), months).withColumn("month", F.explode("months"))
    both = (
        new.withColumn("b", F.lit(0)).unionByName(old.drop("months").withColumn("a", F.lit(0)))
        .groupBy("month", "feature", "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    )
    group = Window.partitionBy("month", "feature")
    up_to = group.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(c: str):
        known = F.when(F.col("x").isNotNull(), F.col(c))
        return F.try_divide(F.sum(known).over(up_to), F.sum(known).over(group))

    def missing_pct(c: str):
        return F.try_divide(100.0 * F.sum(F.when(F.col("x").isNull(), F.col(c)).otherwise(0)), F.sum(c))

    return both.withColumn("gap", F.abs(share("a") - share("b"))).groupBy("month", "feature").agg(
        F.sum("a").alias("requests"),
        missing_pct("a").alias("missing_pct"),
        missing_pct("b").alias("snapshot_missing_pct"),
        F.max("gap").alias("distance"),
    )
