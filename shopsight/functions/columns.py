"""Rounding, hashing, date arithmetic and join-size helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.session import checkpoint_root

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Round half to even ("banker's rounding"); ``round`` in Spark is half-up.

    The value is first settled to ``places + 6`` decimals, so that a double
    which misses an exact tie only by binary representation error (such as
    102937.97499999999 for 4 x 302.75875 x 85) is treated as the tie it
    stands for.
    """
    return F.bround(F.bround(_col(c), places + 6), places)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, or null when den is 0 or null (ANSI division would raise)."""
    return F.try_divide(_col(num), _col(den))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, rounded down.

    Computed on microseconds so that calendar midnights do not matter
    (``datediff`` would count midnights instead).
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def hash_fraction(seed: int, *cols: Column | str) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the columns.

    Built from ``md5`` so that the same draw is reproducible in any engine and
    independent of partitioning.  48 bits of the digest are used.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[_col(c).cast("string") for c in cols])
    top = F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("double")
    return top / F.lit(float(16**12))


def hash_slot(c: Column | str, buckets: int | Column) -> Column:
    """A stable bucket in [0, buckets) from the md5 digest of a column's text.

    The first 32 bits of the digest, read as a non-negative number, modulo
    ``buckets`` (a number or a column).
    """
    digest = F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 8), 16, 10).cast("long")
    n = buckets if isinstance(buckets, Column) else F.lit(buckets)
    return F.pmod(digest, n).cast("int")


def broadcast_checked(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Lookups are small by design, but the check keeps a mis-sized input from
    being shipped to every executor: above ``max_rows`` the join is left to
    the planner (adaptive execution still broadcasts when the measured size
    allows it).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def range_buckets(df: DataFrame, rows_per_bucket: int = 1_000_000, max_buckets: int = 4096) -> int:
    """A bucket count for range partitioning: about one per ``rows_per_bucket`` rows."""
    import math

    return max(1, min(max_buckets, math.ceil(df.count() / rows_per_bucket)))


def range_slices(df: DataFrame, order: list[Column], buckets: int) -> DataFrame:
    """Add ``_b``, the slice of each row in the order given: every row of a lower slice comes before those of a higher one.

    Spark samples the bounds of a range partitioning anew for each plan that
    contains it, so the sliced rows are checkpointed: whatever is derived
    from them then sees one and the same assignment.
    """
    if buckets == 1:
        return df.withColumn("_b", F.lit(0))
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(buckets, *order).withColumn("_b", F.spark_partition_id()).checkpoint()


def distributed_row_number(df: DataFrame, order: list[Column], buckets: int | None = None) -> DataFrame:
    """Add ``row_number`` (1-based) in the total order ``order``, without a global window.

    Rows are range-partitioned by the order into ``buckets`` slices, numbered
    within their slice, and shifted by the sizes of all earlier slices (a
    ``buckets``-row table).  ``order`` must be a total order (include a key
    as the last tie-breaker) so that the numbering is deterministic.
    """
    from pyspark.sql import Window

    buckets = buckets or range_buckets(df)
    ranged = range_slices(df, order, buckets)
    sizes = ranged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_b").orderBy(*order))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_b")
        .withColumn("row_number", F.col("_local") + F.col("_off"))
        .drop("_b", "_local", "_off")
    )


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (a fitted scalar) to every row.

    ``scalars`` must be a global aggregate, which has exactly one row, so the
    broadcast is a single row and the join multiplies nothing.
    """
    return df.join(F.broadcast(scalars), how="cross")


def in_stable_order(df: DataFrame, *columns: str, rows_per_partition: int = 500_000) -> DataFrame:
    """Place rows by their values alone: the same partitions in the same order, whatever came before.

    Seeded fits draw rows by partition and position, so they repeat only on
    input placed this way.  ``columns`` must tell apart all rows that differ.
    The number of partitions follows from the row count: iterative fits run a
    job per iteration, which many small partitions would slow down.
    """
    import math

    parts = max(1, math.ceil(df.count() / rows_per_partition))
    return df.repartition(parts, *columns).sortWithinPartitions(*columns)
