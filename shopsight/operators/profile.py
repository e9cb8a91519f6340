"""Profiling of the prepared customer table: counts, rates, bins, densities, correlations.

Each profile is one or two aggregate passes.  Several columns are
profiled together by unpivoting them into ``(column, value)`` rows first,
so the number of Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import round_half_even, safe_ratio


def unpivot_text(df: DataFrame, columns: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Long rows ``(column, value as text)``, one per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])
    return df.select(F.inline(pairs))


def null_profile(before: DataFrame, after: DataFrame, exclude: Sequence[str] = ("file_row",)) -> DataFrame:
    """Null counts per column that has any, before and after imputation."""
    cols = [c for c in before.columns if c not in exclude]
    b = before.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    a_cols = [c for c in cols if c in after.columns]
    a = after.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in a_cols])
    b_long = b.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in cols])))
    a_long = a.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls_after")) for c in a_cols]))
    )
    return (
        b_long.filter(F.col("nulls") > 0)
        .join(a_long, "column", "left")
        .select("column", "nulls", F.coalesce("nulls_after", F.lit(0)).cast("long").alias("nulls_after"))
    )


def outlier_profile(filled: DataFrame, fences: dict) -> DataFrame:
    """Per measured column: its fences and the count of values strictly outside them."""
    cols = [c for c in fences if c in filled.columns]
    counts = filled.agg(
        *[
            F.count_if((F.col(c) < F.lit(fences[c][0])) | (F.col(c) > F.lit(fences[c][1]))).alias(c)
            if fences[c][0] is not None
            else F.lit(0).cast("long").alias(c)
            for c in cols
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(fences[c][0]).cast("double").alias("lower_fence"),
                F.lit(fences[c][1]).cast("double").alias("upper_fence"),
                F.col(c).cast("long").alias("outliers"),
            )
            for c in cols
        ]
    )
    return counts.select(F.inline(rows))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, diagonal included.

    r is taken over the rows where both columns are non-null (pairwise
    complete) and is null when either column is constant there.  One pass
    computes column means; a second pass has every partition reduce its
    rows to the d x d co-moment sums (numpy on Arrow batches, shifted by
    those means for numerical stability), and the sums are added up by a
    keyed aggregate.  Only d x d numbers reach the driver, whatever the row
    count.
    """
    import numpy as np
    import pandas as pd

    from shopsight.session import ship_package

    ship_package(df.sparkSession)
    cols = list(columns)
    d = len(cols)
    means_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([means_row[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    names = ["n", "sx", "sy", "sxx", "syy", "sxy"]

    def moments(it):
        acc = {k: np.zeros((d, d)) for k in names}
        for pdf in it:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            acc["n"] += m.T @ m
            acc["sx"] += x0.T @ m
            acc["sy"] += m.T @ x0
            acc["sxx"] += (x0 * x0).T @ m
            acc["syy"] += m.T @ (x0 * x0)
            acc["sxy"] += x0.T @ x0
        yield pd.DataFrame({k: [acc[k].ravel().tolist()] for k in names})

    schema = ", ".join(f"{k} array<double>" for k in names)
    parts = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInPandas(moments, schema)
    summed = (
        parts.select(F.posexplode(F.arrays_zip(*names)).alias("pos", "v"))
        .groupBy("pos")
        .agg(*[F.sum(F.col("v")[k]).alias(k) for k in names])
        .collect()
    )
    tot = {k: np.zeros(d * d) for k in names}
    for r in summed:
        for k in names:
            tot[k][r["pos"]] = r[k]
    n = tot["n"]
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = n * tot["sxy"] - tot["sx"] * tot["sy"]
        vx = n * tot["sxx"] - tot["sx"] ** 2
        vy = n * tot["syy"] - tot["sy"] ** 2
        r = cov / np.sqrt(vx * vy)
    rows = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            k = i * d + j
            ok = n[k] >= 2 and vx[k] > 0 and vy[k] > 0 and np.isfinite(r[k])
            # 12 decimals: identical columns get identical r despite summation order.
            rows.append((x, y, round(float(min(1.0, max(-1.0, r[k]))), 12) if ok else None))
    # Symmetrise exactly: r(x, y) and r(y, x) come from the same sums.
    fixed = {}
    for x, y, v in rows:
        fixed[(x, y)] = v if (y, x) not in fixed else fixed[(y, x)]
    return df.sparkSession.createDataFrame([(x, y, fixed[(x, y)]) for x, y, _ in rows], "x string, y string, r double")


def correlation_matrix_sql_aggregates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same matrix from Spark's ``corr`` aggregate, one per unordered pair.

    Exact two-pass statistics in the JVM; kept for small column counts and
    as a cross-check of ``correlation_matrix``.
    """
    aggs = []
    pairs = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv = F.when(both, F.col(x).cast("double"))
            yv = F.when(both, F.col(y).cast("double"))
            alias = f"r_{i}_{columns.index(y)}"
            aggs.append(F.corr(xv, yv).alias(alias))
            pairs.append((x, y, alias))
    row = df.agg(*aggs)
    entries = []
    for x, y, alias in pairs:
        r = F.when(F.isnan(F.col(alias)), None).otherwise(F.col(alias))
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), r.alias("r")))
    return row.select(F.inline(F.array(*entries)))


def churn_drivers(corr: DataFrame, target: str = "Churn", top_n: int = 10) -> DataFrame:
    """The ``top_n`` columns with the largest absolute correlation to ``target``."""
    top = (
        corr.filter((F.col("y") == target) & (F.col("x") != target) & F.col("r").isNotNull())
        .orderBy(F.desc(F.abs("r")), F.asc("x"))
        .limit(top_n)
    )
    w = Window.orderBy(F.desc(F.abs("r")), F.asc("x"))
    return top.select(F.col("x").alias("column"), "r", F.row_number().over(w).cast("int").alias("rank"))


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: str = "CustomerID") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded key hash.

    The draw depends only on the seed and the key, never on partitioning;
    every row has the same chance.  Planned as a top-n, so no full sort.
    """
    from shopsight.functions import hash_fraction

    return df.withColumn("_u", hash_fraction(seed, key)).orderBy("_u", key).limit(n).drop("_u")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and share of each non-null value (as text) of several columns."""
    long = unpivot_text(df, columns).filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column"))
    return counts.select("column", "value", "count", (100.0 * F.col("count") / total).alias("pct"))


def churn_rate(df: DataFrame, label: str = "Churn") -> DataFrame:
    """Churn percentage (1 place) and the matching "one in N" figure."""
    agg = df.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label) == 1).alias("churned"),
    )
    pct = round_half_even(safe_ratio(100.0 * F.col("churned"), F.col("customers")), 1)
    out = agg.withColumn("churn_rate_pct", pct)
    one_in = round_half_even(F.when(F.col("churn_rate_pct") != 0, 100.0 / F.col("churn_rate_pct")), 0)
    return out.withColumn("one_in_n", one_in.cast("long"))


def churn_by_group(df: DataFrame, group: str = "SatisfactionScore", label: str = "Churn") -> DataFrame:
    """Customers and churn percentage (1 place) per value of ``group``."""
    return (
        df.groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            round_half_even(100.0 * F.avg(F.col(label)), 1).alias("churn_pct"),
        )
        .orderBy(group)
    )


def spend_by_group(df: DataFrame, group: str = "State", measure: str = "EstimatedAnnualSpendINR") -> DataFrame:
    """Customers and mean spend (whole number) per group, highest first."""
    return (
        df.groupBy(group)
        .agg(F.count(F.lit(1)).alias("customers"), round_half_even(F.avg(measure), 0).alias("avg_spend"))
        .orderBy(F.desc("avg_spend"), F.asc(group))
    )


def churn_crosstab(df: DataFrame, dimensions: Sequence[str] = ("Gender", "Complain"), label: str = "Churn") -> DataFrame:
    """Row percentages of retained and churned customers per value of each dimension."""
    long = df.select(
        F.col(label).alias("_y"),
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
        ),
    )
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("customers"),
        (100.0 * F.count_if(F.col("_y") == 0) / F.count(F.lit(1))).alias("retained_pct"),
        (100.0 * F.count_if(F.col("_y") == 1) / F.count(F.lit(1))).alias("churned_pct"),
    )


def lifecycle_curve(
    df: DataFrame,
    keys: Sequence[str] = (),
    tenure: str = "Tenure",
    measure: str = "Monetary",
    min_customers: int = 3,
) -> DataFrame:
    """Mean ``measure`` and customer count per whole tenure month (half-even rounding)."""
    month = round_half_even(F.col(tenure), 0).cast("int").alias("TenureMonth")
    return (
        df.filter(F.col(tenure).isNotNull())
        .groupBy(*keys, month)
        .agg(F.avg(measure).alias("AvgMonetary"), F.count(F.lit(1)).alias("CustomerCount"))
        .filter(F.col("CustomerCount") >= min_customers)
        .orderBy(*keys, "TenureMonth")
    )


# --- distributions ------------------------------------------------------------------


def _bin_index(x: Column, lo: Column, hi: Column, nbins: Column) -> Column:
    width = (hi - lo) / nbins
    raw = F.floor((x - lo) * nbins / (hi - lo)).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), nbins - 1)
    # Agree with the printed edges: lower(i) = lo + i * width.
    idx = F.when(x < lo + idx * width, idx - 1).otherwise(idx)
    idx = F.when((x >= lo + (idx + 1) * width) & (idx != nbins - 1), idx + 1).otherwise(idx)
    return idx


def histogram(df: DataFrame, specs: dict[str, int | str]) -> DataFrame:
    """Equal-width histograms over [min, max]; bins left-closed, the last closed.

    ``specs`` maps a column to a bin count, or to ``"auto"`` for the smaller
    of the Sturges and Freedman-Diaconis widths.  A constant column gets one
    bin [v - 0.5, v + 0.5].  Empty bins are kept.
    """
    stats_aggs = []
    for c in specs:
        stats_aggs += [
            F.min(c).alias(f"lo_{c}"),
            F.max(c).alias(f"hi_{c}"),
            F.count(c).alias(f"n_{c}"),
            F.percentile(F.col(c), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q_{c}"),
        ]
    stats = df.agg(*stats_aggs)

    curves = []
    for c, spec in specs.items():
        lo, hi, n, q = F.col(f"lo_{c}"), F.col(f"hi_{c}"), F.col(f"n_{c}"), F.col(f"q_{c}")
        if spec == "auto":
            rng = hi - lo
            sturges = rng / (F.log2(n.cast("double")) + 1.0)
            fd = 2.0 * (q[1] - q[0]) * F.pow(n.cast("double"), -1.0 / 3.0)
            width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
            nbins = F.greatest(F.ceil(rng / width).cast("int"), F.lit(1))
        else:
            nbins = F.lit(int(spec))
        curves.append(
            F.struct(
                F.lit(c).alias("feature"),
                lo.cast("double").alias("lo"),
                hi.cast("double").alias("hi"),
                F.when(hi == lo, F.lit(1)).otherwise(nbins).cast("int").alias("nbins"),
            )
        )
    bins = stats.select(F.inline(F.array(*curves))).filter(F.col("lo").isNotNull())
    # A few features x bins: a bounded table, broadcast below.
    edges = bins.select(
        "feature", "lo", "hi", "nbins", F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin")
    ).select(
        "feature",
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo") - 0.5)
        .otherwise(F.col("lo") + F.col("bin") * ((F.col("hi") - F.col("lo")) / F.col("nbins")))
        .alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo") + 0.5)
        .when(F.col("bin") == F.col("nbins") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * ((F.col("hi") - F.col("lo")) / F.col("nbins")))
        .alias("upper"),
    )
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in specs]))
    ).filter(F.col("x").isNotNull())
    located = values.join(F.broadcast(bins), "feature").select(
        "feature",
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(_bin_index(F.col("x"), F.col("lo"), F.col("hi"), F.col("nbins")))
        .alias("bin"),
    )
    counts = located.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    return (
        F.broadcast(edges)
        .join(counts, ["feature", "bin"], "left")
        .select("feature", F.col("bin").cast("int"), "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def kernel_density(
    df: DataFrame,
    curves: Sequence[tuple[str, str | None]],
    points: int = 200,
    label: str = "Churn",
) -> DataFrame:
    """Gaussian kernel density curves, bandwidth = sample std x n^(-1/5).

    ``curves`` lists ``(feature, split)`` pairs: split ``None`` gives one
    curve over all rows, a column name gives one curve per value of it.
    Values are first collapsed to ``(value, multiplicity)`` per curve, so the
    work is distinct values x grid points, and the grid (curves x points) is
    broadcast.
    """
    parts = []
    for feature, split in curves:
        key = F.col(split).cast("int") if split else F.lit(None).cast("int")
        parts.append(
            df.select(F.lit(feature).alias("feature"), key.alias("churn"), F.col(feature).cast("double").alias("v"))
        )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    curve_id = F.concat_ws("|", F.col("feature"), F.coalesce(F.col("churn").cast("string"), F.lit("all")))
    values = values.filter(F.col("v").isNotNull()).withColumn("curve", curve_id)
    distinct = values.groupBy("curve", "v").agg(F.count(F.lit(1)).alias("w"))
    stats = (
        values.groupBy("curve", "feature", "churn")
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    )
    step = (F.col("hi") - F.col("lo") + 6.0 * F.col("h")) / F.lit(points - 1)
    grid = stats.select(
        "curve", "feature", "churn", "n", "h", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn(
        "x",
        F.when(F.col("point") == points - 1, F.col("hi") + 3.0 * F.col("h")).otherwise(
            F.col("lo") - 3.0 * F.col("h") + F.col("point") * step
        ),
    )
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    u = (F.col("x") - F.col("v")) / F.col("h")
    joined = distinct.join(F.broadcast(grid), "curve")
    return joined.groupBy("feature", "churn", "point").agg(
        F.first("x").alias("x"),
        (F.sum(F.col("w") * F.exp(-0.5 * u * u)) * norm / (F.first("n") * F.first("h"))).alias("density"),
    ).select(
        F.col("feature"), F.col("churn").cast("int"), F.col("point").cast("int"), "x", "density"
    )


# --- headline values -------------------------------------------------------------------


def top_values(df: DataFrame, fields: dict[str, int]) -> DataFrame:
    """For each field, its ``k`` most frequent values (ties by value)."""
    long = unpivot_text(df, list(fields), name="field").filter(F.col("value").isNotNull())
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("field").orderBy(F.desc("customers"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    limit = None
    for f, k in fields.items():
        cond = (F.col("field") == f) & (F.col("rank") <= k)
        limit = cond if limit is None else limit | cond
    return ranked.filter(limit).select("field", "rank", "value", "customers")


def eda_insights(df: DataFrame) -> DataFrame:
    """Five computed findings: churn rate, top city, category, payment mode and state."""
    rate = churn_rate(df).select(
        F.lit("churn_rate").alias("finding"), F.lit(None).cast("string").alias("value"),
        F.col("churn_rate_pct").cast("double").alias("measure"),
    )
    tops = top_values(df, {"City": 1, "PreferedOrderCat": 1, "PreferredPaymentMode": 1}).select(
        F.when(F.col("field") == "City", "top_city")
        .when(F.col("field") == "PreferedOrderCat", "top_category")
        .otherwise("top_payment")
        .alias("finding"),
        "value",
        F.col("customers").cast("double").alias("measure"),
    )
    state = spend_by_group(df, "State").limit(1).select(
        F.lit("top_spending_state").alias("finding"), F.col("State").alias("value"),
        F.col("avg_spend").cast("double").alias("measure"),
    )
    return rate.unionByName(tops).unionByName(state)
