"""Evaluation of churn scores: confusion counts, metrics, ROC curve, exact AUC.

These take labels, predictions and scores as columns, so they evaluate
any model (or any scoring rule) the same way.  Running sums over sorted
scores are computed without a global window: distinct scores are range
partitioned into buckets, each bucket is summed locally and shifted by the
totals of the buckets before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import attach_scalars, distributed_row_number, round_half_even
from shopsight.functions.columns import range_buckets, range_slices


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(df: DataFrame, label: str = "Churn", prediction: str = "prediction") -> DataFrame:
    """Counts of (actual, predicted) over {0, 1} x {0, 1}; all four cells present."""
    agg = df.agg(
        *[
            F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("rows"))
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return agg.select(F.inline(cells))


def _counts(df: DataFrame, label: str, prediction: str, keys: Sequence[str] = ()) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def classification_metrics(
    df: DataFrame, label: str = "Churn", prediction: str = "prediction", keys: Sequence[str] = (), places: int = 4
) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 score; 0 on a zero denominator."""
    c = _counts(df, label, prediction, keys)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(2.0 * precision * recall, precision + recall)
    return c.select(
        *keys,
        round_half_even(_ratio(tp + tn, tp + fp + fn + tn), places).alias("accuracy"),
        round_half_even(precision, places).alias("precision"),
        round_half_even(recall, places).alias("recall"),
        round_half_even(f1, places).alias("f1_score"),
    )


def classification_report(df: DataFrame, label: str = "Churn", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    c = _counts(df, label, prediction)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2.0 * p1 * r1, p1 + r1)
    f1_0 = _ratio(2.0 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = _ratio(tp + tn, total)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", null, null, acc, total),
        row("macro avg", (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f1_0 + f1_1) / 2.0, total),
        row(
            "weighted avg",
            _ratio(p0 * s0 + p1 * s1, total),
            _ratio(r0 * s0 + r1 * s1, total),
            _ratio(f1_0 * s0 + f1_1 * s1, total),
            total,
        ),
    )
    return c.select(F.inline(rows))


def score_counts(df: DataFrame, label: str, score: str, keys: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (a partial aggregate)."""
    return df.groupBy(*keys, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def cumulative_from_top(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Running totals of pos/neg over scores in descending order, without a global window.

    Distinct scores are range-partitioned into ``buckets`` slices; each slice
    is summed locally and shifted by the totals of all higher slices (a
    ``buckets``-row table).  Adds ``cum_pos``, ``cum_neg`` and the ordinal
    ``idx`` of each score counted from the top (1-based).
    """
    buckets = buckets or range_buckets(counts)
    ranged = range_slices(counts, [F.desc("score")], buckets)
    totals = ranged.groupBy("_b").agg(
        F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"), F.count(F.lit(1)).alias("_bc")
    )
    # A bucket-count-sized table: at most `buckets` rows.
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_bp").over(wb), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_bc").over(wb), F.lit(0)).alias("_oc"),
    )
    w = Window.partitionBy("_b").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "*",
        F.sum("pos").over(w).alias("_lp"),
        F.sum("neg").over(w).alias("_ln"),
        F.count(F.lit(1)).over(w).alias("_lc"),
    )
    return local.join(F.broadcast(offsets), "_b").select(
        *[c for c in counts.columns],
        (F.col("_lp") + F.col("_op")).alias("cum_pos"),
        (F.col("_ln") + F.col("_on")).alias("cum_neg"),
        (F.col("_lc") + F.col("_oc")).alias("idx"),
    )


def roc_curve(df: DataFrame, label: str = "Churn", score: str = "probability", drop_intermediate: bool = True) -> DataFrame:
    """ROC points: (0, 0), then one per distinct score, descending.

    Interior points whose steps in false and true positives equal those of
    the next point (equal-step collinear runs) are dropped; the first and
    last score points stay.  Rates are null when a class is absent.
    """
    counts = score_counts(df, label, score)
    cum = cumulative_from_top(counts).cache()  # read three times below
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("K"))
    pts = attach_scalars(cum, totals)
    if drop_intermediate:
        # Neighbours by ordinal: idx - 1 and idx + 1 (self-join on a computed key,
        # so no global window is needed).
        prev = cum.select((F.col("idx") + 1).alias("idx"), F.col("cum_pos").alias("pp"), F.col("cum_neg").alias("pn"))
        nxt = cum.select((F.col("idx") - 1).alias("idx"), F.col("cum_pos").alias("np"), F.col("cum_neg").alias("nn"))
        pts = pts.join(prev, "idx", "left").join(nxt, "idx", "left")
        interior = F.col("pp").isNotNull() & F.col("np").isNotNull()
        same = (F.col("cum_pos") - F.col("pp") == F.col("np") - F.col("cum_pos")) & (
            F.col("cum_neg") - F.col("pn") == F.col("nn") - F.col("cum_neg")
        )
        pts = pts.filter(~(interior & same))
    # Thinned curve points; one row per kept distinct score.
    kept = pts.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"),
        F.col("idx"),
    )
    origin = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
        F.lit(0).cast("long").alias("idx"),
    )
    allpts = origin.unionByName(kept)
    numbered = distributed_row_number(allpts, [F.col("idx")])
    return numbered.select((F.col("row_number") - 1).cast("int").alias("point"), "threshold", "fpr", "tpr")


def roc_auc(df: DataFrame, label: str = "Churn", score: str = "probability", places: int = 4) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    AUC = sum over distinct scores of pos(s) x (negatives scored lower +
    neg(s) / 2) / (P x N).  Null when a class is absent.
    """
    cum = cumulative_from_top(score_counts(df, label, score))
    agg = cum.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        # negatives below s = N - cum_neg(s); computed after the totals are known.
        F.sum(F.col("pos") * F.col("cum_neg")).alias("pos_x_negabove"),
        F.sum(F.col("pos") * F.col("neg")).alias("pos_x_tie"),
    )
    area = (
        F.col("P").cast("double") * F.col("N") - F.col("pos_x_negabove") + 0.5 * F.col("pos_x_tie")
    ) / (F.col("P").cast("double") * F.col("N"))
    return agg.select(round_half_even(F.when((F.col("P") > 0) & (F.col("N") > 0), area), places).alias("roc_auc"))


def probability_histogram(df: DataFrame, prob: str = "probability") -> DataFrame:
    """Customers per ten-percent band; bins right-closed, 0 counted in the first.

    Probabilities are clipped to [0, 1] and compared as exact decimals, so
    0.1 falls in bin 0 and 0.3 in bin 2.
    """
    p = F.least(F.greatest(F.col(prob).cast("decimal(20,10)"), F.lit(0).cast("decimal(20,10)")), F.lit(1).cast("decimal(20,10)"))
    b = F.greatest(F.ceil(p * 10).cast("int") - 1, F.lit(0))
    counts = df.filter(F.col(prob).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    bins = df.sparkSession.range(10).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin",
        F.format_string("%d-%d%%", F.col("bin") * 10, (F.col("bin") + 1) * 10).alias("label"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )
