"""Quality rules whose cutoffs keep the share of good documents they reject under control.

Every text is measured once.  A quarter of the labelled documents shows how
far each measure spreads among good ones; the cutoffs of all rules then move
together, in units of that spread.  On the other labelled documents the
strictness is chosen that rejects most bad ones among those for which an exact
binomial bound limits the share of good documents that any rule rejects.
Strictness is tried from the laxest on and the search ends at the first that
fails, so only the number of strata needs a correction for multiple tests.

Defined cases: a null text is empty; a stratum with too few labelled rows for
the bound takes the cutoffs of all strata together, which limit the rejected
share over all labelled documents but not in that stratum; if all together are
too few, only the fixed minimum applies; a null stratum is a
stratum of its own; documents repeated under one id are each measured and
judged by themselves; other columns are left alone.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions import broadcast_checked
from shopsight.llm.common import free_name, struct_array, text_slices
from shopsight.session import checkpoint_root, ship_package
from shopsight.sources.tables import read_table

#: Words in a window that counts as repeated when the text holds it twice.
REPEAT_WINDOW = 8
#: Documents below this many words, or with a larger percentage of repeated words, always go.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long, n_marks long"
#: Rule name to (measure, what it is divided by, largest cutoff); documents above the cutoff go.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 4.0),
    "repeated_words": ("n_repeat_words", "n_words", 1.0),
    "repeated_lines": ("n_dup_lines", "n_lines", 1.0),
    "capitals": ("n_upper", "word_chars", 1.0),
    "exclamations_per_word": ("n_marks", "n_words", 4.0),
    "word_length": ("word_chars", "n_words", 40.0),
}
#: Cutoffs of each rule: this many equal steps down from the largest.  As many degrees of strictness are tried.
STEPS = 200
#: Degrees of strictness in one spread of the good documents.
DEGREES = 10


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that stand in a window found at least twice in the text, first occurrence included."""
    if len(words) <= window:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    windows = [line[a : b - 1] for a, b in zip([0, *ends], ends[window - 1 :])]
    if len(set(windows)) == len(windows):
        return 0
    times, covered, upto = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered += i + window - max(i, upto)
            upto = i + window
    return covered


def measure_text(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are runs of anything but ASCII white space."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        raw.count(b"!") + raw.count(b"?"),
    )


def _measure(texts: pa.Array) -> pa.Array:
    return struct_array((measure_text(t) for part in text_slices(texts) for t in part), MEASURES)


def quality_measures(text: Column) -> Column:
    """A struct of the measures of each text."""
    return F.arrow_udf(_measure, f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")(text)


def rejection_bound(rejected: int, total: int, error: float) -> float:
    """Exact upper confidence bound (level 1 - error) of a share of which ``rejected`` of ``total`` were seen."""
    if rejected >= total:
        return 1.0
    ways = [math.lgamma(total + 1) - math.lgamma(i + 1) - math.lgamma(total - i + 1) for i in range(rejected + 1)]
    low, high = rejected / total, 1.0
    for _ in range(50):
        p = (low + high) / 2
        if p in (0.0, 1.0):
            break
        chance = sum(math.exp(w + i * math.log(p) + (total - i) * math.log1p(-p)) for i, w in enumerate(ways))
        low, high = (p, high) if chance > error else (low, p)
    return high


def choose_cutoff(good: list[int], bad: list[int], max_share: float, error: float) -> int | None:
    """The step whose cutoff rejects most bad rows while the bound on good ones holds; None if no step helps.

    ``good`` and ``bad`` count the rows by the number of steps that reject them, from 0 to ``STEPS``.
    """
    total, lost, caught, best = sum(good), 0, 0, (0, None)
    for step in range(STEPS, 0, -1):
        lost, caught = lost + good[step], caught + bad[step]
        if lost > max_share * total or rejection_bound(lost, total, error) > max_share:
            break
        best = max(best, (caught, step), key=lambda x: x[0])
    return best[1]


def _rule_step(measures: str, rule: str) -> Column:
    """How many of a rule's cutoffs reject the row: cutoff k of ``STEPS`` is k - 1 steps up from zero."""
    value, per, top = RULES[rule]
    ratio = F.col(f"{measures}.{value}") / F.greatest(F.col(f"{measures}.{per}"), F.lit(1))
    return F.least(F.ceil(ratio * (STEPS / top)), F.lit(STEPS)).cast("int")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, measures: str = "measures", stratum: str = "lang", max_share: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoff steps per stratum, fitted on the labelled rows of ``measured`` (doc_id, stratum, measures).

    ``labels`` has doc_id and quality (1 good, 0 bad).  In every stratum with
    enough labels, with probability 1 - ``error`` over all of them, the rules
    together reject at most ``max_share`` of the good documents; for the other
    strata this holds only over all strata together.  Returns stratum and
    steps, an array in the order of ``RULES``, null without a cutoff.
    """
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_good"))
    own = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    steps = [_rule_step(measures, r).alias(f"s{i}") for i, r in enumerate(RULES)]
    groups = F.explode(F.array(F.struct(F.lit(False).alias("pooled"), "stratum"), F.struct(F.lit(True).alias("pooled"), F.lit("").alias("stratum"))))
    shapes = F.pmod(F.xxhash64("doc_id", F.lit("spread")), F.lit(4)) == 0
    rows = measured.select("doc_id", own, *steps).join(marked, "doc_id").select("*", shapes.alias("shapes"), groups.alias("g")).drop("stratum").select("*", "g.*")

    middle = [F.expr(f"cast(percentile(s{i}, 0.5) as int)").alias(f"m{i}") for i in range(len(RULES))]
    spread = [F.expr(f"greatest(1, cast(ceil(percentile(s{i}, 0.99)) as int) - cast(percentile(s{i}, 0.5) as int))").alias(f"w{i}") for i in range(len(RULES))]
    spreads = rows.where("shapes and _good = 1").groupBy("pooled", "stratum").agg(*middle, *spread)
    degree = F.greatest(F.lit(0), F.least(F.lit(STEPS), F.greatest(*[F.floor((F.col(f"s{i}") - F.col(f"m{i}")) * DEGREES / F.col(f"w{i}")) for i in range(len(RULES))]))).cast("int")
    keys = ["pooled", "stratum", *(f"{x}{i}" for x in "mw" for i in range(len(RULES)))]
    counts = (
        rows.where("not shapes")
        .join(broadcast_checked(spreads), ["pooled", "stratum"])
        .groupBy(*keys, degree.alias("degree"))
        .agg(F.sum((F.col("_good") == 1).cast("long")).alias("good"), F.sum((F.col("_good") != 1).cast("long")).alias("bad"))
    )
    strata = measured.select(own).distinct()
    level = error / (strata.count() + 1)

    def choose(found: pd.DataFrame) -> pd.DataFrame:
        good, bad = [0] * (STEPS + 1), [0] * (STEPS + 1)
        for k, g, b in zip(found.degree, found.good, found.bad):
            good[k], bad[k] = int(g), int(b)
        first, best = found.iloc[0], choose_cutoff(good, bad, max_share, level)
        steps = None if best is None else [int(first[f"m{i}"] + -(-best * first[f"w{i}"] // DEGREES)) for i in range(len(RULES))]
        enough = sum(good) > 0 and rejection_bound(0, sum(good), level) <= max_share
        return pd.DataFrame({"pooled": [first.pooled], "stratum": [first.stratum], "steps": [steps], "enough": [enough]})

    fitted = counts.groupBy("pooled", "stratum").applyInPandas(choose, "pooled boolean, stratum string, steps array<int>, enough boolean").checkpoint()
    together = fitted.where("pooled").select(F.col("steps").alias("_all"))
    single = fitted.where("not pooled and enough").select("stratum", "steps", "enough")
    return strata.join(single, "stratum", "left").join(F.broadcast(together), how="left").select("stratum", F.when(F.col("enough"), F.col("steps")).otherwise(F.col("_all")).alias("steps"))


def with_verdict(measured: DataFrame, cutoffs: DataFrame, measures: str = "measures", stratum: str = "lang", failed: str = "base_failed", kept: str = "kept") -> DataFrame:
    """Add whether the fixed minimum fails and whether a document is kept by it and by its stratum's cutoffs."""
    mine, steps = free_name(measured, "stratum_of_row"), free_name(measured, "steps_of_stratum")
    m = lambda name: F.col(f"{measures}.{name}")
    over = [F.coalesce(_rule_step(measures, r) >= F.col(steps)[i], F.lit(False)) for i, r in enumerate(RULES)]
    return (
        measured.withColumn(mine, F.coalesce(F.col(stratum).cast("string"), F.lit("")))
        .join(broadcast_checked(cutoffs.select(F.col("stratum").alias(mine), F.col("steps").alias(steps))), mine, "left")
        .withColumn(failed, (m("n_words") < MIN_WORDS) | (m("n_repeat_words") * 100 > m("n_words") * MAX_REPEAT_PERCENT))
        .withColumn(kept, ~F.col(failed) & ~F.greatest(*over))
        .drop(mine, steps)
    )


def filter_quality(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    name = free_name(docs, "measures")
    measured = docs.withColumn(name, quality_measures(F.col("text")))
    cutoffs = fit_cutoffs(measured, labels, name, **fit).checkpoint()
    failed, kept = free_name(docs, "failed"), free_name(docs, "kept")
    return with_verdict(measured, cutoffs, name, failed=failed, kept=kept).where(F.col(kept)).select(docs.columns)


def document_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs learned from the quality labels."""
    ship_package(spark)
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    measured = docs.select("doc_id", "lang", quality_measures(F.col("text")).alias("measures")).checkpoint()
    judged = with_verdict(measured, fit_cutoffs(measured, read_table(spark, data_dir, "labels")).checkpoint())
    return judged.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept", "lang")
