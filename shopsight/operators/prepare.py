"""Customer snapshot preparation: enrich, deduplicate, impute, cap, derive, encode.

Anything that learns from the data (medians, modes, quartile fences,
maxima, means, deviations, category vocabularies) is computed by a ``fit_*``
function as one global aggregate and returned as a small plain-Python
object; the matching ``apply_*`` function is a pure projection with those
values as literals.  Fitted objects serialise to JSON so that scoring jobs
reuse exactly the statistics of training.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import broadcast_checked, hash_slot, round_half_even
from shopsight.sources.transactions import MissingColumnsError

# The snapshot's columns in export order (the source spelling is kept).
SNAPSHOT_COLUMNS = [
    "CustomerID", "Churn", "Tenure", "PreferredLoginDevice", "CityTier", "WarehouseToHome",
    "PreferredPaymentMode", "Gender", "HourSpendOnApp", "NumberOfDeviceRegistered", "PreferedOrderCat",
    "SatisfactionScore", "MaritalStatus", "NumberOfAddress", "Complain", "OrderAmountHikeFromlastYear",
    "CouponUsed", "OrderCount", "DaySinceLastOrder", "CashbackAmount",
]

# Measured (double) columns: imputed with the median and capped at the IQR fences.
NUMERIC_COLUMNS = [
    "Tenure", "WarehouseToHome", "HourSpendOnApp", "NumberOfDeviceRegistered", "SatisfactionScore",
    "NumberOfAddress", "OrderAmountHikeFromlastYear", "CouponUsed", "OrderCount", "DaySinceLastOrder",
    "CashbackAmount",
]

# Text columns of the enriched snapshot: imputed with the most frequent value.
CATEGORICAL_COLUMNS = [
    "PreferredLoginDevice", "PreferredPaymentMode", "Gender", "PreferedOrderCat", "MaritalStatus", "City", "State",
]

# Whole-number columns whose most frequent value stands in for a record that lacks them.
FLAG_COLUMNS = ["CityTier", "Complain"]

# Categorical columns one-hot encoded for models, with the prefix of their indicators.
INDICATOR_COLUMNS = {
    "PreferredLoginDevice": "PreferredLoginDevice",
    "PreferredPaymentMode": "PreferredPaymentMode",
    "PreferedOrderCat": "PreferedOrderCat",
    "MaritalStatus": "MaritalStatus",
}

# Tenure buckets in months: right-closed (low, high] intervals and their labels.
TENURE_BUCKETS = [
    (-1, 3, "New (0-3mo)"),
    (3, 12, "Growing (4-12mo)"),
    (12, 24, "Established (1-2yr)"),
    (24, 999, "Loyal (2yr+)"),
]

# Spend proxy: orders x cashback x this factor (annual spend in rupees).
SPEND_FACTOR = 85.0

UNKNOWN_STATE = "Unknown"


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail, naming every missing column, unless ``df`` has all ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"input is missing required columns {missing}")
    return df


# --- enrichment ---------------------------------------------------------------


def enrich_geography(
    df: DataFrame,
    city_tiers: DataFrame,
    key: str = "CustomerID",
    tier_col: str = "CityTier",
    valid_tiers: Sequence[int] = (1, 2, 3),
    default_tier: int = 1,
) -> DataFrame:
    """Attach City and State from the tier lookup.

    When ``df`` already has a City column it is kept and only State is
    looked up.  Otherwise each customer is assigned one of the tier's cities
    by a stable hash of its key, so repeated rows of one customer agree and
    customers spread evenly over the tier's cities.  An invalid tier counts
    as ``default_tier``; a city missing from the lookup gets state
    ``Unknown``.  The lookup is a fixed-size dimension table: both joins
    broadcast it.
    """
    lookup = broadcast_checked(
        city_tiers.select("tier", "slot", "city", "state").dropDuplicates(["tier", "slot"])
    )
    # Number the tier's cities 0..n-1 by slot; the lookup has a few rows per tier.
    w = Window.partitionBy("tier").orderBy("slot")
    numbered = lookup.select(
        F.col("tier").alias("_tier"),
        (F.row_number().over(w) - 1).alias("_slot"),
        F.count(F.lit(1)).over(Window.partitionBy("tier")).alias("_n"),
        F.col("city").alias("City"),
    )
    states = F.broadcast(
        lookup.select(F.col("city").alias("City"), F.col("state").alias("State")).dropDuplicates(["City"])
    )
    out = df
    if "City" not in df.columns:
        tier = F.when(F.col(tier_col).isin(*valid_tiers), F.col(tier_col)).otherwise(F.lit(default_tier))
        sizes = F.broadcast(numbered.select("_tier", "_n").distinct())
        keyed = df.withColumn("_tier", tier).join(sizes, "_tier", "left")
        keyed = keyed.withColumn("_slot", hash_slot(key, F.col("_n")))
        cities = F.broadcast(numbered.select("_tier", "_slot", "City"))
        out = keyed.join(cities, ["_tier", "_slot"], "left").drop("_tier", "_slot", "_n")
    if "State" in out.columns:
        out = out.drop("State")
    out = out.join(states, "City", "left").withColumn("State", F.coalesce("State", F.lit(UNKNOWN_STATE)))
    return out.select(*[c for c in df.columns if c not in ("City", "State")], "City", "State")


def dedupe_customers(df: DataFrame, key: str = "CustomerID", order_col: str = "file_row") -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col`` (the first exported).

    Written as a ``min(struct)`` aggregate rather than a window: the partial
    aggregate collapses a hot key's rows before the shuffle, so one customer
    with a huge share of rows never lands whole on one task.
    """
    rest = [c for c in df.columns if c not in (key, order_col)]
    first = df.groupBy(key).agg(F.min(F.struct(order_col, *rest)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *rest]]).select(*df.columns)


# --- fitted preparation ---------------------------------------------------------


@dataclasses.dataclass
class PrepStats:
    """Statistics fitted on one row per customer and reused for scoring."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]
    fences: dict[str, tuple[float | None, float | None]]
    quartiles: dict[str, tuple[float | None, float | None]]
    maxima: dict[str, float | None]
    flags: dict[str, int | None] = dataclasses.field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> PrepStats:
        d = json.loads(text)
        return cls(
            medians=d["medians"],
            modes=d["modes"],
            fences={k: tuple(v) for k, v in d["fences"].items()},
            quartiles={k: tuple(v) for k, v in d["quartiles"].items()},
            maxima=d["maxima"],
            flags=d.get("flags", {}),
        )


def _lit(v) -> Column:
    return F.lit(v)


def impute(df: DataFrame, medians: dict, modes: dict) -> DataFrame:
    """Fill nulls: measured columns with their median, text columns with their mode."""
    fills = {}
    for c, v in medians.items():
        if c in df.columns and v is not None:
            fills[c] = F.coalesce(F.col(c), _lit(float(v)))
    for c, v in modes.items():
        if c in df.columns and v is not None:
            fills[c] = F.coalesce(F.col(c), _lit(v))
    return df.withColumns(fills) if fills else df


def cap(df: DataFrame, fences: dict) -> DataFrame:
    """Clip measured columns to their fences; nulls stay null (no row is dropped)."""
    caps = {}
    for c, (lo, hi) in fences.items():
        if c not in df.columns or lo is None:
            continue
        x = F.col(c)
        caps[c] = F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)
    return df.withColumns(caps) if caps else df


def fit_prep_stats(
    deduped: DataFrame,
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
    iqr_factor: float = 1.5,
    exact: bool = True,
    accuracy: int = 1_000_000,
) -> PrepStats:
    """Fit medians, modes, quartile fences and capped maxima in two aggregate passes.

    Pass one: exact interpolated medians and deterministic modes (ties to
    the smallest value).  Pass two: quartiles of the median-filled values,
    plus their maxima; clipping is monotone, so the maximum of a capped
    column is the capped maximum.  ``exact=False`` switches to
    ``percentile_approx`` for very large continuous columns, where the
    exact percentile buffers every distinct value of a column.
    """
    numeric = [c for c in numeric if c in deduped.columns]
    categorical = [c for c in categorical if c in deduped.columns]
    flags = [c for c in FLAG_COLUMNS if c in deduped.columns]

    def quantile(c: Column, q):
        if exact:
            return F.percentile(c, q)
        return F.percentile_approx(c, q, accuracy)

    first = deduped.agg(
        *[quantile(F.col(c), 0.5).alias(f"m_{c}") for c in numeric],
        *[F.mode(c, deterministic=True).alias(f"o_{c}") for c in [*categorical, *flags]],
    ).first()
    medians = {c: first[f"m_{c}"] for c in numeric}
    modes = {c: first[f"o_{c}"] for c in categorical}

    filled = impute(deduped.select(*numeric), medians, {})
    second = filled.agg(
        *[quantile(F.col(c), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q_{c}") for c in numeric],
        *[F.max(c).alias(f"x_{c}") for c in numeric],
    ).first()
    quartiles, fences, maxima = {}, {}, {}
    for c in numeric:
        qs = second[f"q_{c}"]
        if qs is None or qs[0] is None:
            quartiles[c] = (None, None)
            fences[c] = (None, None)
            maxima[c] = None
            continue
        q1, q3 = float(qs[0]), float(qs[1])
        iqr = q3 - q1
        lo, hi = q1 - iqr_factor * iqr, q3 + iqr_factor * iqr
        quartiles[c] = (q1, q3)
        fences[c] = (lo, hi)
        mx = second[f"x_{c}"]
        maxima[c] = None if mx is None else min(max(float(mx), lo), hi)
    return PrepStats(medians=medians, modes=modes, fences=fences, quartiles=quartiles, maxima=maxima,
                     flags={c: first[f"o_{c}"] for c in flags})


def _term(weight: float, col: str, maximum: float | None) -> Column:
    if not maximum:
        return F.lit(0.0)
    return F.lit(weight) * F.col(col) / F.lit(float(maximum))


def derive_features(df: DataFrame, maxima: dict) -> DataFrame:
    """Spend proxy, engagement score, tenure bucket, complaint risk, R/F/M aliases."""
    spend = round_half_even(
        F.greatest(F.col("OrderCount"), F.lit(1.0)) * F.greatest(F.col("CashbackAmount"), F.lit(1.0)) * F.lit(SPEND_FACTOR),
        2,
    )
    engagement = round_half_even(
        _term(40.0, "HourSpendOnApp", maxima.get("HourSpendOnApp"))
        + _term(20.0, "NumberOfDeviceRegistered", maxima.get("NumberOfDeviceRegistered"))
        + F.lit(8.0) * F.col("SatisfactionScore"),
        2,
    )
    bucket = None
    for lo, hi, label in TENURE_BUCKETS:
        cond = (F.col("Tenure") > lo) & (F.col("Tenure") <= hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    risk = F.when((F.col("Complain") == 1) & (F.col("SatisfactionScore") <= 2), 1).otherwise(0)
    return df.withColumns(
        {
            "EstimatedAnnualSpendINR": spend,
            "Recency": F.col("DaySinceLastOrder"),
            "Frequency": F.col("OrderCount"),
            "Monetary": spend,
            "EngagementScore": engagement,
            "TenureBucket": bucket,
            "HighComplaintRisk": risk.cast("int"),
        }
    )


PREPARED_COLUMNS = [c for c in SNAPSHOT_COLUMNS] + [
    "City", "State", "EstimatedAnnualSpendINR", "Recency", "Frequency", "Monetary", "EngagementScore",
    "TenureBucket", "HighComplaintRisk",
]


def apply_prep(df: DataFrame, stats: PrepStats) -> DataFrame:
    """Impute, cap and derive features with fitted statistics (a pure projection)."""
    out = derive_features(cap(impute(df, stats.medians, stats.modes), stats.fences), stats.maxima)
    return out.select(*[c for c in PREPARED_COLUMNS if c in out.columns])


# --- model encoding ---------------------------------------------------------------

# Features passed to churn models: z-scored measures, then unscaled flags.
SCALED_FEATURES = NUMERIC_COLUMNS + ["EstimatedAnnualSpendINR", "EngagementScore", "Recency", "Frequency", "Monetary"]
UNSCALED_FEATURES = ["CityTier", "Gender", "Complain", "HighComplaintRisk"]


@dataclasses.dataclass
class EncoderStats:
    """Vocabularies, means and population deviations fitted on training rows."""

    gender_levels: list[str]
    vocabularies: dict[str, list[str]]
    means: dict[str, float | None]
    stds: dict[str, float | None]

    @property
    def feature_names(self) -> list[str]:
        return [name for name, _, _ in self.indicator_plan()]

    def indicator_plan(self) -> list[tuple[str, str | None, str | None]]:
        """(feature name, source column, level) in feature order.

        Column names are compared ignoring case, as Spark resolves them, so a
        level that differs from another only in case gets a numbered suffix.
        """
        plan: list[tuple[str, str | None, str | None]] = [(n, None, None) for n in SCALED_FEATURES + UNSCALED_FEATURES]
        seen = {n.lower() for n, _, _ in plan}
        for c, prefix in INDICATOR_COLUMNS.items():
            for v in self.vocabularies.get(c, [])[1:]:
                name, i = f"{prefix}_{v}", 2
                while name.lower() in seen:
                    name, i = f"{prefix}_{v}_{i}", i + 1
                seen.add(name.lower())
                plan.append((name, c, v))
        return plan

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> EncoderStats:
        return cls(**json.loads(text))


def _settled(x: float | None) -> float | None:
    """``x`` to 12 digits: the last digits of a sum depend on the order in which tasks finish."""
    return None if x is None else float(f"{x:.12g}")


def fit_encoder(prepared: DataFrame, max_levels: int = 1000) -> EncoderStats:
    """Fit category vocabularies and z-score statistics in one aggregate pass.

    Vocabularies are gathered with ``collect_set``; they are bounded by the
    number of distinct category values, checked against ``max_levels``.
    """
    cats = ["Gender", *INDICATOR_COLUMNS]
    row = prepared.agg(
        *[F.array_sort(F.collect_set(c)).alias(f"v_{c}") for c in cats],
        *[F.avg(c).alias(f"mu_{c}") for c in SCALED_FEATURES],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in SCALED_FEATURES],
    ).first()
    vocab = {c: list(row[f"v_{c}"]) for c in cats}
    for c, levels in vocab.items():
        if len(levels) > max_levels:
            raise ValueError(f"column {c} has {len(levels)} levels, more than {max_levels}")
    return EncoderStats(
        gender_levels=vocab.pop("Gender"),
        vocabularies=vocab,
        means={c: _settled(row[f"mu_{c}"]) for c in SCALED_FEATURES},
        stds={c: _settled(row[f"sd_{c}"]) for c in SCALED_FEATURES},
    )


def zscore(c: str, mean: float | None, std: float | None) -> Column:
    """(x - mean) / population deviation; 0 for a constant column."""
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(F.col(c).isNotNull(), F.lit(0.0))
    return (F.col(c) - F.lit(mean)) / F.lit(std)


def label_index(c: str, levels: list[str]) -> Column:
    """Position of the value among the sorted levels (0-based); null if unseen."""
    expr = None
    for i, v in enumerate(levels):
        expr = F.when(F.col(c) == v, F.lit(i)) if expr is None else expr.when(F.col(c) == v, F.lit(i))
    return (expr if expr is not None else F.lit(None)).cast("double")


def apply_encoder(prepared: DataFrame, enc: EncoderStats, keep: Sequence[str] = ("CustomerID", "Churn")) -> DataFrame:
    """Encoded table: scaled measures, flags and indicators in ``feature_names`` order."""
    cols = {c: zscore(c, enc.means.get(c), enc.stds.get(c)).alias(c) for c in SCALED_FEATURES}
    cols["CityTier"] = F.col("CityTier").cast("double")
    cols["Gender"] = label_index("Gender", enc.gender_levels)
    cols["Complain"] = F.col("Complain").cast("double")
    cols["HighComplaintRisk"] = F.col("HighComplaintRisk").cast("double")
    for name, c, v in enc.indicator_plan():
        if c is not None:
            cols[name] = F.col(c).eqNullSafe(F.lit(v)).cast("double")
    kept = [F.col(k) for k in keep if k in prepared.columns]
    return prepared.select(*kept, *[cols[n].alias(n) for n in enc.feature_names])


def feature_array(names: Sequence[str]) -> Column:
    """Pack named double columns into one ``array<double>`` column."""
    return F.array(*[F.col(f"`{n}`").cast("double") for n in names])
