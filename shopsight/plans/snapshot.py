"""Snapshot jobs: load and enrich the customer snapshot, prepare it, profile it.

``PreparedSnapshot`` builds the chain once per data folder: the enriched
table, the first row per customer, the fitted preparation statistics and
the prepared table.  The ``*_query`` functions expose each result;
``run_snapshot_stage`` writes the prepared table, its encoded twin, the
statistics and the duplicate count.

The ``*_SQL`` constants restate the results over the raw tables and are run
in DuckDB by the test-suite.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import prepare, profile
from shopsight.sources import nan_to_null, read_table, write_table
from shopsight.sources.tables import write_small_json

# Profiles of the prepared table.
VALUE_COUNT_COLUMNS = ["Churn", "PreferedOrderCat", "PreferredPaymentMode", "PreferredLoginDevice"]
HISTOGRAM_SPECS = {"Tenure": 30, "CashbackAmount": "auto"}
DENSITY_CURVES = [
    ("CashbackAmount", None),
    ("Tenure", "Churn"),
    ("OrderCount", "Churn"),
    ("CashbackAmount", "Churn"),
    ("SatisfactionScore", "Churn"),
]
TOP_VALUE_FIELDS = {"City": 10, "PreferedOrderCat": 1, "PreferredPaymentMode": 1}
SAMPLE_SIZE = 800
SAMPLE_SEED = 42
SAMPLE_COLUMNS = ["CustomerID", "Churn", "Tenure", "OrderCount", "CashbackAmount", "SatisfactionScore"]


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot, require its 20 columns, attach City and State (snapshot load)."""
    raw = nan_to_null(read_table(spark, data_dir, "customer_snapshot"))
    prepare.require_columns(raw, prepare.SNAPSHOT_COLUMNS)
    return prepare.enrich_geography(raw, read_table(spark, data_dir, "city_tiers"))


@dataclasses.dataclass
class PreparedSnapshot:
    enriched: DataFrame
    deduped: DataFrame
    stats: prepare.PrepStats
    prepared: DataFrame

    @property
    def filled(self) -> DataFrame:
        """Deduplicated rows after imputation, before capping."""
        return prepare.impute(self.deduped, self.stats.medians, self.stats.modes)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first exported row of every customer, not yet prepared."""
    return prepare.dedupe_customers(load_snapshot(spark, data_dir))


def prepare_snapshot(spark: SparkSession, data_dir: str) -> PreparedSnapshot:
    enriched = load_snapshot(spark, data_dir)
    # Read by both fitting passes and by the projection: keep it.
    deduped = prepare.dedupe_customers(enriched).cache()
    stats = prepare.fit_prep_stats(deduped)
    return PreparedSnapshot(enriched, deduped, stats, prepare.apply_prep(deduped, stats))


def prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_snapshot(spark, data_dir).prepared


def snapshot_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snapshot(spark, data_dir)


def snapshot_prepare_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_table(spark, data_dir)


def null_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = prepare_snapshot(spark, data_dir)
    return profile.null_profile(snap.deduped, snap.prepared)


def outlier_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = prepare_snapshot(spark, data_dir)
    return profile.outlier_profile(snap.filled, snap.stats.fences)


def correlation_columns(df: DataFrame) -> list[str]:
    return [n for n, t in df.dtypes if t in ("int", "bigint", "double")]


def correlation_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_table(spark, data_dir)
    return profile.correlation_matrix(prepared, correlation_columns(prepared))


def churn_drivers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.churn_drivers(correlation_matrix_query(spark, data_dir))


def sample_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = profile.sample_rows(prepared_table(spark, data_dir), SAMPLE_SIZE, SAMPLE_SEED)
    return sample.select(*SAMPLE_COLUMNS)


def value_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(prepared_table(spark, data_dir), VALUE_COUNT_COLUMNS)


def churn_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.churn_rate(prepared_table(spark, data_dir))


def churn_by_group_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.churn_by_group(prepared_table(spark, data_dir), "SatisfactionScore")


def spend_by_group_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.spend_by_group(prepared_table(spark, data_dir), "State")


def churn_crosstab_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.churn_crosstab(prepared_table(spark, data_dir), ("Gender", "Complain"))


def histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(prepared_table(spark, data_dir), HISTOGRAM_SPECS)


def kernel_density_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.kernel_density(prepared_table(spark, data_dir), DENSITY_CURVES)


def top_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_values(prepared_table(spark, data_dir), TOP_VALUE_FIELDS)


def eda_insights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.eda_insights(prepared_table(spark, data_dir))


def lifecycle_curve_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.lifecycle_curve(prepared_table(spark, data_dir))


def run_snapshot_stage(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Load, enrich and prepare the snapshot and write its tables and statistics.

    Writes the enriched table, the readable prepared table, the encoded
    twin (Gender as 0/1, indicators dropping the first sorted level,
    population z-scores) and ``prep_stats.json`` with the fitted medians,
    modes, fences and maxima.  Returns the number of removed duplicates.
    """
    out = out_dir.rstrip("/")
    enriched_path = f"{out}/enriched_snapshot"
    write_table(load_snapshot(spark, data_dir), enriched_path)
    enriched = spark.read.parquet(enriched_path)
    deduped = prepare.dedupe_customers(enriched)
    removed = enriched.count() - deduped.count()
    stats = prepare.fit_prep_stats(deduped)
    prepared_path = f"{out}/prepared_snapshot"
    write_table(prepare.apply_prep(deduped, stats), prepared_path)
    prepared = spark.read.parquet(prepared_path)
    encoder = prepare.fit_encoder(prepared)
    write_table(prepare.apply_encoder(prepared, encoder), f"{out}/encoded_snapshot")
    summary = {"duplicates_removed": removed, "rows": prepared.count()}
    write_small_json(spark, f"{out}/prep_stats.json", {"prep": dataclasses.asdict(stats), "encoder": dataclasses.asdict(encoder)})
    write_small_json(spark, f"{out}/snapshot_summary.json", summary)
    return summary


# --- The same results in plain SQL over the raw tables ------------------------


def _snapshot_load_sql() -> str:
    cols = ", ".join(f"s.{c}" for c in prepare.SNAPSHOT_COLUMNS + ["file_row"])
    return f"""
WITH lookup AS (
    SELECT tier, slot, city, state FROM (
        SELECT *, row_number() OVER (PARTITION BY tier, slot ORDER BY city) AS r FROM city_tiers) WHERE r = 1
),
numbered AS (
    SELECT tier, row_number() OVER (PARTITION BY tier ORDER BY slot) - 1 AS slot_no,
           count(*) OVER (PARTITION BY tier) AS n, city FROM lookup
),
states AS (SELECT city, min(state) AS state FROM lookup GROUP BY city),
sized AS (
    SELECT s.*, z.n AS _n, CASE WHEN s.CityTier IN (1, 2, 3) THEN s.CityTier ELSE 1 END AS _tier
    FROM customer_snapshot s
    LEFT JOIN (SELECT DISTINCT tier, n FROM numbered) z
      ON z.tier = CASE WHEN s.CityTier IN (1, 2, 3) THEN s.CityTier ELSE 1 END
),
placed AS (
    SELECT s.*, c.city AS City FROM sized s LEFT JOIN numbered c
      ON c.tier = s._tier AND c.slot_no = CAST(('0x' || substr(md5(CAST(s.CustomerID AS VARCHAR)), 1, 8)) AS BIGINT) % s._n
)
SELECT {cols}, s.City, coalesce(st.state, 'Unknown') AS State
FROM placed s LEFT JOIN states st ON st.city = s.City
"""


def _snapshot_prepare_ctes() -> str:
    num = prepare.NUMERIC_COLUMNS
    cat = prepare.CATEGORICAL_COLUMNS
    meds = ",\n    ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in num)
    modes = ",\n    ".join(
        f"(SELECT {c} FROM dedup WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
        for c in cat
    )
    fill_cols = []
    for c in prepare.SNAPSHOT_COLUMNS + ["City", "State"]:
        if c in num:
            fill_cols.append(f"coalesce(d.{c}, m.{c}) AS {c}")
        elif c in cat:
            fill_cols.append(f"coalesce(d.{c}, o.{c}) AS {c}")
        else:
            fill_cols.append(f"d.{c}")
    quarts = ",\n    ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in num
    )
    fences = ",\n    ".join(
        f"q1_{c} - 1.5 * (q3_{c} - q1_{c}) AS lo_{c}, q3_{c} + 1.5 * (q3_{c} - q1_{c}) AS hi_{c}" for c in num
    )
    cap_cols = []
    for c in prepare.SNAPSHOT_COLUMNS + ["City", "State"]:
        if c in num:
            cap_cols.append(
                f"CASE WHEN x.{c} < f.lo_{c} THEN f.lo_{c} WHEN x.{c} > f.hi_{c} THEN f.hi_{c} ELSE x.{c} END AS {c}"
            )
        else:
            cap_cols.append(f"x.{c}")
    buckets = " ".join(
        f"WHEN Tenure > {lo} AND Tenure <= {hi} THEN '{label}'" for lo, hi, label in prepare.TENURE_BUCKETS
    )
    return f"""
WITH loaded AS ({_snapshot_load_sql()}),
dedup AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY file_row) AS r FROM loaded) WHERE r = 1
),
m AS (SELECT
    {meds}
  FROM dedup),
o AS (SELECT
    {modes}),
filled AS (SELECT {", ".join(fill_cols)} FROM dedup d CROSS JOIN m CROSS JOIN o),
q AS (SELECT
    {quarts}
  FROM filled),
f AS (SELECT
    {fences}
  FROM q),
capped AS (SELECT {", ".join(cap_cols)} FROM filled x CROSS JOIN f),
mx AS (SELECT max(HourSpendOnApp) AS mh, max(NumberOfDeviceRegistered) AS md FROM capped),
prepared AS MATERIALIZED (
    SELECT c.*,
           round_even(greatest(OrderCount, 1.0) * greatest(CashbackAmount, 1.0) * 85.0, 2) AS EstimatedAnnualSpendINR,
           DaySinceLastOrder AS Recency,
           OrderCount AS Frequency,
           round_even(greatest(OrderCount, 1.0) * greatest(CashbackAmount, 1.0) * 85.0, 2) AS Monetary,
           round_even(CASE WHEN coalesce(mx.mh, 0) = 0 THEN 0.0 ELSE 40.0 * HourSpendOnApp / mx.mh END
                      + CASE WHEN coalesce(mx.md, 0) = 0 THEN 0.0 ELSE 20.0 * NumberOfDeviceRegistered / mx.md END
                      + 8.0 * SatisfactionScore, 2) AS EngagementScore,
           CASE {buckets} END AS TenureBucket,
           CAST(CASE WHEN Complain = 1 AND SatisfactionScore <= 2 THEN 1 ELSE 0 END AS INTEGER) AS HighComplaintRisk
    FROM capped c CROSS JOIN mx
)
"""


SNAPSHOT_LOAD_SQL = _snapshot_load_sql()
PREPARED_SNAPSHOT_CTES = _snapshot_prepare_ctes()
SNAPSHOT_PREPARE_SQL = PREPARED_SNAPSHOT_CTES + "SELECT * FROM prepared"

CHURN_RATE_SQL = PREPARED_SNAPSHOT_CTES + """
, agg AS (SELECT count(*) AS customers, count(*) FILTER (WHERE Churn = 1) AS churned FROM prepared)
SELECT customers, churned, round_even(100.0 * churned / customers, 1) AS churn_rate_pct,
       CAST(CASE WHEN round_even(100.0 * churned / customers, 1) <> 0
                 THEN round_even(100.0 / round_even(100.0 * churned / customers, 1), 0) END AS BIGINT) AS one_in_n
FROM agg
"""

CHURN_BY_GROUP_SQL = PREPARED_SNAPSHOT_CTES + """
SELECT SatisfactionScore, count(*) AS customers, round_even(100.0 * avg(Churn), 1) AS churn_pct
FROM prepared GROUP BY SatisfactionScore ORDER BY SatisfactionScore
"""

SPEND_BY_GROUP_SQL = PREPARED_SNAPSHOT_CTES + """
SELECT State, count(*) AS customers, round_even(avg(EstimatedAnnualSpendINR), 0) AS avg_spend
FROM prepared GROUP BY State ORDER BY avg_spend DESC, State
"""

CHURN_CROSSTAB_SQL = PREPARED_SNAPSHOT_CTES + """
, long AS (
    SELECT 'Gender' AS dimension, CAST(Gender AS VARCHAR) AS value, Churn FROM prepared
    UNION ALL
    SELECT 'Complain', CAST(Complain AS VARCHAR), Churn FROM prepared
)
SELECT dimension, value, count(*) AS customers,
       100.0 * count(*) FILTER (WHERE Churn = 0) / count(*) AS retained_pct,
       100.0 * count(*) FILTER (WHERE Churn = 1) / count(*) AS churned_pct
FROM long GROUP BY dimension, value
"""

VALUE_COUNTS_SQL = PREPARED_SNAPSHOT_CTES + """
, long AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM prepared" for c in VALUE_COUNT_COLUMNS
) + """
), counts AS (SELECT "column", value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT "column", value, count, 100.0 * count / sum(count) OVER (PARTITION BY "column") AS pct FROM counts
"""

LIFECYCLE_CURVE_SQL = PREPARED_SNAPSHOT_CTES + """
SELECT CAST(round_even(Tenure, 0) AS INTEGER) AS TenureMonth, avg(Monetary) AS AvgMonetary, count(*) AS CustomerCount
FROM prepared WHERE Tenure IS NOT NULL GROUP BY 1 HAVING count(*) >= 3 ORDER BY 1
"""

TOP_VALUES_SQL = PREPARED_SNAPSHOT_CTES + """
, long AS (
    SELECT 'City' AS field, City AS value FROM prepared
    UNION ALL SELECT 'PreferedOrderCat', PreferedOrderCat FROM prepared
    UNION ALL SELECT 'PreferredPaymentMode', PreferredPaymentMode FROM prepared
), counts AS (SELECT field, value, count(*) AS customers FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY field ORDER BY customers DESC, value) AS INTEGER) AS rank
           FROM counts)
SELECT field, rank, value, customers FROM ranked
WHERE (field = 'City' AND rank <= 10) OR (field <> 'City' AND rank = 1)
"""

NULL_PROFILE_SQL = PREPARED_SNAPSHOT_CTES + """
, before AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM dedup"
    for c in prepare.SNAPSHOT_COLUMNS + ["City", "State"]
) + """
), after AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls_after FROM prepared"
    for c in prepare.SNAPSHOT_COLUMNS + ["City", "State"]
) + """
)
SELECT b."column", b.nulls, coalesce(a.nulls_after, 0) AS nulls_after
FROM before b LEFT JOIN after a ON a."column" = b."column" WHERE b.nulls > 0
"""

OUTLIER_PROFILE_SQL = PREPARED_SNAPSHOT_CTES + "\n" + "UNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", f.lo_{c} AS lower_fence, f.hi_{c} AS upper_fence, "
    f"(SELECT count(*) FROM filled x WHERE x.{c} < f.lo_{c} OR x.{c} > f.hi_{c}) AS outliers FROM f\n"
    for c in prepare.NUMERIC_COLUMNS
)


def _correlation_sql() -> str:
    cols = [
        "CustomerID", "Churn", "Tenure", "CityTier", "WarehouseToHome", "HourSpendOnApp",
        "NumberOfDeviceRegistered", "SatisfactionScore", "NumberOfAddress", "Complain",
        "OrderAmountHikeFromlastYear", "CouponUsed", "OrderCount", "DaySinceLastOrder", "CashbackAmount",
        "EstimatedAnnualSpendINR", "Recency", "Frequency", "Monetary", "EngagementScore", "HighComplaintRisk",
    ]
    parts = [
        f"SELECT '{x}' AS x, '{y}' AS y, corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) AS r FROM prepared"
        for x in cols
        for y in cols
    ]
    return PREPARED_SNAPSHOT_CTES + ", pairs AS (\n" + "\nUNION ALL\n".join(parts) + """
)
SELECT x, y, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM pairs
"""


CORRELATION_MATRIX_SQL = _correlation_sql()

CHURN_DRIVERS_SQL = CORRELATION_MATRIX_SQL.replace(
    "SELECT x, y, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM pairs",
    """, cm AS (SELECT x, y, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM pairs)
SELECT x AS "column", r, CAST(row_number() OVER (ORDER BY abs(r) DESC, x) AS INTEGER) AS rank
FROM cm WHERE y = 'Churn' AND x <> 'Churn' AND r IS NOT NULL
ORDER BY abs(r) DESC, x LIMIT 10""",
)


def _hash_fraction_sql(seed: int, key: str) -> str:
    """SQL for ``functions.hash_fraction(seed, key)``: 48 bits of md5 as a fraction."""
    return f"(CAST(('0x' || substr(md5('{seed}|' || CAST({key} AS VARCHAR)), 1, 12)) AS BIGINT) / 281474976710656.0)"


SAMPLE_ROWS_SQL = PREPARED_SNAPSHOT_CTES + f"""
SELECT {", ".join(SAMPLE_COLUMNS)} FROM prepared
ORDER BY {_hash_fraction_sql(SAMPLE_SEED, "CustomerID")}, CustomerID
LIMIT {SAMPLE_SIZE}
"""

EDA_INSIGHTS_SQL = PREPARED_SNAPSHOT_CTES + """
, rate AS (SELECT round_even(100.0 * count(*) FILTER (WHERE Churn = 1) / count(*), 1) AS v FROM prepared),
tops AS (
    SELECT field, value, customers FROM (
        SELECT field, value, count(*) AS customers,
               row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) AS r
        FROM (SELECT 'top_city' AS field, City AS value FROM prepared
              UNION ALL SELECT 'top_category', PreferedOrderCat FROM prepared
              UNION ALL SELECT 'top_payment', PreferredPaymentMode FROM prepared)
        WHERE value IS NOT NULL GROUP BY field, value
    ) WHERE r = 1
),
spend AS (
    SELECT State, round_even(avg(EstimatedAnnualSpendINR), 0) AS v FROM prepared GROUP BY State
    ORDER BY v DESC, State LIMIT 1
)
SELECT 'churn_rate' AS finding, CAST(NULL AS VARCHAR) AS value, CAST(v AS DOUBLE) AS measure FROM rate
UNION ALL SELECT field, value, CAST(customers AS DOUBLE) FROM tops
UNION ALL SELECT 'top_spending_state', State, CAST(v AS DOUBLE) FROM spend
"""


def _histogram_sql() -> str:
    parts = []
    for feature, spec in HISTOGRAM_SPECS.items():
        if spec == "auto":
            nbins = (
                "greatest(CAST(ceil((hi - lo) / CASE WHEN 2.0 * (q3 - q1) * pow(n, -1.0 / 3.0) > 0 "
                "THEN least((hi - lo) / (log2(n) + 1.0), 2.0 * (q3 - q1) * pow(n, -1.0 / 3.0)) "
                "ELSE (hi - lo) / (log2(n) + 1.0) END) AS INTEGER), 1)"
            )
        else:
            nbins = str(int(spec))
        parts.append(f"""
SELECT '{feature}' AS feature, lo, hi, CASE WHEN hi = lo THEN 1 ELSE {nbins} END AS nb FROM (
    SELECT min({feature}) AS lo, max({feature}) AS hi, count({feature}) AS n,
           quantile_cont({feature}, 0.25) AS q1, quantile_cont({feature}, 0.75) AS q3 FROM prepared
) WHERE lo IS NOT NULL""")
    values = "\n    UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM prepared WHERE {f} IS NOT NULL" for f in HISTOGRAM_SPECS
    )
    return PREPARED_SNAPSHOT_CTES + f"""
, bins AS ({" UNION ALL ".join(parts)}),
vals AS ({values}),
raw AS (
    SELECT v.feature, v.x, b.lo, b.hi, b.nb, (b.hi - b.lo) / b.nb AS w,
           CASE WHEN b.hi = b.lo THEN 0
                ELSE least(greatest(CAST(floor((v.x - b.lo) * b.nb / (b.hi - b.lo)) AS INTEGER), 0), b.nb - 1) END AS i0
    FROM vals v JOIN bins b ON b.feature = v.feature
),
adj1 AS (SELECT *, CASE WHEN hi <> lo AND x < lo + i0 * w THEN i0 - 1 ELSE i0 END AS i1 FROM raw),
located AS (
    SELECT feature, CASE WHEN hi <> lo AND x >= lo + (i1 + 1) * w AND i1 <> nb - 1 THEN i1 + 1 ELSE i1 END AS bin
    FROM adj1
),
counts AS (SELECT feature, bin, count(*) AS c FROM located GROUP BY 1, 2),
edges AS (
    SELECT b.feature, CAST(r.bin AS INTEGER) AS bin,
           CASE WHEN b.hi = b.lo THEN b.lo - 0.5 ELSE b.lo + r.bin * ((b.hi - b.lo) / b.nb) END AS lower,
           CASE WHEN b.hi = b.lo THEN b.lo + 0.5 WHEN r.bin = b.nb - 1 THEN b.hi
                ELSE b.lo + (r.bin + 1) * ((b.hi - b.lo) / b.nb) END AS upper
    FROM bins b JOIN range(0, 100000) r(bin) ON r.bin < b.nb
)
SELECT e.feature, e.bin, e.lower, e.upper, coalesce(c.c, 0) AS count
FROM edges e LEFT JOIN counts c ON c.feature = e.feature AND c.bin = e.bin
"""


HISTOGRAM_SQL = _histogram_sql()


def _kernel_density_sql() -> str:
    parts = []
    for feature, split in DENSITY_CURVES:
        key = "Churn" if split else "NULL::INTEGER"
        parts.append(f"SELECT '{feature}' AS feature, {key} AS churn, CAST({feature} AS DOUBLE) AS v FROM prepared")
    return PREPARED_SNAPSHOT_CTES + f"""
, vals AS (SELECT * FROM ({" UNION ALL ".join(parts)}) WHERE v IS NOT NULL),
stats AS (
    SELECT feature, churn, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi
    FROM vals GROUP BY feature, churn HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
grid AS (
    SELECT feature, churn, n, s * pow(n, -0.2) AS h, lo, hi, point
    FROM stats CROSS JOIN range(0, 200) r(point)
),
gx AS (
    SELECT *, CASE WHEN point = 199 THEN hi + 3.0 * h
                   ELSE lo - 3.0 * h + point * ((hi - lo + 6.0 * h) / 199) END AS x
    FROM grid
)
SELECT g.feature, CAST(g.churn AS INTEGER) AS churn, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h))) * (1.0 / sqrt(2.0 * pi())) / (g.n * g.h) AS density
FROM gx g JOIN vals v ON v.feature = g.feature AND v.churn IS NOT DISTINCT FROM g.churn
GROUP BY g.feature, g.churn, g.point, g.x, g.n, g.h
"""


KERNEL_DENSITY_SQL = _kernel_density_sql()
