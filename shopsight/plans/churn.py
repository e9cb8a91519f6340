"""Churn jobs: split, balance, train and compare classifiers, persist, score.

Everything a model learns (medians, modes, fences, maxima, category
vocabularies, means and deviations, synthetic minority rows) comes from
training rows only, so no test row influences a fit.  These statistics are
saved with the model, and every scoring job prepares its records with them.
The balanced training table is checkpointed once and reused by every model.
"""

from __future__ import annotations

import dataclasses
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight import __version__
from shopsight.functions import round_half_even
from shopsight.operators import actions, churn, drift, evaluation, explain, prepare, profile
from shopsight.plans import segmentation
from shopsight.plans import snapshot as snap
from shopsight.session import checkpoint_root, scratch_path
from shopsight.sources import nan_to_null, read_table, table_version, write_table

SEED = 42
# Classifiers are fitted on at most about this many training rows, drawn by a seeded hash of the customer.  Medians,
# modes, fences, maxima and category lists come from all training rows, and scores cover all customers.
FIT_ROWS = 200_000
BALANCING = "smote"
MODEL_NAMES = {
    "logistic": "Logistic Regression",
    "decision_tree": "Decision Tree",
    "random_forest": "Random Forest",
    "svm": "SVM (RBF)",
    "boosted_trees": "Gradient Boosted Trees",
}


@dataclasses.dataclass
class TrainingData:
    prep: prepare.PrepStats
    encoder: prepare.EncoderStats
    train: DataFrame
    test: DataFrame
    balanced: DataFrame


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unprepared row per customer with its side of the split."""
    return churn.stratified_split(snap.load_customers(spark, data_dir), seed=SEED)


def training_data(spark: SparkSession, data_dir: str, max_rows: int | None = None) -> TrainingData:
    """Encoded training and test rows, statistics of all training rows, and balanced rows to fit on.

    The balanced rows start from about ``max_rows`` training rows at most.
    """
    split = split_customers(spark, data_dir).cache()
    train_rows = split.filter(F.col("split") == "train")
    prep = prepare.fit_prep_stats(train_rows)
    prepared = prepare.apply_prep(train_rows, prep)
    encoder = prepare.fit_encoder(prepared)
    train = churn.encoded_features(prepared, encoder)
    test = churn.encoded_features(prepare.apply_prep(split.filter(F.col("split") == "test"), prep), encoder)
    checkpoint_root(spark)
    fitted = churn.bounded_sample(train, max_rows, seed=SEED) if max_rows else train
    balanced = churn.smote(fitted, seed=SEED).checkpoint()
    return TrainingData(prep, encoder, train, test, balanced)


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = snap.prepared_table(spark, data_dir)
    return churn.stratified_split(prepared, seed=SEED).select("CustomerID", "Churn", "split")


def class_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = snap.prepared_table(spark, data_dir)
    train = churn.stratified_split(prepared, seed=SEED).filter(F.col("split") == "train")
    return churn.class_weights(train)


def smote_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_data(spark, data_dir).balanced.select("CustomerID", "Churn", "synthetic", "features")


def fit(data: TrainingData, kind: str) -> churn.ChurnModel:
    model = churn.fit_model(kind, data.balanced, data.encoder.feature_names, seed=SEED)
    model.prep, model.encoder = data.prep, data.encoder
    return model


def _test_scores(data: TrainingData, model: churn.ChurnModel) -> DataFrame:
    return model.probability(data.test).select("CustomerID", "Churn", "probability")


def _model_query(kind: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        data = training_data(spark, data_dir, FIT_ROWS)
        return _test_scores(data, fit(data, kind))

    query.__name__ = f"churn_{kind}_query"
    query.__doc__ = f"Test-set churn probabilities of the {MODEL_NAMES[kind]} model."
    return query


churn_logistic_query = _model_query("logistic")
churn_tree_query = _model_query("decision_tree")
churn_forest_query = _model_query("random_forest")
churn_svm_query = _model_query("svm")
churn_boosted_query = _model_query("boosted_trees")


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the selected model for the present files of a data folder is kept.

    The folder lies under the shared checkpoint root.  Its name follows from
    the input files and the library version, so a rewritten snapshot or a new
    release never meets a model trained before it.
    """
    inputs = [table_version(read_table(spark, data_dir, t)) for t in ("customer_snapshot", "city_tiers")]
    digest = hashlib.md5("|".join([data_dir.rstrip("/"), __version__, *inputs]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/shopsight-models/{digest}"


def train_and_select(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                     kinds=tuple(churn.MODEL_ORDER)) -> tuple[DataFrame, churn.ChurnModel]:
    """Fit every model, score the test rows, keep the best F1 score and save it.

    The models are fitted side by side: most of them are many short jobs in a
    row, which leave cores free for the others.  Returns the comparison table and the selected model.  Ties go to the
    model listed first.
    """
    data = training_data(spark, data_dir, FIT_ROWS)
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        # Boosting has the longest chain of jobs, so it starts first.
        started = {kind: pool.submit(fit, data, kind) for kind in sorted(kinds, key=lambda kind: kind != "boosted_trees")}
        models = {kind: started[kind].result() for kind in kinds}
    rows = []
    for order, (kind, model) in enumerate(models.items()):
        scored = _test_scores(data, model).withColumn("prediction", (F.col("probability") >= 0.5).cast("int")).cache()
        m = evaluation.classification_metrics(scored).first()
        auc = evaluation.roc_auc(scored).first()["roc_auc"]
        rows.append((MODEL_NAMES[kind], m.accuracy, m.precision, m.recall, m.f1_score, auc, BALANCING, order, kind))
        scored.unpersist()
    best = max(rows, key=lambda r: (r[4], -r[7]))
    table = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r is best) for r in rows],
        "model string, accuracy double, precision double, recall double, f1_score double, roc_auc double, "
        "balancing string, selected boolean",
    )
    selected = models[best[8]]
    path = model_dir or default_model_dir(spark, data_dir)
    selected.save(path)
    importances = churn.feature_importance(selected)
    if importances:
        spark.createDataFrame(importances, "feature string, importance double, rank int").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{path}/feature_importance")
    return table, selected


def churn_training_query(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = train_and_select(spark, data_dir)
    return table


def load_or_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> churn.ChurnModel:
    path = model_dir or default_model_dir(spark, data_dir)
    try:
        return churn.ChurnModel.load(spark, path)
    except FileNotFoundError:
        train_and_select(spark, data_dir, path)
        return churn.ChurnModel.load(spark, path)


def feature_importance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_or_train(spark, data_dir)
    rows = churn.feature_importance(model)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def persist_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the selected model, reload it, and score the test rows with both.

    The selected model comes from the churn training job (trained first if
    none is saved yet); it is written to a second folder, overwriting, and
    read back by a fresh loader.
    """
    model = load_or_train(spark, data_dir)
    path = default_model_dir(spark, data_dir) + "-roundtrip"
    model.save(path)
    reloaded = churn.ChurnModel.load(spark, path)
    test_rows = split_customers(spark, data_dir).filter(F.col("split") == "test")
    test = churn.encoded_features(prepare.apply_prep(test_rows, model.prep), model.encoder).cache()
    before = model.probability(test).select("CustomerID", F.col("probability").alias("before"))
    after = reloaded.probability(test).select("CustomerID", F.col("probability").alias("after"))
    return before.join(after, "CustomerID")


# --- scoring -----------------------------------------------------------------------------


def score_customers(model: churn.ChurnModel, customers: DataFrame) -> DataFrame:
    """Churn probability (4 places) and risk band of unprepared rows, prepared with the model's own statistics."""
    feats = churn.encoded_features(prepare.apply_prep(customers, model.prep), model.encoder, keep=("CustomerID",))
    scored = model.probability(feats).select("CustomerID", round_half_even("probability", 4).alias("ChurnProbability"))
    return scored.withColumn("ChurnRiskBand", actions.risk_band("ChurnProbability"))


def retention_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn probability, risk band and retention action."""
    model = load_or_train(spark, data_dir)
    customers = snap.prepare_snapshot(spark, data_dir)
    scores = score_customers(model, customers.deduped)
    seg = segmentation.named_segments(spark, data_dir, customers.prepared)
    rows = customers.prepared.select("CustomerID", "PreferedOrderCat", "City")
    out = actions.next_best_action(
        rows.join(scores, "CustomerID").join(seg, "CustomerID", "left"), read_table(spark, data_dir, "action_rules")
    )
    return out.select("CustomerID", "SegmentName", "PreferedOrderCat", "City", "ChurnProbability", "ChurnRiskBand",
                      "RecommendedAction")


def base_record(prep: prepare.PrepStats) -> dict:
    """The stored medians and most frequent values, which stand in for whatever a record lacks."""
    return {**prep.modes, **prep.flags, **prep.medians}


def explain_flagged(model: churn.ChurnModel, customers: DataFrame, band: str = "High") -> DataFrame:
    """What every column adds to the churn probability of the unprepared rows that fall in a risk band."""
    flagged = score_customers(model, customers).filter(F.col("ChurnRiskBand") == band).select("CustomerID")
    rows = prepare.apply_prep(customers, model.prep).join(flagged, "CustomerID")
    return explain.explain_customers(rows, base_record(model.prep), model)


def churn_reasons_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each customer at high risk was flagged."""
    return explain_flagged(load_or_train(spark, data_dir), snap.load_customers(spark, data_dir))


def band_segment_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers for each pair of churn-risk band and segment name."""
    return retention_scoring_query(spark, data_dir).groupBy("ChurnRiskBand", "SegmentName").agg(F.count(F.lit(1)).alias("customers"))


def with_home_city(spark: SparkSession, data_dir: str, customers: DataFrame) -> DataFrame:
    """Replace City by the customer's own city and State by that city's; ``Unknown`` where there is none."""
    cities = read_table(spark, data_dir, "customer_cities").groupBy("CustomerID").agg(F.min("City").alias("City"))
    states = read_table(spark, data_dir, "city_tiers").select(F.col("city").alias("City"), F.col("state").alias("State"))
    placed = customers.drop("City", "State").join(cities, "CustomerID", "left").join(states, "City", "left")
    return placed.withColumns({c: F.coalesce(c, F.lit("Unknown")) for c in ("City", "State")})


def final_customers(spark: SparkSession, data_dir: str, model: churn.ChurnModel) -> DataFrame:
    """Prepared columns, the customer's own city, segments, churn probability, band and action, joined by key."""
    customers = snap.prepare_snapshot(spark, data_dir)
    segmented = segmentation.segmented(spark, data_dir, customers.prepared)
    scored = segmented.join(score_customers(model, customers.deduped), "CustomerID")
    return actions.next_best_action(with_home_city(spark, data_dir, scored), read_table(spark, data_dir, "action_rules"))


def customer_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final customer table as JSON records, written as JSON files and read back.

    A record holds every column under its own name; null and NaN become JSON null.
    """
    final = nan_to_null(final_customers(spark, data_dir, load_or_train(spark, data_dir)))
    path = scratch_path(spark, "customer-export")
    final.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")).write.text(path)
    records = spark.read.text(path).withColumnRenamed("value", "record")
    return records.select(F.get_json_object("record", "$.CustomerID").cast("long").alias("CustomerID"), "record")


def final_value_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each city, segment name and churn-risk band of the final customer table."""
    customers = with_home_city(spark, data_dir, retention_scoring_query(spark, data_dir))
    return profile.value_counts(customers, ["City", "SegmentName", "ChurnRiskBand"])


# Fields a scoring request may carry.
REQUEST_FIELDS = [
    "Tenure", "WarehouseToHome", "HourSpendOnApp", "NumberOfDeviceRegistered", "SatisfactionScore",
    "NumberOfAddress", "Complain", "OrderCount", "CouponUsed", "DaySinceLastOrder",
]


def complete_requests(requests: DataFrame, prep: prepare.PrepStats) -> DataFrame:
    """Fill absent fields and columns with the stored medians and most frequent values; one row per request id."""
    once = requests.dropDuplicates(["request_id"])
    fills = base_record(prep)
    cols = [F.col("request_id").alias("CustomerID"), F.lit(None).cast("int").alias("Churn")]
    for c in [*prepare.SNAPSHOT_COLUMNS[2:], "City", "State"]:
        fill = F.lit(fills[c])
        if c in REQUEST_FIELDS:
            fill = F.coalesce(F.when(~F.isnan(c), F.col(c)), fill.cast("double"))
        kind = "int" if c in prep.flags else "double" if c in prep.medians else "string"
        cols.append(fill.cast(kind).alias(c))
    return once.select(*cols)


def score_requests(requests: DataFrame, model: churn.ChurnModel) -> DataFrame:
    """Churn estimate, verdict and risk band per request, from the saved model and its statistics alone."""
    prepared = prepare.apply_prep(complete_requests(requests, model.prep), model.prep)
    feats = churn.encoded_features(prepared, model.encoder, keep=("CustomerID",))
    p = model.probability(feats).select(F.col("CustomerID").alias("request_id"), "probability")
    return p.select(
        "request_id",
        round_half_even(100.0 * F.col("probability"), 1).alias("probability_pct"),
        F.when(F.col("probability") >= 0.5, "Likely to Churn").otherwise("Likely to Stay").alias("verdict"),
        actions.risk_band("probability").alias("risk_band"),
    )


def score_scenarios(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score the scoring requests with the model saved in ``model_dir``.

    Fails with ``FileNotFoundError`` (naming the folder) when no model has
    been saved there; the model and its statistics are loaded once.
    """
    model = churn.ChurnModel.load(spark, model_dir)
    return score_requests(read_table(spark, data_dir, "scoring_requests"), model)


def scenario_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_requests(read_table(spark, data_dir, "scoring_requests"), load_or_train(spark, data_dir))


def feature_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's scoring requests differ from the customer snapshot, feature by feature."""
    requests = read_table(spark, data_dir, "scoring_requests").dropDuplicates(["request_id"])
    customers = prepare.dedupe_customers(read_table(spark, data_dir, "customer_snapshot"))
    return drift.feature_drift(requests, customers, REQUEST_FIELDS, "requested_at")


def run_retention_stage(spark: SparkSession, data_dir: str, out_dir: str, model_dir: str | None = None) -> None:
    """Write the final customer table and the customers per risk band and segment."""
    out = out_dir.rstrip("/")
    model = churn.ChurnModel.load(spark, model_dir) if model_dir else load_or_train(spark, data_dir)
    write_table(final_customers(spark, data_dir, model), f"{out}/final_customers")
    stored = spark.read.parquet(f"{out}/final_customers")
    summary = stored.groupBy("ChurnRiskBand", "SegmentName").agg(F.count(F.lit(1)).alias("customers"))
    write_table(summary, f"{out}/band_segment_summary")


# --- The same results in plain SQL over the raw tables ------------------------

STRATIFIED_SPLIT_SQL = snap.PREPARED_SNAPSHOT_CTES + f"""
, sizes AS (SELECT Churn, count(*) AS n FROM prepared GROUP BY Churn),
total AS (SELECT sum(n) AS n, CAST(ceil(0.2 * sum(n)) AS BIGINT) AS t FROM sizes),
shares AS (
    SELECT s.Churn, s.n, total.t * s.n / total.n AS exact, floor(total.t * s.n / total.n) AS base, total.t
    FROM sizes s CROSS JOIN total
),
ranked_rem AS (
    SELECT *, row_number() OVER (ORDER BY exact - base DESC, Churn) AS rr,
           t - sum(base) OVER () AS leftover
    FROM shares
),
quota AS (SELECT Churn, CAST(base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS BIGINT) AS q FROM ranked_rem),
ranked AS (
    SELECT CustomerID, Churn,
           row_number() OVER (PARTITION BY Churn ORDER BY {snap._hash_fraction_sql(SEED, "CustomerID")}, CustomerID) AS r
    FROM prepared
)
SELECT r.CustomerID, r.Churn, CASE WHEN r.r <= q.q THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quota q ON q.Churn = r.Churn
"""

FEATURE_DRIFT_SQL = f"""
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
customers AS (SELECT DISTINCT ON (CustomerID) * FROM customer_snapshot ORDER BY CustomerID, file_row),
a AS (UNPIVOT (SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month,
                      {", ".join(f"coalesce(CAST({c} AS DOUBLE), 'nan') AS {c}" for c in REQUEST_FIELDS)} FROM requests)
      ON {", ".join(REQUEST_FIELDS)} INTO NAME feature VALUE x),
b AS (UNPIVOT (SELECT {", ".join(f"coalesce(CAST({c} AS DOUBLE), 'nan') AS {c}" for c in REQUEST_FIELDS)} FROM customers)
      ON {", ".join(REQUEST_FIELDS)} INTO NAME feature VALUE x),
points AS (SELECT DISTINCT month, feature, x FROM a WHERE NOT isnan(x)
           UNION SELECT DISTINCT m.month, feature, x FROM b, (SELECT DISTINCT month FROM a) m WHERE NOT isnan(x)),
gaps AS (SELECT month, feature, x,
                (SELECT avg(CASE WHEN a.x <= p.x THEN 1.0 ELSE 0 END) FROM a
                 WHERE a.month = p.month AND a.feature = p.feature AND NOT isnan(a.x))
              - (SELECT avg(CASE WHEN b.x <= p.x THEN 1.0 ELSE 0 END) FROM b
                 WHERE b.feature = p.feature AND NOT isnan(b.x)) AS gap
         FROM points p),
missing AS (SELECT feature, 100.0::DOUBLE * count(*) FILTER (WHERE isnan(x)) / count(*) AS pct FROM b GROUP BY 1)
SELECT a.month, a.feature, count(*) AS requests, 100.0::DOUBLE * count(*) FILTER (WHERE isnan(a.x)) / count(*) AS missing_pct,
       any_value(missing.pct) AS snapshot_missing_pct,
       (SELECT max(abs(gap)) FROM gaps g WHERE g.month = a.month AND g.feature = a.feature) AS distance
FROM a JOIN missing USING (feature) GROUP BY a.month, a.feature
"""

CLASS_WEIGHTS_SQL = STRATIFIED_SPLIT_SQL.replace(
    "SELECT r.CustomerID, r.Churn, CASE WHEN r.r <= q.q THEN 'test' ELSE 'train' END AS split\n"
    "FROM ranked r JOIN quota q ON q.Churn = r.Churn",
    """, split AS (
    SELECT r.CustomerID, r.Churn, CASE WHEN r.r <= q.q THEN 'test' ELSE 'train' END AS split
    FROM ranked r JOIN quota q ON q.Churn = r.Churn
), train AS (SELECT Churn, count(*) AS rows FROM split WHERE split = 'train' GROUP BY Churn)
SELECT CAST(Churn AS INTEGER) AS Churn, rows, (SELECT sum(rows) FROM train) / (2.0 * rows) AS weight FROM train""",
)
