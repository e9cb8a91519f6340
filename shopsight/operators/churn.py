"""Churn modelling: exact stratified split, balancing, classifiers, scoring, persistence.

* ``stratified_split`` draws an exact-size test set per class from a seeded
  hash of the key, so it does not depend on partitioning; the per-class
  ranking uses a range-partitioned row number instead of a window per
  class (a class is a hot key: it holds a large share of all rows).
* ``smote`` adds synthetic minority rows on segments towards exact nearest
  minority neighbours; which row, neighbour and position are seeded hashes.
* Classifiers are MLlib estimators.  The radial-basis SVM is approximated
  with random Fourier features (computed in an Arrow-batched pandas
  function) and a linear SVM, with Platt scaling fitted on held-apart rows.
* ``ChurnModel`` bundles a fitted model with its feature order and the
  preparation statistics, and saves/loads them together.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import attach_scalars, distributed_row_number, hash_fraction, in_stable_order
from shopsight.operators import prepare
from shopsight.operators.neighbors import knn_join
from shopsight.session import checkpoint_root, ship_package
from shopsight.sources.tables import read_small_json, write_small_json

MODEL_ORDER = ["logistic", "decision_tree", "random_forest", "svm", "boosted_trees"]
# Rows that one task works on when a classifier is fitted.
TREE_PART_ROWS = 25_000


# --- split and balancing -----------------------------------------------------------


def stratified_split(df: DataFrame, label: str = "Churn", key: str = "CustomerID", test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' / 'test'; the test set has ceil(fraction x n) rows.

    Each class contributes its proportional share, rounded by largest
    remainder so the shares sum to the test size.  Within a class, the rows
    with the smallest seeded hash of the key are chosen.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}  # one row per class
    n = sum(sizes.values())
    test_n = math.ceil(test_fraction * n)
    classes = sorted(sizes)
    exact = {c: test_n * sizes[c] / n if n else 0 for c in classes}
    quota = {c: math.floor(exact[c]) for c in classes}
    left = test_n - sum(quota.values())
    for c in sorted(classes, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    starts, acc = {}, 0
    for c in classes:
        starts[c] = acc
        acc += sizes[c]
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(c, starts[c], quota[c]) for c in classes], f"{label} {dict(df.dtypes)[label]}, _start long, _quota long"
    )
    u = hash_fraction(seed, key)
    numbered = distributed_row_number(df.withColumn("_u", u), [F.col(label), F.col("_u"), F.col(key)])
    joined = numbered.join(F.broadcast(table), label)
    within = F.col("row_number") - F.col("_start")
    return joined.withColumn("split", F.when(within <= F.col("_quota"), "test").otherwise("train")).drop(
        "_u", "row_number", "_start", "_quota"
    )


def bounded_sample(df: DataFrame, max_rows: int, key: str = "CustomerID", seed: int = 42) -> DataFrame:
    """About ``max_rows`` rows drawn by a seeded hash of the key; all rows if there are no more than that."""
    n = df.count()
    return df if n <= max_rows else df.filter(hash_fraction(seed, key, F.lit("fit")) < max_rows / n)


def class_weights(train: DataFrame, label: str = "Churn") -> DataFrame:
    """Balanced weights: training rows / (2 x class rows), one row per class."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_n"))
    return attach_scalars(counts, total).select(
        F.col(label).cast("int").alias(label), "rows", (F.col("_n") / (2.0 * F.col("rows"))).alias("weight")
    )


def smote(train: DataFrame, label: str = "Churn", key: str = "CustomerID", features: str = "features",
          k: int = 5, seed: int = 42) -> DataFrame:
    """Balance classes with synthetic minority rows x + u (y - x).

    x is a minority training row, y one of its ``k`` nearest other minority
    rows (exact), u in [0, 1).  Synthetic rows are spread round-robin over
    the minority rows (in seeded hash order) until both classes are equal.
    Output: original rows (synthetic = false) and synthetic rows
    (synthetic = true, null key), with ``features``.
    """
    # Read many times below: the encoding is planned and computed once.
    checkpoint_root(train.sparkSession)
    train = train.select(key, label, features).checkpoint()
    sizes = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    base = train.select(key, F.col(label).cast("int").alias(label), F.lit(False).alias("synthetic"), features)
    if len(sizes) < 2:
        return base
    minority = min(sizes, key=lambda c: (sizes[c], c))
    majority = max(sizes, key=lambda c: (sizes[c], -c))
    need = sizes[majority] - sizes[minority]
    n_min = sizes[minority]
    if need <= 0 or n_min < 2:
        return base
    mins = train.filter(F.col(label) == minority).select(key, features)
    neigh = knn_join(mins, k=k, key=key, features=features)
    counts = neigh.groupBy(key).agg(F.max("rank").alias("_k"))
    order = distributed_row_number(mins.withColumn("_u", hash_fraction(seed, key)), [F.col("_u"), F.col(key)])
    per, extra = divmod(need, n_min)
    reps = order.withColumn("_reps", F.lit(per) + F.when(F.col("row_number") <= extra, 1).otherwise(0))
    draws = reps.filter(F.col("_reps") > 0).join(counts, key).select(
        key, features, "_k", F.explode(F.sequence(F.lit(1), F.col("_reps"))).alias("_j")
    )
    draws = draws.withColumns(
        {
            "rank": (F.floor(hash_fraction(seed, key, "_j", F.lit("neighbour")) * F.col("_k")) + 1).cast("int"),
            "_t": hash_fraction(seed, key, "_j", F.lit("position")),
        }
    )
    with_nb = draws.join(neigh.select(key, "rank", "neighbor_id"), [key, "rank"])
    partner = mins.select(F.col(key).alias("neighbor_id"), F.col(features).alias("_y"))
    synth = with_nb.join(partner, "neighbor_id").select(
        F.lit(None).cast("long").alias(key),
        F.lit(minority).cast("int").alias(label),
        F.lit(True).alias("synthetic"),
        F.zip_with(features, "_y", lambda x, y: x + F.col("_t") * (y - x)).alias(features),
    )
    return base.unionByName(synth)


# --- random Fourier features ---------------------------------------------------------


def rff_parameters(d: int, gamma: float, components: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """w ~ N(0, 2 gamma I) (d x D) and b ~ U(0, 2 pi) (D) for an RBF kernel exp(-gamma |x - y|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, components))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return w, b


def random_fourier_features(df: DataFrame, features: str, w: np.ndarray, b: np.ndarray, out: str = "rff") -> DataFrame:
    """Add ``out`` = sqrt(2/D) cos(x W + b), computed on Arrow batches."""
    ship_package(df.sparkSession)
    scale = math.sqrt(2.0 / w.shape[1])
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            if pdf.empty:
                pdf[out] = []
                yield pdf
                continue
            x = np.stack([np.asarray(v, dtype=float) for v in pdf[features].to_numpy()])
            z = scale * np.cos(x @ w + b)
            pdf[out] = list(z)
            yield pdf

    return df.mapInPandas(batches, schema)


# --- models ----------------------------------------------------------------------------


class ChurnModel:
    """A fitted churn classifier with its feature order and preparation statistics."""

    def __init__(self, kind: str, parts: dict, feature_names: list[str], prep: prepare.PrepStats | None = None,
                 encoder: prepare.EncoderStats | None = None, extra: dict | None = None):
        self.kind = kind
        self.parts = parts
        self.feature_names = feature_names
        self.prep = prep
        self.encoder = encoder
        self.extra = extra or {}

    # scoring ---------------------------------------------------------------------------
    def probability(self, df: DataFrame, features: str = "features", out: str = "probability") -> DataFrame:
        """Add the churn probability (class 1) for rows holding ``features``."""
        if self.kind == "svm":
            w = np.array(self.extra["w"])
            b = np.array(self.extra["b"])
            z = random_fourier_features(df, features, w, b, "_rff").withColumn("_zv", array_to_vector("_rff"))
            margin = self.parts["svm"].setFeaturesCol("_zv").setRawPredictionCol("_raw").setPredictionCol("_svp")
            scored = margin.transform(z).withColumn("_m", array_to_vector(F.array(vector_to_array("_raw")[1])))
            cal = self.parts["calibration"].setFeaturesCol("_m").setProbabilityCol("_prob").setRawPredictionCol(
                "_raw2").setPredictionCol("_pred")
            res = cal.transform(scored)
            drop = ["_rff", "_zv", "_raw", "_svp", "_m", "_prob", "_raw2", "_pred"]
        else:
            model = self.parts["model"]
            model = model.setFeaturesCol("_v").setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
            res = model.transform(df.withColumn("_v", array_to_vector(features)))
            drop = ["_v", "_prob", "_raw", "_pred"]
        p = F.least(F.greatest(vector_to_array("_prob")[1], F.lit(0.0)), F.lit(1.0))
        return res.withColumn(out, p).drop(*drop)

    def importances(self) -> list[tuple[str, float]] | None:
        model = self.parts.get("model")
        if self.kind in ("decision_tree", "random_forest", "boosted_trees") and model is not None:
            vals = model.featureImportances.toArray().tolist()
            return list(zip(self.feature_names, vals))
        return None

    # persistence -------------------------------------------------------------------------
    def save(self, path: str) -> None:
        """Write the model, feature order and statistics under ``path``, overwriting."""
        for name, part in self.parts.items():
            part.write().overwrite().save(f"{path}/{name}")
        meta = {
            "kind": self.kind,
            "parts": sorted(self.parts),
            "feature_names": self.feature_names,
            "prep": json.loads(self.prep.to_json()) if self.prep else None,
            "encoder": json.loads(self.encoder.to_json()) if self.encoder else None,
            "extra": self.extra,
        }
        from pyspark.sql import SparkSession

        write_small_json(SparkSession.getActiveSession(), path + "/metadata", meta)

    @classmethod
    def load(cls, spark, path: str) -> ChurnModel:
        try:
            meta = read_small_json(spark, path + "/metadata")
        except FileNotFoundError:
            raise FileNotFoundError(f"no saved churn model at {path}; run the churn training job first") from None
        loaders = {
            "logistic": LogisticRegressionModel,
            "decision_tree": DecisionTreeClassificationModel,
            "random_forest": RandomForestClassificationModel,
            "boosted_trees": GBTClassificationModel,
        }
        parts = {}
        for name in meta["parts"]:
            if meta["kind"] == "svm":
                loader = LinearSVCModel if name == "svm" else LogisticRegressionModel
            else:
                loader = loaders[meta["kind"]]
            parts[name] = loader.load(f"{path}/{name}")
        prep_stats = prepare.PrepStats.from_json(json.dumps(meta["prep"])) if meta["prep"] else None
        enc = prepare.EncoderStats.from_json(json.dumps(meta["encoder"])) if meta["encoder"] else None
        return cls(meta["kind"], parts, meta["feature_names"], prep_stats, enc, meta["extra"])


def _vectors(df: DataFrame, features: str, label: str, weight: str | None = None) -> DataFrame:
    cols = [array_to_vector(features).alias("_v"), F.col(label).cast("double").alias("_y")]
    if weight:
        cols.append(F.col(weight).cast("double").alias("_w"))
    return df.select(*cols)


def fit_model(kind: str, train: DataFrame, feature_names: list[str], features: str = "features",
              label: str = "Churn", seed: int = 42, weight: str | None = None, **params) -> ChurnModel:
    """Fit one classifier of ``kind`` (see ``MODEL_ORDER``) on balanced training rows.

    The rows are put in a stable order first, so the same rows and seed give
    the same model.  All but the decision tree and the forest add up fractions:
    on more than ``TREE_PART_ROWS`` rows, sums from different machines can come
    in any order and differ in their last digits.
    """
    # Every step of a fit goes through all rows, so they fill all cores.
    spread = {} if weight else {"rows_per_partition": TREE_PART_ROWS}
    train = in_stable_order(train, label, features, **spread)
    if kind == "svm":
        return _fit_svm(train, feature_names, features, label, seed, **params)
    data = _vectors(train, features, label, weight).cache()
    common = {"featuresCol": "_v", "labelCol": "_y"}
    if weight:
        common["weightCol"] = "_w"
    if kind == "logistic":
        total = data.agg(F.sum("_w") if weight else F.count(F.lit(1))).first()[0]
        est = LogisticRegression(maxIter=params.get("max_iter", 1000), regParam=1.0 / (params.get("C", 1.0) * total),
                                 elasticNetParam=0.0, standardization=False, tol=1e-6, **common)
        parts = {"model": est.fit(data)}
    elif kind == "decision_tree":
        est = DecisionTreeClassifier(maxDepth=params.get("max_depth", 8), impurity="gini", seed=seed, **common)
        parts = {"model": est.fit(data)}
    elif kind == "random_forest":
        est = RandomForestClassifier(numTrees=params.get("trees", 300), maxDepth=params.get("max_depth", 12),
                                     featureSubsetStrategy="sqrt", impurity="gini", seed=seed, **common)
        parts = {"model": est.fit(data)}
    elif kind == "boosted_trees":
        est = GBTClassifier(maxIter=params.get("rounds", 300), maxDepth=params.get("max_depth", 6),
                            stepSize=params.get("rate", 0.08), seed=seed, lossType="logistic", **common)
        parts = {"model": est.fit(data)}
    else:
        raise ValueError(f"unknown model kind {kind}")
    data.unpersist()
    return ChurnModel(kind, parts, feature_names)


def _fit_svm(train: DataFrame, feature_names: list[str], features: str, label: str, seed: int,
             components: int = 300, C: float = 1.0, calibration_fraction: float = 0.2) -> ChurnModel:
    d = len(feature_names)
    # gamma = 1 / (d x variance of all feature values)
    stats = train.select(F.explode(features).alias("_x")).agg(F.var_pop("_x").alias("v")).first()
    var = stats["v"] or 1.0
    gamma = 1.0 / (d * var) if var > 0 else 1.0
    w, b = rff_parameters(d, gamma, components, seed)
    u = hash_fraction(seed, F.coalesce(F.col("CustomerID").cast("string"), F.to_json(F.col(features))), F.lit("calibration"))
    marked = train.withColumn("_cal", u < calibration_fraction)
    z = random_fourier_features(marked, features, w, b, "_rff")
    fit_rows = z.filter(~F.col("_cal")).select(array_to_vector("_rff").alias("_zv"),
                                               F.col(label).cast("double").alias("_y")).cache()
    n_fit = fit_rows.count()
    svm = LinearSVC(featuresCol="_zv", labelCol="_y", regParam=1.0 / (C * max(n_fit, 1)), maxIter=1000,
                    standardization=False).fit(fit_rows)
    cal_rows = svm.setRawPredictionCol("_raw").setPredictionCol("_svp").transform(
        z.filter(F.col("_cal")).select(array_to_vector("_rff").alias("_zv"), F.col(label).cast("double").alias("_y"))
    ).select(array_to_vector(F.array(vector_to_array("_raw")[1])).alias("_m"), "_y")
    calibration = LogisticRegression(featuresCol="_m", labelCol="_y", regParam=0.0, maxIter=200).fit(cal_rows)
    fit_rows.unpersist()
    return ChurnModel("svm", {"svm": svm, "calibration": calibration}, feature_names,
                      extra={"w": w.tolist(), "b": b.tolist(), "gamma": gamma})


def feature_importance(model: ChurnModel, top: int = 15) -> list[tuple[str, float, int]]:
    """The ``top`` largest importances (normalised to sum 1), ties by name."""
    imps = model.importances()
    if not imps:
        return []
    total = sum(v for _, v in imps) or 1.0
    ordered = sorted(((n, v / total) for n, v in imps), key=lambda t: (-t[1], t[0]))[:top]
    return [(n, float(v), i + 1) for i, (n, v) in enumerate(ordered)]


def encoded_features(prepared: DataFrame, encoder: prepare.EncoderStats, keep: Sequence[str] = ("CustomerID", "Churn"),
                     out: str = "features") -> DataFrame:
    """Encode prepared rows and pack the model features into one array column."""
    enc = prepare.apply_encoder(prepared, encoder, keep)
    return enc.select(*[k for k in keep if k in enc.columns], prepare.feature_array(encoder.feature_names).alias(out))
