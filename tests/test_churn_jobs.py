"""Churn jobs: repeatable fits, statistics from training rows only, and scores that depend on the saved model alone."""

from __future__ import annotations

import os
import shutil
import threading

import pytest
from pyspark.sql import functions as F

from shopsight.operators import churn as models
from shopsight.plans import churn
from shopsight.streaming import scoring
from shopsight.streaming.ingest import extract_stream


def _copy(spark, source, folder, change=lambda df: df):
    """A data folder with the customer tables of ``source``, its snapshot passed through ``change``."""
    os.makedirs(folder)
    for name in ("city_tiers", "scoring_requests", "action_rules", "customer_cities"):
        shutil.copy(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    change(spark.read.parquet(f"{source}/customer_snapshot.parquet")).write.parquet(f"{folder}/customer_snapshot.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def saved(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "churn")
    churn.train_and_select(spark, sf0001, path, kinds=("logistic", "decision_tree"))
    return path


@pytest.mark.parametrize("kind,params", [("random_forest", {"trees": 15}), ("boosted_trees", {"rounds": 5})])
def test_same_seed_gives_same_model_whatever_the_shuffle(spark, sf0001, kind, params):
    def scores(partitions):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        data = churn.training_data(spark, sf0001)
        model = models.fit_model(kind, data.balanced.repartition(partitions), data.encoder.feature_names, **params)
        rows = {r.CustomerID: r.probability for r in model.probability(data.test).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", before)
        return rows

    a, b = scores(8), scores(3)
    assert a.keys() == b.keys() and len(a) > 10
    assert max(abs(a[k] - b[k]) for k in a) < 1e-6


def test_test_rows_change_no_statistic(spark, sf0001, tmp_path):
    held_out = [r[0] for r in churn.split_customers(spark, sf0001).filter("split = 'test'").select("CustomerID").collect()]

    def inflate(df):
        odd = F.col("CustomerID").isin(held_out)
        return df.withColumns({"CashbackAmount": F.when(odd, 1e6).otherwise(F.col("CashbackAmount")),
                               "Gender": F.when(odd, "Other").otherwise(F.col("Gender"))})

    changed = churn.training_data(spark, _copy(spark, sf0001, tmp_path / "changed", inflate))
    data = churn.training_data(spark, sf0001)
    assert changed.prep == data.prep and changed.encoder == data.encoder


def test_requests_are_scored_from_the_saved_model_alone(spark, sf0001, saved, tmp_path):
    other = _copy(spark, sf0001, tmp_path / "later", lambda df: df.withColumn("Gender", F.lit("Female")).limit(50))
    want = {r.request_id: r for r in churn.score_scenarios(spark, sf0001, saved).collect()}
    assert {r.request_id: r for r in churn.score_scenarios(spark, other, saved).collect()} == want
    ids = spark.read.parquet(f"{sf0001}/scoring_requests.parquet").select("request_id").distinct().count()
    assert len(want) == ids
    assert all(0 <= r.probability_pct <= 100 and (r.verdict == "Likely to Stay") == (r.probability_pct < 50)
               for r in want.values() if r.probability_pct != 50)


def test_streamed_requests_score_as_in_batch_after_a_restart(spark, sf0001, saved, tmp_path):
    requests = spark.read.parquet(f"{sf0001}/scoring_requests.parquet")
    watched, sink, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    for half in requests.randomSplit([0.5, 0.5], seed=1):
        half.coalesce(1).write.mode("append").parquet(watched)
        model = models.ChurnModel.load(spark, saved)
        stream = extract_stream(spark, watched, requests.schema)
        scoring.start_scoring_stream(stream, model, sink, progress).awaitTermination()
    got = sorted(spark.read.schema(scoring.RESULT_SCHEMA).parquet(sink).collect())
    assert got == sorted(churn.score_scenarios(spark, sf0001, saved).collect())


def test_a_rewritten_snapshot_gets_its_own_model(spark, sf0001, tmp_path):
    folder = _copy(spark, sf0001, tmp_path / "data")
    first = churn.default_model_dir(spark, folder)
    assert churn.default_model_dir(spark, folder) == first
    spark.read.parquet(f"{sf0001}/customer_snapshot.parquet").limit(20).write.mode("overwrite").parquet(f"{folder}/customer_snapshot.parquet")
    assert churn.default_model_dir(spark, folder) != first


def test_sampled_fits_keep_statistics_of_all_training_rows(spark, sf0001, tmp_path):
    train = churn.split_customers(spark, sf0001).filter("split = 'train'").select("CustomerID").orderBy("CustomerID").collect()
    sampled = {r.CustomerID for r in models.bounded_sample(spark.createDataFrame(train), 20).collect()}
    rare = next(r.CustomerID for r in train if r.CustomerID not in sampled)
    folder = _copy(spark, sf0001, tmp_path / "rare", lambda df: df.withColumn("MaritalStatus", F.when(F.col("CustomerID") == rare, "Widowed").otherwise(F.col("MaritalStatus"))))
    data = churn.training_data(spark, folder, max_rows=20)
    assert "MaritalStatus_Widowed" in data.encoder.feature_names
    assert data.prep == churn.training_data(spark, folder).prep
    originals = {r.CustomerID for r in data.balanced.where("not synthetic").collect()}
    assert originals == sampled and len(originals) < len(train)


def test_models_are_fitted_side_by_side(spark, sf0001, tmp_path, monkeypatch):
    together, fit = threading.Barrier(2, timeout=60), churn.fit
    monkeypatch.setattr(churn, "fit", lambda data, kind: together.wait() >= 0 and fit(data, kind))
    table, _ = churn.train_and_select(spark, sf0001, str(tmp_path / "model"), kinds=("logistic", "decision_tree"))
    assert [r.model for r in table.collect()] == ["Logistic Regression", "Decision Tree"]
