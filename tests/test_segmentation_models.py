"""Clustering, churn models and neighbours against brute force and planted structure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsight.operators import churn, neighbors, recommend


def _points(spark, xs, labels=None):
    rows = [(i, [float(v) for v in x]) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "CustomerID long, features array<double>")


def _brute_dbscan(xs, eps, min_samples):
    d = np.sqrt(((xs[:, None, :] - xs[None, :, :]) ** 2).sum(-1))
    core = (d <= eps).sum(1) >= min_samples
    comp = -np.ones(len(xs), int)
    c = 0
    for i in np.flatnonzero(core):
        if comp[i] >= 0:
            continue
        stack = [i]
        comp[i] = c
        while stack:
            j = stack.pop()
            for k in np.flatnonzero((d[j] <= eps) & core):
                if comp[k] < 0:
                    comp[k] = c
                    stack.append(k)
        c += 1
    return core, comp, d


def _naive_ward(xs, k):
    groups = [[i] for i in range(len(xs))]
    while len(groups) > k:
        best = None
        for a in range(len(groups)):
            for b in range(a + 1, len(groups)):
                ca, cb = xs[groups[a]].mean(0), xs[groups[b]].mean(0)
                na, nb = len(groups[a]), len(groups[b])
                cost = na * nb / (na + nb) * ((ca - cb) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, a, b)
        _, a, b = best
        groups[a] = groups[a] + groups[b]
        del groups[b]
    return sorted(sorted(g) for g in groups)


def test_stratified_split_sizes(spark):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "CustomerID long, Churn int")
    a = churn.stratified_split(df)
    counts = {(r.Churn, r.split): r["count"] for r in a.groupBy("Churn", "split").count().collect()}
    assert counts[(0, "test")] + counts[(1, "test")] == 200
    assert abs(counts[(1, "test")] - 40) <= 1
    b = churn.stratified_split(df.repartition(5))
    assert sorted(r.CustomerID for r in a.filter("split = 'test'").collect()) == sorted(
        r.CustomerID for r in b.filter("split = 'test'").collect()
    )


def test_class_weights_hand_case(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "CustomerID long, Churn int")
    got = {r.Churn: r.weight for r in churn.class_weights(df).collect()}
    assert got == {0: 0.625, 1: 2.5}


def test_smote_balances_on_segments(spark):
    rng = np.random.default_rng(5)
    rows = [(i, 0, [float(v) for v in rng.normal(size=3)]) for i in range(60)]
    rows += [(100 + i, 1, [float(v) for v in rng.normal(2, 1, size=3)]) for i in range(15)]
    df = spark.createDataFrame(rows, "CustomerID long, Churn int, features array<double>")
    out = churn.smote(df, k=5).toPandas()
    assert (out.Churn == 0).sum() == (out.Churn == 1).sum()
    synth = out[out.synthetic]
    assert synth.CustomerID.isna().all() and len(synth) == 45
    mins = np.array([r[2] for r in rows if r[1] == 1])
    for s in synth.features:
        s = np.asarray(s)
        ok = False
        for x in mins:
            for y in mins:
                dxy = y - x
                if np.allclose(dxy, 0):
                    continue
                t = np.dot(s - x, dxy) / np.dot(dxy, dxy)
                if -1e-9 <= t <= 1 + 1e-9 and np.allclose(x + t * dxy, s, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok


def _planted(spark, n=400, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.5, size=n) > 0.3).astype(int)
    rows = [(i, int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "CustomerID long, Churn int, features array<double>")


@pytest.mark.parametrize("kind,params", [("logistic", {}), ("decision_tree", {}), ("svm", {"components": 100}),
                                         ("random_forest", {"trees": 20}), ("boosted_trees", {"rounds": 10})])
def test_models_find_planted_signal(spark, kind, params, tmp_path):
    from shopsight.operators import evaluation

    data = _planted(spark)
    names = ["a", "b", "c", "d"]
    model = churn.fit_model(kind, data, names, **params)
    scored = model.probability(data).cache()
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert evaluation.roc_auc(scored).first().roc_auc >= 0.8
    path = str(tmp_path / kind)
    model.save(path)
    again = churn.ChurnModel.load(spark, path).probability(data)
    diff = scored.join(again.withColumnRenamed("probability", "p2"), "CustomerID").select(
        F.max(F.abs(F.col("probability") - F.col("p2")))
    ).first()[0]
    assert diff <= 1e-12


def test_svm_separates_two_rings(spark):
    from shopsight.operators import evaluation

    rng = np.random.default_rng(2)
    angle = rng.uniform(0, 2 * np.pi, 300)
    radius = np.where(np.arange(300) % 2 == 0, 1.0, 3.0) + rng.normal(scale=0.1, size=300)
    rows = [(i, int(i % 2), [float(radius[i] * np.cos(angle[i])), float(radius[i] * np.sin(angle[i]))])
            for i in range(300)]
    data = spark.createDataFrame(rows, "CustomerID long, Churn int, features array<double>")
    model = churn.fit_model("svm", data, ["x", "y"], components=200)
    assert evaluation.roc_auc(model.probability(data)).first().roc_auc >= 0.95


def test_neighbour_votes_hand_case(spark):
    knn = spark.createDataFrame([(1, r, 100 + r) for r in range(1, 11)], "CustomerID long, rank int, neighbor_id long")
    cats = ["A"] * 5 + ["B"] * 3 + ["C", "D"]
    rows = spark.createDataFrame([(1, "A")] + [(100 + r, cats[r - 1]) for r in range(1, 11)],
                                 "CustomerID long, PreferedOrderCat string")
    got = [(r.category, r.confidence) for r in recommend.neighbor_votes(knn, rows).orderBy("rank").collect()]
    assert got == [("B", 30.0), ("C", 10.0)]


def test_knn_excludes_self_and_breaks_ties_by_key(spark):
    xs = np.zeros((4, 2))
    got = neighbors.knn_join(_points(spark, xs), k=2).toPandas().sort_values(["CustomerID", "rank"])
    assert got[got.CustomerID == 0].neighbor_id.tolist() == [1, 2]
    assert got[got.CustomerID == 3].neighbor_id.tolist() == [0, 1]


def test_pruned_knn_equals_all_pairs(spark):
    rng = np.random.default_rng(9)
    xs = np.vstack([
        rng.normal(0, 1, size=(300, 3)),
        rng.normal(6, 0.5, size=(200, 3)),
        np.repeat([[3.0, 3.0, 3.0]], 60, axis=0),  # a dense spot of identical rows
    ])
    pts = _points(spark, xs)
    pruned = neighbors.knn_join(pts, k=10, block_rows=50, prune=True).toPandas().sort_values(["CustomerID", "rank"])
    full = neighbors.knn_join(pts, k=10, block_rows=50, prune=False).toPandas().sort_values(["CustomerID", "rank"])
    assert len(pruned) == len(xs) * 10
    assert pruned.neighbor_id.tolist() == full.neighbor_id.tolist()
    assert np.allclose(pruned.distance.to_numpy(), full.distance.to_numpy())


def test_scoring_without_a_saved_model_fails_clearly(spark, sf0001, tmp_path):
    from shopsight.plans import churn as churn_plan

    with pytest.raises(FileNotFoundError, match="no saved churn model"):
        churn_plan.score_scenarios(spark, sf0001, str(tmp_path / "missing"))
