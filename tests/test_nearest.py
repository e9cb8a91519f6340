"""Nearest neighbours over many boxes: exact, and without sending every row everywhere."""

from __future__ import annotations

import numpy as np

from shopsight.operators import churn, neighbors


def _rows(spark, xs):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(xs)], "CustomerID long, features array<double>")


def test_neighbours_in_many_boxes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    # Points of a grid tie often; 80 equal rows are more than the neighbours asked for.
    xs = np.vstack([rng.integers(0, 5, size=(500, 3)), rng.normal(2, 1, size=(300, 3)), np.full((80, 3), 2.5)])
    got = neighbors.knn_join(_rows(spark, xs), k=7, block_rows=40).orderBy("CustomerID", "rank").toPandas()
    distance = np.round(np.sqrt(((xs[:, None] - xs[None]) ** 2).sum(2)), 9)
    np.fill_diagonal(distance, np.inf)
    want = np.argsort(distance, axis=1, kind="stable")[:, :7]
    assert (got.neighbor_id.to_numpy().reshape(-1, 7) == want).all()
    assert np.allclose(got.distance.to_numpy().reshape(-1, 7), np.take_along_axis(distance, want, 1))


def test_a_far_row_does_not_widen_the_search_of_others(spark):
    xs = np.random.default_rng(6).uniform(0, 1, size=(4000, 2))
    xs[0] = [50.0, 50.0]
    rows = _rows(spark, xs).selectExpr("CustomerID AS id", "features AS f")
    boxed = neighbors._in_boxes(neighbors._distinct_points(rows, 6).checkpoint(), 200)
    home = neighbors._search_at_home(boxed, 6, 9, prune=True)
    asked = home.selectExpr("sum(size(others)) AS n").first().n
    assert asked < 4000  # every row in each of the 19 other boxes would be 76,000


def test_balancing_does_not_repeat_the_encoding(spark):
    rows = _rows(spark, np.random.default_rng(7).normal(size=(60, 2)))
    encoded = rows.selectExpr("CustomerID", "int(CustomerID < 15) AS Churn", "transform(features, v -> v * 12345.5) AS features")
    balanced = churn.smote(encoded)
    assert "12345.5" not in balanced._jdf.queryExecution().optimizedPlan().toString()
    assert balanced.groupBy("Churn").count().toPandas()["count"].tolist() == [45, 45]


def test_a_forest_on_many_parts_repeats(spark, monkeypatch):
    monkeypatch.setattr(churn, "TREE_PART_ROWS", 50)
    xs = np.random.default_rng(8).normal(size=(400, 2))
    rows = _rows(spark, xs).selectExpr("*", "int(features[0] > 0) AS Churn").cache()
    first, second = (
        [r.probability for r in churn.fit_model("random_forest", rows, ["a", "b"], trees=5, max_depth=4).probability(rows)
         .orderBy("CustomerID").collect()] for _ in range(2)
    )
    assert first == second
    assert np.mean((np.array(first) > 0.5) == (xs[:, 0] > 0)) > 0.95


def test_boosted_trees_use_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(churn, "TREE_PART_ROWS", 100)
    tasks, vectors = [], churn._vectors
    monkeypatch.setattr(churn, "_vectors", lambda train, *a: tasks.append(train.rdd.getNumPartitions()) or vectors(train, *a))
    xs = np.random.default_rng(9).normal(size=(400, 2))
    rows = _rows(spark, xs).selectExpr("*", "int(features[0] > 0) AS Churn").cache()
    model = churn.fit_model("boosted_trees", rows, ["a", "b"], rounds=4, max_depth=3)
    assert tasks == [4]
    assert model.probability(rows).filter("(probability > 0.5) = (Churn = 1)").count() > 380


def test_two_blocks_meet_once_for_the_distance_sums_of_both(spark, monkeypatch):
    tiles, join = [], neighbors.block_join
    monkeypatch.setattr(neighbors, "block_join", lambda *a, pairs=None, **kw: tiles.append(pairs and pairs.count()) or join(*a, pairs=pairs, **kw))
    x = np.random.default_rng(10).normal(size=(90, 3)) + 1000.0
    x[1] = x[0]  # equal points of different clusters
    rows = spark.createDataFrame([(i, i % 3, 1.0 + i % 2, x[i].tolist()) for i in range(90)], "id long, cluster int, w double, features array<double>")
    got = {(r.id, r.cluster): (r.dist_sum, r.weight) for r in neighbors.cluster_distance_sums(rows, block_rows=30).collect()}
    assert tiles == [6]  # three blocks, each with itself and the later ones
    distance, w, cluster = np.sqrt(((x[:, None] - x) ** 2).sum(2)), 1.0 + np.arange(90) % 2, np.arange(90) % 3
    for (i, c), found in got.items():
        np.testing.assert_allclose(found, (distance[i, cluster == c] @ w[cluster == c], w[cluster == c].sum()), rtol=1e-9)
    assert len(got) == 270


def test_equal_points_have_no_distance():
    x = np.array([[1e6 + 0.1, 3.3], [5.0, 0.7]])
    one = np.ones((1, 1))
    assert all(neighbors._tile_sums(p[None], p[None], one, one)[0] == 0 for p in x)


def test_linear_models_use_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(churn, "TREE_PART_ROWS", 100)
    tasks, vectors = [], churn._vectors
    monkeypatch.setattr(churn, "_vectors", lambda train, *a: tasks.append(train.rdd.getNumPartitions()) or vectors(train, *a))
    xs = np.random.default_rng(11).normal(size=(400, 2))
    rows = _rows(spark, xs).selectExpr("*", "int(features[0] > 0) AS Churn").cache()
    model = churn.fit_model("logistic", rows, ["a", "b"])
    assert tasks == [4]
    assert model.probability(rows).filter("(probability > 0.5) = (Churn = 1)").count() > 380
