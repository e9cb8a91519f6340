"""Exact all-pairs work on feature vectors, split into blocks: neighbours and distance sums.

Exact silhouette widths need every pair of rows.  Rather than a nested-loop
join (which Spark would plan for a bare distance predicate), rows are hashed
into blocks of at most ``block_rows``; each pair of blocks meets in one
``cogroup`` task, where numpy computes the block's distance matrix in slices
and emits only a compact result per row (its distance sums per cluster).
No pair list is ever materialised, each task holds two blocks, and a final
keyed aggregate merges the per-block results exactly.

Exact nearest neighbours need far fewer pairs: boxes of neighbouring points
are searched by the points whose neighbours can lie in them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.prepare import zscore
from shopsight.session import checkpoint_root, ship_package

DEFAULT_BLOCK_ROWS = 2000
_SLICE = 256


def standardize(df: DataFrame, columns: Sequence[str], out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """Pack z-scored columns (population deviation; a constant column gives 0) into an array."""
    row = df.agg(
        *[F.avg(c).alias(f"mu{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"sd{i}") for i, c in enumerate(columns)],
    ).first()
    zs = [zscore(c, row[f"mu{i}"], row[f"sd{i}"]) for i, c in enumerate(columns)]
    return df.select(*keep, F.array(*zs).alias(out))


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def block_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    pairs: DataFrame | None = None,
    block_col: str | None = None,
) -> DataFrame:
    """Run ``fn(left_block, right_block)`` for every pair of row blocks.

    By default rows are hashed into blocks of about ``block_rows`` and every
    pair of blocks is processed: each left row is copied once per right
    block and vice versa (block count, not row count, copies), and the pair
    ``(i, j)`` of blocks is one grouped task.  With ``block_col`` the rows
    already carry their block, and ``pairs`` (columns ``_bi``, ``_bj``) lists
    the only block pairs to process.
    """
    ship_package(left.sparkSession)
    if block_col is None:
        n_left, n_right = left.count(), right.count()
        bl, br = _blocks(n_left, block_rows), _blocks(n_right, block_rows)
        lb = left.withColumn("_bi", F.pmod(F.xxhash64(key), F.lit(bl))).withColumn(
            "_bj", F.explode(F.sequence(F.lit(0), F.lit(br - 1)))
        )
        # Fresh column names on the right keep a self-pairing (left is right) unambiguous.
        rb = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
        rb = rb.withColumn("_bj", F.pmod(F.xxhash64(f"_r_{key}"), F.lit(br))).withColumn(
            "_bi", F.explode(F.sequence(F.lit(0), F.lit(bl - 1)))
        )
    else:
        plan = pairs.select("_bi", "_bj")
        lb = left.withColumnRenamed(block_col, "_bi").join(plan, "_bi")
        rb = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns if c != block_col], F.col(block_col).alias("_bj"))
        rb = rb.join(plan, "_bj")

    # Both sides are shuffled by these numbers: equal ones of different types would go to different tasks.
    lb, rb = (side.withColumns({c: F.col(c).cast("long") for c in ("_bi", "_bj")}) for side in (lb, rb))

    def run(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        lpdf = lpdf.drop(columns=["_bi", "_bj"])
        rpdf = rpdf.drop(columns=["_bi", "_bj"]).rename(columns=lambda c: c[3:] if c.startswith("_r_") else c)
        if lpdf.empty or rpdf.empty:
            return fn(lpdf.iloc[0:0], rpdf.iloc[0:0])
        return fn(lpdf, rpdf)

    return lb.groupBy("_bi", "_bj").cogroup(rb.groupBy("_bi", "_bj")).applyInPandas(run, schema)


def _matrix(pdf: pd.DataFrame, col: str) -> np.ndarray:
    if pdf.empty:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=float) for v in pdf[col].to_numpy()])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances of rows of x to rows of y, by exact differences."""
    diff = x[:, None, :] - y[None, :, :]
    return np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))


# --- nearest neighbours ------------------------------------------------------------------

# Points of one box at least, rows that place the boxes, and distances that a task holds at a time.
BOX_POINTS = 20_000
_CUT_ROWS = 100_000
_HELD_DISTANCES = 4_000_000
_GROUP = 32
_FOUND_SCHEMA = "point long, near array<long>, distance array<double>"


def _cut_space(sample: np.ndarray, boxes: int) -> np.ndarray:
    """Cuts that share out the sample evenly over at most ``boxes`` boxes.

    One row per node: feature, value, and the nodes below and from that value
    on; a node that isn't cut has feature -1 and its box number.
    """
    nodes: list = []
    ends = iter(range(boxes))

    def cut(rows: np.ndarray, parts: int) -> int:
        node = len(nodes)
        nodes.append(None)
        spread = rows.std(0) if len(rows) else np.zeros(1)
        if parts < 2 or not (np.ptp(rows, axis=0) > 0).any():
            nodes[node] = (-1, 0.0, next(ends), 0)
            return node
        axis = int(np.argmax(np.where(np.ptp(rows, axis=0) > 0, spread, -1.0)))
        values = np.sort(rows[:, axis])
        at = values[len(values) // 2]
        if at == values[0]:
            at = values[np.searchsorted(values, at, "right")]
        low = rows[:, axis] < at
        share = min(parts - 1, max(1, round(parts * low.mean())))
        nodes[node] = (axis, at, cut(rows[low], share), cut(rows[~low], parts - share))
        return node

    cut(sample, boxes)
    return np.array(nodes, dtype=float)


def _box_numbers(x: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    axis, value, low, high = nodes[:, 0].astype(int), nodes[:, 1], nodes[:, 2].astype(int), nodes[:, 3].astype(int)
    at = np.zeros(len(x), dtype=int)
    going = np.arange(len(x))
    while len(going := going[axis[at[going]] >= 0]):
        node = at[going]
        at[going] = np.where(x[going, axis[node]] < value[node], low[node], high[node])
    return low[at]


def _first_k(query: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` first entries by distance, then id, in that order."""
    order = np.lexsort((ids, distance, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _search(q: np.ndarray, x: np.ndarray, members: Sequence[np.ndarray], k: int, places: int,
            reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query among the points x, as (query, row key, distance).

    ``members`` holds the keys of each point's rows, smallest first; only rows
    within ``reach`` count if it is given.  A matrix product finds the points
    that can matter; their distances are then taken from exact differences.
    """
    sizes = np.array([len(m) for m in members])
    keys, starts = np.concatenate(members), np.cumsum(sizes) - sizes
    middle = x.mean(0)
    a, b = q - middle, x - middle
    aa, bb = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    slack = 1e-14 * (x.shape[1] + 8) * (aa.max() + bb.max())
    a, b = np.column_stack([-2 * a, np.ones(len(a))]), np.column_stack([b, bb]).T.copy()
    groups = len(x) // _GROUP
    out = []
    step = max(1, _HELD_DISTANCES // len(x))
    for s in range(0, len(q), step):
        part = slice(s, s + step)
        squares = a[part] @ b  # less the query's own square
        if reach is not None:
            limit = reach[part]
        elif len(x) <= k:
            limit = np.full(len(squares), np.inf)
        else:
            # k groups with a point this near hold k points this near.
            least = squares[:, : groups * _GROUP].reshape(len(squares), _GROUP, groups).min(1) if groups >= 4 * k else squares
            limit = np.sqrt(np.maximum(np.partition(least, k - 1, axis=1)[:, k - 1] + aa[part], 0.0) + slack)
        i, j = np.nonzero(squares <= ((limit + 10.0**-places) ** 2 + slack - aa[part])[:, None])
        diff = q[s + i] - x[j]
        distance = np.round(np.sqrt(np.einsum("ij,ij->i", diff, diff)), places)
        # The k nearest points hold the k nearest rows.
        best = _first_k(i, distance, keys[starts[j]], k)
        i, j, distance = i[best], j[best], distance[best]
        copies = sizes[j]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        i, distance, near = np.repeat(i, copies), np.repeat(distance, copies), keys[np.repeat(starts[j], copies) + nth]
        best = _first_k(i, distance, near, k)
        out.append((s + i[best], near[best], distance[best]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _lists(points: np.ndarray, query: np.ndarray, near: np.ndarray, distance: np.ndarray) -> pd.DataFrame:
    """One row per query with its neighbours and distances as lists."""
    ends = np.searchsorted(query, np.arange(1, len(points)))
    return pd.DataFrame({"point": points, "near": np.split(near, ends), "distance": np.split(distance, ends)})


def _distinct_points(rows: DataFrame, k: int) -> DataFrame:
    """One row per different ``f``: its ``k`` smallest row keys, and the smallest as its name ``point``."""
    from pyspark.sql import Window

    nth = F.row_number().over(Window.partitionBy("f").orderBy("id"))
    few = rows.withColumn("_nth", nth).filter(F.col("_nth") <= k)
    return few.groupBy("f").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("point", F.col("ids")[0])


def _in_boxes(points: DataFrame, box_points: int) -> DataFrame:
    """Add ``box``: neighbours in space share one; a sample places the cuts, every point is assigned."""
    n = points.count()
    boxes = math.ceil(n / box_points)
    if boxes < 2:
        return points.withColumn("box", F.lit(0))
    sample = points.select("f").sample(min(1.0, _CUT_ROWS / n), seed=42).toPandas() if n > _CUT_ROWS else points.select("f").toPandas()
    nodes = _cut_space(_matrix(sample, "f"), boxes)

    @F.pandas_udf("int")
    def box(f: pd.Series) -> pd.Series:
        return pd.Series(_box_numbers(np.stack(f.to_numpy()), nodes) if len(f) else [], dtype="int32")

    return points.withColumn("box", box("f"))


def _search_at_home(points: DataFrame, k: int, places: int, prune: bool) -> DataFrame:
    """Each point's nearest rows in its own box, and in ``others`` the boxes that may hold nearer ones."""
    size = int(points.select(F.size("f")).first()[0])
    table = points.groupBy("box").agg(
        *[F.min(F.col("f")[i]).alias(f"low{i}") for i in range(size)], *[F.max(F.col("f")[i]).alias(f"high{i}") for i in range(size)]
    ).orderBy("box").toPandas()
    boxes, low, high = (table[[c for c in table if c.startswith(p)]].to_numpy() for p in ("box", "low", "high"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(pdf, "f")
        query, near, distance = _search(x, x, pdf["ids"].to_numpy(), k, places)
        out = _lists(pdf["point"].to_numpy(), query, near, distance)
        reach = np.array([d[-1] if len(d) == k else np.inf for d in out["distance"]])
        squares = np.zeros((len(x), len(boxes)))
        for i in range(size):
            squares += np.maximum(np.maximum(low[:, i] - x[:, i, None], x[:, i, None] - high[:, i]), 0.0) ** 2
        open_ = np.sqrt(squares) <= (reach + 10.0**-places)[:, None] * (1 + 1e-12) if prune else np.ones(squares.shape, bool)
        open_ &= boxes[:, 0] != pdf["box"].iloc[0]
        others = [boxes[o, 0] for o in open_]
        return out.assign(f=pdf["f"].to_numpy(), reach=reach, others=others)

    return points.groupBy("box").applyInPandas(search, f"{_FOUND_SCHEMA}, f array<double>, reach double, others array<int>")


def _search_abroad(home: DataFrame, points: DataFrame, k: int, places: int, box_points: int) -> DataFrame:
    """Rows of other boxes that are as near as those found at home.

    A box that many points ask is searched in parts, so no task grows with its popularity.
    """
    asked = home.select("point", "f", "reach", F.explode("others").alias("box"))
    parts = asked.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / F.lit(4 * box_points)).cast("int").alias("parts"))
    parts = F.broadcast(parts.checkpoint())  # one row per box
    left = asked.join(parts, "box").withColumn("part", F.pmod(F.xxhash64("point"), F.col("parts")).cast("int")).drop("parts")
    right = points.join(parts, "box").select("box", "ids", "f", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def search(asked: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or pdf.empty:
            return pd.DataFrame({"point": [], "near": [], "distance": []})
        found = _search(_matrix(asked, "f"), _matrix(pdf, "f"), pdf["ids"].to_numpy(), k, places, asked["reach"].to_numpy())
        out = _lists(asked["point"].to_numpy(), *found)
        return out[out["near"].str.len() > 0]

    return left.groupBy("box", "part").cogroup(right.groupBy("box", "part")).applyInPandas(search, _FOUND_SCHEMA)


def knn_join(
    points: DataFrame,
    k: int = 10,
    key: str = "CustomerID",
    features: str = "features",
    places: int = 9,
    block_rows: int | None = None,
    prune: bool = True,
) -> DataFrame:
    """Exact k nearest other rows of every row, ties by neighbour key.

    Distances are rounded half to even to ``places`` decimals before
    ranking, so equal distances tie deterministically; a row never counts as
    its own neighbour even at distance 0.  Rows with a missing or infinite
    feature have no distance to others and are left out.

    Equal rows are searched once.  Different ones are dealt into boxes of about
    ``block_rows`` neighbouring points.  A point's nearest rows in its own box
    tell how far it has to look, and it is sent only to the other boxes within
    that distance (to all of them without ``prune``), so what is shuffled
    follows the number of rows, not of pairs.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    real = F.forall("f", lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    # Stored first: else the expressions behind every feature are repeated in each step below.
    rows = points.select(F.col(key).alias("id"), F.col(features).alias("f")).checkpoint().filter(real)
    repeats = rows.groupBy("id").count().agg(F.max("count")).first()[0]
    if repeats is None:
        return spark.createDataFrame([], f"{key} long, rank int, neighbor_id long, distance double")
    most = k + repeats  # a row finds itself too
    distinct = _distinct_points(rows, most).checkpoint()
    if block_rows is None:
        block_rows = max(BOX_POINTS, 1000 * int(distinct.select(F.size("f")).first()[0]))
    boxed = _in_boxes(distinct, block_rows)
    home = _search_at_home(boxed, most, places, prune).checkpoint()
    found = home.select("point", "near", "distance").unionByName(_search_abroad(home, boxed, most, places, block_rows))
    pairs = F.flatten(F.collect_list(F.arrays_zip("distance", "near")))
    nearest = found.groupBy("point").agg(F.slice(F.array_sort(pairs), 1, most).alias("nearest"))
    each = rows.join(distinct.select("f", "point"), "f").join(nearest, "point")
    each = each.select("id", F.filter("nearest", lambda n: n["near"] != F.col("id")).alias("nearest"))
    if repeats > 1:
        each = each.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("nearest"))).alias("nearest"))
    ranked = each.select("id", F.posexplode(F.slice("nearest", 1, k)).alias("at", "n"))
    return ranked.select(F.col("id").alias(key), (F.col("at") + 1).alias("rank"), F.col("n.near").alias("neighbor_id"), "n.distance")


# --- blocks of nearby rows ---------------------------------------------------------------


def spatial_blocks(points: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, seed: int = 42, max_regions: int = 4096,
                   fit_rows: int = 100_000) -> DataFrame:
    """Assign each row (``id``, ``f``) a block of nearby rows, at most about ``block_rows`` each.

    k-means (a few iterations, for locality only) proposes one region per
    ``block_rows`` rows; a region holding more rows than that (a dense spot,
    or many identical rows) is split by a hash of the key, so no block, and
    no task, grows with the skew of the data.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    n = points.count()
    regions = max(1, min(max_regions, math.ceil(n / block_rows)))
    if regions == 1:
        return points.withColumn("_region", F.lit(0)).withColumn("_block", F.lit(0).cast("long"))
    vec = points.withColumn("_v", array_to_vector("f"))
    # Region centres only steer locality, so they are fitted on a bounded
    # sample; every row is then assigned, and results stay exact.
    fraction = min(1.0, fit_rows / n)
    fit_on = vec if fraction >= 1.0 else vec.sample(fraction=fraction, seed=seed)
    model = KMeans(k=regions, seed=seed, maxIter=10, initMode="random", featuresCol="_v",
                   predictionCol="_region").fit(fit_on)
    placed = model.transform(vec).drop("_v")
    sizes = placed.groupBy("_region").agg(F.count(F.lit(1)).alias("_size"))
    split = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block_rows)))
    # One row per region: a bounded table.
    placed = placed.join(F.broadcast(sizes), "_region")
    return placed.withColumn(
        "_block", (F.col("_region").cast("long") * 1_000_003 + F.pmod(F.xxhash64("id"), split.cast("long")))
    ).drop("_size")


def near_block_pairs(blocked: DataFrame, reach: DataFrame | float) -> DataFrame:
    """Pairs of blocks that can hold rows within reach of each other.

    ``blocked`` comes from ``spatial_blocks``; ``reach`` is one distance, or a
    table of one per region (``_region``, ``reach``).  Regions are compared by
    their centres and radii: the triangle inequality rules out the pairs too
    far apart.  Only the region table, bounded by ``max_regions``, reaches the
    driver; regions are matched with their blocks by a join.
    """
    spark = blocked.sparkSession
    d = int(blocked.select(F.size("f")).first()[0])
    centres = blocked.groupBy("_region").agg(*[F.avg(F.col("f")[i]).alias(f"m{i}") for i in range(d)])
    radius = F.sqrt(sum((F.col("f")[i] - F.col(f"m{i}")) * (F.col("f")[i] - F.col(f"m{i}")) for i in range(d)))
    spread = blocked.join(F.broadcast(centres), "_region").groupBy("_region").agg(F.max(radius).alias("r"))
    stats = centres.join(spread, "_region")
    stats = stats.join(reach, "_region") if isinstance(reach, DataFrame) else stats.withColumn("reach", F.lit(float(reach)))
    table = stats.toPandas()
    ids, rad, up = (table[c].to_numpy() for c in ("_region", "r", "reach"))
    cen = table[[f"m{i}" for i in range(d)]].to_numpy(dtype=float)
    near = []
    for i in range(len(ids)):
        gap = np.sqrt(((cen - cen[i]) ** 2).sum(1)) - rad - rad[i]
        hits = ids[gap <= up[i] + 1e-8]
        near.append(pd.DataFrame({"_ri": np.full(len(hits), ids[i]), "_rj": hits}))
    regions = spark.createDataFrame(pd.concat(near, ignore_index=True).astype("int32"))
    blocks = blocked.select("_region", "_block").distinct()
    left = blocks.select(F.col("_region").alias("_ri"), F.col("_block").alias("_bi"))
    right = blocks.select(F.col("_region").alias("_rj"), F.col("_block").alias("_bj"))
    return regions.join(left, "_ri").join(right, "_rj").select("_bi", "_bj")


# Rows on each side of a tile of distance sums once there are enough rows to keep all cores busy.
TILE_ROWS = 64_000
DISTANCE_SUM_SCHEMA = "id long, labelling int, cluster int, dist_sum double, weight double"


def _cluster_weights(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The clusters of a block as (labelling, cluster), and a column for each with the weights of its rows."""
    clusters, weights = [], []
    for number, name in enumerate(c for c in pdf if c.startswith("label_")):
        labels, at = np.unique(pdf[name].to_numpy(), return_inverse=True)
        own = np.zeros((len(pdf), len(labels)))
        own[np.arange(len(pdf)), at] = pdf["w"].to_numpy()
        clusters.append(np.column_stack([np.full(len(labels), number), labels]))
        weights.append(own)
    return np.concatenate(clusters), np.hstack(weights)


def _sum_rows(ids: np.ndarray, clusters: np.ndarray, sums: np.ndarray, weights: np.ndarray) -> pd.DataFrame:
    """One row for each id and cluster of the opposite block."""
    return pd.DataFrame({
        "id": np.repeat(ids, len(clusters)), "labelling": np.tile(clusters[:, 0], len(ids)).astype("int32"),
        "cluster": np.tile(clusters[:, 1], len(ids)).astype("int32"),
        "dist_sum": sums.ravel(), "weight": np.tile(weights.sum(0), len(ids)),
    })


def _tile_sums(x: np.ndarray, y: np.ndarray, x_weights: np.ndarray, y_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted sums of the distances from each x to the clusters of y, and from each y to those of x.

    Squares come from a matrix product; where it loses digits, at points that
    nearly or fully coincide, they come from exact differences.
    """
    middle = y.mean(0)
    a, b = x - middle, y - middle
    aa, bb = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    close = 1e-10 * (aa.max() + bb.max())
    left, right = np.column_stack([-2 * a, aa, np.ones(len(a))]), np.column_stack([b, np.ones(len(b)), bb]).T.copy()
    to_y, to_x = np.zeros((len(x), y_weights.shape[1])), np.zeros((len(y), x_weights.shape[1]))
    step = max(1, _SLICE * DEFAULT_BLOCK_ROWS // len(y))  # the same memory for any tile
    for s in range(0, len(x), step):
        part = slice(s, s + step)
        d = left[part] @ right
        i, j = np.nonzero(d <= close)
        diff = x[s + i] - y[j]
        d[i, j] = np.einsum("ij,ij->i", diff, diff)
        np.sqrt(d, out=d)
        to_y[part] = d @ y_weights
        to_x += d.T @ x_weights[part]
    return to_y, to_x


def cluster_distance_sums(
    points: DataFrame, key: str = "id", label: str | Sequence[str] = "cluster", weight: str = "w", features: str = "features",
    block_rows: int | None = None,
) -> DataFrame:
    """For every row: the weighted sum of distances to the rows of each cluster.

    With several label columns, distances are computed once for all of them;
    ``labelling`` is the place of a cluster's column among them.

    Two blocks meet once, for the sums of both.  Every row is copied once per
    opposite block, so blocks are as large as leaves a few tiles per core, up
    to ``TILE_ROWS``.
    """
    spark = points.sparkSession
    labels = [label] if isinstance(label, str) else label
    sel = points.select(F.col(key).alias("id"), *[F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(labels)],
                        F.col(weight).cast("double").alias("w"), F.col(features).alias("f"))
    n = sel.count()
    if block_rows is None:
        per_core = math.ceil(n / math.sqrt(6 * spark.sparkContext.defaultParallelism))
        block_rows = min(TILE_ROWS, max(DEFAULT_BLOCK_ROWS, per_core))
    blocks = _blocks(n, block_rows)
    number = F.pmod(F.xxhash64("id"), F.lit(blocks))
    blocked = sel.withColumns({"block": number, "_block": number})
    pairs = spark.range(blocks).select(F.col("id").alias("_bi"), F.explode(F.sequence("id", F.lit(blocks - 1).cast("long"))).alias("_bj"))

    def sums(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return pd.DataFrame({"id": np.array([], "int64"), "labelling": np.array([], "int32"), "cluster": np.array([], "int32"),
                                 "dist_sum": np.array([], "float64"), "weight": np.array([], "float64")})
        (x_labels, x_weights), (y_labels, y_weights) = _cluster_weights(lpdf), _cluster_weights(rpdf)
        to_y, to_x = _tile_sums(_matrix(lpdf, "f"), _matrix(rpdf, "f"), x_weights, y_weights)
        out = _sum_rows(lpdf["id"].to_numpy(), y_labels, to_y, y_weights)
        if lpdf["block"].iloc[0] == rpdf["block"].iloc[0]:
            return out
        return pd.concat([out, _sum_rows(rpdf["id"].to_numpy(), x_labels, to_x, x_weights)], ignore_index=True)

    local = block_join(blocked, blocked, "id", sums, DISTANCE_SUM_SCHEMA, pairs=pairs, block_col="_block")
    return local.groupBy("id", "labelling", "cluster").agg(F.sum("dist_sum").alias("dist_sum"), F.sum("weight").alias("weight"))
