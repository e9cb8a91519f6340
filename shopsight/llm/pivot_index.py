"""Near-duplicate vectors found through an index of pivot permutations.

Pivots are reference vectors picked far apart from a bounded sample of rows.
Every vector is described by its nearest pivots in order.  It is listed under
pairs of them, so vectors that share at least ``SHARED`` of their ``NEAREST``
pivots meet in the list of the two rarest that they share.  There, shared
pivots are counted, and candidates that share enough are verified by their
exact cosine.  Lists beyond ``TILE_ROWS`` are cut into tiles that separate
tasks compare; a task reports numbers of links and a spanning forest of them,
never the pairs.

Only the choice of pivots rests on a sample; all vectors are indexed.  Links
missed are those of vectors whose nearest pivots differ by more than allowed.

Defined cases: vectors that are null, empty or zero, or hold a null or a
non-finite component, link with nothing, as do those without a label or of
another length; equal vectors under one label are indexed once and count as
often as they occur; a null id names a group only if it has no other id; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import attach_by_key
from shopsight.llm.simhash import connected
from shopsight.session import checkpoint_root, ship_package
from shopsight.sources.tables import read_table

LEAST_COSINE = 0.98
#: Pivots that describe a vector, and how many of them two vectors must share to be compared.
NEAREST, SHARED = 6, 3
#: Pivots in all, from the root of the number of vectors within these limits, and rows sampled for each.
FEWEST_PIVOTS, MOST_PIVOTS, SAMPLED_PER_PIVOT = 128, 2048, 8
#: Pivots at least this near to each other wouldn't tell vectors apart.
PIVOT_COSINE = 0.9
#: Rows of a list that one task compares with as many others at a time.
TILE_ROWS = 1024


def unit_rows(flat: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``size`` components each, scaled to length 1 in double precision."""
    rows = flat.reshape(-1, size).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of very large or small components leave the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` rows of the sample, each the farthest from those before it; those nearest to few rows come first."""
    chosen = [0]
    nearest = sample @ sample[0]
    while len(chosen) < most and nearest.min() < PIVOT_COSINE:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    pivots = sample[chosen]
    use = np.bincount(nearest_pivots(sample, pivots).ravel(), minlength=len(pivots))
    return pivots[np.argsort(use, kind="stable")]


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, count: int = NEAREST) -> np.ndarray:
    """Numbers of each row's nearest pivots, nearest first."""
    near = rows @ pivots.T
    some = np.argpartition(-near, min(count, len(pivots)) - 1, axis=1)[:, :count]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


def describe(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    """The numbers of each vector's nearest pivots, rarest first.

    Where there are fewer pivots than asked for, all vectors share the negative numbers in their stead.
    """
    found = np.empty((len(vectors), NEAREST), np.int32)
    found[:] = np.arange(-NEAREST, 0)
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = unit_rows(vectors.take(pa.array(at)).flatten().to_numpy(), size)
        width = min(size, pivots.shape[1])
        near = nearest_pivots(rows[:, :width], pivots[:, :width])
        found[at, : near.shape[1]] = near
    return pa.FixedSizeListArray.from_arrays(pa.array(np.sort(found, 1).ravel()), NEAREST).cast(pa.list_(pa.int32()))


def shared_pivots(a: np.ndarray, b: np.ndarray, up_to: int | None = None) -> np.ndarray:
    """How many pivots each row of ``a`` shares with each row of ``b``, counting none beyond ``up_to``."""
    if up_to is not None:
        a, b = np.where(a <= up_to, a, -1), np.where(b <= up_to, b, -2)
    found = np.zeros((len(a), len(b)), np.int8)
    for i in range(a.shape[1]):
        for j in range(b.shape[1]):
            found += a[:, i, None] == b[None, :, j]
    return found


def spanning_links(hit: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that keep everything joined that the links of ``hit`` join."""
    left, open_columns, links = hit.any(1), np.ones(hit.shape[1], bool), []
    while left.any():
        front = np.array([left.argmax()])
        left[front] = False
        while len(front):
            columns = np.flatnonzero(hit[front].any(0) & open_columns)
            open_columns[columns] = False
            links += zip(front[hit[np.ix_(front, columns)].argmax(0)].tolist(), columns.tolist()) if len(columns) else []
            rows = np.flatnonzero(hit[:, columns].any(1) & left)
            left[rows] = False
            links += zip(rows.tolist(), columns[hit[np.ix_(rows, columns)].argmax(1)].tolist()) if len(rows) else []
            front = rows
    return links


def compare_tile(second: int, rows: tuple, others: tuple | None, least: float) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Weighted numbers of links of ``rows`` and of ``others``, and links that span them; without others, rows among themselves.

    Rows are (pivots, unit vectors, weights).  Only pairs whose two rarest
    shared pivots are those of the list count, so each pair counts once.
    """
    pivots, vectors, weights = rows
    other_pivots, other_vectors, other_weights = others or rows
    met = shared_pivots(pivots, other_pivots) >= SHARED
    met &= shared_pivots(pivots, other_pivots, second) <= 2
    if others is None:
        np.fill_diagonal(met, False)
    hit = np.zeros_like(met)
    a, b = np.flatnonzero(met.any(1)), np.flatnonzero(met.any(0))
    if len(a):
        hit[np.ix_(a, b)] = (vectors[a] @ other_vectors[b].T >= least) & met[np.ix_(a, b)]
    if not hit.any():
        return np.zeros(len(weights), np.int64), np.zeros(len(other_weights), np.int64), []
    return hit @ other_weights, hit.T @ weights, spanning_links(hit)


def _tile_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Numbers of links (a, null, n) and links (a, b, null) from listed rows sorted by list and tile."""
    keys = ["label", "size", "first", "second", "tile", "against"]

    def found(table: pa.Table) -> pa.RecordBatch | None:
        same = np.ones(table.num_rows - 1, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            same &= column[1:] == column[:-1]
        edge = np.flatnonzero(~np.concatenate([[False], same, [False]]))
        node, weight, own = (table.column(c).to_numpy() for c in ("node", "weight", "part"))
        tile, against, second, size = (table.column(c).to_numpy() for c in ("tile", "against", "second", "size"))
        pivots, vectors = table.column("pivots").combine_chunks(), table.column("vector").combine_chunks()
        ends, counts, links = [], [], []
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
            if b - a < 2:
                continue
            near = pivots[a:b].flatten().to_numpy().reshape(b - a, -1)
            unit = unit_rows(vectors[a:b].flatten().to_numpy(zero_copy_only=False), size[a])
            first = own[a:b] == tile[a]
            sides = [(near[x], unit[x], weight[a:b][x]) for x in (first, ~first)]
            here, there = a + np.flatnonzero(first), a + np.flatnonzero(~first)
            if tile[a] == against[a]:
                there, sides[1] = here, None
            count, other_count, joined = compare_tile(second[a], *sides, least)
            ends.append(here), counts.append(count)
            if sides[1]:
                ends.append(there), counts.append(other_count)
            links += [(node[here[x]], node[there[y]]) for x, y in joined]
        if not ends:
            return None
        at, count = np.concatenate(ends), np.concatenate(counts)
        at, count = at[count > 0], count[count > 0]
        a, b = zip(*links) if links else ((), ())
        blank = [None]
        return pa.RecordBatch.from_arrays([
            pa.array([*node[at].tolist(), *map(int, a)], pa.int64()),
            pa.array([*blank * len(at), *map(int, b)], pa.int64()),
            pa.array([*count.tolist(), *blank * len(a)], pa.int64())], ["a", "b", "n"])

    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting else table
        if not table.num_rows:
            continue
        last = np.ones(table.num_rows, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            last &= column == column[-1]
        cut = table.num_rows - int(last.sum())
        waiting = table.slice(cut)
        if cut and (out := found(table.slice(0, cut))):
            yield out
    if waiting and (out := found(waiting)):
        yield out


def fit_pivots(nodes: DataFrame) -> np.ndarray:
    """The pivots for a table of vectors, from a sample of at most ``MOST_PIVOTS`` x ``SAMPLED_PER_PIVOT`` rows in hash order."""
    most = min(MOST_PIVOTS, max(FEWEST_PIVOTS, math.isqrt(nodes.count())))
    sample = nodes.orderBy(F.xxhash64("vector"), "node").limit(most * SAMPLED_PER_PIVOT).select("vector").collect()
    longest = max((len(r.vector) for r in sample), default=1)
    rows = np.zeros((max(1, len(sample)), longest))
    for row, r in zip(rows, sample):
        row[: len(r.vector)] = unit_rows(np.array(r.vector), len(r.vector))[0]
    return choose_pivots(rows, most)


def link_vectors(nodes: DataFrame, least: float = LEAST_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Numbers of links (a, null, n) and links (a, b, null) that join all linked nodes.

    ``nodes`` has one row (node, label, weight, vector) for each different vector.  Vectors that share
    ``SHARED`` pivots share two with more of their own behind them, so the last ``SHARED`` - 2 open no list.
    """
    spark = nodes.sparkSession
    pivots = spark.sparkContext.broadcast(fit_pivots(nodes))
    described = nodes.withColumn("pivots", F.arrow_udf(lambda x: describe(x, pivots.value), "array<int>")("vector")).withColumn("size", F.size("vector")).checkpoint()
    lists = [F.struct(F.col("pivots")[i].alias("first"), F.col("pivots")[j].alias("second")) for i, j in combinations(range(NEAREST - SHARED + 2), 2)]
    listed = described.select("*", F.inline(F.array(*lists)))
    keys = ["label", "size", "first", "second"]
    long = listed.groupBy(*keys).count().where(F.col("count") > tile_rows).select(*keys, F.ceil(F.col("count") / tile_rows).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = attach_by_key(listed, long, keys, "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    tiled = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiled = tiled.withColumns({"tile": F.least("part", "other"), "against": F.greatest("part", "other")}).drop("other", "parts")
    order = [*keys, "tile", "against"]
    return tiled.repartition(*order).sortWithinPartitions(*order, "node").mapInArrow(lambda rows: _tile_links(rows, least), "a long, b long, n long")


def linked_vectors(vectors: DataFrame, least: float = LEAST_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label)."""
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    sound = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label", F.coalesce(sound, F.lit(False)).alias("sound"))
    one_each = rows.where("sound").groupBy("label", "vector").agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
    nodes = one_each.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    found = link_vectors(nodes.select("node", F.xxhash64("label").alias("label"), "weight", "vector"), least, tile_rows).checkpoint()
    counts = found.where("n is not null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = connected(found.where("b is not null").select("a", "b")).withColumnRenamed("value", "node")
    placed = nodes.join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = attach_by_key(placed, names, ["root"]).select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    known = attach_by_key(rows.where("sound"), named, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))


def linked_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors among ``embeddings``: links, group and whether the vector stays."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
