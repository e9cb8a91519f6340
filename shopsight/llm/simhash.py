"""SimHash near-duplicates: 64-bit fingerprints linked when few bits differ.

Fingerprints go to shards by equal parts of their bits: two fingerprints that
differ in at most r bits agree in at least ``PARTS`` - r of ``PARTS`` parts, so
every link shows in some shard.  A shard's fingerprints form a BK-tree, whose
children hang on edges numbered by their distance to the parent; a search
follows only the edges that the triangle inequality leaves.  A shard reports
one link from each fingerprint to its group's first, never all pairs, and the
groups of all shards are then joined by star contraction.

Defined cases: a null text is empty; texts without a word have fingerprint
zero, which links like any other; repeated rows and ids are in the group of
their fingerprint; null ids never name a group unless it has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import free_name, text_slices
from shopsight.session import checkpoint_root, ship_package
from shopsight.sources.tables import read_table

SHINGLE_WORDS, RADIUS, HASH_SEED = 4, 4, 42
#: Parts that the 64 bits are cut into; a shard is named by PARTS - radius of them.
PARTS = 6
#: Searches that walk a task's trees side by side.
SEARCHES = 4096


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Majority of every bit over the XXH64 hashes of all word shingles, ASCII letters in lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    hashes = [xxhash.xxh64_intdigest(line[a : b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[min(shingle, len(words)) - 1 :])]
    ones = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed long."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for part in text_slices(texts) for t in part], pa.int64())

    return F.arrow_udf(fingerprints, "long")(text)


def shard_keys(value: Column, radius: int = RADIUS) -> Column:
    """The shards of a fingerprint: one for each choice of parts that a near fingerprint may share."""
    if not 0 <= radius < PARTS:
        raise ValueError(f"the radius must be from 0 to {PARTS - 1}")
    cuts = [64 * i // PARTS for i in range(PARTS + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(PARTS), PARTS - radius)):
        mask = sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in chosen)
        keys.append(F.struct(F.lit(n).alias("choice"), value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits")))
    return F.array(*keys)


class BkForest:
    """One BK-tree for each shard, built level by level with array operations."""

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        n = len(value)
        value = value.view(np.uint64)  # of signed numbers, NumPy counts the bits of the absolute value
        self.value, self.root = value, np.empty(n, np.int64)
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        rest, group, level = np.arange(n), shard, 0
        while len(rest):
            order = np.argsort(group, kind="stable")
            rest, group = rest[order], group[order]
            first = np.concatenate([[True], group[1:] != group[:-1]])
            node = rest[first][np.cumsum(first) - 1]
            if level == 0:
                self.root[rest] = node
            rest, node = rest[~first], node[~first]
            distance = np.bitwise_count(value[rest] ^ value[node]).astype(np.int64)
            parent[rest], edge[rest] = node, distance
            group, level = node * 128 + distance, level + 1
        self.children = np.flatnonzero(parent >= 0)
        code = parent[self.children] * 128 + edge[self.children]
        order = np.argsort(code, kind="stable")
        self.children, self.code = self.children[order], code[order]

    def near(self, searches: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searched row and a row of its shard within the radius, level by level."""
        node = self.root[searches]
        while len(searches):
            distance = np.bitwise_count(self.value[searches] ^ self.value[node]).astype(np.int64)
            hit = distance <= radius
            yield searches[hit], node[hit]
            low = np.searchsorted(self.code, node * 128 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.code, node * 128 + np.minimum(distance + radius, 64), "right")
            many = high - low
            searches = np.repeat(searches, many)
            node = self.children[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]

    def groups(self, radius: int) -> np.ndarray:
        """For every row, the first row that links reach from it inside its shard."""
        label = np.arange(len(self.value))
        for start in range(0, len(label), SEARCHES):
            for a, b in self.near(np.arange(start, min(start + SEARCHES, len(label))), radius):
                a, b = label[a], label[b]
                apart = a != b
                if not apart.any():
                    continue
                joined = np.unique(np.stack([np.minimum(a, b)[apart], np.maximum(a, b)[apart]], 1), axis=0)
                up: dict[int, int] = {}

                def top(x: int) -> int:
                    while x in up:
                        x = up[x]
                    return x

                for x, y in joined.tolist():
                    x, y = sorted((top(x), top(y)))
                    if x != y:
                        up[y] = x
                moved = np.arange(len(label))
                for x in up:
                    moved[x] = top(x)
                label = moved[label]
        return label


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links from rows (choice, bits, value) sorted by shard; a shard cut by a batch's end waits for the next."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        shard = np.cumsum(np.concatenate([[0], (rows[1:, :2] != rows[:-1, :2]).any(1)]))
        alone = np.bincount(shard)[shard] == 1
        value, shard = rows[~alone, 2], shard[~alone]
        label = BkForest(shard, value).groups(radius) if len(value) else np.empty(0, np.int64)
        moved = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(value[moved]), pa.array(value[label[moved]])], ["a", "b"])

    waiting = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate([waiting, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)])
        if not len(rows):
            continue
        last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(1)))
        waiting = rows[last:]
        if last:
            yield links(rows[:last])
    if len(waiting):
        yield links(waiting)


def connected(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable value for every value in ``links`` (a, b), by star contraction.

    Each round links the larger neighbours of a value, then the smaller ones,
    to its smallest neighbour.  Rounds are checkpointed; the loop ends when
    the links no longer change.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("value"), F.col("b").alias("root"))
        before = after
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e")).select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct().checkpoint()
    raise RuntimeError(f"links still change after {max_rounds} rounds")


def link_fingerprints(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """value and root for every distinct fingerprint (column ``value``) that links to another one."""
    sharded = values.select("value").distinct().select(F.inline(shard_keys(F.col("value"), radius)), "value")
    dealt = sharded.repartition("choice", "bits").sortWithinPartitions("choice", "bits", "value")
    return connected(dealt.mapInArrow(lambda rows: _shard_links(rows, radius), "a long, b long"), 60)


def fingerprint_groups(marked: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For every fingerprint of ``marked`` (doc_id, value): root, and the smallest doc_id with that fingerprint."""
    firsts = marked.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    return firsts.join(link_fingerprints(marked, radius), "value", "left").withColumn("root", F.coalesce("root", "value"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links reach."""
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("value")).checkpoint()
    grouped = fingerprint_groups(marked, radius)
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(names, "root").select("value", "component_id")
    return marked.join(known, "value").select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with its columns unchanged."""
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    value, copy, first = (free_name(docs, n) for n in ("value", "copy", "first_id"))
    marked = docs.withColumn(value, fingerprint_column(F.col("text"), shingle))
    grouped = fingerprint_groups(marked.select("doc_id", F.col(value).alias("value")).checkpoint(), radius)
    best = F.min(F.struct(F.col("first_id").isNull(), "first_id", "value")).alias("best")
    chosen = grouped.groupBy("root").agg(best).select(F.col("best.value").alias(value), F.col("best.first_id").alias(first))
    met = marked.join(chosen, value).where(F.col("doc_id").eqNullSafe(F.col(first)))
    rest = [F.first(F.struct(docs.columns)).alias(copy)]
    return met.groupBy(value).agg(*rest).select(f"{copy}.*")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
