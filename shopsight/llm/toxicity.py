"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios.

Each n-gram (3 to 7 characters, lower case) falls in a slot of a fixed table.
A slot's weight is its log-count ratio between toxic and other training texts
times a coefficient that logistic regression learns on the scaled features.
Every slot takes part: ratios of rare n-grams are drawn towards zero, and a
training text is left out of the counts that scale its own n-grams, so what
it alone has doesn't speak for its label.  A text's score depends on which
n-grams it has, not on how often.

All labelled documents are counted, and all are used in the regression.  Each
round starts from shared coefficients; every task goes once through the
documents of its own part, and the changes of all parts are added up.  Several
rounds let n-grams count in full that only few parts have.

Defined cases: null and empty texts get the score of a text without n-grams;
documents repeated under one id train once, with the smallest text; labels
that contradict each other count as toxic; without labels of both classes the
score is the share of toxic ones (0 without any label).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions import broadcast_checked
from shopsight.llm.common import free_name, text_slices
from shopsight.session import checkpoint_root, ship_package
from shopsight.sources.tables import read_table

SIZES = range(3, 8)
SLOT_BITS = 20
#: Texts without news about its n-grams that are added to the counts of every slot.
PRIOR_TEXTS = 30
#: Labelled documents that one task fits.
TEXTS_A_PART = 4000
#: Times that the regression goes through all labelled documents.
ROUNDS = 4
#: Rows that a table of slots is cut into when tasks add theirs up.
BLOCKS = 256
THRESHOLD = 0.3


class Model(NamedTuple):
    weights: np.ndarray  # one float for each slot
    bias: float


def text_slots(text: str, place: np.ndarray) -> np.ndarray:
    """The slots of a text's n-grams, each once; ``place`` is working room, an int for each slot."""
    mixed = codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    found = [np.empty(0, np.uint32)]
    for size in range(2, min(max(SIZES), len(codes)) + 1):
        mixed = mixed[: len(codes) - size + 1] * np.uint32(0x9E3779B1) + codes[size - 1 :]
        if size in SIZES:
            found.append((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS))
    slots = np.concatenate(found).astype(np.intp)
    order = np.arange(len(slots), dtype=np.int32)
    place[slots] = order
    return slots[place.take(slots) == order]


def all_slots(texts: list[str]) -> Iterator[np.ndarray]:
    place = np.zeros(1 << SLOT_BITS, np.int32)
    return (text_slots(t, place) for t in texts)


def count_slots(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Number of other and of toxic texts that have each slot."""
    counts = np.zeros((2, 1 << SLOT_BITS), np.float32)
    for slots, own in zip(all_slots(texts), toxic):
        counts[int(own)][slots] += 1
    return counts


def log_ratios(other: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How much more likely a text with a slot is toxic, as a logarithm; 0 for a slot that no text has."""
    ratio = (np.maximum(toxic, 0) + share * PRIOR_TEXTS) / (np.maximum(other, 0) + (1 - share) * PRIOR_TEXTS)
    return (np.log(ratio) - math.log(share / (1 - share))).astype(np.float32)


def fit_round(texts: list[str], toxic: np.ndarray, counts: np.ndarray, share: float, w: np.ndarray, bias: float, k: int) -> tuple[np.ndarray, float]:
    """Coefficients and bias of a logistic regression after its ``k``-th pass, by normalised gradient steps from text to text."""
    own = [log_ratios(counts[0] - 1, counts[1], share), log_ratios(counts[0], counts[1] - 1, share)]
    place, w = np.zeros(1 << SLOT_BITS, np.int32), w.copy()
    for i in np.random.default_rng(k).permutation(len(texts)):
        at, y = text_slots(texts[i], place), int(toxic[i])
        x, before = own[y].take(at), w.take(at)
        off = 1 / (1 + math.exp(-min(30.0, max(-30.0, float(before @ x) + bias)))) - y
        step = 2 / k * off / (1 + float(x @ x))
        w[at] = before - np.float32(step) * x
        bias -= step
    return w, bias


def add_changes(w: np.ndarray, bias: float, changes: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients and bias after a round; ``changes`` has the summed changes of both over all parts and the number of parts.

    The sum would overshoot for n-grams that all parts have, the mean would lose those that few have; what is added
    lies between the two.
    """
    parts = float(changes[-1])
    return (w + changes[:-2] / math.sqrt(parts)).astype(np.float32), bias + float(changes[-2]) / parts


def train(texts: list[str], toxic: np.ndarray, parts: int = 1) -> Model:
    """Fit the classifier as ``parts`` tasks would do it together; ``toxic`` is a boolean for each text."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return one_sided(share)
    counts = count_slots(texts, toxic)
    w, bias = np.zeros(1 << SLOT_BITS, np.float32), math.log(share / (1 - share))
    for k in range(1, ROUNDS + 1):
        done = [fit_round(texts[p::parts], toxic[p::parts], counts, share, w, bias, k) for p in range(parts)]
        w, bias = add_changes(w, bias, sum(np.append(own - w, [b - bias, 1]) for own, b in done))
    return Model(w * log_ratios(*counts, share), bias)


def one_sided(share: float) -> Model:
    """The model when all labels are alike."""
    return Model(np.zeros(1 << SLOT_BITS, np.float32), math.copysign(20.0, share - 0.5))


def score(model: Model, texts: list[str]) -> np.ndarray:
    """Probability that each text is toxic."""
    total = np.array([model.weights.take(slots).sum(dtype=float) for slots in all_slots(texts)])
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))


def packed_text(text: Column) -> Column:
    """Texts as compressed bytes, a fraction of their size on disk."""

    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(t.as_py().encode("utf-8", "surrogatepass"), 1) for t in texts], pa.binary())

    return F.arrow_udf(pack, "binary")(text)


def unpack_text(packed: bytes) -> str:
    return zlib.decompress(packed).decode("utf-8", "surrogatepass")


def _added(rows: DataFrame, table: Callable[[list[str], np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all partitions of the float table that ``table`` makes of a partition's packed texts and labels.

    The tables are packed on their way: counts are mostly small numbers.
    """

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            whole = pd.concat(parts)
            whole = whole.assign(text=[unpack_text(t) for t in whole.text]).sort_values(["text", "toxic"])
            made = np.array_split(table(whole.text.tolist(), whole.toxic.to_numpy(bool)).astype(np.float32), BLOCKS)
            yield pd.DataFrame({"block": range(BLOCKS), "part": TaskContext.get().partitionId(), "sums": [zlib.compress(x.tobytes(), 1) for x in made]})

    def add(own: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(zlib.decompress(x), np.float32).astype(float) for x in own.sort_values("part").sums)
        return pd.DataFrame({"block": own.block[:1], "sums": [sums.astype(np.float32).tobytes()]})

    found = rows.select("text", "toxic").mapInPandas(make, "block int, part int, sums binary").groupBy("block").applyInPandas(add, "block int, sums binary").collect()
    return np.concatenate([np.frombuffer(r.sums, np.float32) for r in sorted(found, key=lambda r: r.block)])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on all labelled documents (doc_id, text; doc_id, toxic)."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    parts = math.ceil(marked.count() / TEXTS_A_PART) or 1
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(broadcast_checked(marked, 1_000_000), "doc_id")
    once = joined.repartition(parts, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), (F.max("_toxic") > 0).alias("toxic"))
    rows = once.withColumn("text", packed_text(F.col("text"))).checkpoint()
    if rows.rdd.getNumPartitions() > parts:
        rows = rows.coalesce(parts)  # every task hands over whole tables of slots, however few texts it has
    seen = rows.agg(F.count("*").alias("n"), F.sum(F.col("toxic").cast("int")).alias("toxic")).first()
    share = seen.toxic / seen.n if seen.n else 0.0
    if share in (0.0, 1.0):
        return one_sided(share)
    counts = _added(rows, lambda texts, toxic: count_slots(texts, toxic).ravel()).reshape(2, -1)
    known = spark.sparkContext.broadcast(counts)
    w, bias = np.zeros(1 << SLOT_BITS, np.float32), math.log(share / (1 - share))
    for k in range(1, ROUNDS + 1):
        start = spark.sparkContext.broadcast((w, bias))

        def fit(texts: list[str], toxic: np.ndarray) -> np.ndarray:
            before, bias_before = start.value
            after, bias_after = fit_round(texts, toxic, known.value, share, before, bias_before, k)
            return np.append(after - before, [bias_after - bias_before, 1])

        w, bias = add_changes(w, bias, _added(rows, fit))
    return Model(w * log_ratios(*counts, share), bias)


def toxicity_column(spark: SparkSession, model: Model, text: Column) -> Column:
    """The score of each text, 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(score(shared.value, part) for part in text_slices(texts))]), pa.float64())

    return F.arrow_udf(scores, "double")(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels that may be learned from; a quarter of the ids is held out to judge the classifier."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with their columns unchanged."""
    spark = docs.sparkSession
    ship_package(spark)
    name = free_name(docs, "toxicity")
    scored = docs.withColumn(name, toxicity_column(spark, fit_toxicity(docs, training_labels(labels)), F.col("text")))
    return scored.where(F.col(name) < threshold).drop(name)


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that aren't held out."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_column(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
