"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words that repeats with its smallest period and can't be
extended.  Runs are found with two suffix trees, one of the words and one of
their reversal, built by Ukkonen's algorithm.  An Euler tour of a tree turns
the longest common extension of two places into a minimum over a range, which
takes constant time.  Every run holds a Lyndon word as long as its period, in
the order of the words or in the inverse order; each place's longest Lyndon
words are the candidates, and both trees extend them as far as the period
holds.

Trees are only built for stretches that can hold a run: those covered by
passages of ``SHINGLE`` words that occur again in the same text.

Defined cases: a null text has no words; texts without runs keep all their
words; repeated rows and null ids are treated like others; a text that is one
long repetition needs about 400 bytes for each of its words while it is
searched; an empty table gives an empty result.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.common import text_slices
from shopsight.session import ship_package

#: Fewest words of a run, and how often its period must fit into it.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Words of the passages that must occur again.  In a run of 24 words and three periods, every word stands in one.
SHINGLE = 8
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class SuffixTree:
    """Suffix tree of word numbers from 1 up; 0 ends the sequence."""

    def __init__(self, words: list[int]):
        self.words, self.symbols = [*words, 0], max(words) + 1
        self._build()

    def _build(self) -> None:
        words, symbols, size = self.words, self.symbols, len(self.words)
        start, end, link, child = array("i", [0]), array("i", [0]), array("i", [0]), {}
        node = edge = along = waiting = 0  # active point: node, place of the edge's first word, words along it; suffixes to add
        for i, word in enumerate(words):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = i
                key = node * symbols + words[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i), end.append(size), link.append(0)
                    at = node
                else:
                    length = min(end[below], i + 1) - start[below]
                    if along >= length:
                        node, edge, along = below, edge + length, along - length
                        continue
                    if words[start[below] + along] == word:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    at = child[key] = len(start)
                    start.append(start[below]), end.append(start[below] + along), link.append(0)
                    child[at * symbols + word] = at + 1
                    start.append(i), end.append(size), link.append(0)
                    start[below] += along
                    child[at * symbols + words[start[below]]] = below
                if unlinked:
                    link[unlinked] = at
                unlinked = at
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along, edge = along - 1, i - waiting + 1
        self.lengths = np.array(end) - np.array(start)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self.above, self.by, self.below = keys // symbols, keys % symbols, np.fromiter(child.values(), np.int64, len(child))

    def tour(self, inverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and the least depth that an Euler tour meets between each leaf and the one before.

        With ``inverse``, greater words come first; the end of the sequence comes first either way.
        """
        order = np.lexsort(((self.symbols - self.by) % self.symbols if inverse else self.by, self.above))
        first = np.searchsorted(self.above[order], np.arange(len(self.lengths) + 1)).tolist()
        below, lengths, size = self.below[order].tolist(), self.lengths.tolist(), len(self.words)
        suffixes, lows, todo = array("i"), array("i"), [(0, 0, 0)]
        while todo:
            node, depth, low = todo.pop()
            a, b = first[node], first[node + 1]
            if a == b:
                suffixes.append(size - depth), lows.append(low)
                continue
            for k in range(b - 1, a, -1):
                todo.append((below[k], depth + lengths[below[k]], depth))
            todo.append((below[a], depth + lengths[below[a]], low))
        return np.array(suffixes), np.array(lows)


class CommonExtension:
    """Length of the common beginning of any two suffixes, in constant time."""

    def __init__(self, suffixes: np.ndarray, lows: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [lows]
        while 2 << len(self.least) - 1 <= len(lows):
            step = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places a and b, which differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low + 1)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << int(k)) + 1])
        return found


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place: up to the next smaller suffix."""
    ranks, ends, waiting = rank.tolist(), np.empty(len(rank), np.int64), []
    for i, own in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > own:
            ends[waiting.pop()] = i
        waiting.append(i)
    ends[waiting] = len(ranks)
    return ends - np.arange(len(ranks))


def maximal_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of a sequence, by start, then period."""
    if len(words) < 2:
        return []
    numbers, size = (np.unique(words, return_inverse=True)[1] + 1).tolist(), len(words)
    tree = SuffixTree(numbers)
    ahead = CommonExtension(*tree.tour())
    inverse = np.empty(size + 1, np.int64)
    inverse[tree.tour(inverse=True)[0]] = np.arange(size + 1)
    del tree
    back = CommonExtension(*SuffixTree(numbers[::-1]).tour())
    found = []
    for rank in (ahead.rank, inverse):
        period = lyndon_lengths(rank[:size])
        at = np.flatnonzero(np.arange(size) + period <= size)
        at = at[period[at] * least_repeats <= size]
        period = period[at]
        after = ahead(at, at + period)
        before = back(size - at, size - at - period)
        found.append(np.stack([at - before, before + period + after, period], 1))
    runs = np.unique(np.concatenate(found), axis=0)
    long = runs[:, 1] >= np.maximum(least_words, least_repeats * runs[:, 2])
    return sorted(map(tuple, runs[long].tolist()), key=lambda r: (r[0], r[2]))


def repeated_stretches(words: np.ndarray, text: np.ndarray, shingle: int = SHINGLE) -> list[tuple[int, int]]:
    """Start and end of the stretches covered by passages that occur again in the same text.

    ``words`` are the words of many texts in a row, ``text`` the number of each word's text.
    """
    n = len(words) - shingle + 1
    if n < 2:
        return []
    mixed = text[:n].astype(np.uint64)
    for k in range(shingle):
        mixed = (mixed + words[k : n + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    whole = np.flatnonzero(text[:n] == text[shingle - 1 :])
    order = whole[np.argsort(mixed[whole], kind="stable")]
    same = mixed[order][1:] == mixed[order][:-1]
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + shingle, minlength=len(words) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    stretches = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        cuts = [a, *(a + 1 + np.flatnonzero(np.diff(text[a:b]))).tolist(), b]
        stretches += zip(cuts[:-1], cuts[1:])
    return stretches


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words outside runs and in the first period of each run that no other run drops."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]


def text_runs(texts: list[str]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, and the text without repetitions, its words joined by single blanks."""
    split = [t.encode().split() for t in texts]
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for words in split for w in words), np.int64)
    sizes = np.array([len(words) for words in split])
    text, first = np.repeat(np.arange(len(split)), sizes), np.cumsum(sizes) - sizes
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in repeated_stretches(numbers, text):
        if b - a >= LEAST_WORDS:
            own = int(text[a])
            runs.setdefault(own, []).extend((int(s + a - first[own]), n, p) for s, n, p in maximal_runs(numbers[a:b]))
    return [(runs.get(i, []), b" ".join(collapse(words, runs[i]) if runs.get(i) else words).decode()) for i, words in enumerate(split)]


def runs_column(text: Column) -> Column:
    """For each text a struct of its ``runs`` (start, length, period in words) and its ``collapsed`` words."""

    def found(texts: pa.Array) -> pa.Array:
        rows = [row for part in text_slices(texts) for row in text_runs(part)]
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in rows], pa.list_(run))
        return pa.StructArray.from_arrays([runs, pa.array([c for _, c in rows], pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(found, FOUND)(text)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed text of every document."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", runs_column(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")


def run_report(found: DataFrame) -> DataFrame:
    """The number of runs, the one that repeats most often (ties: first, then shortest period), and digests of all runs and of what is left."""
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    best = F.reduce("runs", F.col("runs")[0], lambda kept, run: F.when(more(run, kept) > 0, run).otherwise(kept))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, best).alias("best"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    milli = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "best.start", "best.length", "best.period", milli, "runs_sha256", "collapsed_sha256")
