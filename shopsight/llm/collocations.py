"""Collocations: word sequences that stand together far more often than their parts would by chance.

Phrases are counted in a HAT-trie: a shallow trie over word numbers whose
leaves are hash tables of the words that follow.  A table that grows too large
bursts into one table for each next word.  When a task's trie holds too many
phrases, its largest subtrees leave as sorted runs.  Runs are merged by
ranges of phrases, so each merging task holds the phrases of neighbouring
prefixes and a common first word spreads over several tasks.

A phrase can only be frequent if all its words, pairs and triples are.  Two
passes therefore count these by hash, first words and pairs, then triples of
frequent pairs, and mark the frequent ones in a bit table of fixed size.  Hashes that collide only let a few more phrases be counted;
all counts that are returned are exact.

Defined cases: a null text is empty and a null language is ``und``; repeated
rows count each time; an empty table, or one without frequent phrases, gives
an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions import broadcast_checked
from shopsight.llm.common import attach_by_key, text_slices
from shopsight.session import checkpoint_root, ship_package
from shopsight.sources.tables import read_table

LONGEST, LEAST_COUNT, TOP = 5, 100, 2000
#: Bits of a hash that name the place of a word or pair in the table of frequent ones (16 MB).
PLACE_BITS = 27
#: Phrases in one hash table before it bursts, and in a task's trie before subtrees leave it.
TABLE_PHRASES, TRIE_PHRASES = 4096, 300_000
#: Different words that a task numbers before it starts anew.
NUMBERED_WORDS = 300_000
#: Characters of one language that are taken up together, and of all languages that wait for it.
CHARS_TOGETHER = 4_000_000
#: Bits of a place inside its block; a block's counts are added up in one go.
BLOCK_BITS = 19
#: Upper-case letters to lower case, marks that end a piece to full stops, tabs to blanks.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


class Words(dict):
    """Numbers words from 1 as they are met; 0 is the end of a piece."""

    def __init__(self, seed: int):
        super().__init__({b".": 0})
        self.seed, self.spelled, self._hashes = seed, [b"."], np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.spelled)
        self.spelled.append(word)
        return number

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word so far."""
        new = [xxhash.xxh64_intdigest(w, self.seed) for w in self.spelled[len(self._hashes) :]]
        self._hashes = np.concatenate([self._hashes, np.array(new, np.uint64)])
        return self._hashes

    def number(self, texts: list[str]) -> np.ndarray:
        """The words of all texts in order, with a 0 after each piece."""
        plain = ".".join(texts).encode("utf-8").translate(_PLAIN)
        found = plain.replace(b".", b" . ").split()
        found.append(b".")
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


def places(first: np.ndarray, *after: np.ndarray) -> np.ndarray:
    """The place of each word, or of each word and those after it, in the table of frequent ones."""
    mixed = first
    for own in after:
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + own
    return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


class Frequent:
    """The bit table of places that may hold frequent words, pairs and triples."""

    def __init__(self, table: np.ndarray):
        self.table = table

    def marked(self, place: np.ndarray) -> np.ndarray:
        return (self.table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def joined(self, numbers: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words may stand in a frequent phrase, and which of them together with the next one."""
        known = self.marked(places(hashes))[numbers] & (numbers > 0)
        return known, known[:-1] & known[1:] & self.marked(places(hashes[numbers[:-1]], hashes[numbers[1:]]))

    def triples(self, numbers: np.ndarray, hashes: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where three words begin whose pairs may both be frequent, and the places of these triples."""
        at = np.flatnonzero(joined[:-1] & joined[1:])
        return at, places(*(hashes[numbers[at + k]] for k in range(3)))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language at a time from rows (lang, text), many together."""
    waiting: dict[str, list[str]] = {}
    chars = 0
    for batch in batches:
        langs = batch[0].dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            for part in text_slices(batch[1].filter(pa.array(langs.indices.to_numpy() == number))):
                waiting.setdefault(lang, []).extend(part)
                chars += sum(map(len, part))
                if chars > CHARS_TOGETHER:
                    yield from waiting.items()
                    waiting, chars = {}, 0
    yield from waiting.items()


def _language_seed(lang: str) -> int:
    return xxhash.xxh32_intdigest(lang.encode())


def _place_counts(batches: Iterator[pa.RecordBatch], most: int, frequent: Frequent | None = None) -> Iterator[pa.RecordBatch]:
    """Places at which words and pairs fall, by block: numbers inside the block, and how often, up to ``most``.

    With ``frequent`` words and pairs known, places of triples.
    """
    known: dict[str, Words] = {}
    for lang, texts in _by_language(batches):
        if sum(map(len, known.values())) > NUMBERED_WORDS:
            known.clear()
        words = known.setdefault(lang, Words(_language_seed(lang)))
        numbers = words.number(texts)
        if frequent:
            found = frequent.triples(numbers, words.hashes(), frequent.joined(numbers, words.hashes())[1])[1]
        else:
            own, pair = words.hashes()[numbers], (numbers[:-1] > 0) & (numbers[1:] > 0)
            found = np.concatenate([places(own[numbers > 0]), places(own[:-1][pair], own[1:][pair])])
        place, n = np.unique(found, return_counts=True)
        block, start = np.unique(place >> BLOCK_BITS, return_index=True)
        edges = np.append(start, len(place)).astype(np.int32)
        inside = (place & (1 << BLOCK_BITS) - 1).astype("<u4")
        columns = [pa.BinaryArray.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(edges * x.itemsize), pa.py_buffer(x)]) for x in (inside, np.minimum(n, most).astype("<u2"))]
        yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), *columns], ["block", "inside", "n"])


def _frequent_bits(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One bit for each place of a block, set if its counts add up to ``least``; rows come sorted by block."""
    block, total = None, np.zeros(1 << BLOCK_BITS, np.int64)

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(total >= least, bitorder="little").tobytes()])], ["block", "bits"])

    for batch in batches:
        for own, inside, n in zip(*(c.to_pylist() for c in batch.columns)):
            if own != block:
                if block is not None:
                    yield row()
                block, total[:] = own, 0
            total[np.frombuffer(inside, "<u4")] += np.frombuffer(n, "<u2")
    if block is not None:
        yield row()


class HatTrie:
    """Counts of phrases, each a tuple of word numbers."""

    def __init__(self):
        self.root: dict[int, list] = {}  # by first word: hash table of what follows, children once burst, phrases inside
        self.size = 0

    def add(self, phrase: tuple[int, ...], count: int) -> None:
        first = phrase[0]
        node = self.root.get(first)
        if node is None:
            node = self.root[first] = [{}, None, 0]
        top, depth = node, 1
        while node[1] is not None and len(phrase) > depth:
            child = node[1].get(phrase[depth])
            if child is None:
                child = node[1][phrase[depth]] = [{}, None, 0]
            node, depth = child, depth + 1
        rest, table = phrase[depth:], node[0]
        if rest in table:
            table[rest] += count
            return
        table[rest] = count
        top[2] += 1
        self.size += 1
        if len(table) > TABLE_PHRASES and node[1] is None:
            self._burst(node)

    @staticmethod
    def _burst(node: list) -> None:
        """One hash table for each next word in place of a single one; the phrase that ends here stays."""
        table, node[0], node[1] = node[0], {}, {}
        for rest, count in table.items():
            if rest:
                node[1].setdefault(rest[0], [{}, None, 0])[0][rest[1:]] = count
            else:
                node[0][rest] = count

    def _walk(self, node: list, before: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int]]:
        for rest, count in node[0].items():
            yield before + rest, count
        for word, child in (node[1] or {}).items():
            yield from self._walk(child, (*before, word))

    def shed(self, keep: int) -> Iterator[list[tuple[tuple[int, ...], int]]]:
        """Take out whole subtrees, largest first, until at most ``keep`` phrases are left."""
        for first in sorted(self.root, key=lambda w: -self.root[w][2]):
            if self.size <= keep:
                break
            node = self.root.pop(first)
            self.size -= node[2]
            yield list(self._walk(node, (first,)))


def batch_phrases(words: np.ndarray, joined: np.ndarray, triples: np.ndarray, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different phrases of a batch by length, as rows of word numbers, and how often each occurs.

    ``joined`` and ``triples`` tell where two and three words begin that may stand in one phrase.
    """
    count = np.bincount(words)
    count[0] = 0
    known = np.flatnonzero(count)
    yield known[:, None], count[known]
    at, code, many = np.flatnonzero(words), words[words > 0], len(count)
    for length in range(2, longest + 1):
        allowed, on = (joined, at) if length == 2 else (triples, at + length - 3)
        keep = on < len(allowed)
        keep[keep] = allowed[on[keep]]
        at, code = at[keep], code[keep] * many + words[at[keep] + length - 1]
        if not len(at):
            return
        _, first, code, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        yield words[at[first][:, None] + np.arange(length)], count


def _phrase_runs(batches: Iterator[pa.RecordBatch], frequent: Frequent) -> Iterator[pa.RecordBatch]:
    """Sorted runs (lang, phrase, words, n) of the phrases whose words, pairs and triples may all be frequent.

    The number of all words of a language comes as the phrase of no words.
    """
    tries: dict[str, tuple[Words, HatTrie]] = {}
    total: Counter[str] = Counter()

    def batch(lang: str, phrase: list, length: list, n: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(length, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "words", "n"])

    def runs(lang: str, keep: int) -> Iterator[pa.RecordBatch]:
        words, trie = tries[lang]
        spelled, rows = words.spelled, []
        for subtree in trie.shed(keep):
            rows += sorted((b" ".join([spelled[w] for w in phrase]), len(phrase), n) for phrase, n in subtree)
            if len(rows) > 50_000:
                yield batch(lang, *zip(*rows))
                rows = []
        if rows:
            yield batch(lang, *zip(*rows))

    for lang, texts in _by_language(batches):
        if sum(len(words) for words, _ in tries.values()) > NUMBERED_WORDS:
            for own in tries:
                yield from runs(own, 0)
            tries.clear()
        words, trie = tries.setdefault(lang, (Words(_language_seed(lang)), HatTrie()))
        numbers = words.number(texts)
        total[lang] += int((numbers > 0).sum())
        known, joined = frequent.joined(numbers, words.hashes())
        at, place = frequent.triples(numbers, words.hashes(), joined)
        triples = np.zeros(len(numbers), bool)
        triples[at] = frequent.marked(place)
        for phrases, counts in batch_phrases(np.where(known, numbers, 0), joined, triples):
            for phrase, n in zip(map(tuple, phrases.tolist()), counts.tolist()):
                trie.add(phrase, n)
        if trie.size > TRIE_PHRASES:
            yield from runs(lang, TRIE_PHRASES // 2)
    for lang in tries:
        yield from runs(lang, 0)
    for lang, n in total.items():
        yield batch(lang, [b""], [0], [n])


def _add_frequent(texts: DataFrame, least: int, table: np.ndarray, known: bool) -> None:
    """Mark the places in ``table`` that occur ``least`` times: of words and pairs, or of triples once those are ``known``."""
    most = min(least, 65_535)  # counts beyond the limit don't matter one by one
    shared = texts.sparkSession.sparkContext.broadcast(Frequent(table) if known else None)
    counted = texts.mapInArrow(lambda rows: _place_counts(rows, most, shared.value), "block int, inside binary, n binary")
    dealt = counted.repartition("block").sortWithinPartitions("block")
    size = (1 << BLOCK_BITS) // 8
    for block, bits in dealt.mapInArrow(lambda rows: _frequent_bits(rows, least), "block int, bits binary").collect():
        table[block * size : (block + 1) * size] |= np.frombuffer(bits, np.uint8)


def frequent_places(texts: DataFrame, least: int) -> Frequent:
    """The places whose words, pairs or triples occur ``least`` times together."""
    table = np.zeros((1 << PLACE_BITS) // 8, np.uint8)
    _add_frequent(texts, least, table, False)
    _add_frequent(texts, least, table, True)
    return Frequent(table)


def count_phrases(texts: DataFrame, frequent: Frequent, least: int) -> DataFrame:
    """lang, phrase, words and a, the number of times it occurs, for phrases that occur at least ``least`` times.

    The phrase of no words has the number of all words of its language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    runs = texts.mapInArrow(lambda rows: _phrase_runs(rows, shared.value), "lang string, phrase string, words int, n long").checkpoint()
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a"))
    return merged.where((F.col("a") >= least) | (F.col("words") == 0)).checkpoint()


def score_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, phrase, words, a, l, r, n and score of every phrase of two words or more, by its lowest-scoring cut.

    Products pass 64 bits, so they are decimals of 38 digits.
    """
    cuts = phrases.where("words > 1").join(broadcast_checked(totals), "lang").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    sides = cuts.withColumns({"before": F.expr("substring_index(phrase, ' ', k)"), "after": F.expr("substring_index(phrase, ' ', k - words)")})
    for side, count in (("before", "l"), ("after", "r")):
        sides = attach_by_key(sides, phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    scored = sides.withColumn("score", F.expr("cast(1000 * a as decimal(19,0)) * cast(n as decimal(18,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
    lowest = scored.groupBy("lang", "phrase", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    A phrase inside a longer one that occurs at least ``covered_percent`` as often is left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = count_phrases(texts, frequent_places(texts, least), least)
    totals, phrases = counted.where("words = 0").select("lang", F.col("a").alias("n")), counted.where("words > 0")
    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))")
    longest = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = score_cuts(phrases, totals).join(longest, ["lang", "phrase"], "left")
    own = scored.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
