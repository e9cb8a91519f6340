"""Best-fit packing of documents into training sequences of several permitted lengths.

Each task packs the documents of its own partition, a bounded number at a
time, so no rows move.  Longest pieces go first, each into the open sequence
that it fills best.  When none has room, a sequence of the length with the
least cost for each token it can expect to hold is opened.  Packing is tried
with every permitted length as the longest one, every sequence is then cut
down to the shortest length that holds its contents, and the cheapest outcome
stays.  A document beyond the longest length is cut into full sequences and
a rest; nothing is dropped.

Defined cases: null and empty texts still take their end mark; repeated rows
and null ids are packed like others; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import text_slices
from shopsight.llm.words import word_encoder
from shopsight.session import ship_package
from shopsight.sources.tables import read_table

#: Permitted sequence lengths in tokens.
CAPACITIES = (2048, 4096, 8192, 16384)
#: Pieces packed together; more would fill sequences hardly better.
PIECES_AT_A_TIME = 20_000
#: Bytes of words that a task remembers while it counts tokens.
REMEMBERED_BYTES = 128_000_000
PLACED = "doc_id long, piece int, piece_start long, piece_length long, sequence_id string, capacity int, sequence_start int"


def sequence_cost(capacity: int) -> float:
    """Relative cost to train on one sequence: a fixed part, one in proportion, and attention's square."""
    return 64 + capacity * (1 + capacity / 65536)


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> tuple[float, list[list[int]], list[int]]:
    """Total cost, the pieces of each sequence by number, and each sequence's capacity."""
    capacities = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    left = sum(lengths)
    room: list[tuple[int, int]] = []  # room left and number of each open sequence, least room first
    held: list[list[int]] = []
    for i in order:
        length = lengths[i]
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = min((c for c in capacities if c >= length), key=lambda c: sequence_cost(c) / min(c, left))
            number = len(held)
            held.append([])
        held[number].append(i)
        left -= length
        if free > length:
            insort(room, (free - length, number))
    used = [sum(lengths[i] for i in pieces) for pieces in held]
    final = [capacities[bisect_left(capacities, n)] for n in used]
    return sum(map(sequence_cost, final)), held, final


def pack(lengths: Sequence[int], capacities: Sequence[int]) -> tuple[float, list[list[int]], list[int]]:
    """The cheapest ``best_fit`` over all choices of the longest length to use."""
    capacities = sorted(capacities)
    longest = max(lengths, default=0)
    return min((best_fit(lengths, capacities[: k + 1]) for k, c in enumerate(capacities) if c >= longest), key=lambda x: x[0])


def _given_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int]]:
    """doc_id and length of rows that carry both."""
    for batch in batches:
        yield from zip(batch[0].to_pylist(), batch[1].to_pylist())


def _token_lengths(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[tuple[int | None, int]]:
    """doc_id of rows (doc_id, text), and the number of tokens of the text and its end mark."""
    encoder = word_encoder(tokenizer_path, REMEMBERED_BYTES)
    for batch in batches:
        lengths = (len(ids) // encoder.id_type.itemsize + 1 for part in text_slices(batch[1]) for ids in encoder.encode(part))
        yield from zip(batch[0].to_pylist(), lengths)


def _packed(documents: Iterator[tuple[int | None, int]], capacities: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    part, block, top = TaskContext.get().partitionId(), 0, max(capacities)
    pieces: list[tuple[int | None, int, int, int]] = []

    def place() -> pa.RecordBatch:
        _, held, final = pack([p[3] for p in pieces], capacities)
        rows = []
        for number, (own, capacity) in enumerate(zip(held, final)):
            start = 0
            for i in own:
                rows.append((*pieces[i], f"{part}-{block}-{number}", capacity, start))
                start += pieces[i][3]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in PLACED.split(", ")])

    for doc_id, length in documents:
        for piece, start in enumerate(range(0, length, top)):
            pieces.append((doc_id, piece, start, min(top, length - start)))
            if len(pieces) == PIECES_AT_A_TIME:
                yield place()
                pieces, block = [], block + 1
    if pieces:
        yield place()


def pack_documents(docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Where each piece of each document goes: sequence, its capacity, and the piece's start in it.

    ``length`` is a document's number of tokens, at least 1; by default that of
    a byte-level model, its UTF-8 bytes and an end mark.
    """
    ship_package(docs.sparkSession)
    if length is None:
        length = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sizes = tuple(capacities)
    return docs.select(F.col("doc_id").cast("long"), length.cast("long")).mapInArrow(lambda rows: _packed(_given_lengths(rows), sizes), PLACED)


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """``pack_documents`` by the tokens of the byte-level vocabulary; its folder defaults to ``TOKENIZER_DIR``.

    Tokens are counted in the Python process that packs, so a task keeps one set of remembered words.
    """
    ship_package(docs.sparkSession)
    path, sizes = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), tuple(capacities)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda rows: _packed(_token_lengths(rows, path), sizes), PLACED)


def packed_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement of every document in training sequences."""
    return pack_tokens(read_table(spark, data_dir, "documents"))
