"""Byte-pair encoding that encodes passages shared by many documents once.

A rolling hash over the last bytes cuts every text where its content says so,
so a passage is cut alike wherever it stands.  Chunks that occur more than
once are encoded by the first document that has them and their ids sent to
the others, which encode only what is theirs alone.  A cut may go through a
word: the text around each join is encoded again, over a growing window, until
it agrees with the ids on both sides.

Documents meet their shared chunks under a digest of their text, so equal
texts are encoded once too.

Defined cases: a null text is empty and has no ids; repeated rows and ids each
get a result; other columns are dropped.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import SLICE, SLICE_CHARS
from shopsight.llm.words import WordEncoder, word_encoder
from shopsight.session import checkpoint_root, ship_package
from shopsight.sources.tables import read_table

#: Bytes the rolling hash looks back over, bits of it that are zero at a cut, and bytes in a chunk at least.
LOOK_BACK_DOUBLINGS, CUT_BITS, LEAST_CHUNK = 5, 10, 256
#: Bytes on either side of a join that are encoded again at first.
FIRST_WINDOW = 48

_space = re.compile(rb"[\t-\r ]")


def cuts(raw: bytes) -> list[int]:
    """Places where a text (UTF-8) is cut, its start and end included; never inside a character."""
    data = np.frombuffer(raw, np.uint8)
    mixed, factor = data.astype(np.uint32) + np.uint32(1), 0x9E3779B1
    for back in (1 << i for i in range(LOOK_BACK_DOUBLINGS)):
        if len(mixed) > back:
            mixed[back:] = mixed[back:] + mixed[:-back] * np.uint32(factor)
        factor = factor * factor & 0xFFFFFFFF
    places = np.flatnonzero((mixed >> np.uint32(32 - CUT_BITS)) == 0) + 1
    places = places[places < len(raw)]
    found = [0]
    for place in places[(data[places] & 0xC0) != 0x80].tolist():
        if place - found[-1] >= LEAST_CHUNK:
            found.append(place)
    return [*found, len(raw)] if raw else [0]


def repair_join(encoder: WordEncoder, raw: bytes, at: int, end: int, left: bytearray, right: bytes) -> None:
    """Append to ``left``, the ids of raw[:at], the ids of raw[at:end], so that together they are those of raw[:end].

    ``right`` has the ids of raw[at:end] by itself.  The window runs from the
    start of a word to the end of one and grows until the ids of its first and
    last words are the same with and without the join.
    """
    window = FIRST_WINDOW
    while True:
        before, after = raw[max(0, at - window) : at], raw[at : min(end, at + window)]
        spaces, later = [m.start() for m in _space.finditer(before)], [m.start() for m in _space.finditer(after)]
        all_left, all_right = window >= at, window >= end - at
        if all_left and all_right:
            left[:] = encoder.encode([raw[:end].decode()])[0]
            return
        if (len(spaces) > 1 or all_left) and (len(later) > 1 or all_right):
            tail = before if all_left else before[spaces[0] :]
            head = after if all_right else after[: later[-1]]
            first = b"" if all_left else tail[: spaces[-1] - spaces[0]]
            last = b"" if all_right else head[later[0] :]
            alone, next_alone, joined, kept, next_kept = encoder.encode([x.decode() for x in (tail, head, tail + head, first, last)])
            if left.endswith(alone) and right.startswith(next_alone) and joined.startswith(kept) and joined.endswith(next_kept):
                del left[len(left) - len(alone) :]
                left += joined
                left += right[len(next_alone) :]
                return
        window *= 2


def assemble(encoder: WordEncoder, raw: bytes, shared: list[tuple[int, int, bytes]]) -> bytes:
    """The ids of a text whose shared chunks (start, end, ids) are known."""
    parts, at = [], 0
    for start, end, ids in sorted(shared):
        if start > at:
            parts.append((at, start, None))
        parts.append((start, end, ids))
        at = end
    if at < len(raw) or not parts:
        parts.append((at, len(raw), None))
    own = iter(encoder.encode([_text(raw, a, b) for a, b, ids in parts if ids is None]))
    whole = bytearray()
    for start, end, ids in parts:
        ids = next(own) if ids is None else ids
        if start:
            repair_join(encoder, raw, start, end, whole, ids)
        else:
            whole += ids
    return bytes(whole)


def _text(raw: bytes, start: int, end: int) -> str:
    return raw[start:end].decode()


def _batch(columns: dict[str, list], schema: str) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    names = dict(c.split() for c in schema.split(", "))
    return pa.RecordBatch.from_arrays([pa.array(columns[n], kinds[k]) for n, k in names.items()], list(names))


CHUNKS, CODED, ENCODED = "key binary, start int, end int, chunk binary", "chunk binary, ids binary", "key binary, n_tokens long, ids_sha256 binary, decoded_sha256 binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["key"], batch["text"]):
            raw, key = text.as_buffer().to_pybytes(), key.as_py()
            places = cuts(raw)
            rows += [(key, a, b, xxhash.xxh3_128_digest(raw[a:b])) for a, b in zip(places, places[1:])]
        yield _batch(dict(zip(("key", "start", "end", "chunk"), zip(*rows))) if rows else dict.fromkeys(("key", "start", "end", "chunk"), []), CHUNKS)


def _encode_owned(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(path)
    for batch in batches:
        chunks, texts = [], []
        for text, owned in zip(batch["text"], batch["owned"].to_pylist()):
            raw = text.as_buffer().to_pybytes()
            chunks += [c["chunk"] for c in owned]
            texts += [_text(raw, c["start"], c["end"]) for c in owned]
        yield _batch({"chunk": chunks, "ids": encoder.encode(texts)}, CODED)


def _assemble(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(path)
    for batch in batches:
        start = 0
        while start < len(batch):  # a few texts at a time, since their spelled ids take more room than the texts
            part, size = batch.slice(start, SLICE // 4), 0
            for n, text in enumerate(part["text"], 1):
                size += len(text.as_buffer())
                if size > SLICE_CHARS // 4:
                    part = part.slice(0, n)
                    break
            start += len(part)
            ids = []
            for text, shared in zip(part["text"], part["shared"].to_pylist()):
                known = [(c["start"], c["end"], c["ids"]) for c in shared or ()]
                ids.append(np.frombuffer(assemble(encoder, text.as_buffer().to_pybytes(), known), encoder.id_type))
            spelled, decoded = encoder.spell(ids)
            digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()
            yield _batch({"key": part["key"].to_pylist(), "n_tokens": list(map(len, ids)), "ids_sha256": list(map(digest, spelled)), "decoded_sha256": list(map(digest, decoded))}, ENCODED)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of each text's ids (decimal, joined by a blank) and of their decoding."""
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    key = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
    keyed = docs.select("doc_id", key.alias("key"), text.alias("text"))
    # The filter drops nothing: joins below would add it to some uses of ``texts`` only, and Spark then shuffles the texts anew for each.
    texts = keyed.where("key is not null").groupBy("key").agg(F.first("text").alias("text"))
    chunks = texts.mapInArrow(_cut, CHUNKS)
    place = F.struct("key", "start", "end")
    repeated = chunks.groupBy("chunk").agg(F.count("*").alias("n"), F.min(place).alias("owner")).where("n > 1")
    owned = repeated.select(F.col("owner.key").alias("key"), F.struct("chunk", "owner.start", "owner.end").alias("c")).groupBy("key").agg(F.collect_list("c").alias("owned"))
    coded = texts.join(owned, "key").mapInArrow(lambda rows: _encode_owned(rows, tokenizer_path), CODED)
    shared = chunks.join(coded, "chunk").groupBy("key").agg(F.collect_list(F.struct("start", "end", "ids")).alias("shared"))
    encoded = texts.join(shared, "key", "left").mapInArrow(lambda rows: _assemble(rows, tokenizer_path), ENCODED)
    digests = [F.lower(F.hex(c)).alias(c) for c in ("ids_sha256", "decoded_sha256")]
    return keyed.select("doc_id", "key").join(encoded, "key").select("doc_id", "n_tokens", *digests)


def encoded_documents_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
