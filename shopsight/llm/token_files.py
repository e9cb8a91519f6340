"""Token ids in compact binary files: patched frame-of-reference blocks.

A file holds the documents of one range of ids.  Ids are packed in blocks of
``BLOCK``: the block's minimum is subtracted, the rest is packed at the width
that fits all but a small share of values, and the others go to a list of
exceptions.  A footer indexes block starts and the documents.

Layout (little-endian): magic; blocks; footer of doc ids (int64), ids per
document (int64) and block starts (int64); number of documents, number of
blocks, total ids and start of the footer (uint64 each).  A block is: values,
minimum, width, exceptions (uint32 each), packed words, exception places and
values (uint32).

Files go to a shared folder under names that no second attempt reuses, and a
manifest, written by Spark, lists those that count.

Defined cases: a null text is empty, so its document has the end id alone;
repeated ids stand side by side, ordered by text; a null doc_id comes first.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.common import text_slices
from shopsight.llm.words import word_encoder
from shopsight.session import scratch_path, ship_package
from shopsight.sources.tables import read_table

MAGIC = b"PFORIDS1"
#: Ids in a block, and the share of them that must fit the packed width.
BLOCK, FITTING = 16384, 0.98
LANES = 32
_HEAD, _TAIL = struct.Struct("<4I"), struct.Struct("<4Q")
NO_ID = -(1 << 63)


def pack_block(values: np.ndarray) -> bytes:
    """One block of ids (unsigned 32-bit) as bytes."""
    low = values.min()
    rest = values - low
    width = int(np.partition(rest, k := int(FITTING * (len(rest) - 1)))[k]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)).astype("<u4") if width < 32 else np.empty(0, "<u4")
    lanes = np.zeros((LANES, -(-len(rest) // LANES)), np.uint32)
    lanes.reshape(-1)[: len(rest)] = rest
    if width < 32:
        lanes &= np.uint32((1 << width) - 1)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane in range(LANES):
        word, shift = divmod(lane * width, 32)
        if width:
            words[word] |= lanes[lane] << np.uint32(shift)
            if shift + width > 32:
                words[word + 1] |= lanes[lane] >> np.uint32(32 - shift)
    return b"".join([_HEAD.pack(len(values), low, width, len(places)), words.tobytes(), places.tobytes(), rest[places].astype("<u4").tobytes()])


def unpack_block(raw: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    n, low, width, exceptions = _HEAD.unpack_from(raw, at)
    at += _HEAD.size
    columns = -(-n // LANES)
    words = np.frombuffer(raw, "<u4", width * columns, at).reshape(width, columns)
    lanes = np.zeros((LANES, columns), np.uint32)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> np.uint32(shift)
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << np.uint32(32 - shift)
    if width < 32:
        lanes &= np.uint32((1 << width) - 1)
    values, at = lanes.reshape(-1)[:n], at + 4 * width * columns
    values[np.frombuffer(raw, "<u4", exceptions, at)] = np.frombuffer(raw, "<u4", exceptions, at + 4 * exceptions)
    return values + np.uint32(low)


def write_file(out, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write (doc_id, ids) to a binary stream; returns the numbers of documents and of ids."""
    at, starts, names, sizes = out.write(MAGIC), [], [], []
    waiting, held = [], 0

    def flush(least: int) -> None:
        nonlocal waiting, held, at
        if held < least or not held:
            return
        ids = np.concatenate(waiting)
        whole = len(ids) if least == 1 else len(ids) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            starts.append(at)
            at += out.write(pack_block(ids[i : min(i + BLOCK, whole)]))
        waiting, held = [ids[whole:]], len(ids) - whole

    for doc_id, ids in documents:
        names.append(NO_ID if doc_id is None else doc_id)
        sizes.append(len(ids))
        waiting.append(ids)
        held += len(ids)
        flush(16 * BLOCK)
    flush(1)
    for column in (names, sizes, starts):
        out.write(np.array(column, "<i8").tobytes())
    out.write(_TAIL.pack(len(names), len(starts), sum(sizes), at))
    return len(names), sum(sizes)


def read_file(source, size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents (doc_id, ids) of a seekable binary stream, in order; blocks are read as they are needed."""
    source.seek(size - _TAIL.size)
    documents, blocks, _, footer = _TAIL.unpack(source.read(_TAIL.size))
    source.seek(footer)
    names, sizes, starts = np.split(np.frombuffer(source.read(8 * (2 * documents + blocks)), "<i8"), [documents, 2 * documents])
    ends, ids, block = [*starts[1:].tolist(), footer], np.empty(0, np.uint32), 0
    for name, n in zip(names.tolist(), sizes.tolist()):
        parts, have = [ids], len(ids)
        while have < n:
            source.seek(int(starts[block]))
            parts.append(unpack_block(source.read(ends[block] - int(starts[block]))))
            have, block = have + len(parts[-1]), block + 1
        ids = np.concatenate(parts) if len(parts) > 1 else ids
        yield None if name == NO_ID else name, ids[:n]
        ids = ids[n:]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode all documents, write them in ascending doc_id order below ``folder``, and return the manifest.

    The manifest has part (the order of the files), path, size, documents, ids
    and start, the number of ids in all files before.
    """
    from pyarrow import fs

    spark = docs.sparkSession
    ship_package(spark)
    store, inside = fs.FileSystem.from_uri(folder)
    store.create_dir(inside)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), np.array([end_id], np.uint32)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                names = iter(batch[0].to_pylist())
                for part in text_slices(batch[1]):
                    for ids in encoder.encode(part):
                        yield next(names), np.concatenate([np.frombuffer(ids, encoder.id_type).astype(np.uint32), end])

        part = TaskContext.get().partitionId()
        store, inside = fs.FileSystem.from_uri(folder)
        path = f"{inside}/ids-{part:06d}-{uuid.uuid4().hex}.bin"
        with store.open_output_stream(path, compression=None) as out:
            written = write_file(out, documents())
        size = store.get_file_info(path).size
        if written[0]:
            yield pa.RecordBatch.from_pylist([{"part": part, "file": os.path.basename(path), "size": size, "documents": written[0], "ids": written[1]}])
        else:
            store.delete_file(path)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, file string, size long, documents long, ids long").write.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """For every document in the files: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit integers."""
    from pyarrow import fs

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            start, rows = row["start"], []
            with store.open_input_file(f"{inside}/{row['file']}") as source:
                for doc_id, ids in read_file(source, row["size"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    files = manifest.select("file", "size", "start")
    return files.repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)


def token_files_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids to files and read back where each document lies."""
    folder = scratch_path(spark, "token-files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder, path), folder)
