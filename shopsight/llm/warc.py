"""Fixity audit of WARC archives: hash trees of two replicas, compared from the root down.

Records are hashed one by one; ranges of offsets are hashed over the records
or smaller ranges inside them, up to one root for each archive.  The audit
compares roots and follows only ranges that differ, down to the records that
are changed, missing or extra.

Defined cases: a null record or body is empty; an archive that only one
replica has is reported record by record; a record that stands twice at one
offset is hashed twice; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.session import checkpoint_root, ship_package

#: Bytes in the smallest range, how many ranges the next level joins, and the levels below the root.
RANGE_BYTES, FAN_OUT, LEVELS = 1 << 18, 16, 3
#: An archive ends with the record that takes it beyond this size.
ARCHIVE_BYTES = 1 << 26


def page_record(page_id: Column, url: Column, html: Column) -> Column:
    """A web page as the bytes of a WARC resource record."""
    body = F.coalesce(html, F.lit("")).cast("binary")
    name = F.regexp_replace(F.sha2(F.concat_ws("\n", page_id.cast("string"), url), 256), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), name,
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def archive_records(records: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """archive, record_offset and record for a table of ``record`` bytes; each task fills archives of its own."""
    ship_package(records.sparkSession)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, offset = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            names, offsets = [], []
            for record in batch[0]:
                names.append(f"part-{part:06d}-{number:05d}.warc")
                offsets.append(offset)
                offset += len(record.as_buffer() or b"")
                if offset >= archive_bytes:
                    number, offset = number + 1, 0
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(offsets, pa.int64()), batch[0]], ["archive", "record_offset", "record"])

    return records.select("record").mapInArrow(place, "archive string, record_offset long, record binary")


def hash_tree(records: DataFrame) -> DataFrame:
    """All nodes of the archives' trees: archive, level (0: records), at (offset, or number of the range), size and hash."""
    leaves = records.select("archive", F.lit(0).alias("level"), F.col("record_offset").alias("at"), F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("size"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))
    levels = [leaves.checkpoint()]
    for level in range(1, LEVELS + 2):
        inside = F.sort_array(F.collect_list(F.struct("at", "size", "hash")))
        joined = F.array_join(F.transform(inside, lambda n: F.concat_ws(":", n.at.cast("string"), n["size"].cast("string"), n.hash)), "\n")
        levels.append(levels[-1].groupBy("archive", _parent(level - 1).alias("at")).agg(F.sum("size").alias("size"), F.sha2(joined, 256).alias("hash")).select("archive", F.lit(level).alias("level"), "at", "size", "hash"))
    return reduce(DataFrame.union, levels).checkpoint()


def _parent(level: int) -> Column:
    """The number of the range above a node of ``level``; the root is number 0."""
    return F.lit(0).cast("long") if level == LEVELS else F.floor(F.col("at") / (RANGE_BYTES if level == 0 else FAN_OUT)).cast("long")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compare two replicas' records (archive, record_offset, record).

    Returns one row for each intact archive (finding ``intact``, offset null)
    and one for each record that is ``changed``, ``missing`` from the second
    replica or ``extra`` in it, with its offset and both hashes.
    """
    checkpoint_root(first.sparkSession)
    left, right = hash_tree(first), hash_tree(second)

    def compared(level: int, within: DataFrame | None) -> DataFrame:
        sides = []
        for tree, name in ((left, "first_hash"), (right, "second_hash")):
            nodes = tree.where(F.col("level") == level)
            if within is not None:
                nodes = nodes.withColumn("up", _parent(level)).join(within, ["archive", "up"], "left_semi")
            sides.append(nodes.groupBy("archive", "at").agg(F.array_join(F.sort_array(F.collect_list("hash")), ",").alias(name)))
        return sides[0].join(sides[1], ["archive", "at"], "full")

    differ = ~F.col("first_hash").eqNullSafe(F.col("second_hash"))
    found = roots = compared(LEVELS + 1, None)
    for level in range(LEVELS, -1, -1):
        found = compared(level, found.where(differ).select("archive", F.col("at").alias("up")))
    kind = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "extra").otherwise("changed")
    records = found.where(differ).select("archive", kind.alias("finding"), F.col("at").alias("record_offset"), "first_hash", "second_hash")
    return roots.where(~differ).select("archive", F.lit("intact").alias("finding"), F.lit(None).cast("long").alias("record_offset"), "first_hash", "second_hash").union(records)
