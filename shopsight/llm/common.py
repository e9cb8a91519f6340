"""Small helpers that the text operators share."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts that Python code takes up at a time inside one Arrow batch.
SLICE = 512
#: Characters of those texts together, unless one text alone is longer.
SLICE_CHARS = 4_000_000


def text_slices(column: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow column in short lists; null counts as empty."""
    part, size = [], 0
    for value in column:
        text = value.as_py() or ""
        if part and (len(part) == SLICE or size + len(text) > SLICE_CHARS):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def struct_array(rows: Iterable[tuple], schema: str) -> pa.StructArray:
    """Rows of plain values as an Arrow struct column; ``schema`` is ``name type, ...`` with simple types."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [pa.field(*(m[1], kinds[m[2]])) for m in re.finditer(r"(\w+) (\w+)", schema)]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def attach_by_key(rows: DataFrame, known: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``known``, a table that was grouped by ``keys``.

    Spark would keep the grouped table where it lies and send all rows of a
    key to one task.  One more key, their hash, has both sides dealt out for
    this join alone, and then adaptive execution splits a key that is too large.
    """
    mark = free_name(rows, "mark")
    left, right = (t.withColumn(mark, F.xxhash64(*keys)) for t in (rows, known))
    return left.join(right, [*keys, mark], how).drop(mark)
