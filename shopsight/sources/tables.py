"""Reading the named input tables of a data folder and writing results."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into SQL null so that null rules apply to both."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        if dtype in ("double", "float"):
            c = F.when(F.isnan(c), None).otherwise(c).alias(name)
        cols.append(c)
    return df.select(cols)


def read_result(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored result; an empty table of ``schema`` if it does not exist yet.

    Only a missing path gives the empty table; any other read error is raised.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Overwrite a result table, optionally partitioned (for example by month)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a report as JSON lines, one record per row, overwriting."""
    df.write.mode("overwrite").json(path)


def _files(table: DataFrame) -> DataFrame:
    """One row per file that a table is read from; no column of the table is read."""
    return table.select(*[F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")]).distinct()


def input_files(table: DataFrame) -> list[tuple[str, int, str]]:
    """Path, size and modification time of the non-empty files that a table is read from, by path."""
    return sorted((r[0], r[1], str(r[2])) for r in _files(table).collect())


def table_version(table: DataFrame) -> str:
    """Digest of the files a table was read from: paths, sizes and modification times.

    It changes as soon as a file is added or rewritten, even under its old name.
    """
    files = _files(table)
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("h")).first()
    return f"{row.n}-{(row.h or 0) & (2**64 - 1):016x}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text document through Spark, so that any file system Spark reaches can hold it."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a document written by ``write_text``; None if it does not exist."""
    stored = read_result(spark, path, T.StructType([T.StructField("value", T.StringType())]), "text")
    lines = [r[0] for r in stored.collect()]
    return "\n".join(lines) if lines else None


def write_small_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small document (counts, fitted statistics) as one line of JSON.

    Only bounded summaries are written this way; tables are written by Spark's own writers.
    """
    write_text(spark, path, json.dumps(document, sort_keys=True, default=str))


def read_small_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by ``write_small_json``."""
    text = read_text(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    return json.loads(text)
