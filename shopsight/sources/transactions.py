"""Reading raw invoice-line extracts and mapping them onto one schema.

Extracts arrive with different header spellings (``InvoiceNo`` or
``Invoice``, ``UnitPrice`` or ``Price``, ...) and different physical types:
a CSV-derived extract holds every business column as text, a spreadsheet
extract holds typed columns.  ``resolve_columns`` renames headers,
``coerce_types`` turns every extract into the canonical types, and
``union_extracts`` appends any number of them by column name.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical transaction columns and the header spellings accepted for each,
# compared ignoring case and outer blanks; the first listed spelling found wins.
TRANSACTION_COLUMN_ALIASES: dict[str, list[str]] = {
    "Invoice": ["Invoice", "InvoiceNo", "invoice_no"],
    "StockCode": ["StockCode", "stock_code"],
    "Description": ["Description"],
    "Quantity": ["Quantity"],
    "InvoiceDate": ["InvoiceDate", "invoice_date", "Date"],
    "Price": ["Price", "UnitPrice", "unit_price"],
    "CustomerID": ["Customer ID", "CustomerID", "customer_id"],
    "Country": ["Country"],
}

TRANSACTION_COLUMNS = list(TRANSACTION_COLUMN_ALIASES)

# Canonical types after coercion.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("Invoice", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("Price", T.DecimalType(18, 4)),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

# The only accepted text form of an invoice time.
_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; the message names them."""


def resolve_columns(
    df: DataFrame, aliases: Mapping[str, list[str]] = TRANSACTION_COLUMN_ALIASES, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Rename header variants to canonical names and keep only those columns.

    Matching ignores case and outer blanks.  A canonical column with no
    matching header raises ``MissingColumnsError`` naming every missing one.
    Columns named in ``passthrough`` are kept unchanged after them.
    """
    by_key = {}
    for name in df.columns:
        by_key.setdefault(name.strip().lower(), name)
    chosen: dict[str, str] = {}
    for canonical, spellings in aliases.items():
        for spelling in spellings:
            actual = by_key.get(spelling.strip().lower())
            if actual is not None:
                chosen[canonical] = actual
                break
    missing = [c for c in aliases if c not in chosen]
    if missing:
        raise MissingColumnsError(
            f"input is missing required columns {missing}; found {df.columns}"
        )
    return df.select([F.col(f"`{chosen[c]}`").alias(c) for c in aliases] + [F.col(f"`{c}`") for c in passthrough])


def coerce_types(df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Bring a resolved extract to ``TRANSACTION_SCHEMA``; bad values become null.

    Text columns are parsed: the invoice time only in the exact form
    ``yyyy-MM-dd HH:mm:ss`` (impossible dates such as 30 February give null),
    quantities and prices only when they are numbers, and the customer number
    through a double so that ``20012345.0`` gives 20012345.  Typed columns
    are cast directly.
    """
    types = dict(df.dtypes)
    out = {}
    for c in ("Invoice", "StockCode", "Description", "Country"):
        out[c] = F.col(c).cast("string")

    q = F.col("Quantity")
    if types["Quantity"] == "string":
        out["Quantity"] = F.trim(q).try_cast("decimal(24,4)").try_cast("bigint")  # also takes "5.0"
    else:
        out["Quantity"] = F.when(F.isnan(q.cast("double")), None).otherwise(q).try_cast("bigint")

    d = F.col("InvoiceDate")
    if types["InvoiceDate"] == "string":
        out["InvoiceDate"] = F.when(d.rlike(_DATETIME_TEXT), d.try_cast("timestamp_ntz"))
    else:
        out["InvoiceDate"] = d.try_cast("timestamp_ntz")

    p = F.col("Price")
    if types["Price"] == "string":
        out["Price"] = F.trim(p).try_cast("decimal(18,4)")
    else:
        out["Price"] = F.when(F.isnan(p.cast("double")), None).otherwise(p).try_cast("decimal(18,4)")

    k = F.col("CustomerID")
    as_double = F.trim(k).try_cast("double") if types["CustomerID"] == "string" else k.cast("double")
    out["CustomerID"] = F.when(F.isnan(as_double), None).otherwise(as_double).try_cast("bigint")

    typed = [out[f.name].cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA]
    return df.select(typed + [F.col(f"`{c}`") for c in passthrough])


def union_extracts(extracts: Iterable[DataFrame]) -> DataFrame:
    """Resolve, coerce and append extracts by column name, keeping repeated rows."""
    frames = [coerce_types(resolve_columns(df)) for df in extracts]
    if not frames:
        raise ValueError("no extracts given")
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def read_parquet_extracts(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read Parquet extracts with possibly different headers into one table."""
    return union_extracts(spark.read.parquet(p) for p in paths)


def read_csv_extract(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Read raw CSV extracts of one header with every column as text, quoted line breaks included."""
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def _file_path() -> Column:
    """The path of a row's file as it is spelled on disk; Spark gives it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _headers(spark: SparkSession, folder: str, encoding: str) -> dict[str, list[str]]:
    """The extracts below ``folder`` by their header line, found in one pass over all files.

    Only the lines with which files begin reach the driver, one for each file.
    """
    text = spark.read.option("recursiveFileLookup", True).option("encoding", encoding).text(folder)
    begins = text.where("_metadata.file_block_start = 0").select(_file_path().alias("path"), "value", F.monotonically_increasing_id().alias("at"))
    found: dict[str, list[str]] = {}
    for header, path in sorted(tuple(r) for r in begins.groupBy("path").agg(F.min_by("value", "at").alias("header")).select("header", "path").collect()):
        found.setdefault(header, []).append(path)
    return found


def read_extract_files(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """All lines of the CSV extracts in ``folder``, typed, with the name of the extract in ``file``.

    An extract is one CSV file, or a folder of part files, directly inside
    ``folder``; its name is that entry's, without ``.csv`` and without the
    ``file=`` of a partition folder.  Extracts may differ in header spelling
    and column order: those with equal headers are read together, so jobs and
    plan grow with the number of headers and not of files.  A header is one
    line.  A missing column
    raises ``MissingColumnsError`` naming the extract.  Empty text is null.
    """
    by_header = _headers(spark, folder, encoding)
    if not by_header:
        raise ValueError(f"no extracts in {folder}")
    entry = F.split_part(_file_path(), F.lit(f"/{folder.rstrip('/').split('/')[-1]}/"), F.lit(-1))
    name = F.regexp_replace(F.split_part(entry, F.lit("/"), F.lit(1)), r"^file=|\.csv$", "")
    frames = []
    for paths in by_header.values():
        raw = read_csv_extract(spark, paths, encoding)
        try:
            lines = resolve_columns(raw.withColumn("file", name), passthrough=["file"])
        except MissingColumnsError as err:
            raise MissingColumnsError(f"{', '.join(paths)}: {err}") from None
        frames.append(coerce_types(lines, passthrough=["file"]))
    return functools.reduce(DataFrame.unionByName, frames)
