"""Streaming transaction ingest and a monthly revenue table kept current as lines arrive.

Both jobs read raw invoice-line extracts with Structured Streaming and apply
exactly the batch cleaning rules.

* ``start_clean_stream`` appends clean lines to a Parquet table partitioned
  by month.  The file sink's commit log plus the query checkpoint make the
  output exactly-once: a restarted query resumes after the last committed
  micro-batch and never writes a batch twice.  No watermark is used, so a
  line arriving months after its invoice date is kept.
* ``start_monthly_stream`` keeps a per-month table of revenue and distinct
  order and customer counts.  Distinct counts cannot be updated from
  counts alone, so each micro-batch stores its partials (revenue per month,
  and the distinct invoice and customer keys per month) in partitions
  named by month and batch id, overwritten when a batch is replayed; the
  months the batch touched are then recomputed from their partials and
  overwritten in place.  A late line only rewrites its own month.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight import __version__
from shopsight.operators import transactions
from shopsight.session import checkpoint_root
from shopsight.sources import coerce_types, input_files, read_result, read_table, resolve_columns, table_path, table_version

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("Invoice", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("Price", T.DecimalType(18, 4)),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Revenue", T.DecimalType(18, 2)),
        T.StructField("InvoiceMonth", T.DateType()),
    ]
)

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("orders", T.LongType()),
        T.StructField("customers", T.LongType()),
    ]
)


def stream_folder(spark: SparkSession, data_dir: str, job: str, table: str, *fixed: str) -> str:
    """The folder that keeps one job's state and checkpoint over the files of ``table``.

    New files don't change it, so the job takes up where it stopped.  A file
    stream remembers names only and would pass over a file rewritten under
    its old name.  So the files seen are listed beside the state, and once a
    listed file has changed or gone, the job starts over in a fresh folder.
    The same holds for any change of the tables ``fixed``.
    """
    versions = [table_version(read_table(spark, data_dir, t)) for t in fixed]
    digest = hashlib.md5("|".join([data_dir.rstrip("/"), __version__, *versions]).encode()).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/shopsight-streams/{digest}/{job}"
    shape = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("path", T.StringType()), T.StructField("size", T.LongType()), T.StructField("modified", T.StringType())])
    seen = [tuple(r) for r in read_result(spark, f"{base}/files-seen", shape).collect()]
    start = max((r[0] for r in seen), default=1)
    known, present = {r[1:] for r in seen if r[0] == start}, set(input_files(read_table(spark, data_dir, table)))
    if not known <= present:
        start, known = start + 1, set()
    if present - known:
        rows = [(start, *f) for f in sorted(present - known)]
        spark.createDataFrame(rows, shape).coalesce(1).write.mode("append").parquet(f"{base}/files-seen")
    return f"{base}/{start}"


def extract_stream(spark: SparkSession, path: str, schema: T.StructType, bytes_per_trigger: int = 256 * 2**20) -> DataFrame:
    """Stream the extract files under ``path`` (a folder or a file pattern) in arrival order.

    A micro-batch takes waiting files up to ``bytes_per_trigger``, and one at
    least: every batch costs several jobs, however little it brings.

    A single local file is turned into a one-file pattern, since the file
    source watches folders and patterns.
    """
    import os

    if os.path.isfile(path):
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)


def clean_stream(raw: DataFrame) -> DataFrame:
    """Header mapping, coercion, filtering, revenue and month: the batch rules."""
    return transactions.clean_transactions(coerce_types(resolve_columns(raw)))


def start_clean_stream(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append clean lines to ``sink`` (Parquet, partitioned by month); returns the query."""
    writer = (
        clean_stream(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("InvoiceMonth")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def read_clean_table(spark: SparkSession, sink: str) -> DataFrame:
    """The committed clean lines of a stream sink, in the clean-table column order."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(sink).select(*[f.name for f in CLEAN_SCHEMA])


def stream_transaction_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the ingest stream over ``invoice_lines`` to the end, return the table."""
    folder = stream_folder(spark, data_dir, "clean_transactions", "invoice_lines")
    schema = read_table(spark, data_dir, "invoice_lines").schema
    raw = extract_stream(spark, table_path(data_dir, "invoice_lines"), schema)
    query = start_clean_stream(raw, f"{folder}/table", f"{folder}/_checkpoint")
    query.awaitTermination()
    return read_clean_table(spark, f"{folder}/table")


# --- monthly revenue -------------------------------------------------------------------


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def monthly_updater(state: str):
    """The ``foreachBatch`` function that folds one micro-batch into the monthly table."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clean = transactions.clean_transactions(coerce_types(resolve_columns(batch))).cache()
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        month = F.col("InvoiceMonth").alias("month")
        revenue = clean.groupBy(month).agg(F.sum("Revenue").cast("decimal(28,2)").alias("revenue")).select("*", tag)
        invoices = clean.filter(F.col("Invoice").isNotNull()).select(month, "Invoice").distinct().select("*", tag)
        customers = clean.select(month, "CustomerID").distinct().select("*", tag)
        _overwrite_partitions(revenue, f"{state}/revenue", ["month", "batch_id"])
        _overwrite_partitions(invoices, f"{state}/invoices", ["month", "batch_id"])
        _overwrite_partitions(customers, f"{state}/customers", ["month", "batch_id"])
        touched = [r[0] for r in revenue.select("month").collect()]  # one row per calendar month
        clean.unpersist()
        if not touched:
            return
        months = [F.lit(m) for m in touched]

        def part(name: str, schema: str) -> DataFrame:
            df = spark.read.schema(schema).parquet(f"{state}/{name}")
            return df.filter(F.col("month").isin(*months))

        rev = part("revenue", "revenue decimal(28,2), month date, batch_id long").groupBy("month").agg(
            F.sum("revenue").cast("decimal(28,2)").alias("revenue")
        )
        inv = part("invoices", "Invoice string, month date, batch_id long").groupBy("month").agg(
            F.count_distinct("Invoice").alias("orders")
        )
        cus = part("customers", "CustomerID long, month date, batch_id long").groupBy("month").agg(
            F.count_distinct("CustomerID").alias("customers")
        )
        monthly = rev.join(inv, "month", "left").join(cus, "month", "left").select(
            "revenue", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("customers", F.lit(0)).alias("customers"),
            "month",
        )
        _overwrite_partitions(monthly, f"{state}/monthly", ["month"])

    return update


def start_monthly_stream(raw: DataFrame, state: str, checkpoint: str, available_now: bool = True):
    writer = raw.writeStream.foreachBatch(monthly_updater(state)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_table(spark: SparkSession, state: str) -> DataFrame:
    stored = read_result(spark, f"{state}/monthly", T.StructType([
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("orders", T.LongType()),
        T.StructField("customers", T.LongType()),
        T.StructField("month", T.DateType()),
    ]))
    return stored.select("month", "revenue", "orders", "customers").orderBy("month")


def stream_monthly_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the monthly revenue stream over ``invoice_lines``, return the table."""
    folder = stream_folder(spark, data_dir, "monthly_revenue", "invoice_lines")
    schema = read_table(spark, data_dir, "invoice_lines").schema
    raw = extract_stream(spark, table_path(data_dir, "invoice_lines"), schema)
    query = start_monthly_stream(raw, f"{folder}/state", f"{folder}/_checkpoint")
    query.awaitTermination()
    return read_monthly_table(spark, f"{folder}/state")
