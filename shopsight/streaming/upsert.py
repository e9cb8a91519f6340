"""Incremental customer RFM: merge newly loaded extract files into a keyed table.

The table holds one row per customer: revenue and quantity sums, first and
last purchase, number of distinct invoices and lines per country.  A second
table holds the (customer, invoice) pairs seen so far, so that an invoice
that spans several files counts once.  Recency, tenure and average order
value are derived at read time against the latest purchase overall.

Both tables are split into buckets by a hash of the customer.  New files are
cleaned and summed per customer and file; each customer's row then takes
these sums one file at a time, in the order in which the files were loaded.
Only buckets with customers of the new files are rewritten.

Every bucket has two slots.  A merge writes the slot that isn't in use, and
at last a manifest that names the files applied and each bucket's slot.  A
merge interrupted before that changes nothing and is simply redone; a file in
the manifest is never applied again; storage stays within twice the table.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions import attach_scalars, broadcast_checked, round_half_even, whole_days_between
from shopsight.operators import transactions
from shopsight.session import checkpoint_root
from shopsight.sources import coerce_types, input_files, read_result, read_table, resolve_columns
from shopsight.sources.tables import read_small_json, write_small_json
from shopsight.streaming.ingest import stream_folder

TOTALS = ("Monetary decimal(28,2), TotalItems long, FirstPurchase timestamp_ntz, LastPurchase timestamp_ntz, "
          "Frequency long, Countries map<string, long>")
CUSTOMERS_SCHEMA = f"CustomerID long, {TOTALS}, bucket int, slot int"
INVOICES_SCHEMA = "CustomerID long, Invoice string, bucket int, slot int"

#: Customers for which a new table gets one bucket, and the limits of the number of buckets.
CUSTOMERS_A_BUCKET, FEWEST_BUCKETS, MOST_BUCKETS = 50_000, 8, 4096


@dataclasses.dataclass
class Manifest:
    """What a stored table has taken in, and where its current rows are."""

    version: int = 0
    files: list[str] = dataclasses.field(default_factory=list)
    slots: list[int] = dataclasses.field(default_factory=list)  # of each bucket; none before the first merge


def read_manifest(spark: SparkSession, state: str) -> Manifest:
    """The latest committed manifest; an empty one for a new table."""
    found = [Manifest()]
    for turn in (0, 1):
        try:
            found.append(Manifest(**read_small_json(spark, f"{state}/manifest-{turn}")))
        except FileNotFoundError:
            pass
    return max(found, key=lambda m: m.version)


def _current(spark: SparkSession, state: str, name: str, schema: str, slots: list[int]) -> DataFrame:
    """The rows of a stored table that are in use; only their folders are read."""
    stored = read_result(spark, f"{state}/{name}", T._parse_datatype_string(schema))
    return stored.where(F.array(*map(F.lit, slots))[F.col("bucket")] == F.col("slot")) if slots else stored.where("false")


def _write_slots(rows: DataFrame, path: str, slots: list[int]) -> None:
    """Write each bucket of ``rows`` into the slot that isn't in use."""
    free = (1 - F.array(*map(F.lit, slots))[F.col("bucket")]).alias("slot")
    dealt = rows.select(*[c for c in rows.columns if c != "slot"], free).hint("rebalance", "bucket")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(path)


def sums_per_file(lines: DataFrame, known_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each file adds to each customer, as a list in load order, and the (customer, invoice) pairs not in ``known_pairs``.

    ``lines`` are clean lines with ``source_file`` and ``landed``, the file's earliest load time.
    """
    file = F.struct("landed", "source_file").alias("file")
    pairs = lines.where("Invoice is not null").groupBy("CustomerID", "Invoice").agg(F.min(file).alias("file"))
    pairs = pairs.join(known_pairs.select("CustomerID", "Invoice"), ["CustomerID", "Invoice"], "left_anti")
    invoices = pairs.groupBy("CustomerID", "file").agg(F.count(F.lit(1)).alias("Frequency"))
    country = lines.groupBy("CustomerID", file, "Country").agg(
        F.sum("Revenue").alias("Monetary"), F.sum("Quantity").alias("TotalItems"), F.min("InvoiceDate").alias("FirstPurchase"),
        F.max("InvoiceDate").alias("LastPurchase"), F.count(F.lit(1)).alias("n"))
    named = F.when(F.col("Country").isNotNull(), F.struct("Country", "n"))
    sums = country.groupBy("CustomerID", "file").agg(
        F.sum("Monetary").cast("decimal(28,2)").alias("Monetary"), F.sum("TotalItems").cast("long").alias("TotalItems"),
        F.min("FirstPurchase").alias("FirstPurchase"), F.max("LastPurchase").alias("LastPurchase"),
        F.map_from_entries(F.collect_list(named)).alias("Countries"))
    each = sums.join(invoices, ["CustomerID", "file"], "left").select("CustomerID", F.struct(
        "file", "Monetary", "TotalItems", "FirstPurchase", "LastPurchase", F.coalesce("Frequency", F.lit(0)).alias("Frequency"), "Countries").alias("added"))
    in_order = F.array_sort(F.collect_list("added"), lambda a, b: F.when(a["file"] < b["file"], -1).when(a["file"] > b["file"], 1).otherwise(0))
    return each.groupBy("CustomerID").agg(in_order.alias("files")), pairs.select("CustomerID", "Invoice")


def _take(row, added):
    """A customer's row after one more file."""
    return F.struct(
        (row["Monetary"] + added["Monetary"]).cast("decimal(28,2)").alias("Monetary"),
        (row["TotalItems"] + added["TotalItems"]).alias("TotalItems"),
        F.least(row["FirstPurchase"], added["FirstPurchase"]).alias("FirstPurchase"),
        F.greatest(row["LastPurchase"], added["LastPurchase"]).alias("LastPurchase"),
        (row["Frequency"] + added["Frequency"]).alias("Frequency"),
        F.map_zip_with(row["Countries"], added["Countries"], lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).alias("Countries"))


def apply_new_files(spark: SparkSession, lines: DataFrame, state: str, buckets: int | None = None) -> list[str]:
    """Merge the files of ``lines`` that the stored table hasn't taken in yet; returns their paths.

    ``lines`` is read from files and holds raw extract lines with
    ``source_file`` and ``ingested_at``.  ``buckets`` counts for a new table;
    by default it follows from the number of customers.
    """
    checkpoint_root(spark)
    manifest = read_manifest(spark, state)
    present = [path for path, _, _ in input_files(lines)]
    new = sorted(set(present) - set(manifest.files))
    if not new:
        return []
    fresh = lines.where(F.col("_metadata.file_path").isin(new)) if manifest.files else lines
    landed = broadcast_checked(fresh.groupBy("source_file").agg(F.min("ingested_at").alias("landed")))
    keep = ["source_file", "landed"]
    clean = transactions.clean_transactions(coerce_types(resolve_columns(fresh.join(landed, "source_file"), passthrough=keep), passthrough=keep))
    clean = clean.select("CustomerID", "Invoice", "Country", "Quantity", "Revenue", "InvoiceDate", *keep).checkpoint()
    slots = manifest.slots
    if not slots:
        customers = clean.agg(F.approx_count_distinct("CustomerID")).first()[0]
        slots = [1] * (buckets or min(MOST_BUCKETS, max(FEWEST_BUCKETS, customers // CUSTOMERS_A_BUCKET)))
    bucket = F.pmod(F.xxhash64("CustomerID"), F.lit(len(slots))).cast("int").alias("bucket")
    old_pairs = _current(spark, state, "invoices", INVOICES_SCHEMA, manifest.slots)
    if manifest.files:  # customers of the new files may be in few buckets; read only those
        touched = [r[0] for r in clean.select(bucket).distinct().collect()]
        old_pairs = old_pairs.where(F.col("bucket").isin(touched))
    added, pairs = sums_per_file(clean, old_pairs)
    added, pairs = added.select("*", bucket).checkpoint(), pairs.select("*", bucket)
    touched = [r[0] for r in added.select("bucket").distinct().collect()]  # one row per bucket
    old = _current(spark, state, "customers", CUSTOMERS_SCHEMA, manifest.slots).where(F.col("bucket").isin(touched))
    fields = [f.name for f in T._parse_datatype_string(TOTALS)]
    nothing = F.struct(F.lit(0).cast("decimal(28,2)").alias("Monetary"), F.lit(0).cast("long").alias("TotalItems"),
                       F.lit(None).cast("timestamp_ntz").alias("FirstPurchase"), F.lit(None).cast("timestamp_ntz").alias("LastPurchase"),
                       F.lit(0).cast("long").alias("Frequency"), F.create_map().cast("map<string, long>").alias("Countries"))
    both = old.select("CustomerID", "bucket", F.struct(*fields).alias("row")).join(added, ["CustomerID", "bucket"], "full")
    none = F.array().cast(dict(added.dtypes)["files"])
    merged = both.select("CustomerID", "bucket", F.reduce(F.coalesce("files", none), F.coalesce("row", nothing), _take).alias("row"))
    _write_slots(merged.select("CustomerID", "row.*", "bucket"), f"{state}/customers", slots)
    _write_slots(old_pairs.drop("slot").unionByName(pairs), f"{state}/invoices", slots)
    turned = [1 - slot if b in touched else slot for b, slot in enumerate(slots)]
    done = Manifest(manifest.version + 1, sorted({*manifest.files, *new}), turned)
    write_small_json(spark, f"{state}/manifest-{done.version % 2}", dataclasses.asdict(done))
    return new


def read_rfm(spark: SparkSession, state: str) -> DataFrame:
    """The customer RFM table as of the last merge."""
    totals = _current(spark, state, "customers", CUSTOMERS_SCHEMA, read_manifest(spark, state).slots)
    snap = totals.agg((F.max("LastPurchase") + F.expr("INTERVAL 1 DAY")).alias("snapshot_ts"))
    main = F.array_min(F.transform(F.map_entries("Countries"), lambda e: F.struct((-e["value"]).alias("n"), e["key"].alias("Country"))))["Country"]
    rows = attach_scalars(totals, snap)
    return rows.select(
        "CustomerID",
        whole_days_between("LastPurchase", "snapshot_ts").alias("Recency"),
        "Frequency",
        "Monetary",
        "FirstPurchase",
        "LastPurchase",
        "TotalItems",
        F.coalesce(main, F.lit("Unknown")).alias("Country"),
        whole_days_between("FirstPurchase", "LastPurchase").alias("TenureDays"),
        round_half_even(F.try_divide(F.col("Monetary"), F.col("Frequency").cast("decimal(20,0)")), 2)
        .cast("double")
        .alias("AvgOrderValue"),
    )


def rfm_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every new extract file of ``invoice_lines`` and return the RFM table."""
    state = stream_folder(spark, data_dir, "rfm_upsert", "invoice_lines")
    apply_new_files(spark, read_table(spark, data_dir, "invoice_lines"), state)
    return read_rfm(spark, state)
