"""Streaming and incremental jobs: restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopsight.operators import transactions
from shopsight.plans import transactions as tx
from shopsight.streaming import ingest, upsert


def _split_extract(spark, data_dir, folder, parts=3):
    """Write invoice_lines as several extract files, grouped by load file, as they would land."""
    lines = spark.read.parquet(f"{data_dir}/invoice_lines.parquet")
    files = [r[0] for r in lines.groupBy("source_file").agg(F.min("ingested_at").alias("t")).orderBy("t", "source_file").collect()]
    chunk = (len(files) + parts - 1) // parts
    paths = []
    for i in range(parts):
        names = files[i * chunk : (i + 1) * chunk]
        out = os.path.join(folder, f"part{i}")
        lines.filter(F.col("source_file").isin(*names)).coalesce(1).write.parquet(out)
        paths.append(out)
    return lines.schema, paths


def _land(src, dest, i):
    """Move one prepared extract file into the watched folder."""
    import glob
    import shutil

    for f in glob.glob(os.path.join(src, "*.parquet")):
        shutil.copy(f, os.path.join(dest, f"extract_{i}.parquet"))


def test_ingest_stream_restarts_without_loss_or_repeats(spark, sf0001, tmp_path):
    schema, parts = _split_extract(spark, sf0001, str(tmp_path / "prepared"))
    watched = tmp_path / "incoming"
    watched.mkdir()
    sink, cp = str(tmp_path / "clean"), str(tmp_path / "cp")
    _land(parts[0], watched, 0)
    ingest.start_clean_stream(ingest.extract_stream(spark, str(watched), schema), sink, cp).awaitTermination()
    first = ingest.read_clean_table(spark, sink).count()
    _land(parts[1], watched, 1)
    _land(parts[2], watched, 2)
    for _ in range(2):  # a second restart with nothing new must add nothing
        ingest.start_clean_stream(ingest.extract_stream(spark, str(watched), schema), sink, cp).awaitTermination()
    got = ingest.read_clean_table(spark, sink)
    want = tx.clean_lines(spark, sf0001, tables=("invoice_lines",))
    assert 0 < first < got.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_stream_counts_late_lines_once(spark, sf0001, tmp_path):
    schema, parts = _split_extract(spark, sf0001, str(tmp_path / "prepared"))
    watched = tmp_path / "incoming"
    watched.mkdir()
    state, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    for i, p in enumerate(parts):
        _land(p, watched, i)
        ingest.start_monthly_stream(ingest.extract_stream(spark, str(watched), schema), state, cp).awaitTermination()
    got = ingest.read_monthly_table(spark, state)
    want = transactions.monthly_revenue(tx.clean_lines(spark, sf0001, tables=("invoice_lines",)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _same(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _landing_folder(spark, data_dir, tmp_path):
    """Extract files prepared outside a data folder whose ``invoice_lines`` is still empty, and a function that reads it whole."""
    _, parts = _split_extract(spark, data_dir, str(tmp_path / "prepared"), parts=4)
    lines = tmp_path / "data" / "invoice_lines.parquet"
    lines.mkdir(parents=True)
    return parts, lines, lambda: transactions.customer_rfm(tx.clean_lines(spark, str(tmp_path / "data"), tables=("invoice_lines",)))


def test_rfm_query_takes_in_new_files_only(spark, sf0001, tmp_path):
    parts, lines, batch = _landing_folder(spark, sf0001, tmp_path)
    data = str(tmp_path / "data")
    for i in (2, 0):  # the later extract arrives first
        _land(parts[i], lines, i)
    assert _same(upsert.rfm_upsert_query(spark, data), batch())
    state = ingest.stream_folder(spark, data, "rfm_upsert", "invoice_lines")
    before = upsert.read_manifest(spark, state)
    _land(parts[1], lines, 1)
    assert _same(upsert.rfm_upsert_query(spark, data), batch())
    after = upsert.read_manifest(spark, ingest.stream_folder(spark, data, "rfm_upsert", "invoice_lines"))
    assert after.version == before.version + 1 and [f.split("/")[-1] for f in set(after.files) - set(before.files)] == ["extract_1.parquet"]
    assert upsert.apply_new_files(spark, spark.read.parquet(str(lines)), state) == []
    _land(parts[3], lines, 1)  # a known file is rewritten under its name
    assert _same(upsert.rfm_upsert_query(spark, data), batch())
    assert ingest.stream_folder(spark, data, "rfm_upsert", "invoice_lines") != state


def test_rfm_merge_rewrites_touched_buckets_only_and_survives_interruption(spark, sf0001, tmp_path, monkeypatch):
    parts, lines, batch = _landing_folder(spark, sf0001, tmp_path)
    state = str(tmp_path / "state")
    for i in (0, 1, 2):
        _land(parts[i], lines, i)
    upsert.apply_new_files(spark, spark.read.parquet(str(lines)), state, buckets=16)
    first = upsert.read_manifest(spark, state)
    one = spark.read.parquet(parts[3]).where("CustomerID is not null").limit(1)
    one.write.mode("append").parquet(str(lines))

    def interrupted(*_):
        raise RuntimeError("stopped before the manifest was written")

    with monkeypatch.context() as m:
        m.setattr(upsert, "write_small_json", interrupted)
        with pytest.raises(RuntimeError):
            upsert.apply_new_files(spark, spark.read.parquet(str(lines)), state)
    assert upsert.read_manifest(spark, state) == first
    assert len(upsert.apply_new_files(spark, spark.read.parquet(str(lines)), state)) == 1
    assert sum(a != b for a, b in zip(first.slots, upsert.read_manifest(spark, state).slots)) <= 1
    assert _same(upsert.read_rfm(spark, state), batch())


def test_streams_go_on_when_files_arrive(spark, sf0001, tmp_path):
    parts, lines, _ = _landing_folder(spark, sf0001, tmp_path)
    data = str(tmp_path / "data")
    _land(parts[0], lines, 0)
    first = ingest.stream_transaction_ingest_query(spark, data).count()
    folder = ingest.stream_folder(spark, data, "clean_transactions", "invoice_lines")
    _land(parts[1], lines, 1)
    got = ingest.stream_transaction_ingest_query(spark, data)
    assert ingest.stream_folder(spark, data, "clean_transactions", "invoice_lines") == folder and got.count() > first
    assert _same(got, tx.clean_lines(spark, data, tables=("invoice_lines",)))


def test_stream_queries_match_sql(spark, sf001):
    from tests.oracle import assert_same_rows

    assert assert_same_rows(ingest.stream_transaction_ingest_query(spark, sf001), sf001, tx.CURRENT_CLEAN_LINES_SQL)
    assert assert_same_rows(ingest.stream_monthly_revenue_query(spark, sf001), sf001, tx.CURRENT_MONTHLY_REVENUE_SQL)
    assert assert_same_rows(upsert.rfm_upsert_query(spark, sf001), sf001, tx.CURRENT_CUSTOMER_RFM_SQL)


def test_waiting_files_share_a_micro_batch(spark, sf0001, tmp_path):
    schema, parts = _split_extract(spark, sf0001, str(tmp_path / "prepared"))
    watched = tmp_path / "incoming"
    watched.mkdir()
    for i, p in enumerate(parts):
        _land(p, watched, i)
    query = ingest.start_monthly_stream(ingest.extract_stream(spark, str(watched), schema), str(tmp_path / "state"), str(tmp_path / "cp"))
    query.awaitTermination()
    assert {p["batchId"] for p in query.recentProgress if p["numInputRows"]} == {0}
