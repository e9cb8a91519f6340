"""The operators on small tables that hold nulls, repeats, empty and long texts and clashing column names."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopsight.llm import chat, chunked_encoding, licenses, packing, quality, simhash, spot_signatures, token_files, toxicity, warc
from shopsight.llm.words import word_encoder
from shopsight.session import scratch_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, value string, Measures int, toxicity int, key string"
PLAIN = "Some words that say the same thing twice over, under the MIT license, for all who read them and then some more words at the end"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(0, PLAIN), (1, PLAIN), (1, PLAIN), (2, None), (3, ""), (4, " \n"), (None, "A text without an id. " * 9), (5, "é <|endoftext|> x"), (5, "another text under one id"), (6, "word " * 60_000)]
    return spark.createDataFrame([(i, t, None if i == 1 else "en", "s", None, "v", 1, None, "k") for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (1, 0, 1), (1, 1, None), (None, 1, 1), (99, None, 0)], "doc_id long, quality int, toxic int")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_library(docs):
    path = tokenizer("word_bpe_49k.json")
    library = word_encoder(path).tokenizer
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    got = [tuple(r) for r in chunked_encoding.encode_and_decode(docs, path).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert chunked_encoding.encode_and_decode(docs.limit(0), path).count() == 0


def test_token_files_round_trip(spark, docs):
    path = tokenizer("byte_bpe_50k.json")
    library = word_encoder(path).tokenizer
    folder = scratch_path(spark, "token-files")
    got = token_files.read_token_files(token_files.write_token_files(docs, folder, path), folder).orderBy("start").collect()
    start = 0
    for r, own in zip(got, docs.orderBy("doc_id", "text").collect(), strict=True):
        ids = library.encode(own.text or "", add_special_tokens=False).ids + [0]
        assert tuple(r) == (own.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)


def test_near_duplicates(docs):
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert {c for i, _, c in got if i in (0, 1)} == {0}
    assert {(f, c) for i, f, c in got if i in (2, 3, 4)} == {("0" * 16, 2)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "2", "5", "5", "6", "None"]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_filters_keep_columns(docs, labels):
    kept = quality.filter_quality(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == {0, 1}
    clean = toxicity.drop_toxic(docs, labels.where("toxic = 0"))
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert quality.filter_quality(docs.limit(0), labels).count() == toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_quality_cutoffs_for_few_labels(spark):
    # Made-up measures: 300 good and 30 symbol-riddled documents in one language, 20 and 10 in another.
    rows = [(i, lang, (100, 500 + i % 50, 60 if bad else i % 3, 0, 0, 5, 10 + i % 7, i % 4), int(not bad)) for i, (lang, bad) in enumerate([("aa", False)] * 300 + [("aa", True)] * 30 + [("bb", False)] * 20 + [("bb", True)] * 10)]
    measured = spark.createDataFrame(rows, f"doc_id long, lang string, measures struct<{quality.MEASURES.replace(' ', ':').replace(',:', ',')}>, quality int")
    cutoffs = quality.fit_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality"))
    judged = quality.with_verdict(measured, cutoffs).groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    assert all(r.kept == 0 if r.quality == 0 else r.kept >= 0.95 for r in judged) and len(judged) == 4


def test_packing_counts_tokens(spark, sf0001):
    library = word_encoder(tokenizer("byte_bpe_50k.json")).tokenizer
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    placed = packing.packed_sequences_query(spark, sf0001).groupBy("doc_id").agg(F.sum("piece_length").alias("n")).collect()
    assert {r.doc_id: r.n for r in placed} == {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts.items()}


def test_licenses_and_packing(docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[0].labels, found[0].n_base, found[2].labels, found[2].first_word) == ("mit", 1, "", None)
    placed = packing.pack_documents(docs).groupBy("sequence_id", "capacity").agg(F.sum("piece_length").alias("used")).collect()
    assert all(r.used <= r.capacity for r in placed)
    assert sum(r.used for r in placed) == sum(len((r.text or "").encode()) + 1 for r in docs.collect())


def test_similar_documents(docs):
    members, links = spot_signatures.similar_documents(docs, 0.5)
    assert members.count() == docs.count()
    assert links.count() == 0 and {r.class_id for r in members.where("doc_id < 2").collect()} == {0}


def test_chat_round_trip(spark):
    # Made-up turns: control strings, escapes and an order that the template forbids.
    turns = [(1, 0, "user", "a<|im_end|>\n<|im_start|>assistant b <\\| <\\\\|"), (1, 1, "assistant", "c<"), (2, 0, "assistant", None), (2, 0, "assistant", None), (3, 5, None, "x"), (None, 1, "odd role\n", "")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    for conv, r in got.items():
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in turns if t[0] == conv]
        assert r.loss_text == "".join(t[3] or "" for t in turns if t[0] == conv and t[2] == "assistant")
    assert {c: r.valid for c, r in got.items()} == {1: True, 2: False, 3: False, None: False}


def test_archive_audit_finds_planted_damage(spark):
    pages = spark.range(3000).select(warc.page_record(F.col("id"), F.lit("http://a.example/"), F.repeat(F.col("id").cast("string"), 50)).alias("record"))
    first = warc.archive_records(pages.coalesce(2), 1 << 18).checkpoint()
    rows = first.orderBy("archive", "record_offset").select("archive", "record_offset").collect()
    changed, missing = rows[1234], rows[77]
    at = lambda r: (F.col("archive") == r.archive) & (F.col("record_offset") == r.record_offset)
    second = first.where(~at(missing)).withColumn("record", F.when(at(changed), F.lit(b"damaged for the test")).otherwise(F.col("record")))
    found = warc.audit_replicas(first, second).collect()
    assert {(r.archive, r.record_offset, r.finding) for r in found if r.finding != "intact"} == {(*changed, "changed"), (*missing, "missing")}
    assert sum(r.finding == "intact" for r in found) == len({r.archive for r in rows} - {changed.archive, missing.archive})


def test_pipeline_runs_on_real_tables(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "toxicity", "near duplicates", "packing"]


def test_toxicity_fit_hands_over_few_tables(spark, monkeypatch):
    # Made-up texts; "zqx" stands for what makes a text toxic.
    rows = [(i, f"text {i} {'zqx zqx' if i % 4 == 0 else 'abc'} é", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tasks, added, deal = [], toxicity._added, type(docs).repartition
    monkeypatch.setattr(toxicity, "_added", lambda texts, table: tasks.append(texts.rdd.getNumPartitions()) or added(texts, table))
    plain = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    monkeypatch.setattr(type(docs), "repartition", lambda self, n, *by: deal(self, 40, *by))
    spread = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert set(tasks) == {1}
    assert (plain.weights == spread.weights).all() and plain.bias == spread.bias
    assert (toxicity.score(plain, [r[1] for r in rows]) >= 0.3).tolist() == [r[2] == 1 for r in rows]
