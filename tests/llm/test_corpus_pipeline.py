"""The stages in a row, and the queries over whole tables, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wearscore.llm import queries
from wearscore.llm.quality_model import BoostedTrees, statistics
from wearscore.llm.source_mix import mixed_documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(["the", "river", "runs", "slowly", "home", "and", "sleeps", "under", "stars"], k=words))


@pytest.fixture
def tables(spark, scratch) -> str:
    unique = [(i, prose(i, 120), "en", f"s{i % 3}", 1) for i in range(60)]
    junk = [(100 + i, "$$$ ### " * 40, "en", "s0", 1) for i in range(20)]
    near = prose(7, 120).split()
    near[60] = "sea"
    odd = [(200, prose(7, 120).upper(), "en", "s1", 1), (201, " ".join(near), "en", "s1", 1), (None, prose(900, 80), None, None, None),
           (None, prose(901, 80), "en", "s1", None), (3, prose(902, 90), "en", "s0", 1), (3, prose(8, 120), "en", "s0", 1)]
    spark.createDataFrame(unique + junk + odd, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_what_is_unique(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({(r["doc_id"], r["text"]) for r in docs.collect()})
    good, exact, near = kept
    assert not any(i is not None and 100 <= i < 120 for i, _ in good) and len(good) == 66
    # Of equal texts one stays, though its id stands on another text as well.
    assert good - exact in ({(200, prose(7, 120).upper()), (8, prose(8, 120))}, {(200, prose(7, 120).upper()), (3, prose(8, 120))})
    assert exact - near == {(201, next(t for i, t in exact if i == 201))}
    mixed = corpus_pipeline.mix(spark, docs, tables)
    assert {text for (text,) in mixed.select("text").distinct().collect()} <= {text for _, text in near}
    assert mixed.filter("doc_id is null").count() > 0


def test_whole_pipeline_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.filter("n != end or n > 2048").count() == 0 and packed.count() > 0


def test_mixed_documents_come_in_the_order_of_the_schedule(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i % 2 else "b") for i in range(400)], "doc_id long, text string, source string")
    order = [r["source"] for r in mixed_documents(docs, [3, 1], slots=4096).coalesce(1).collect()]
    share = order.count("a") / len(order)
    assert all(abs(order[at: at + 80].count("a") / 80 - share) < 0.15 for at in range(0, len(order) - 80, 80))


def test_a_score_depends_on_its_text_alone():
    texts = [None, "", "one", *(prose(i, 1 + i * 7) for i in range(30)), "a\n\nb", "tail. ", "x" * 5000]
    together = statistics(pa.array(texts, pa.string()))
    alone = [statistics(pa.array([t], pa.string()))[0] for t in texts]
    model = BoostedTrees(together, (together[:, 10] > 5).astype(float), trees=5)
    assert (together == alone).all() and model.predict(together).tolist() == [model.predict(a[None])[0] for a in alone]


def test_queries_describe_every_document(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    quality = queries.document_quality(spark, tables).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["held_out"]) for r in quality if r["doc_id"] is not None) == sorted(
        (False, d["doc_id"], zlib.crc32(str(d["doc_id"]).encode()) % 4 == 2) for d in docs if d["doc_id"] is not None)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in quality)
    mix = queries.document_source_mix(spark, tables).filter("doc_id is not null and doc_id != 3").collect()
    assert all(r["taken"] <= 3 * r["size"] for r in mix)
    secrets = queries.document_secrets(spark, tables).collect()
    assert {r["base_sha256"] for r in secrets} == {hashlib.sha256(b"").hexdigest()} and {r["spans"] for r in secrets} == {""}
