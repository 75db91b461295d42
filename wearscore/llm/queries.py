"""The corpus operators applied to whole tables.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet`` and returns one row per document, page or query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearscore.llm.even_shards import shuffle_into_shards
from wearscore.llm.exact_duplicates import exact_duplicates
from wearscore.llm.filter_audit import audit_filters, document_verdicts
from wearscore.llm.language_model import fit_languages, identify_languages
from wearscore.llm.near_duplicates import near_duplicates
from wearscore.llm.nearest_vectors import nearest_vectors
from wearscore.llm.quality_model import fit_quality, fold, score_quality
from wearscore.llm.secret_scan import find_secrets
from wearscore.llm.sequence_packing import pack_documents
from wearscore.llm.source_divergence import source_divergence
from wearscore.llm.source_mix import mix_sources
from wearscore.llm.url_rules import judge_urls

#: Relative weights that the sources take in turn, in the order of their names.
SOURCE_WEIGHTS = [5, 2, 1]

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies: at least 85% of their three-word shingles in common."""
    return near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=85)


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts; the latest document of a group stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"), keep_largest=True)


def document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    parts = mix_sources(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return parts.groupBy("doc_id", "source", "size", "source_size", "target").agg(F.sum("words").alias("taken"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rule that fits its URL best."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learnt from labels outside the held-out quarter."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.filter(fold("doc_id", 4) != 2))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt outside the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.filter(fold("doc_id", 3) != 1))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random shard and place for each document, in 24 shards of equal counts."""
    placed = shuffle_into_shards(_table(spark, tables_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source's documents, in every order of application."""
    verdicts = document_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return audit_filters(verdicts, list("ABCDE"), ["good", "toxic"])


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words stand from its language's and from the other sources'."""
    return source_divergence(_table(spark, tables_dir, "documents"))
