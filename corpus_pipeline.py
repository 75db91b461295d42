"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, and its result is written to shared
storage before the next one starts. A lost executor therefore repeats tasks of one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearscore.llm.exact_duplicates import exact_duplicates
from wearscore.llm.near_duplicates import near_duplicates
from wearscore.llm.quality_model import fit_quality, score_quality
from wearscore.llm.queries import SOURCE_WEIGHTS
from wearscore.llm.sequence_packing import pack_documents
from wearscore.llm.source_mix import mixed_documents
from wearscore.llm.tables import saved
from wearscore.llm.text_columns import lower_ascii


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from ``labels``, finds more likely good than bad."""
    model = fit_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model, score_col="_quality").filter("_quality >= 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts; rows that repeat a document go too.

    Rows are told apart by id and text, so an id that stands on two texts can lose one and keep the other.
    """
    same_text = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    copies = exact_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("_id"), "text_sha256")
    rest = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]) & (same_text == copies["text_sha256"]), "left_anti")
    return rest.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles.

    Rows that share an id stay if any of them does. Rows without an id stay.
    """
    copies = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight reads them, in the order in which it does."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
