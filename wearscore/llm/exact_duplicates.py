"""Exact duplicates by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearscore.llm.text_columns import lower_ascii


def content_hash(sha256: Column) -> Column:
    """The first 128 bits of a SHA-256 digest."""
    return F.substring(sha256, 1, 32)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    keep_largest: bool = False, hash_of: Callable[[Column], Column] = content_hash, salts: int = 32,
) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z, and choose the one that stays.

    Returns one row per row of ``docs``: ``id_col``, ``keep_id`` (the smallest id of
    the group, or the largest), ``group_size``, ``kept`` and ``text_sha256`` (of the
    lower-cased text). A null text counts as empty. Rows that repeat an id and its
    text count towards the size and share one decision. A group without any id
    has a null ``keep_id`` and is kept. An empty table gives an empty result.

    Texts are grouped by hash and bytes, which collapses copies before anything is
    shuffled; no other step moves texts. Only groups with copies are then looked up, by
    the whole SHA-256 digest and one of ``salts`` keys, so that the members of one huge
    group are spread over many tasks. Should two texts ever share that digest, the job fails.
    """
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    kept_id = F.max("id") if keep_largest else F.min("id")
    groups = rows.withColumn("hash", hash_of(F.col("text_sha256"))).groupBy("hash", "text").agg(
        F.any_value("text_sha256").alias("text_sha256"), kept_id.alias("keep_id"), F.count("*").alias("group_size"))
    copies = groups.filter("group_size > 1").groupBy("text_sha256").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    unlike = F.raise_error(F.concat(F.lit("different texts share the SHA-256 digest "), "text_sha256")).cast("long")
    copies = copies.withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(unlike)).drop("texts")
    dealt = copies.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    found = rows.drop("text").withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int")).join(dealt, ["text_sha256", "salt"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
