"""Streaming and incremental jobs equal the batch jobs, across stops and restarts.

Inputs are the shared test tables cut into several Parquet files, which a file
stream picks up one per micro-batch; a restart adds the remaining files and
continues from the same checkpoint.
"""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_frames_equal
from wearscore import jobs
from wearscore.config import load_config
from wearscore.plans.scoring import latest_scores
from wearscore.sources.tables import Tables
from wearscore.streaming import messages as stream_messages
from wearscore.streaming.sources import table_stream
from wearscore.streaming.state import read_batches, write_batch


def split_table(src: str, dest: str, parts: int, order: str) -> list[str]:
    """Write ``src`` sorted by ``order`` as ``parts`` files; return their paths."""
    table = pq.read_table(src).sort_by(order)
    size = math.ceil(table.num_rows / parts)
    Path(dest).mkdir(parents=True, exist_ok=True)
    paths = []
    for k in range(parts):
        path = f"{dest}/part-{k:03d}.parquet"
        pq.write_table(table.slice(k * size, size), path)
        paths.append(path)
    return paths


def stage(paths: list[str], dest: str) -> None:
    """Make the given files visible to the stream in ``dest``."""
    Path(dest).mkdir(parents=True, exist_ok=True)
    for p in paths:
        Path(p).rename(f"{dest}/{Path(p).name}")


def test_score_stream_survives_restart(spark, sf0001, scratch):
    parts = split_table(f"{sf0001}/feed_messages.parquet", f"{scratch}/cut", 3, "kafka_offset")
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    config = jobs._config(jobs._tables(spark, sf0001))
    stage(parts[:2], inbox)
    stream_messages.score_message_stream(
        table_stream(spark, inbox, "feed_messages", files_per_trigger=1), config, out, ckpt
    ).awaitTermination()
    stage(parts[2:], inbox)
    stream_messages.score_message_stream(
        table_stream(spark, inbox, "feed_messages", files_per_trigger=1), config, out, ckpt
    ).awaitTermination()
    got = stream_messages.stream_results(spark, out)
    want = jobs.score_messages(spark, sf0001)
    assert assert_frames_equal(got, want, ["msg_id", "user_pos"]) > 0
    packed = stream_messages.stream_packed(spark, out)
    usable = spark.read.parquet(f"{sf0001}/feed_messages.parquet").count() - stream_messages.stream_quarantine(
        spark, out
    ).count()
    assert packed.count() == packed.select("msg_id").distinct().count() == usable


def test_rerun_batch_replaces_its_own_output(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_batch(df, f"{scratch}/sink", 0)
    write_batch(df, f"{scratch}/sink", 1)
    write_batch(df.filter("k = 'a'"), f"{scratch}/sink", 1)
    assert sorted(tuple(r) for r in read_batches(spark, f"{scratch}/sink").collect()) == [
        ("a", 1), ("a", 1), ("b", 2)
    ]


def arrivals(tables: Tables) -> list[dict]:
    """Three batches of all four inputs, dealt so that days and accounts are split between them."""
    dealt = {"activity_readings": "reading_id", "heart_days": "heart_day_id", "sleep_logs": "log_id", "profiles": "profile_id"}
    return [{name: getattr(tables, name).filter(F.pmod(F.xxhash64(key), F.lit(3)) == k) for name, key in dealt.items()} for k in range(3)]


def test_latest_result_per_userid_is_most_recent(spark, sf0001):
    results = jobs.score_messages(spark, sf0001)
    messages = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    got = jobs.latest_result_per_userid(spark, sf0001)
    # Brute force: order every result of a userid by recency and keep the first.
    ranked = results.filter(F.col("userid").isNotNull()).join(
        messages.select("msg_id", "msg_ts", "kafka_offset", "kafka_partition"), "msg_id"
    ).withColumn(
        "r",
        F.row_number().over(
            Window.partitionBy("userid").orderBy(
                F.desc("msg_ts"), F.desc("kafka_offset"), F.desc("kafka_partition"), F.desc("user_pos")
            )
        ),
    )
    want = ranked.filter("r = 1").select(*got.columns)
    assert assert_frames_equal(got, want, ["userid"]) > 0


def test_merging_reads_a_batch_of_readings_twice(spark, sf0001, scratch):
    # Once for its accounts, once for the readings: each time the whole batch is read from its stream.
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    readings = Tables(spark, sf0001).activity_readings
    store = jobs.new_store(spark, sf0001, with_scores=True)
    store.merge(0, activity_readings=readings.mapInArrow(counted, readings.schema))
    assert rows_read.value == 2 * readings.count()
    assert store.scores().count() == readings.select("user_id").distinct().count()
