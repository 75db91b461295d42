"""Continuous scoring of upload messages with Structured Streaming.

Scoring keeps no state between messages: each micro-batch is scored with the
batch plan of :mod:`wearscore.plans.messages`, and its outputs are written
into partitions named by the batch id. The query checkpoint records which
offsets (or files) each batch covered; a batch that is re-run after a crash
overwrites its own partitions, so over stops and restarts every message is
delivered and scored exactly once, while a payload repeated at a later offset
is a new message and is scored again.

Outputs of one run, under ``out_dir``:

* ``results/``    one row per user document (msg_id, user_pos, userid, status, fas, timestamp)
* ``packed/``     one JSON result array per usable message (msg_id, result)
* ``quarantine/`` records that are not messages (msg_id, reason, value_length)
* ``finished/``   the batches whose outputs are all complete; readers see no others
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearscore.config import ModelConfig
from wearscore.plans.messages import RESULT_COLUMNS, latest_result_per_userid, pack_results, scored_users
from wearscore.streaming.state import finish_batch, read_finished, upsert_latest, write_batch

MESSAGE_COLUMNS = ["msg_id", "kafka_partition", "kafka_offset", "msg_ts", "value"]
RESULT_SCHEMA = "msg_id string, user_pos int, userid string, status string, fas double, timestamp string"
PACKED_SCHEMA = "msg_id string, result string"
QUARANTINE_SCHEMA = "msg_id string, reason string, value_length int"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def deliver_messages(stream: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Copy every upload record once into ``out_dir``, with its id and offsets.

    There is no watermark: records with out-of-order ``msg_ts`` are kept.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*MESSAGE_COLUMNS), out_dir, batch_id)

    return _start(stream, handle, checkpoint, available_now, processing_time)


def score_message_stream(stream: DataFrame, config: ModelConfig, out_dir: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         brokers: str | None = None, out_topic: str | None = None,
                         precision: str = "double") -> StreamingQuery:
    """Score each micro-batch of messages and write results, packed arrays and quarantine.

    With ``brokers`` and ``out_topic`` the packed result arrays are also
    published (see :func:`result_records`).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = scored_users(batch.select(*MESSAGE_COLUMNS), config, precision).persist()
        try:
            write_batch(scored.filter("user_pos is not null").select(*RESULT_COLUMNS), f"{out_dir}/results", batch_id)
            packed = pack_results(scored)
            write_batch(packed, f"{out_dir}/packed", batch_id)
            write_batch(scored.filter("reason is not null").select("msg_id", "reason", "value_length"), f"{out_dir}/quarantine", batch_id)
            if brokers and out_topic:
                result_records(packed, batch_id).write.format("kafka").option(
                    "kafka.bootstrap.servers", brokers
                ).option("topic", out_topic).option("includeHeaders", "true").save()
            finish_batch(batch.sparkSession, out_dir, batch_id)
        finally:
            scored.unpersist()

    return _start(stream, handle, checkpoint, available_now, processing_time)


def keep_latest_results(stream: DataFrame, config: ModelConfig, path: str, checkpoint: str, buckets: int,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the table at ``path`` current: for each userid, the result of its most recent message."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(*MESSAGE_COLUMNS)
        latest = latest_result_per_userid(scored_users(messages, config), messages)
        upsert_latest(latest, path, ["userid"], ["msg_ts", "kafka_offset", "kafka_partition", "user_pos"], buckets)

    return _start(stream, handle, checkpoint, available_now, processing_time)


def result_records(packed: DataFrame, batch_id: int) -> DataFrame:
    """Packed results as topic records: key msg_id, value the array, header ``batch`` its batch.

    A batch that is sent again after a failure repeats its keys under the same batch
    number, so a consumer can tell repeats from results of a message's later delivery.
    """
    header = F.struct(F.lit("batch").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value"))
    return packed.select(F.col("msg_id").alias("key"), F.col("result").alias("value"), F.array(header).alias("headers"))


def stream_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_finished(spark, out_dir, "results", RESULT_SCHEMA)


def stream_packed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_finished(spark, out_dir, "packed", PACKED_SCHEMA)


def stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_finished(spark, out_dir, "quarantine", QUARANTINE_SCHEMA)
