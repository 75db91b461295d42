"""Streaming sources: upload messages from a topic or files, readings from files.

Both return streaming DataFrames with the flat-table schemas, so every batch
plan of the library runs unchanged on a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearscore.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str,
                 file_glob: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they appear in ``folder``.

    ``file_glob`` selects the table's files when the folder holds other tables
    too; ``files_per_trigger`` bounds the work of one micro-batch. New files are
    picked up in modification order, and the checkpoint records which files
    were done, so a restart continues with the rest.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def topic_messages(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """Upload records from a Kafka topic, from the earliest offset, as message rows.

    Offsets are tracked by the query checkpoint, not committed to the broker, so
    a restart continues after the last processed offset.
    """
    return message_rows(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
        .load()
    )


def message_rows(records: DataFrame) -> DataFrame:
    """Topic records as message rows.

    ``msg_id`` is ``topic/partition/offset``, unique for every record, repeated
    payloads included. ``msg_ts`` is the record's time in UTC, whatever the
    session's time zone.
    """
    since_epoch = F.make_dt_interval(secs=(F.unix_micros("timestamp") / F.lit(1_000_000).cast("decimal(18,0)")).cast("decimal(18,6)"))
    return records.select(
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def message_stream(spark: SparkSession, folder: str | None = None, *,
                   file_glob: str | None = None,
                   files_per_trigger: int | None = None,
                   brokers: str | None = None, topic: str | None = None) -> DataFrame:
    """Upload messages from a topic (``brokers`` and ``topic``) or a table folder."""
    if brokers:
        if not topic:
            raise ValueError("a topic is needed with a broker address")
        return topic_messages(spark, brokers, topic)
    if not folder:
        raise ValueError("give either a table folder or a broker address and topic")
    return table_stream(spark, folder, "feed_messages", file_glob, files_per_trigger)
