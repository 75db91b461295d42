"""Continuous intake of upload files from a folder.

The query's checkpoint records which files were done, so each is scored once over
stops and restarts. Outputs of one run, under ``out_dir``:

* ``files/``    one row per file: what became of it, its users and how many have a score
* ``results/``  one JSON result array per scored file, in ``file=<name>``
* ``finished/`` the batches whose outputs are all complete; readers see no others
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearscore.config import ModelConfig
from wearscore.plans.messages import results_by_file, scored_users
from wearscore.sources.message_files import FILE_SUFFIX, as_messages, empty_file_names, file_texts
from wearscore.streaming.state import finish_batch, read_finished, write_batch

FILES = "file string, outcome string, users bigint, ok_users bigint"
#: Spark's file scans skip empty files. All there are make one batch of their own, written again each time.
EMPTY_FILES_BATCH = -1


def file_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the JSON files of ``folder`` as they appear, each as one row with its whole content.

    Files must appear complete, as a rename makes them.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("pathGlobFilter", f"*{FILE_SUFFIX}").load(folder)


def file_outcomes(scored: DataFrame) -> DataFrame:
    """What became of each file: ``scored``, or the reason why it was refused."""
    refused = F.max("reason")
    # Only a file that isn't UTF-8 has no text at all.
    outcome = F.when(refused.isNull(), "scored").when(F.max("value_length").isNull(), "not_utf8").otherwise(refused)
    return scored.groupBy(F.col("msg_id").alias("file")).agg(
        outcome.alias("outcome"), F.count("user_pos").alias("users"), F.count_if(F.col("user_pos").isNotNull() & (F.col("status") == "ok")).alias("ok_users"))


def intake_files(stream: DataFrame, folder: str, config: ModelConfig, out_dir: str, checkpoint: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Score the files of ``folder``, read by :func:`file_stream`; those present now, or for good with ``processing_time``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored = scored_users(as_messages(file_texts(batch)), config).persist()
        try:
            write_batch(file_outcomes(scored), f"{out_dir}/files", batch_id)
            write_batch(results_by_file(scored), f"{out_dir}/results", batch_id, "text", ["file"])
        finally:
            scored.unpersist()
        empty = [(name.removesuffix(FILE_SUFFIX), "not_json", 0, 0) for name in empty_file_names(spark, folder)]
        if empty:
            write_batch(spark.createDataFrame(empty, FILES), f"{out_dir}/files", EMPTY_FILES_BATCH)
            finish_batch(spark, out_dir, EMPTY_FILES_BATCH)
        finish_batch(spark, out_dir, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def taken_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per file taken in so far: file, outcome, users and ok_users."""
    return read_finished(spark, out_dir, "files", FILES)
