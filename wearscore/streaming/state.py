"""Where incremental jobs keep their progress, and idempotent batch writes.

State lives in the shared folder the session names in ``spark.checkpoint.dir``
(or the SparkContext checkpoint folder), never on a machine-local disk, so a
restarted job on any executor set finds it again.

Every micro-batch writes its output into partitions keyed by the batch id (or
by an account bucket) with dynamic partition overwrite: a batch that is run a
second time after a failure replaces exactly its own files, so a restart never
repeats or loses rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingStateFolder(RuntimeError):
    """No shared checkpoint folder is configured for the session."""


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingStateFolder(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`state_root` for one run of ``job``."""
    return f"{state_root(spark)}/wearscore-{job}-{uuid.uuid4().hex}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", folders: Sequence[str] = ()) -> None:
    """Write one micro-batch into ``path/batch_id=<id>``, replacing an earlier try.

    The values of ``folders`` become folders below that.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *folders)
        .format(fmt)
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Everything written by :func:`write_batch` under ``path``, without the batch id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, batch_id bigint")
    return reader.parquet(path).drop("batch_id")


def finish_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Record that every output of a batch under ``path`` is complete."""
    write_batch(spark.range(1).select(F.current_timestamp().alias("finished_at")), f"{path}/finished", batch_id)


def read_finished(spark: SparkSession, path: str, output: str, schema: str) -> DataFrame:
    """Rows of one output under ``path``, of finished batches only, so never half a batch."""
    finished = spark.read.schema("finished_at timestamp, batch_id bigint").parquet(f"{path}/finished").select("batch_id")
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{path}/{output}")
    return rows.join(finished, "batch_id", "left_semi").drop("batch_id")


def account_bucket(user_id: Column | str, buckets: int) -> Column:
    """Stable bucket of an account id in ``[0, buckets)``; NULL ids go to bucket 0."""
    col = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.coalesce(F.pmod(F.xxhash64(col), F.lit(buckets)), F.lit(0)).cast("int")


def upsert_latest(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], buckets: int) -> None:
    """Keep the row with the greatest ``order`` for each combination of ``keys`` in the table at ``path``.

    Batches may come in any order, or twice. Only the buckets with keys of the batch are
    read and written; the first key decides the bucket. A table keeps its number of buckets.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("bucket", account_bucket(keys[0], buckets)).persist()
    try:
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        both = rows
        if path_exists(spark, path):
            both = rows.unionByName(spark.read.schema(rows.schema).parquet(path).filter(F.col("bucket").isin(touched)))
        values = [*order, *(c for c in rows.columns if c not in (*keys, *order, "bucket"))]
        latest = both.groupBy("bucket", *keys).agg(F.max(F.struct(*values)).alias("latest"))
        overwrite_buckets(latest.select(*keys, "latest.*", "bucket"), path)
    finally:
        rows.unpersist()


def overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replace the ``bucket`` partitions present in ``df``; other buckets stay.

    Rows are first grouped by bucket, so each bucket is written as one file
    set by one task instead of one small file per task.
    """
    (
        df.repartition("bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; looks up one name and lists no files."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
