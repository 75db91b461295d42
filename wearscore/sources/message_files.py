"""Upload messages kept as files: one whole JSON file per message.

Files are read with the ``binaryFile`` source, so each file becomes exactly
one row however it is laid out (line breaks, white space, an empty file),
and many files are spread over the tasks by the file scan itself. Nothing is
parsed here; non-JSON content is kept as it is and classified later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SUFFIX = ".json"


def file_message_id(path: F.Column) -> F.Column:
    """The file name without folder and suffix, with URI escapes undone."""
    name = F.regexp_extract(path, r"([^/]*)\.json$", 1)
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B"))


def empty_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the zero-length message files of ``folder``.

    Spark's file scans plan no split for an empty file, so these are found
    from the folder listing (only their names reach the driver).
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        # Each question is a call into the JVM, so most files are asked for their length only.
        if status.getLen() == 0 and status.isFile():
            name = status.getPath().getName()
            if name.endswith(FILE_SUFFIX):
                names.append(name)
    return names


def file_texts(files: DataFrame) -> DataFrame:
    """msg_id and text of whole files (path, content); the text is null where the bytes aren't UTF-8."""
    return files.select(
        file_message_id(F.col("path")).alias("msg_id"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("value"),
    )


def scan_message_files(spark: SparkSession, folder: str) -> DataFrame:
    """msg_id (file name without '.json') and value (whole content as UTF-8 text).

    An empty file gives the value '', one that isn't UTF-8 a null.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{FILE_SUFFIX}")
        .load(folder)
    )
    found = file_texts(files)
    empty = [(n[: -len(FILE_SUFFIX)], "") for n in empty_file_names(spark, folder)]
    if not empty:
        return found
    return found.unionByName(spark.createDataFrame(empty, "msg_id string, value string"))


def as_messages(files: DataFrame) -> DataFrame:
    """File rows in the message-table shape (no partition, offset or time)."""
    return files.select(
        "msg_id",
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("long").alias("kafka_offset"),
        F.lit(None).cast("timestamp_ntz").alias("msg_ts"),
        "value",
    )
