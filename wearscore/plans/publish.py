"""Publishing the flat tables as upload messages, in the form the scoring job reads.

Plan:

* every reading, heart day and sleep log becomes JSON text by itself, and each account's
  records are joined in id order to stretches of at most a thousand;
* users are numbered in byte order of user_id without a single-partition
  window: the ids are range-partitioned and sorted, each partition numbers its
  own rows, and a prefix sum over the per-partition counts (one row per
  partition) gives every partition its offset;
* ten consecutive users form one message, a JSON array of their documents, put
  together once from the stretches and the text between them.

A document necessarily holds its user's whole history, so its size follows the
user's row count; messages are bounded at ten documents. Only their text is ever
held whole, never their records one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.operators.profiles import current_profiles
from wearscore.operators.readings import dedupe_readings
from wearscore.plans.scoring import all_users
from wearscore.series import SERIES_NAMES
from wearscore.sources.tables import Tables
from wearscore.streaming.state import new_state_dir

USERS_PER_MESSAGE = 10
RECORDS_PER_STRETCH = 1000
#: The keys of a document that hold records, in their order.
RECORD_KEYS = (*SERIES_NAMES, "heartrate", "sleep")
_KEEP_NULLS = {"ignoreNullFields": "false"}


def _as_records(rows: DataFrame, place: Column, id_col: str, value: Column) -> DataFrame:
    """user_id, place (of the record's key in the document), id and text of each row's record."""
    return rows.select("user_id", place.cast("int").alias("place"), F.col(id_col).alias("id"), F.to_json(value, _KEEP_NULLS).alias("text"))


def series_records(tables: Tables) -> DataFrame:
    """One record per reading of the seven series."""
    readings = dedupe_readings(tables.activity_readings.filter(F.col("metric").isin(list(SERIES_NAMES))))
    fields = F.map_filter("value_fields", lambda k, _: k != "dateTime")
    record = F.when(
        F.col("value_fields").isNotNull(),
        F.map_concat(F.create_map(F.lit("dateTime"), F.col("date_time")), fields),
    ).otherwise(F.create_map(F.lit("dateTime"), F.col("date_time"), F.lit("value"), F.col("value")))
    place = F.array_position(F.array(*map(F.lit, RECORD_KEYS)), F.col("metric")) - 1
    return _as_records(readings, place, "reading_id", record)


def heart_records(tables: Tables) -> DataFrame:
    """One day object per heart_days row."""
    resting = F.when(
        F.col("resting_present"),
        F.create_map(F.lit("restingHeartRate"), F.col("resting_heart_rate")),
    ).otherwise(F.create_map().cast("map<string,double>"))
    obj = F.struct(
        F.array(F.struct(F.col("summary_date").alias("dateTime"), resting.alias("value"))).alias("activities-heart"),
        F.struct(F.col("samples").alias("dataset")).alias("activities-heart-intraday"),
    )
    return _as_records(tables.heart_days, F.lit(RECORD_KEYS.index("heartrate")), "heart_day_id", obj)


def sleep_records(tables: Tables) -> DataFrame:
    """One log per sleep_logs row."""
    levels = F.try_parse_json(F.to_json("levels", _KEEP_NULLS))
    log = F.struct(
        F.col("date_of_sleep").alias("dateOfSleep"),
        F.col("is_main_sleep").alias("isMainSleep"),
        F.col("minutes_asleep").alias("minutesAsleep"),
        F.col("efficiency").alias("efficiency"),
        levels.alias("levels"),
    )
    return _as_records(tables.sleep_logs, F.lit(RECORD_KEYS.index("sleep")), "log_id", log)


def record_stretches(records: DataFrame, size: int = RECORDS_PER_STRETCH) -> DataFrame:
    """Text of up to ``size`` consecutive records of one user and key, numbered by ``stretch`` in id order."""
    in_order = Window.partitionBy("user_id", "place").orderBy("id")
    numbered = records.withColumn("n", F.row_number().over(in_order) - 1)
    stretches = numbered.groupBy("user_id", "place", F.floor(F.col("n") / size).cast("int").alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("n", "text"))).alias("found"))
    text = F.array_join(F.transform("found", lambda r: r["text"]), ",")
    return stretches.select("user_id", "place", "stretch", F.when(F.col("stretch") > 0, F.concat(F.lit(","), text)).otherwise(text).alias("text"))


def document_frames(tables: Tables, users: DataFrame) -> DataFrame:
    """The text of each user's document around its records; each piece comes before the stretches of its place."""
    profile = current_profiles(tables.profiles).select(
        "user_id",
        F.struct(
            F.col("date_of_birth").alias("dateOfBirth"),
            F.try_parse_json("gender_json").alias("gender"),
            F.col("weight").alias("weight"),
            F.col("height").alias("height"),
        ).alias("user"),
    )
    userid = F.col("user_id").alias("userid")
    known = F.when(F.col("user").isNotNull(), F.to_json(F.struct(userid, "user"), _KEEP_NULLS)).otherwise(F.to_json(F.struct(userid), _KEEP_NULLS))
    start = F.concat(F.substring(known, F.lit(1), F.length(known) - 1), F.lit(f',"{RECORD_KEYS[0]}":['))
    pieces = F.array(start, *(F.lit(f'],"{key}":[') for key in RECORD_KEYS[1:]), F.lit("]}"))
    return users.join(profile, "user_id", "left").select(
        "user_id", F.posexplode(pieces).alias("place", "text")).select("user_id", "place", F.lit(-1).alias("stretch"), "text")


def number_in_order(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Adds ``idx``, the 0-based rank of ``key`` in byte order (keys are distinct).

    Range partitioning sorts across tasks; only one count per partition is
    brought together for the prefix sum.
    """
    path = new_state_dir(df.sparkSession, "numbering")
    df.repartitionByRange(partitions, key).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)  # row numbers and counts come from the same partitions
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long").alias("idx")
    )


def publish_messages(tables: Tables, users_per_message: int = USERS_PER_MESSAGE) -> DataFrame:
    """msg_id (0-based group number) and value, a JSON array of the group's documents."""
    partitions = int(tables.spark.conf.get("spark.sql.shuffle.partitions", "200"))
    numbered = number_in_order(all_users(tables), "user_id", partitions)
    records = series_records(tables).unionByName(heart_records(tables)).unionByName(sleep_records(tables))
    pieces = document_frames(tables, numbered.select("user_id")).unionByName(record_stretches(records))
    opens = (F.col("place") == 0) & (F.col("stretch") == -1) & (F.col("idx") % users_per_message > 0)
    text = F.when(opens, F.concat(F.lit(", "), F.col("text"))).otherwise(F.col("text"))
    grouped = pieces.join(numbered, "user_id").groupBy(F.floor(F.col("idx") / users_per_message).cast("long").alias("msg_id")).agg(
        F.sort_array(F.collect_list(F.struct("idx", "place", "stretch", text.alias("text")))).alias("pieces"))
    value = F.concat(F.lit("["), F.array_join(F.transform("pieces", lambda p: p["text"]), ""), F.lit("]"))
    return grouped.select("msg_id", value.alias("value"))


def write_messages(messages: DataFrame, folder: str | None = None, *,
                   brokers: str | None = None, topic: str | None = None) -> None:
    """Write one record per message, unkeyed: JSON lines to a folder, or to a topic."""
    if brokers:
        if not topic:
            raise ValueError("a topic is needed with a broker address")
        messages.select(F.col("value")).write.format("kafka").option(
            "kafka.bootstrap.servers", brokers
        ).option("topic", topic).save()
        return
    if not folder:
        raise ValueError("give either a folder or a broker address and topic")
    messages.select("msg_id", "value").write.mode("overwrite").json(folder)
