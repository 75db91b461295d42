"""Scoring jobs over upload messages.

One plan per job, from the message table to one result per user document:

    parse (once) -> split -> validate + document parts -> explode events
      -> groupBy(msg_id, user_pos, day)            [shuffle 1: the daily table]
      -> rank complete days per document           [shuffle 2: by document]
      -> window record, gate and score             [same partitioning]

Invalid documents and documents without complete days travel through the same
single branch as a row with a NULL day, so every array element yields exactly
one result without a second pass over the messages. Documents never merge:
equal userids, repeated elements and repeated payloads are scored on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearscore.config import ModelConfig
from wearscore.operators.payload import (
    KEYS,
    MESSAGE_FIELDS,
    PROFILE_COLUMNS,
    QUALITY_COUNTS,
    daily_from_events,
    message_events,
    message_users,
)
from wearscore.operators.windows import gate_status, model_score
from wearscore.functions.scoring import scale
from wearscore.series import daily_feature_columns

RESULT_COLUMNS = ["msg_id", "user_pos", "userid", "status", "fas", "timestamp"]


def message_daily(messages: DataFrame, as_of_year: int, fill_gaps: bool = True) -> DataFrame:
    """Daily rows of every document plus one NULL-day row per document.

    Messages without documents have a NULL-day row too, with a NULL position. Without
    ``fill_gaps``, calendar days that hold no data are left out.
    """
    return daily_from_events(message_events(message_users(messages), as_of_year, fill_gaps))


def message_daily_features(messages: DataFrame, as_of_year: int) -> DataFrame:
    """The daily feature table of each valid document, keyed by msg_id, user_pos, day."""
    daily = message_daily(messages, as_of_year)
    return daily.filter(F.col("day").isNotNull() & F.col("in_calendar")).select(
        *KEYS, "day", *daily_feature_columns()
    )


def scored_users(messages: DataFrame, config: ModelConfig, precision: str = "double") -> DataFrame:
    """Every document's result, and one row without position per message that has none.

    The messages are parsed once; ``reason`` tells why a message cannot be used.
    """
    # A day without data can only be complete if the model needs nothing but the profile.
    fill_gaps = set(config.columns) <= set(PROFILE_COLUMNS)
    return score_documents(message_daily(messages, config.as_of_year, fill_gaps), config, precision)


def score_documents(daily: DataFrame, config: ModelConfig, precision: str = "double") -> DataFrame:
    """One result per document from its daily rows and NULL-day row."""
    cols = [F.col(c).cast("double") for c in config.columns]
    complete = F.col("day").isNotNull() & F.coalesce(F.col("in_calendar"), F.lit(False))
    for c in cols:
        complete = complete & c.isNotNull() & ~F.isnan(c)
    ranked = daily.select(
        *KEYS, "day", "userid", "userid_json", *MESSAGE_FIELDS, *QUALITY_COUNTS, "status", complete.alias("complete"), F.array(*cols).alias("features")
    ).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*KEYS).orderBy(F.col("complete").desc(), F.col("day").desc())
        ),
    )
    in_window = F.col("complete") & (F.col("rank") <= config.window_size)
    scaled = scale(F.col("features"), config.center, config.scale)
    per_doc = ranked.groupBy(*KEYS).agg(
        F.max("userid").alias("userid"),
        F.max("userid_json").alias("userid_json"),
        *[F.max(c).alias(c) for c in (*MESSAGE_FIELDS, *QUALITY_COUNTS)],
        F.max("status").alias("checked"),
        F.count(F.when(in_window, 1)).cast("int").alias("n_days"),
        F.min(F.when(in_window, F.col("day"))).alias("first_day"),
        F.max(F.when(in_window, F.col("day"))).alias("latest_day"),
        F.sort_array(F.collect_list(F.when(in_window, F.struct("day", scaled.alias("scaled"))))).alias("_days"),
    )
    gate = gate_status(F.col("n_days"), F.col("first_day"), F.col("latest_day"),
                       config.window_size, config.max_data_staleness)
    status = F.when(F.col("checked") != "valid", F.col("checked")).otherwise(gate)
    vector = F.flatten(F.transform("_days", lambda d: d["scaled"]))
    out = per_doc.withColumn("status", status)
    ok = F.col("status") == "ok"
    return out.select(
        *KEYS,
        "userid",
        "status",
        F.when(ok, model_score(vector, config, precision)).alias("fas"),
        F.when(ok, F.date_format("latest_day", "yyyy-MM-dd 00:00:00")).alias("timestamp"),
        "n_days",
        "first_day",
        "latest_day",
        "userid_json",
        *MESSAGE_FIELDS,
        *QUALITY_COUNTS,
    )


def score_messages(messages: DataFrame, config: ModelConfig, precision: str = "double") -> DataFrame:
    """msg_id, user_pos, userid, status, fas, timestamp for every array element."""
    return scored_users(messages, config, precision).filter("user_pos is not null").select(*RESULT_COLUMNS)


def quality_report(messages: DataFrame, config: ModelConfig) -> DataFrame:
    """(msg_id, user_pos, issue, n) for each warning scoring raises, plus bad messages.

    Issues: the status when not ok (n = 1), resting_imputed, repeated_main_sleep,
    repeated_heart_day and empty_series (counts within the document). Only ids,
    positions, codes and counts appear.
    """
    bad = F.col("reason").isNotNull()
    is_user = F.col("user_pos").isNotNull()
    issues = F.array(
        F.struct(F.lit("bad_message").alias("issue"), F.when(bad, 1).alias("n")),
        F.struct(F.col("status").alias("issue"), F.when(is_user & (F.col("status") != "ok"), 1).alias("n")),
        *[
            F.struct(F.lit(c[2:]).alias("issue"), F.when(is_user, F.col(c)).alias("n"))
            for c in QUALITY_COUNTS
        ],
    )
    return scored_users(messages, config).select("msg_id", F.coalesce("user_pos", F.lit(-1)).alias("user_pos"), F.explode(issues).alias("i")).select(
        *KEYS, "i.issue", F.col("i.n").cast("long").alias("n")
    ).filter(F.col("n") >= 1)


def format_fas(fas) -> "F.Column":
    """Plain decimal text of a score ('nan' when missing), never scientific notation."""
    text = fas.cast("string")
    # Move the decimal point within the digits, so that none of them is lost.
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0?$|\.", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    plain = F.concat(sign, F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)).otherwise(
        F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))))
    return F.when(fas.isNull() | F.isnan(fas), F.lit("nan")).when(text.contains("E"), plain).otherwise(text)


def pack_results(scored: DataFrame) -> DataFrame:
    """One JSON result array per usable message, elements in input order.

    ``scored`` comes from :func:`scored_users`. Each element is {userid, fas, timestamp}:
    userid echoed as in the input (null when absent), fas as plain decimal text and
    timestamp as 'YYYY-MM-DD 00:00:00', both 'nan' when the user is rejected. Empty
    messages give '[]'; messages that are not arrays give no record.
    """
    element = F.struct(
        F.col("user_pos"),
        F.coalesce(F.col("userid_json"), F.lit("null")).alias("u"),
        format_fas(F.col("fas")).alias("f"),
        F.coalesce(F.col("timestamp"), F.lit("nan")).alias("t"),
    )
    elements = F.collect_list(F.when(F.col("user_pos").isNotNull(), element))
    packed = scored.filter("reason is null").groupBy("msg_id").agg(F.sort_array(elements).alias("els"))

    def element_json(x):
        # userid is spliced in as its own JSON text; to_json quotes fas and timestamp.
        rest = F.to_json(F.struct(x["f"].alias("fas"), x["t"].alias("timestamp")))
        return F.concat(F.lit('{"userid": '), x["u"], F.lit(", "), F.substring(rest, 2, 1 << 30))

    as_json = F.concat(F.lit("["), F.array_join(F.transform("els", element_json), ", "), F.lit("]"))
    return packed.select("msg_id", as_json.alias("result"))


def results_by_file(scored: DataFrame) -> DataFrame:
    """The packed results of upload files (file, result), dealt over many tasks to be written one file each.

    Their number makes the work, not their size, so the number of tasks is given: by size, one task would write them all.
    """
    tasks = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pack_results(scored).withColumnRenamed("msg_id", "file").repartition(tasks)


def latest_result_per_userid(results: DataFrame, messages: DataFrame) -> DataFrame:
    """The result of each non-null userid's most recent message, whatever its status.

    Recency is msg_ts, then kafka_offset, then kafka_partition, then the larger
    position within one message. ``max`` over that struct combines map-side,
    so a userid that appears in a third of all messages is still one small
    partial row per task.
    """
    meta = messages.select("msg_id", "msg_ts", "kafka_offset", "kafka_partition")
    ranked = results.filter(F.col("userid").isNotNull()).join(meta, "msg_id", "left")
    latest = ranked.groupBy("userid").agg(
        F.max(
            F.struct("msg_ts", "kafka_offset", "kafka_partition", "user_pos", "msg_id", "status", "fas", "timestamp")
        ).alias("r")
    )
    return latest.select(
        "userid", "r.msg_id", "r.user_pos", "r.status", "r.fas", "r.timestamp",
        F.col("r.msg_ts").alias("msg_ts"), F.col("r.kafka_offset").alias("kafka_offset"),
        F.col("r.kafka_partition").alias("kafka_partition"),
    )


def score_message_files(files: DataFrame, config: ModelConfig, precision: str = "double") -> DataFrame:
    """file, user_pos, userid, status, fas, timestamp for every array element of every file.

    ``files`` holds (msg_id, value) with the file name as msg_id; files that
    are not messages give no rows (see :func:`quarantine_message_files`).
    """
    from wearscore.sources.message_files import as_messages

    return score_messages(as_messages(files), config, precision).withColumnRenamed("msg_id", "file")


def quarantine_message_files(files: DataFrame) -> DataFrame:
    """Files whose content is not a message: file, reason (``not_utf8`` for one that has no text), value_length."""
    from wearscore.operators.payload import quarantine_bad_messages
    from wearscore.sources.message_files import as_messages

    reason = F.when(F.col("value_length").isNull(), "not_utf8").otherwise(F.col("reason"))
    return quarantine_bad_messages(as_messages(files)).withColumn("reason", reason).withColumnRenamed("msg_id", "file")


def write_results_per_file(files: DataFrame, config: ModelConfig, folder: str) -> None:
    """Write the JSON result array of each upload file to ``file=<name>`` in the new folder ``folder``.

    A file holding ``[]`` gets ``[]``; files that are not messages get no result
    (see :func:`quarantine_message_files`). An existing folder is refused.
    """
    from wearscore.sources.message_files import as_messages

    results_by_file(scored_users(as_messages(files), config)).write.partitionBy("file").text(folder)
