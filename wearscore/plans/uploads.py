"""Scores from the combined history of everything a person has uploaded.

The history has one row per userid and day: the complete day of the latest upload
that holds one. A userid that has no complete day yet has one row without a day.
The latest row is a ``max`` over a struct, so uploads may be merged in any order,
in any batches, and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearscore.config import ModelConfig
from wearscore.operators.windows import feature_windows, score_windows
from wearscore.plans.messages import KEYS, message_daily
from wearscore.streaming.state import upsert_latest

ARRIVAL = ["msg_ts", "kafka_offset", "kafka_partition", "user_pos"]


def _latest_rows(history: DataFrame) -> DataFrame:
    """The latest upload's row of each userid and day."""
    latest = history.groupBy("userid", "day").agg(F.max(F.struct(*ARRIVAL, "features")).alias("row"))
    return latest.select("userid", "day", "row.*")


def upload_history(messages: DataFrame, config: ModelConfig) -> DataFrame:
    """(userid, day, arrival, features) of the messages: complete days, and each userid once without a day."""
    # Only a document's row without a day names its userid.
    userid = F.max("userid").over(Window.partitionBy(*KEYS))
    daily = message_daily(messages, config.as_of_year).withColumn("userid", userid).filter("userid is not null")
    features = [F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in config.columns]
    complete = F.col("day").isNotNull() & F.col("in_calendar")
    for value in features:
        complete = complete & value.isNotNull()
    rows = daily.withColumn("complete", F.coalesce(complete, F.lit(False))).select(
        "msg_id", "user_pos", "userid", F.when(F.col("complete"), F.col("day")).alias("day"),
        F.when(F.col("complete"), F.array(*features)).alias("features"))
    return _latest_rows(rows.join(messages.select("msg_id", *ARRIVAL[:3]), "msg_id"))


def store_uploads(messages: DataFrame, config: ModelConfig, folder: str, buckets: int) -> None:
    """Merge ``messages`` into the history stored in ``folder``, rewriting only the parts with their userids."""
    upsert_latest(upload_history(messages, config), folder, ["userid", "day"], ARRIVAL, buckets)


def score_history(history: DataFrame, config: ModelConfig) -> DataFrame:
    """userid, status, n_days, first_day, latest_day and fas over each userid's last complete days."""
    days = history.filter("day is not null").select(
        "userid", "day", *(F.get("features", F.lit(i)).alias(c) for i, c in enumerate(config.columns)))
    windows = feature_windows(days, history.select("userid").distinct(), config, keys=["userid"])
    return score_windows(windows, config).select("userid", "status", "n_days", "first_day", "latest_day", "fas")
