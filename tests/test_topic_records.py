"""Topic records become message rows without regard to the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wearscore.streaming.sources import message_rows


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "Europe/Berlin"])
def test_message_time_is_utc_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made-up records; the second falls into the hour that Berlin's clocks repeat in autumn.
        rows = [(1_772_323_200_123_456, 0), (1_792_890_000_000_000, 1), (None, 2)]
        records = spark.createDataFrame(rows, "micros long, offset long").select(
            F.lit("uploads").alias("topic"), F.lit(3).alias("partition"), "offset",
            F.timestamp_micros("micros").alias("timestamp"), F.lit(b"[]").alias("value"))
        got = [(r["msg_id"], r["msg_ts"], r["value"]) for r in message_rows(records).orderBy("kafka_offset").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = dt.datetime(1970, 1, 1)
    assert got == [
        (f"uploads/3/{offset}", micros and epoch + dt.timedelta(microseconds=micros), "[]") for micros, offset in rows
    ]
