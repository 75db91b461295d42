"""Cleaning of raw activity readings: repeated deliveries, unreadable rows, typing.

Repeated deliveries copy a whole row, reading id included, so removing them is a
``dropDuplicates`` on ``reading_id``. That shuffle is keyed by the reading id and
not by the account, so a hot account that sends a third of all rows still spreads
evenly over the tasks. Parsing happens before the shuffle, so only compact typed
columns cross the network, and bad rows are filtered out before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearscore.functions.parsing import is_number_text, parse_number, parse_reading_time
from wearscore.series import SERIES_NAMES


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct ``reading_id``; copies are identical, so any copy is kept."""
    return readings.dropDuplicates(["reading_id"])


def _bad_map_value(fields: Column) -> Column:
    return F.exists(
        F.map_values(fields), lambda v: v.isNotNull() & ~is_number_text(v)
    )


def reading_problem(readings: DataFrame, ts: Column | None = None, number: Column | None = None) -> Column:
    """'bad_time', 'bad_value' or NULL for a raw reading row.

    A non-null time that is not an accepted form is ``bad_time``. Otherwise a
    non-null value (or value-field entry) that is neither a decimal number nor
    'NaN' is ``bad_value``. Null times are not a problem of their own; such rows
    simply carry no day. ``ts`` and ``number`` are the parsed time and value, where
    there are such already.
    """
    ts = parse_reading_time("date_time") if ts is None else ts
    unread = F.col("value").isNotNull() if number is None else F.col("value").isNotNull() & number.isNull()
    bad_value = (unread & ~is_number_text("value")) | (
        F.col("value_fields").isNotNull() & _bad_map_value(F.col("value_fields"))
    )
    return (
        F.when(F.col("date_time").isNotNull() & ts.isNull(), F.lit("bad_time"))
        .when(F.col("date_time").isNotNull() & bad_value, F.lit("bad_value"))
    )


def quarantine_bad_readings(readings: DataFrame) -> DataFrame:
    """Readings of the seven scored series whose time or number cannot be read.

    Columns: reading_id, user_id, metric, reason.
    """
    flagged = readings.filter(F.col("metric").isin(list(SERIES_NAMES))).select(
        "reading_id", "user_id", "metric", reading_problem(readings).alias("reason")
    )
    return dedupe_readings(flagged.filter(F.col("reason").isNotNull()))


def cast_readings(readings: DataFrame) -> DataFrame:
    """Typed readings: one row per distinct readable reading.

    Columns: reading_id, user_id, metric, ts (local time), day, value. ``value``
    is NULL for missing values, 'NaN' and multi-value rows. Rows with no time or
    an unreadable time or number are left out.
    """
    ts = parse_reading_time("date_time")
    typed = readings.filter(
        F.col("date_time").isNotNull() & reading_problem(readings).isNull()
    ).select(
        "reading_id",
        "user_id",
        "metric",
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        F.when(F.col("value_fields").isNull(), parse_number("value")).alias("value"),
    )
    return dedupe_readings(typed)


def series_name(metric: Column) -> Column:
    """Daily-table series name of an upload metric key; NULL for other series."""
    mapping = F.create_map(*[F.lit(x) for kv in SERIES_NAMES.items() for x in kv])
    return F.element_at(mapping, metric)


def sorted_readings(readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Readings in the long form, and with a ``reason`` instead of a day those that cannot be read.

    Like :func:`cast_readings` and :func:`quarantine_bad_readings` in one pass, but repeated
    deliveries stay, and so do readings of other series, without a ``series``, and those without a time.
    Columns: user_id, series, day, ts, seq, value, metric, reason, timed, then those in ``carry``.
    ``timed`` tells whether there is a time, readable or not; unlike ``day``, filters on it parse nothing.
    """
    ts, number = F.col("ts"), F.col("number")
    parsed = readings.withColumns({"ts": parse_reading_time("date_time"), "number": parse_number("value")})
    rows = parsed.withColumn("reason", reading_problem(parsed, ts, number))
    good = F.col("reason").isNull()
    return rows.select(
        "user_id",
        series_name(F.col("metric")).alias("series"),
        F.when(good, F.to_date(ts)).alias("day"),
        F.when(good, ts).alias("ts"),
        F.col("reading_id").alias("seq"),
        F.when(good & F.col("value_fields").isNull(), number).alias("value"),
        "metric",
        "reason",
        F.col("date_time").isNotNull().alias("timed"),
        *carry,
    )


def expand_value_fields(readings: DataFrame) -> DataFrame:
    """Multi-value readings as one named series per 'value*' key.

    ``series`` is the metric's daily name plus '_' plus the text after the key's
    last '.', e.g. ``distance_tracker``. Unreadable numbers give no row.
    Columns: reading_id, user_id, series, ts, value.
    """
    ts = parse_reading_time("date_time")
    entries = (
        readings.filter(
            F.col("value_fields").isNotNull()
            & F.col("metric").isin(list(SERIES_NAMES))
        )
        .select(
            "reading_id",
            "user_id",
            series_name(F.col("metric")).alias("base"),
            ts.alias("ts"),
            F.explode(
                F.map_filter("value_fields", lambda k, v: k.startswith("value"))
            ).alias("key", "text"),
        )
        .filter(
            F.col("ts").isNotNull()
            & (F.col("text").isNull() | is_number_text("text"))
        )
        .select(
            "reading_id",
            "user_id",
            F.concat_ws("_", "base", F.substring_index("key", ".", -1)).alias("series"),
            "ts",
            parse_number("text").alias("value"),
        )
    )
    return entries.dropDuplicates(["reading_id", "series"])
