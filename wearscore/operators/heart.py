"""Heart-rate day objects: intraday samples and daily summaries.

A day object carries its samples as an array, so the per-object min, max and
mean are higher-order array expressions evaluated in place: no explode and no
shuffle. Only the choice of one object per date (the lowest id) groups rows,
and those rows are already one per object.

Operators take *heart objects*: ``keys``, ``seq`` (object id or position),
``day``, ``resting_heart_rate``, ``resting_present`` and ``samples``
(``array<struct<time string, value double>>``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearscore.functions.parsing import nan_to_null, parse_iso_date


def heart_objects(heart_days: DataFrame) -> DataFrame:
    """Heart-day table rows as heart objects keyed by ``user_id``, ``seq`` = id."""
    return heart_days.select(
        "user_id",
        F.col("heart_day_id").alias("seq"),
        parse_iso_date("summary_date").alias("day"),
        "resting_heart_rate",
        "resting_present",
        "samples",
    )


def drop_empty_heart_days(heart_days: DataFrame) -> DataFrame:
    """Day objects with at least one sample, whatever their resting rate."""
    return heart_days.filter(F.size("samples") > 0).select(
        "heart_day_id",
        "user_id",
        "summary_date",
        "resting_heart_rate",
        "resting_present",
        F.size("samples").alias("n_samples"),
    )


def unnest_heart_rate(heart_days: DataFrame) -> DataFrame:
    """One row per sample, dated by the object's summary date.

    Objects without a readable date or without samples give no rows.
    """
    return (
        heart_days.select(
            "heart_day_id",
            "user_id",
            parse_iso_date("summary_date").alias("day"),
            "samples",
        )
        .filter(F.col("day").isNotNull() & (F.size("samples") > 0))
        .select(
            "heart_day_id", "user_id", "day", F.posexplode("samples").alias("pos", "s")
        )
        .select(
            "heart_day_id",
            "user_id",
            "day",
            F.col("pos").cast("int").alias("pos"),
            F.col("s.time").alias("time"),
            F.col("s.value").alias("bpm"),
        )
    )


def summarise_heart_objects(objects: DataFrame) -> DataFrame:
    """Per-object sample min, max and mean over non-null values; keeps other columns."""
    values = F.filter(
        F.transform("samples", lambda s: nan_to_null(s["value"])), lambda x: x.isNotNull()
    )
    total = F.aggregate("bpm", F.lit(0.0), lambda acc, x: acc + x)
    n = F.size("bpm")
    kept = [c for c in objects.columns if c != "samples"]
    return (
        objects.filter(F.col("day").isNotNull() & (F.size("samples") > 0))
        .select(*kept, values.alias("bpm"))
        .select(
            *kept,
            F.array_min("bpm").alias("heart_rate_bpm_min"),
            F.array_max("bpm").alias("heart_rate_bpm_max"),
            F.when(n > 0, total / n).alias("heart_rate_bpm_mean"),
        )
    )


def daily_heart_rate(objects: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per key and day from the lowest-``seq`` object that has samples.

    ``resting_heart_rate`` is the reported rate when the summary has the key
    (an explicit null stays null), else the day's sample minimum;
    ``resting_imputed`` says which. Columns: keys, day, seq, heart_rate_bpm_min,
    heart_rate_bpm_max, heart_rate_bpm_mean, resting_heart_rate, resting_imputed.
    """
    summary = summarise_heart_objects(objects)
    chosen = summary.groupBy(*keys, "day").agg(
        F.min(
            F.struct(
                "seq",
                "heart_rate_bpm_min",
                "heart_rate_bpm_max",
                "heart_rate_bpm_mean",
                "resting_heart_rate",
                "resting_present",
            )
        ).alias("o")
    )
    present = F.coalesce(F.col("o.resting_present"), F.lit(False))
    return chosen.select(
        *keys,
        "day",
        F.col("o.seq").alias("seq"),
        F.col("o.heart_rate_bpm_min").alias("heart_rate_bpm_min"),
        F.col("o.heart_rate_bpm_max").alias("heart_rate_bpm_max"),
        F.col("o.heart_rate_bpm_mean").alias("heart_rate_bpm_mean"),
        F.when(present, nan_to_null("o.resting_heart_rate"))
        .otherwise(F.col("o.heart_rate_bpm_min"))
        .alias("resting_heart_rate"),
        (~present).alias("resting_imputed"),
    )
