"""Daily summaries of activity series and the per-user calendar of days.

All operators take a *long* frame: the grouping ``keys`` (``[user_id]`` for the
flat tables, ``[msg_id, user_pos]`` for upload messages), ``series``, ``day``,
``ts``, ``seq`` (input order, breaks ties) and ``value``. Every summary is an
ordinary ``groupBy(keys, day)`` aggregate, so Spark combines map-side before the
shuffle; a hot account is split over its days and pre-aggregated per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.operators.readings import series_name
from wearscore.series import FIRST_SERIES, SPINE_SERIES, STATS_SERIES


def long_readings(cast: DataFrame) -> DataFrame:
    """Typed readings of the seven series in the long form, ``seq`` = reading id."""
    return cast.select(
        "user_id",
        series_name(F.col("metric")).alias("series"),
        "day",
        "ts",
        F.col("reading_id").alias("seq"),
        "value",
    ).filter(F.col("series").isNotNull())


def first_value(value: Column, ts: Column, seq: Column) -> Column:
    """Value of the earliest row with a non-null value, by time then ``seq``.

    The ordering key is masked where the value is null, so a leading null never
    wins; ``min_by`` skips rows whose ordering is null.
    """
    return F.min_by(value, F.when(value.isNotNull(), F.struct(ts, seq)))


def daily_stats(long: DataFrame, keys: Sequence[str] = ("user_id",),
                series: Sequence[str] = STATS_SERIES) -> DataFrame:
    """Max, min and mean of each day's non-null values, per key and series."""
    v = F.col("value")
    return (
        long.filter(F.col("series").isin(list(series)))
        .groupBy(*keys, "series", "day")
        .agg(F.max(v).alias("max"), F.min(v).alias("min"), F.avg(v).alias("mean"))
    )


def daily_first(long: DataFrame, keys: Sequence[str] = ("user_id",),
                series: Sequence[str] = FIRST_SERIES) -> DataFrame:
    """The day's first non-missing value, per key and series."""
    return (
        long.filter(F.col("series").isin(list(series)))
        .groupBy(*keys, "series", "day")
        .agg(first_value(F.col("value"), F.col("ts"), F.col("seq")).alias("first"))
    )


def daily_sum(long: DataFrame, keys: Sequence[str] = ("user_id",),
              series: Sequence[str] = FIRST_SERIES) -> DataFrame:
    """The day's total of non-null values, per key and series (NULL when none)."""
    return (
        long.filter(F.col("series").isin(list(series)))
        .groupBy(*keys, "series", "day")
        .agg(F.sum("value").alias("total"))
    )


def daily_series_wide(long: DataFrame, keys: Sequence[str] = ("user_id",),
                      first_rule: str = "first") -> DataFrame:
    """All series summaries of a day in one row and one aggregate.

    Conditional aggregation replaces one join per series: stats series give
    ``<s>_max/_min/_mean``, once-a-day series give ``<s>`` (the first value, or
    the total when ``first_rule='sum'``), and ``has_spine`` marks calories days.
    """
    v, s = F.col("value"), F.col("series")
    aggs: list[Column] = []
    for name in STATS_SERIES:
        sv = F.when(s == name, v)
        aggs += [
            F.max(sv).alias(f"{name}_max"),
            F.min(sv).alias(f"{name}_min"),
            F.avg(sv).alias(f"{name}_mean"),
        ]
    for name in FIRST_SERIES:
        if first_rule == "sum":
            aggs.append(F.sum(F.when(s == name, v)).alias(name))
        else:
            ordering = F.when((s == name) & v.isNotNull(), F.struct("ts", "seq"))
            aggs.append(F.min_by(v, ordering).alias(name))
    aggs.append(F.max(s == SPINE_SERIES).alias("has_spine"))
    return long.groupBy(*keys, "day").agg(*aggs)


def calendar(spine_days: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Every date from each key's first to last spine day (columns keys, day)."""
    ranges = spine_days.groupBy(*keys).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    return ranges.select(*keys, F.explode(F.sequence("first", "last")).alias("day"))


def calendar_days(wide: DataFrame, keys: Sequence[str] = ("user_id",), fill_gaps: bool = True) -> DataFrame:
    """Every date from each key's first to last spine day, with the day's summaries.

    Equal to left-joining :func:`daily_series_wide` onto the :func:`calendar`
    of its spine days, but in one branch over ``wide``: a window per key gives
    the first and last spine day and the next day with data, and each row
    explodes into itself plus the empty days up to that next day. So the
    readings are aggregated once (a join back onto a second, pruned copy of
    the aggregate would scan and parse them again). Without ``fill_gaps`` the empty
    days are left out, so that one absurd date costs nothing.
    """
    keys = list(keys)
    per_key = Window.partitionBy(*keys)
    spine_day = F.when(F.col("has_spine"), F.col("day"))
    framed = wide.filter(F.col("day").isNotNull()).select(
        "*",
        F.min(spine_day).over(per_key).alias("_first"),
        F.max(spine_day).over(per_key).alias("_last"),
        F.lead("day").over(per_key.orderBy("day")).alias("_next"),
    )
    inside = framed.filter(F.col("day").between(F.col("_first"), F.col("_last")))
    if not fill_gaps:
        return inside.select(*wide.columns)
    gap_end = F.least(F.coalesce(F.date_sub("_next", 1), F.col("_last")), F.col("_last"))
    days = F.when(gap_end > F.col("day"), F.sequence("day", gap_end)).otherwise(F.array("day"))
    exploded = inside.select("*", F.posexplode(days).alias("_i", "_day"))
    values = [c for c in wide.columns if c not in (*keys, "day")]
    return exploded.select(
        *keys,
        F.col("_day").alias("day"),
        *[F.when(F.col("_i") == 0, F.col(c)).alias(c) for c in values],
    )


def fill_calendar(long: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Calendar rows of every key with calories readings, gaps included.

    Columns: keys, day, has_calories.
    """
    spine = long.filter(F.col("series") == SPINE_SERIES).select(*keys, "day").distinct()
    return (
        calendar(spine, keys)
        .join(spine.withColumn("has_calories", F.lit(True)), [*keys, "day"], "left")
        .select(*keys, "day", F.coalesce("has_calories", F.lit(False)).alias("has_calories"))
    )


def daily_expanded_stats(expanded: DataFrame) -> DataFrame:
    """Daily figures of multi-value series under their derived names.

    Series derived from calories or distance get max, min and mean; the
    once-a-day series get the first value. Columns: user_id, series, day, max,
    min, mean, first.
    """
    is_stats = F.lit(False)
    for name in STATS_SERIES:
        is_stats = is_stats | F.col("series").startswith(f"{name}_")
    v = F.col("value")
    summary = (
        expanded.withColumn("day", F.to_date("ts"))
        .withColumn("is_stats", is_stats)
        .groupBy("user_id", "series", "day", "is_stats")
        .agg(
            F.max(v).alias("max"),
            F.min(v).alias("min"),
            F.avg(v).alias("mean"),
            first_value(v, F.col("ts"), F.col("reading_id")).alias("first"),
        )
    )
    st = F.col("is_stats")
    return summary.select(
        "user_id",
        "series",
        "day",
        F.when(st, F.col("max")).alias("max"),
        F.when(st, F.col("min")).alias("min"),
        F.when(st, F.col("mean")).alias("mean"),
        F.when(~st, F.col("first")).alias("first"),
    )
