"""The daily feature table: one row per key and day, built from all sources.

Plan shape (keys = ``[user_id]`` for tables, ``[msg_id, user_pos]`` for messages):

* readings -> one ``groupBy(keys, day)`` for all seven series (conditional
  aggregation instead of one join per series);
* calendar -> each key's first..last calories day, from a window over the
  daily aggregate (no second pass over the readings);
* heart, sleep -> one row per key and day each;
* left joins on ``(keys, day)``: the three daily aggregates are hash-partitioned
  on the same keys, so the sort-merge joins reuse their partitioning;
* profile -> joined on keys; AQE broadcasts it only when its measured size is
  under the broadcast threshold, else it stays a sort-merge join.

Joins that no requested column needs are left out of the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearscore.operators.daily import calendar_days, daily_series_wide, long_readings
from wearscore.operators.heart import daily_heart_rate, heart_objects
from wearscore.operators.profiles import current_profiles, profile_features
from wearscore.operators.readings import cast_readings
from wearscore.operators.sleep import main_sleep, sleep_log_rows
from wearscore.series import (
    HEART_COLUMNS,
    PROFILE_COLUMNS,
    daily_feature_columns,
    joined_columns,
    sleep_columns,
)
from wearscore.sources.tables import Tables

SLEEP_CARRY = sleep_columns()


def join_daily(long: DataFrame | None, heart: DataFrame | None, sleep: DataFrame | None,
               keys: Sequence[str] = ("user_id",),
               needed: Iterable[str] | None = None,
               first_rule: str = "first",
               heart_daily: DataFrame | None = None,
               sleep_daily: DataFrame | None = None,
               wide: DataFrame | None = None,
               fill_gaps: bool = True) -> DataFrame:
    """Left-join series, heart and sleep summaries onto each key's calories days.

    ``long``: long readings; ``heart``: heart objects; ``sleep``: sleep logs
    carrying the :data:`SLEEP_CARRY` columns. ``needed`` limits the output to
    those feature columns and skips joins none of them needs.
    ``wide`` / ``heart_daily`` / ``sleep_daily`` are the per-day summaries (see
    :func:`daily_series_wide`, :func:`heart_summaries`, :func:`sleep_summaries`)
    when already computed. Without ``fill_gaps``, days without readings are left out.
    """
    keys = list(keys)
    wanted = list(joined_columns()) if needed is None else [
        c for c in joined_columns() if c in set(needed)
    ]
    if wide is None:
        wide = daily_series_wide(long, keys, first_rule)
    out = calendar_days(wide, keys, fill_gaps)
    if any(c in HEART_COLUMNS for c in wanted):
        if heart_daily is None and heart is not None:
            heart_daily = heart_summaries(heart, keys)
        if heart_daily is not None:
            out = out.join(heart_daily, [*keys, "day"], "left")
    if any(c in SLEEP_CARRY for c in wanted):
        if sleep_daily is None and sleep is not None:
            sleep_daily = sleep_summaries(sleep, keys)
        if sleep_daily is not None:
            out = out.join(sleep_daily, [*keys, "day"], "left")
    present = set(out.columns)
    return out.select(
        *keys,
        "day",
        *[
            (F.col(c) if c in present else F.lit(None)).cast("double").alias(c)
            for c in wanted
        ],
    )


def heart_summaries(heart: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One heart-rate summary row per key and day, from heart objects."""
    keys = list(keys)
    return daily_heart_rate(heart, keys).select(*keys, "day", *HEART_COLUMNS)


def sleep_summaries(sleep: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """The main sleep's columns per key and day, from sleep logs."""
    keys = list(keys)
    return main_sleep(sleep, keys, carry=SLEEP_CARRY).select(*keys, "day", *SLEEP_CARRY)


def attach_profile(daily: DataFrame, profile: DataFrame,
                   keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Repeat each key's five profile values on every one of its days."""
    return daily.join(profile.select(*keys, *PROFILE_COLUMNS), list(keys), "left")


def table_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Long readings, heart objects and sleep logs of the flat tables."""
    return (
        long_readings(cast_readings(tables.activity_readings)),
        heart_objects(tables.heart_days),
        sleep_log_rows(tables.sleep_logs),
    )


def table_join_daily(tables: Tables, needed: Iterable[str] | None = None,
                     first_rule: str = "first", fill_gaps: bool = True) -> DataFrame:
    long, heart, sleep = table_inputs(tables)
    return join_daily(long, heart, sleep, ["user_id"], needed, first_rule, fill_gaps=fill_gaps)


def table_profile_features(tables: Tables, as_of_year: int) -> DataFrame:
    return profile_features(current_profiles(tables.profiles), as_of_year)


def daily_features(tables: Tables, as_of_year: int,
                   needed: Iterable[str] | None = None, fill_gaps: bool = True) -> DataFrame:
    """The daily feature table of the flat tables, profile columns included.

    Columns: user_id, day, then the daily feature columns in their fixed order
    (or only ``needed`` ones, in that fixed order).
    """
    wanted = daily_feature_columns() if needed is None else [
        c for c in daily_feature_columns() if c in set(needed)
    ]
    joined = table_join_daily(tables, needed=wanted, fill_gaps=fill_gaps)
    if any(c in PROFILE_COLUMNS for c in wanted):
        joined = attach_profile(joined, table_profile_features(tables, as_of_year))
    return joined.select("user_id", "day", *wanted)

