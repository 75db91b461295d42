"""Sleep logs: the main sleep of each night and flattened level summaries.

Operators take *sleep logs*: ``keys``, ``seq`` (log id or position), ``day``,
``is_main_sleep`` and the fields to carry. A date with several main logs keeps
the lowest ``seq`` and reports how many there were, instead of multiplying rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearscore.functions.parsing import parse_iso_date
from wearscore.series import SLEEP_MINUTE_STAGES


def sleep_log_rows(sleep_logs: DataFrame) -> DataFrame:
    """Sleep-log table rows as sleep logs keyed by ``user_id``, ``seq`` = log id."""
    return sleep_logs.select(
        "user_id",
        F.col("log_id").alias("seq"),
        parse_iso_date("date_of_sleep").alias("day"),
        "is_main_sleep",
        "log_id",
        "minutes_asleep",
        "minutes_awake",
        "efficiency",
        "duration_ms",
        *[
            F.col(f"levels.summary.{s}.minutes").alias(f"levels_summary_{s}_minutes")
            for s in SLEEP_MINUTE_STAGES
        ],
    )


def main_sleep(logs: DataFrame, keys: Sequence[str] = ("user_id",),
               carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key and date: the main log with the lowest ``seq``.

    Null ``is_main_sleep`` counts as a nap. ``n_main`` counts the main logs of
    the date. ``carry`` names the log columns to keep (default: all others).
    """
    if carry is None:
        carry = [c for c in logs.columns if c not in (*keys, "seq", "day", "is_main_sleep")]
    chosen = (
        logs.filter(F.col("is_main_sleep") & F.col("day").isNotNull())
        .groupBy(*keys, "day")
        .agg(
            F.min(F.struct("seq", *carry)).alias("log"),
            F.count(F.lit(1)).cast("int").alias("n_main"),
        )
    )
    return chosen.select(*keys, "day", *[F.col(f"log.{c}").alias(c) for c in carry], "n_main")


def _leaves(prefix: str, dtype: T.DataType) -> list[str]:
    if isinstance(dtype, T.StructType):
        out: list[str] = []
        for f in dtype.fields:
            out += _leaves(f"{prefix}.{f.name}", f.dataType)
        return out
    return [prefix]


def flatten_sleep_levels(sleep_logs: DataFrame) -> DataFrame:
    """One column per leaf of ``levels.summary``; ``levels.data`` stays a list.

    Columns are the dotted paths with underscores, e.g. ``levels.summary.deep.minutes``
    becomes ``levels_summary_deep_minutes``. The select is generated from the
    declared schema, so it is one projection with no join.
    """
    summary_type = sleep_logs.schema["levels"].dataType["summary"].dataType
    paths = _leaves("levels.summary", summary_type)
    names = [p.replace(".", "_") for p in paths]
    if len(set(names)) != len(names):
        raise ValueError("two sleep level paths map to the same column name")
    return sleep_logs.select(
        "log_id",
        *[F.col(p).alias(n) for p, n in zip(paths, names)],
        F.col("levels.data").alias("levels_data"),
    )
