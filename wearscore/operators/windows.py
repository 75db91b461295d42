"""From the daily table to one gated, scaled and flattened window per key.

* complete days: the configured features in order, days with none missing;
* last N days: ``row_number`` per key, newest first, kept while <= N (Spark
  plans this as a per-partition group limit before the window);
* window record: one aggregate per key over at most N rows (count, first and
  latest day, the day arrays sorted oldest first), on the partitioning the
  window already produced, so it adds no shuffle.

No clock is consulted: a window is judged only by its own days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.config import ModelConfig
from wearscore.functions.scoring import linear_score, linear_score_float32, mlp_score, scale


def is_complete(config: ModelConfig) -> Column:
    """Whether a row of the daily table has all configured features (NaN counts as missing)."""
    ok = F.lit(True)
    for name in config.columns:
        value = F.col(name).cast("double")
        ok = ok & value.isNotNull() & ~F.isnan(value)
    return ok


def complete_days(daily: DataFrame, config: ModelConfig,
                  keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Days whose configured features are all present (NaN counts as missing).

    Columns: keys, day, features (array of doubles in the configured order).
    """
    features = F.array(*(F.col(c).cast("double") for c in config.columns))
    return daily.filter(is_complete(config)).select(*keys, "day", features.alias("features"))


def last_n_days(complete: DataFrame, n: int, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Each key's ``n`` latest complete days, adjacent or not; day_rank 1 = newest."""
    w = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    return (
        complete.withColumn("day_rank", F.row_number().over(w))
        .filter(F.col("day_rank") <= n)
        .select(*keys, "day", F.col("day_rank").cast("int").alias("day_rank"), "features")
    )


def scale_features(windowed: DataFrame, config: ModelConfig) -> DataFrame:
    """Adds ``scaled``: (features - center) / scale per feature."""
    return windowed.withColumn("scaled", scale(F.col("features"), config.center, config.scale))


def window_summary(windowed: DataFrame, max_data_staleness: int,
                   keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Day count, oldest and newest day, and cutoff = newest - S, per key."""
    return windowed.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("latest_day"),
    ).withColumn("cutoff", F.date_sub("latest_day", max_data_staleness))


def gate_status(n_days: Column, first_day: Column, latest_day: Column,
                window_size: int, max_data_staleness: int) -> Column:
    """too_few_days, stale_window or ok; a span of exactly S passes."""
    return (
        F.when(n_days < window_size, F.lit("too_few_days"))
        .when(F.datediff(latest_day, first_day) > max_data_staleness, F.lit("stale_window"))
        .otherwise(F.lit("ok"))
    )


def window_records(scaled: DataFrame, config: ModelConfig,
                   keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per key with a window: n_days, first_day, latest_day, status, vector.

    ``vector`` is the scaled days flattened oldest first (index day*F + feature),
    set only for accepted windows.
    """
    rec = scaled.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("latest_day"),
        F.sort_array(F.collect_list(F.struct("day", "scaled"))).alias("_days"),
    )
    status = gate_status(
        F.col("n_days"), F.col("first_day"), F.col("latest_day"),
        config.window_size, config.max_data_staleness,
    )
    return rec.select(
        *keys,
        "n_days",
        "first_day",
        "latest_day",
        status.alias("status"),
        F.when(status == "ok", F.flatten(F.transform("_days", lambda d: d["scaled"]))).alias("vector"),
    )


def with_all_keys(records: DataFrame, all_keys: DataFrame,
                  keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Left-join window records onto every key, so keys without days survive.

    Keys without a window get n_days 0 and status too_few_days.
    """
    out = all_keys.join(records, list(keys), "left")
    return out.withColumn("n_days", F.coalesce("n_days", F.lit(0))).withColumn(
        "status", F.coalesce("status", F.lit("too_few_days"))
    )


def model_score(vector: Column, config: ModelConfig, precision: str = "double") -> Column:
    """The configured model's score of a flattened window."""
    if config.model_kind == "mlp":
        return mlp_score(
            vector, config.hidden_weights, config.hidden_bias, config.weights,
            config.bias, dtype="float" if precision == "float" else "double",
        )
    if precision == "float":
        return linear_score_float32(vector, config.weights, config.bias)
    return linear_score(vector, config.weights, config.bias)


def feature_windows(daily: DataFrame, all_keys: DataFrame, config: ModelConfig,
                    keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Gate record per key: n_days, first_day, latest_day, status, vector."""
    scaled = scale_features(last_n_days(complete_days(daily, config, keys), config.window_size, keys), config)
    return with_all_keys(window_records(scaled, config, keys), all_keys, keys)


def score_windows(windows: DataFrame, config: ModelConfig, precision: str = "double") -> DataFrame:
    """Adds ``fas`` for accepted windows (NULL otherwise)."""
    return windows.withColumn(
        "fas", F.when(F.col("status") == "ok", model_score(F.col("vector"), config, precision))
    )
