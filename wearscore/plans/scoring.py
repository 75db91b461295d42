"""Scoring jobs over the flat tables: latest scores, per-config scores, history.

Each job builds the daily table with only the columns its configuration needs,
then windows, gates and scores every user in one lazy plan. A user present in
any of the four data tables gets a row, with the reason when no score exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearscore.config import ModelConfig
from wearscore.operators.windows import (
    complete_days,
    feature_windows,
    gate_status,
    model_score,
    scale,
    score_windows,
)
from wearscore.plans.daily_features import daily_features
from wearscore.series import FIRST_SERIES, stats_columns
from wearscore.sources.tables import Tables
from wearscore.streaming.state import new_state_dir

SERIES_COLUMNS = [*stats_columns(), *FIRST_SERIES]
SCORE_COLUMNS = ["user_id", "status", "n_days", "first_day", "latest_day", "fas"]
SCORES_BY_CONFIG = "config_id int, user_id string, status string, n_days int, first_day date, latest_day date, fas double"
EXPLAINED_SCORES = "config_id int, user_id string, position int, feature string, fas double, fas_at_center double"
FEATURE_DRIFT = """config_id int, position int, feature string, week_start date, user_days bigint, filled_days bigint,
    scaled_mean double, scaled_stddev double, scaled_min double, scaled_max double"""


def all_users(tables: Tables) -> DataFrame:
    """Every user_id of the readings, heart, sleep and profile tables, once.

    ``distinct`` aggregates map-side first, so a hot account adds one row per
    task, not one per reading.
    """
    ids = [
        tables.activity_readings.select("user_id"),
        tables.heart_days.select("user_id"),
        tables.sleep_logs.select("user_id"),
        tables.profiles.select("user_id"),
    ]
    out = ids[0]
    for df in ids[1:]:
        out = out.unionByName(df)
    return out.filter(F.col("user_id").isNotNull()).distinct()


def needs_readings(config: ModelConfig) -> bool:
    """Whether only days with activity readings can be complete."""
    return any(c in SERIES_COLUMNS for c in config.columns)


def config_daily(tables: Tables, config: ModelConfig) -> DataFrame:
    """The configuration's features of all days that can be complete."""
    return daily_features(tables, config.as_of_year, needed=config.columns, fill_gaps=not needs_readings(config))


def windows_for(tables: Tables, config: ModelConfig) -> DataFrame:
    return feature_windows(config_daily(tables, config), all_users(tables), config)


def latest_scores(tables: Tables, config: ModelConfig, precision: str = "double") -> DataFrame:
    """One row per user: status, n_days, first_day, latest_day and fas."""
    return score_windows(windows_for(tables, config), config, precision).select(*SCORE_COLUMNS)


def accepted_scores(tables: Tables, config: ModelConfig, precision: str = "double") -> DataFrame:
    """user_id, latest_day, fas for users whose window is accepted."""
    windows = windows_for(tables, config).filter(F.col("status") == "ok")
    return score_windows(windows, config, precision).select("user_id", "latest_day", "fas")


def daily_of_configs(tables: Tables, configs: list[ModelConfig], root: str) -> list[DataFrame]:
    """The daily table as each configuration reads it, built once and stored under ``root``."""
    year = configs[0].as_of_year
    needed = list(dict.fromkeys(column for c in configs for column in c.columns))
    daily_features(tables, year, needed=needed).write.parquet(f"{root}/daily")
    daily = tables.spark.read.parquet(f"{root}/daily")
    if "age" not in daily.columns:
        return [daily] * len(configs)
    return [daily.withColumn("age", F.col("age") + (c.as_of_year - year)) for c in configs]


def _scored_windows(tables: Tables, configs: list[ModelConfig], job: str) -> list[DataFrame]:
    """Every user's window and score under each configuration."""
    root = new_state_dir(tables.spark, job)
    all_users(tables).write.parquet(f"{root}/users")
    users = tables.spark.read.parquet(f"{root}/users")
    return [score_windows(feature_windows(daily, users, c), c)
            for c, daily in zip(configs, daily_of_configs(tables, configs, root))]


def score_by_config(tables: Tables, configs: list[ModelConfig]) -> DataFrame:
    """Scores of every user under every given configuration; no rows without a configuration.

    The daily table is built once, with the columns of all configurations, and
    written to the session's shared folder, where each configuration reads its own.
    """
    if not configs:
        return tables.spark.createDataFrame([], SCORES_BY_CONFIG)
    scored = _scored_windows(tables, configs, "score-by-config")
    return reduce(DataFrame.unionByName, [
        scores.select(F.lit(c.config_id).cast("int").alias("config_id"), *SCORE_COLUMNS)
        for c, scores in zip(configs, scored)])


def explain_scores(tables: Tables, configs: list[ModelConfig]) -> DataFrame:
    """How far each feature moved each user's score: one row per score and feature.

    ``fas_at_center`` is the score of the same window with the feature at its
    configured centre on every day, so ``fas - fas_at_center`` is the feature's pull.
    """
    if not configs:
        return tables.spark.createDataFrame([], EXPLAINED_SCORES)
    parts = []
    for c, scores in zip(configs, _scored_windows(tables, configs, "explain-scores")):
        each = scores.filter("status = 'ok'").select(
            "user_id", "fas", "vector", F.posexplode(F.array(*map(F.lit, c.features))).alias("position", "feature"))
        centred = F.transform("vector", lambda x, i: F.when(i % c.n_features == F.col("position"), 0.0).otherwise(x))
        each = each.withColumn("centred", centred)
        parts.append(each.select(
            F.lit(c.config_id).cast("int").alias("config_id"), "user_id", "position", "feature", "fas",
            model_score(F.col("centred"), c).alias("fas_at_center")))
    return reduce(DataFrame.unionByName, parts)


def feature_drift(tables: Tables, configs: list[ModelConfig]) -> DataFrame:
    """Weekly figures of each scaled feature, to see whether a model's scaling still fits.

    Weeks start on Monday. Means, deviations and extremes cover the days on which the
    feature is filled. Partial aggregates leave one row per task, week and feature to shuffle.
    """
    if not configs:
        return tables.spark.createDataFrame([], FEATURE_DRIFT)
    root = new_state_dir(tables.spark, "feature-drift")
    parts = []
    for c, daily in zip(configs, daily_of_configs(tables, configs, root)):
        values = [F.struct(F.lit(name).alias("feature"), ((F.nanvl(F.col(column).cast("double"), F.lit(None)) - center) / scale_).alias("x"))
                  for name, column, center, scale_ in zip(c.features, c.columns, c.center, c.scale)]
        weekly = daily.select(
            F.to_date(F.date_trunc("week", "day")).alias("week_start"), F.posexplode(F.array(*values)).alias("position", "v"))
        x = F.col("v.x")
        parts.append(weekly.groupBy("position", F.col("v.feature").alias("feature"), "week_start").agg(
            F.count("*").alias("user_days"), F.count(x).alias("filled_days"), F.avg(x).alias("scaled_mean"),
            F.stddev_pop(x).alias("scaled_stddev"), F.min(x).alias("scaled_min"), F.max(x).alias("scaled_max"),
        ).select(F.lit(c.config_id).cast("int").alias("config_id"), "position", "feature", "week_start", "user_days",
                 "filled_days", "scaled_mean", "scaled_stddev", "scaled_min", "scaled_max"))
    return reduce(DataFrame.unionByName, parts)


def outcome_counts(scores: DataFrame, max_data_staleness: int) -> DataFrame:
    """Users per status, and how many sit exactly at the staleness limit."""
    at_limit = (F.col("status") == "ok") & (
        F.datediff("latest_day", "first_day") == max_data_staleness
    )
    return scores.groupBy("status").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(at_limit, 1)).alias("at_limit"),
    )


def backfill_score_history(tables: Tables, config: ModelConfig) -> DataFrame:
    """The score each user would have had on each complete day."""
    return score_history(config_daily(tables, config), config).drop("vector")


def score_history(daily: DataFrame, config: ModelConfig) -> DataFrame:
    """Window, status and score of each user on each complete day of the daily table.

    A sliding frame of the N latest complete days up to each day replaces N
    separate jobs: one partition by user, one ordered pass, and arrays of at
    most N days per row.
    """
    n = config.window_size
    days = complete_days(daily, config).withColumn(
        "scaled", scale(F.col("features"), config.center, config.scale)
    )
    frame = Window.partitionBy("user_id").orderBy("day").rowsBetween(-(n - 1), 0)
    hist = days.select(
        "user_id",
        "day",
        F.count(F.lit(1)).over(frame).cast("int").alias("n_days"),
        F.min("day").over(frame).alias("first_day"),
        F.collect_list(F.struct("day", "scaled")).over(frame).alias("_days"),
    )
    status = gate_status(F.col("n_days"), F.col("first_day"), F.col("day"), n, config.max_data_staleness)
    vector = F.flatten(F.transform(F.sort_array("_days"), lambda d: d["scaled"]))
    return hist.select(
        "user_id",
        "day",
        "n_days",
        "first_day",
        status.alias("status"),
        F.when(status == "ok", vector).alias("vector"),
    ).withColumn("fas", F.when(F.col("status") == "ok", model_score(F.col("vector"), config)))
