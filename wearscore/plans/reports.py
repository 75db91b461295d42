"""Data-quality and coverage reports over the flat tables.

Reports hold only ids, dates, codes and counts, never payload content. Every
count is a grouped aggregate, combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearscore.config import ModelConfig
from wearscore.operators.daily import long_readings
from wearscore.operators.heart import daily_heart_rate, heart_objects, summarise_heart_objects
from wearscore.operators.readings import cast_readings, reading_problem
from wearscore.operators.sleep import main_sleep, sleep_log_rows
from wearscore.operators.windows import is_complete
from wearscore.plans.scoring import all_users, config_daily
from wearscore.series import FIRST_SERIES, SERIES_NAMES
from wearscore.sources.tables import Tables


def repeated_source_days(tables: Tables) -> DataFrame:
    """(user_id, day, source, n) where a date has n >= 2 main sleeps or heart-rate day objects."""
    sleep = main_sleep(sleep_log_rows(tables.sleep_logs), ["user_id"], carry=[]).select(
        "user_id", "day", F.lit("main_sleep").alias("source"), F.col("n_main").cast("long").alias("n")
    )
    heart = (
        summarise_heart_objects(heart_objects(tables.heart_days))
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("user_id", "day", F.lit("heart_day").alias("source"), "n")
    )
    return sleep.unionByName(heart).filter(F.col("n") >= 2)


def duplicate_days_report(tables: Tables) -> DataFrame:
    """(user_id, day, source, n) where a once-a-day source has n >= 2 records.

    Sources: main_sleep (main logs of a date), heart_day (day objects with
    samples), and the five once-a-day series (distinct readings of the day).
    """
    series = (
        long_readings(cast_readings(tables.activity_readings))
        .filter(F.col("series").isin(list(FIRST_SERIES)))
        .groupBy("user_id", "day", F.col("series").alias("source"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return repeated_source_days(tables).unionByName(series.filter(F.col("n") >= 2))


def reading_issues(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """(user_id, issue, n) of unreadable readings, repeated deliveries and missing profiles; n may be 0.

    One pass over the readings. They are grouped by reading first, so the account with
    most of them is spread over all tasks.
    """
    problem = F.when(F.col("metric").isin(list(SERIES_NAMES)), reading_problem(readings))
    each = readings.select("user_id", "reading_id", problem.alias("problem")).groupBy("user_id", "reading_id").agg(
        F.count("*").alias("copies"),
        *[F.bool_or(F.col("problem") == name).alias(name) for name in ("bad_time", "bad_value")])
    counts = each.groupBy("user_id").agg(
        F.count_if("bad_time").alias("bad_time"), F.count_if("bad_value").alias("bad_value"),
        F.sum(F.col("copies") - 1).alias("repeated_delivery"))
    profiled = profiles.select("user_id", F.lit(0).cast("long").alias("no_profile")).distinct()
    counts = counts.join(profiled, "user_id", "left").withColumn("no_profile", F.coalesce("no_profile", F.lit(1).cast("long")))
    issues = [F.struct(F.lit(name).alias("issue"), F.col(name).alias("n")) for name in counts.columns[1:]]
    return counts.select("user_id", F.inline(F.array(*issues)))


def reading_quality_report(tables: Tables) -> DataFrame:
    """(user_id, issue, n) for each issue a user has at least once."""
    imputed = (
        daily_heart_rate(heart_objects(tables.heart_days), ["user_id"])
        .filter(F.col("resting_imputed"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("user_id", F.lit("resting_imputed").alias("issue"), "n")
    )
    repeated = (
        repeated_source_days(tables)
        .groupBy("user_id", F.concat(F.lit("repeated_"), F.col("source")).alias("issue"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return reading_issues(tables.activity_readings, tables.profiles).unionByName(imputed).unionByName(repeated).filter(F.col("n") >= 1)


def coverage_report(tables: Tables, config: ModelConfig) -> DataFrame:
    """Per user: calendar, heart, sleep and complete day counts, and has_profile.

    The calendar runs from a user's first to last row of the daily table, so one
    aggregate over that table gives both its length and the complete days.
    """

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    parts = [
        config_daily(tables, config).groupBy("user_id").agg(
            (F.datediff(F.max("day"), F.min("day")) + 1).alias("calendar_days"),
            F.count_if(is_complete(config)).alias("complete_days")),
        counted(daily_heart_rate(heart_objects(tables.heart_days), ["user_id"]), "heart_days"),
        counted(main_sleep(sleep_log_rows(tables.sleep_logs), ["user_id"], carry=[]), "sleep_days"),
    ]
    out = all_users(tables)
    for p in parts:
        out = out.join(p, "user_id", "left")
    profiled = tables.profiles.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    out = out.join(profiled, "user_id", "left")
    return out.select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("calendar_days", "heart_days", "sleep_days", "complete_days")],
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
    )
