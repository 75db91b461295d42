"""Reports on what the scores say and what keeps people from having one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.config import ModelConfig
from wearscore.operators.windows import complete_days, gate_status, last_n_days
from wearscore.plans.scoring import config_daily, daily_of_configs
from wearscore.series import FIRST_SERIES, HEART_COLUMNS, PROFILE_COLUMNS, sleep_columns
from wearscore.sources.tables import Tables
from wearscore.streaming.state import new_state_dir

#: Scores from here on count as fatigue.
FATIGUE_CUTOFF = 22.0
BLOCKING_SOURCES = "config_id int, source string, blocked_days bigint, users_ok bigint, users_gained bigint, users_lost bigint"
#: Parts into which the values of a feature are cut for ranking.
VALUE_RANGES = 256


def fatigue_episodes(history: DataFrame, cutoff: float = FATIGUE_CUTOFF) -> DataFrame:
    """Each person's unbroken runs of scores of ``cutoff`` or more, from the score history.

    Dates without a row don't break a run; any row that isn't fatigued does.
    """
    by_day = Window.partitionBy("user_id").orderBy("day")
    fatigued = F.coalesce((F.col("status") == "ok") & (F.col("fas") >= cutoff), F.lit(False))
    runs = history.select(
        "user_id", "day", "fas", fatigued.alias("fatigued"), F.count(F.when(~fatigued, 1)).over(by_day).alias("run"),
        F.lead("day").over(by_day).isNull().alias("latest")).filter("fatigued")
    peak = F.min(F.struct(-F.col("fas"), "day"))["day"]
    return runs.groupBy("user_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("scored_days"), F.avg("fas").alias("mean_fas"),
        F.max("fas").alias("peak_fas"), peak.alias("peak_day"), F.max("latest").alias("ongoing")).drop("run")


def data_source(column: str) -> str:
    """Where a column of the daily table comes from: a series, heart, sleep or profile."""
    if column in PROFILE_COLUMNS:
        return "profile"
    if column in HEART_COLUMNS:
        return "heart"
    if column in sleep_columns():
        return "sleep"
    return column if column in FIRST_SERIES else column.split("_")[0]


def blocking_sources(tables: Tables, configs: list[ModelConfig]) -> DataFrame:
    """How many days and people each data source keeps from being scored, under each configuration.

    Every day is dealt to the sources without which it would be complete, so one pass
    finds each person's window as it is and as it would be without each source.
    """
    if not configs:
        return tables.spark.createDataFrame([], BLOCKING_SOURCES)
    parts = []
    for c, daily in zip(configs, daily_of_configs(tables, configs, new_state_dir(tables.spark, "blocking-sources"))):
        sources = list(dict.fromkeys(data_source(column) for column in c.columns))
        parts.append(_blocked(daily, c, sources))
    return reduce(DataFrame.unionByName, parts)


def _blocked(daily: DataFrame, config: ModelConfig, sources: list[str]) -> DataFrame:
    def lacks(source: str) -> Column:
        values = [F.nanvl(F.col(c).cast("double"), F.lit(None)).isNull() for c in config.columns if data_source(c) == source]
        return reduce(Column.__or__, values)

    lacking = F.array_compact(F.array(*(F.when(lacks(s), F.lit(s)) for s in sources)))
    # A complete day counts as it is ('') and without any source; a day that lacks one source counts without that one.
    without = F.when(F.size("lacking") == 0, F.array(*map(F.lit, ["", *sources]))).when(F.size("lacking") == 1, F.col("lacking"))
    days = daily.select("user_id", "day", lacking.alias("lacking")).select(
        "user_id", "day", (F.size("lacking") > 0).alias("blocked"), F.explode(without).alias("source"))
    blocked = days.filter("blocked").groupBy("source").agg(F.count("*").alias("blocked_days"))
    last = last_n_days(days.withColumn("features", F.lit(None)), config.window_size, ["user_id", "source"])
    ok = gate_status(F.count("*"), F.min("day"), F.max("day"), config.window_size, config.max_data_staleness) == "ok"
    windows = last.groupBy("user_id", "source").agg(ok.alias("ok")).filter("ok")
    people = windows.groupBy("user_id").agg(F.collect_set("source").alias("ok_without"))
    is_ok = F.array_contains("ok_without", "")
    kinds = people.select(is_ok.alias("is_ok"), F.explode(F.array(*map(F.lit, sources))).alias("source"), "ok_without")
    ok_then = F.array_contains("ok_without", F.col("source"))
    counts = kinds.groupBy("source").agg(
        F.count_if("is_ok").alias("users_ok"), F.count_if(ok_then & ~F.col("is_ok")).alias("users_gained"),
        F.count_if(~ok_then & F.col("is_ok")).alias("users_lost"))
    listed = daily.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return listed.join(blocked, "source", "left").join(counts, "source", "left").select(
        F.lit(config.config_id).cast("int").alias("config_id"), "source", *map(zero, ("blocked_days", "users_ok", "users_gained", "users_lost")))


def shares_below(values: DataFrame, key: str, value: str, reference: str) -> DataFrame:
    """``share`` of the reference rows of the same ``key`` that are below each distinct value, plus half of those equal to it.

    ``reference`` names a boolean column. Equal values are counted first. The rest is cut into
    ranges at approximate quantiles, so that no task has to rank all values of a key.
    """
    counted = values.groupBy(key, value).agg(F.count_if(reference).alias("n"))
    knots = counted.groupBy(key).agg(
        F.percentile_approx(value, [i / VALUE_RANGES for i in range(1, VALUE_RANGES)], 4 * VALUE_RANGES).alias("knots"))
    ranges = counted.join(knots, key).withColumn("range", F.size(F.filter("knots", lambda k: k < F.col(value)))).drop("knots")
    by_range = Window.partitionBy(key).orderBy("range")
    sums = ranges.groupBy(key, "range").agg(F.sum("n").alias("in_range")).select(
        key, "range", (F.sum("in_range").over(by_range) - F.col("in_range")).alias("before"), F.sum("in_range").over(Window.partitionBy(key)).alias("all"))
    inside = F.sum("n").over(Window.partitionBy(key, "range").orderBy(value)) - F.col("n")
    below = F.col("before") + F.col("inside") + F.col("n") / 2
    return ranges.withColumn("inside", inside).join(sums, [key, "range"]).select(key, value, F.try_divide(below, F.col("all")).alias("share"))


def place_recent_days(tables: Tables, config: ModelConfig) -> DataFrame:
    """Where each feature of each person's last N complete days stands among everyone's earlier days."""
    complete = complete_days(config_daily(tables, config), config)
    newest = Window.partitionBy("user_id").orderBy(F.desc("day"))
    path = f"{new_state_dir(tables.spark, 'place-recent-days')}/days"
    complete.withColumn("earlier", F.row_number().over(newest) > config.window_size).write.parquet(path)
    values = tables.spark.read.parquet(path).select("user_id", "day", "earlier", F.posexplode("features").alias("position", "value"))
    shares = shares_below(values, "position", "value", "earlier")
    names = F.array(*map(F.lit, config.features))
    return values.filter("not earlier").join(shares, ["position", "value"]).select(
        "user_id", "day", "position", F.get(names, F.col("position")).alias("feature"), "value", F.col("share").alias("place"))
