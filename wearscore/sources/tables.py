"""Declared schemas and readers for the flat wearable-device tables.

Reading with a declared schema (instead of inferring one) keeps plans stable
when a file lacks a column, and lets Catalyst prune columns and push filters
into the Parquet scan. Each table is one Parquet dataset ``<dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTIVITY_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

HEART_ZONE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("min", T.IntegerType()),
        T.StructField("max", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("caloriesOut", T.DoubleType()),
    ]
)

HEART_SAMPLE = T.StructType(
    [T.StructField("time", T.StringType()), T.StructField("value", T.DoubleType())]
)

HEART_DAYS = T.StructType(
    [
        T.StructField("heart_day_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("summary_date", T.StringType()),
        T.StructField("resting_heart_rate", T.DoubleType()),
        T.StructField("resting_present", T.BooleanType()),
        T.StructField("zones", T.ArrayType(HEART_ZONE)),
        T.StructField("samples", T.ArrayType(HEART_SAMPLE)),
    ]
)

# Sleep stages: 'stages' logs fill the first four, 'classic' logs the last three.
STAGE_LEVELS = ("deep", "light", "rem", "wake")
CLASSIC_LEVELS = ("asleep", "restless", "awake")

_STAGE = T.StructType(
    [
        T.StructField("count", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("thirtyDayAvgMinutes", T.IntegerType()),
    ]
)
_CLASSIC = T.StructType(
    [T.StructField("count", T.IntegerType()), T.StructField("minutes", T.IntegerType())]
)
SLEEP_LEVEL_ENTRY = T.StructType(
    [
        T.StructField("dateTime", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("seconds", T.IntegerType()),
    ]
)
SLEEP_LEVELS = T.StructType(
    [
        T.StructField(
            "summary",
            T.StructType(
                [T.StructField(s, _STAGE) for s in STAGE_LEVELS]
                + [T.StructField(s, _CLASSIC) for s in CLASSIC_LEVELS]
            ),
        ),
        T.StructField("data", T.ArrayType(SLEEP_LEVEL_ENTRY)),
    ]
)

SLEEP_LOGS = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date_of_sleep", T.StringType()),
        T.StructField("is_main_sleep", T.BooleanType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("minutes_asleep", T.IntegerType()),
        T.StructField("minutes_awake", T.IntegerType()),
        T.StructField("efficiency", T.IntegerType()),
        T.StructField("levels", SLEEP_LEVELS),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("date_of_birth", T.StringType()),
        T.StructField("gender_json", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
    ]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

MODEL_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("window_size", T.IntegerType()),
        T.StructField("max_data_staleness", T.IntegerType()),
        T.StructField("deep_learning", T.BooleanType()),
        T.StructField("as_of_year", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("model_kind", T.StringType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
        T.StructField("hidden_weights", T.ArrayType(T.DoubleType())),
        T.StructField("hidden_bias", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_FILES = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "activity_readings": ACTIVITY_READINGS,
    "heart_days": HEART_DAYS,
    "sleep_logs": SLEEP_LOGS,
    "profiles": PROFILES,
    "feed_messages": FEED_MESSAGES,
    "model_configs": MODEL_CONFIGS,
    "model_files": MODEL_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one flat table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The flat tables of one folder, read lazily and at most once per object."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.dir, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> "Tables":
        """The same folder with some tables given as DataFrames instead.

        Incremental jobs use this to run the batch plans over a slice of a
        table (the readings of the accounts a batch touched) without copying it.
        """
        out = Tables(self.spark, self.dir)
        out._cache.update(self._cache)
        for name, df in tables.items():
            if name not in SCHEMAS:
                raise KeyError(name)
            out._cache[name] = df
        return out
