"""Named jobs: each takes a Spark session and a folder of tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the tables
it needs with declared schemas and returns a lazy DataFrame; nothing is
collected except the one model-configuration row a scoring job folds into its
plan. Default settings follow the stored configuration 1 and year 2026.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearscore import config as cfg
from wearscore.operators import daily as daily_ops
from wearscore.operators import heart as heart_ops
from wearscore.operators import payload as payload_ops
from wearscore.operators import profiles as profile_ops
from wearscore.operators import readings as reading_ops
from wearscore.plans import insights, reports, stored_models
from wearscore.operators import sleep as sleep_ops
from wearscore.operators import windows as window_ops
from wearscore.plans import daily_features as daily_plan
from wearscore.plans import messages as message_plan
from wearscore.plans import publish as publish_plan
from wearscore.sources import message_files
from wearscore.plans import scoring as scoring_plan
from wearscore.plans import uploads as upload_plan
from wearscore.series import FIRST_SERIES, STATS_SERIES
from wearscore.sources.tables import Tables, table_path
from wearscore.streaming import daily as stream_daily
from wearscore.streaming import files as stream_files
from wearscore.streaming import messages as stream_messages
from wearscore.streaming import sources as stream_sources
from wearscore.streaming import state

DEFAULT_CONFIG_ID = 1
DEFAULT_AS_OF_YEAR = 2026


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _config(t: Tables, config_id: int = DEFAULT_CONFIG_ID) -> cfg.ModelConfig:
    return cfg.load_config(t.model_configs, config_id)


def _long(t: Tables) -> DataFrame:
    return daily_ops.long_readings(reading_ops.cast_readings(t.activity_readings))


# ---- readings -------------------------------------------------------------

def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity readings with repeated deliveries removed."""
    return reading_ops.dedupe_readings(_tables(spark, tables_dir).activity_readings)


def cast_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, readable activity readings."""
    return reading_ops.cast_readings(_tables(spark, tables_dir).activity_readings)


def quarantine_bad_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the scored series whose time or number cannot be read."""
    return reading_ops.quarantine_bad_readings(_tables(spark, tables_dir).activity_readings)


def expand_value_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-value readings as one named series per value field."""
    return reading_ops.expand_value_fields(_tables(spark, tables_dir).activity_readings)


# ---- daily summaries ------------------------------------------------------

def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily max, min and mean of calories and distance per user."""
    return daily_ops.daily_stats(_long(_tables(spark, tables_dir)), ["user_id"], STATS_SERIES)


def daily_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-missing value per user and day of the once-a-day series."""
    return daily_ops.daily_first(_long(_tables(spark, tables_dir)), ["user_id"], FIRST_SERIES)


def daily_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily total per user of the once-a-day series."""
    return daily_ops.daily_sum(_long(_tables(spark, tables_dir)), ["user_id"], FIRST_SERIES)


def fill_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date of each user's calories range, gaps included."""
    return daily_ops.fill_calendar(_long(_tables(spark, tables_dir)), ["user_id"])


def daily_expanded_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures of multi-value series under derived names."""
    t = _tables(spark, tables_dir)
    return daily_ops.daily_expanded_stats(reading_ops.expand_value_fields(t.activity_readings))


# ---- heart and sleep ------------------------------------------------------

def unnest_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per intraday heart-rate sample, dated by its day object."""
    return heart_ops.unnest_heart_rate(_tables(spark, tables_dir).heart_days)


def drop_empty_heart_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-rate day objects that carry samples."""
    return heart_ops.drop_empty_heart_days(_tables(spark, tables_dir).heart_days)


def daily_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heart-rate summary per user, one day object per date."""
    t = _tables(spark, tables_dir)
    out = heart_ops.daily_heart_rate(heart_ops.heart_objects(t.heart_days), ["user_id"])
    return out.withColumnRenamed("seq", "heart_day_id").select(
        "user_id", "day", "heart_day_id", "heart_rate_bpm_min", "heart_rate_bpm_max",
        "heart_rate_bpm_mean", "resting_heart_rate", "resting_imputed",
    )


def main_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's main sleep per date, naps dropped."""
    t = _tables(spark, tables_dir)
    return sleep_ops.main_sleep(
        sleep_ops.sleep_log_rows(t.sleep_logs), ["user_id"],
        carry=["log_id", "minutes_asleep", "minutes_awake", "efficiency", "duration_ms"],
    )


def flatten_sleep_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One column per leaf of each sleep log's level summary."""
    return sleep_ops.flatten_sleep_levels(_tables(spark, tables_dir).sleep_logs)


# ---- profiles -------------------------------------------------------------

def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest profile snapshot of each user, stored and kept current month by month of capture."""
    profiles = _tables(spark, tables_dir).profiles
    month = F.coalesce(F.to_date(F.date_trunc("month", "captured_at")), F.lit("1970-01-01").cast("date"))
    store = new_store(spark, tables_dir, with_scores=False)
    stream_daily.merge_by_arrival(store, {"profiles": profiles.withColumn("arrived", month)})
    return store.profiles().select(*profile_ops.current_profiles(profiles).columns)


def profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, gender code, weight, height and BMI of each user's current profile."""
    t = _tables(spark, tables_dir)
    return daily_plan.table_profile_features(t, DEFAULT_AS_OF_YEAR)


# ---- daily table ----------------------------------------------------------

def join_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series, heart and sleep summaries on each user's calories days."""
    return daily_plan.table_join_daily(_tables(spark, tables_dir))


def attach_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's profile values repeated on every one of their days."""
    t = _tables(spark, tables_dir)
    days = daily_plan.table_join_daily(t, needed=[]).select("user_id", "day")
    return daily_plan.attach_profile(days, daily_plan.table_profile_features(t, DEFAULT_AS_OF_YEAR))


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full daily feature table of the flat tables."""
    return daily_plan.daily_features(_tables(spark, tables_dir), DEFAULT_AS_OF_YEAR)


# ---- windows and scores ---------------------------------------------------

def check_model_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each model configuration, and whether it is usable."""
    return cfg.check_model_configs(_tables(spark, tables_dir).model_configs)


def _complete(t: Tables, c: cfg.ModelConfig) -> DataFrame:
    return window_ops.complete_days(scoring_plan.config_daily(t, c), c)


def complete_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with every configured feature present, as feature arrays."""
    t = _tables(spark, tables_dir)
    return _complete(t, _config(t))


def last_n_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last N complete days."""
    t = _tables(spark, tables_dir)
    c = _config(t)
    return window_ops.last_n_days(_complete(t, c), c.window_size)


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled feature arrays of each windowed day."""
    t = _tables(spark, tables_dir)
    c = _config(t)
    return window_ops.scale_features(window_ops.last_n_days(_complete(t, c), c.window_size), c).select(
        "user_id", "day", "scaled"
    )


def window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day count, first and latest day and staleness cutoff of each window."""
    t = _tables(spark, tables_dir)
    c = _config(t)
    return window_ops.window_summary(window_ops.last_n_days(_complete(t, c), c.window_size), c.max_data_staleness)


def gate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each user's window."""
    t = _tables(spark, tables_dir)
    return scoring_plan.windows_for(t, _config(t)).select(
        "user_id", "n_days", "first_day", "latest_day", "status"
    )


def feature_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate record and flattened scaled vector of each user's window."""
    t = _tables(spark, tables_dir)
    return scoring_plan.windows_for(t, _config(t)).select(
        "user_id", "n_days", "first_day", "latest_day", "status", "vector"
    )


def score_estimator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-estimator score of each accepted window."""
    t = _tables(spark, tables_dir)
    return scoring_plan.accepted_scores(t, _config(t))


def score_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-precision score of each accepted window."""
    t = _tables(spark, tables_dir)
    return scoring_plan.accepted_scores(t, _config(t), precision="float")


def score_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neural-network scores of every user under configuration 2."""
    t = _tables(spark, tables_dir)
    return scoring_plan.latest_scores(t, _config(t, 2))


def latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's latest fatigue score, or the reason there is none."""
    t = _tables(spark, tables_dir)
    return scoring_plan.latest_scores(t, _config(t))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per scoring outcome and how many sit at the staleness limit."""
    t = _tables(spark, tables_dir)
    c = _config(t)
    return scoring_plan.outcome_counts(scoring_plan.latest_scores(t, c), c.max_data_staleness)


def score_by_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's score under every valid configuration."""
    t = _tables(spark, tables_dir)
    return scoring_plan.score_by_config(t, cfg.valid_configs(t.model_configs))


def explain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature moved each user's score, under every valid configuration."""
    t = _tables(spark, tables_dir)
    return scoring_plan.explain_scores(t, cfg.valid_configs(t.model_configs))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week by week, how the features lie against the scaling of every valid configuration."""
    t = _tables(spark, tables_dir)
    return scoring_plan.feature_drift(t, cfg.valid_configs(t.model_configs))


def backfill_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score each user would have had on each past complete day."""
    t = _tables(spark, tables_dir)
    return scoring_plan.backfill_score_history(t, _config(t))


def trial_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone's score history by each stored model, next to the configured one."""
    t = _tables(spark, tables_dir)
    return stored_models.trial_stored_models(t, cfg.valid_configs(t.model_configs))


# ---- reports --------------------------------------------------------------

def fatigue_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each person stayed fatigued."""
    return insights.fatigue_episodes(backfill_score_history(spark, tables_dir))


def blocking_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which missing data source keeps most people from being scored."""
    t = _tables(spark, tables_dir)
    return insights.blocking_sources(t, cfg.valid_configs(t.model_configs))


def place_recent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each person's latest days stand among everyone's earlier days."""
    t = _tables(spark, tables_dir)
    return insights.place_recent_days(t, _config(t))


def duplicate_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates where a source that should have one record per day has several."""
    return reports.duplicate_days_report(_tables(spark, tables_dir))


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user counts of data-quality issues in the flat tables."""
    return reports.reading_quality_report(_tables(spark, tables_dir))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user day coverage of each source and complete days under config 1."""
    t = _tables(spark, tables_dir)
    return reports.coverage_report(t, _config(t))



# ---- upload messages ------------------------------------------------------

def _messages(t: Tables) -> DataFrame:
    return t.feed_messages


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload records that are not usable messages, with the reason."""
    return payload_ops.quarantine_bad_messages(_messages(_tables(spark, tables_dir)))


def split_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user document of each upload message, document as JSON text."""
    users = payload_ops.split_users(_messages(_tables(spark, tables_dir)))
    return users.select("msg_id", "user_pos", "userid", F.to_json("doc").alias("doc"))


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each user document before scoring."""
    return payload_ops.validate_users(payload_ops.split_users(_messages(_tables(spark, tables_dir))))


def unnest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows of the seven activity series of each valid user document."""
    return payload_ops.unnest_series(payload_ops.split_users(_messages(_tables(spark, tables_dir))))


def message_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily feature table of each valid user document in the upload messages."""
    return message_plan.message_daily_features(_messages(_tables(spark, tables_dir)), DEFAULT_AS_OF_YEAR)


def score_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every user document of every upload message under config 1."""
    t = _tables(spark, tables_dir)
    return message_plan.score_messages(_messages(t), _config(t))


def score_messages_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every user document under the network configuration 2."""
    t = _tables(spark, tables_dir)
    return message_plan.score_messages(_messages(t), _config(t, 2))


def score_messages_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-precision score of every user document under config 1."""
    t = _tables(spark, tables_dir)
    return message_plan.score_messages(_messages(t), _config(t), precision="float")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-document data-quality warnings of message scoring, plus bad messages."""
    t = _tables(spark, tables_dir)
    return message_plan.quality_report(_messages(t), _config(t))


def latest_result_per_userid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each userid, the result of their most recent upload message, kept current as messages arrive."""
    root = state.new_state_dir(spark, "latest-results")
    stream_messages.keep_latest_results(
        _stream_of(spark, tables_dir, "feed_messages"), _config(_tables(spark, tables_dir)), f"{root}/table", f"{root}/checkpoint", _buckets(spark)
    ).awaitTermination()
    return spark.read.parquet(f"{root}/table").select("userid", "msg_id", "user_pos", "status", "fas", "timestamp")


def score_merged_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of each userid on the combined history of all its uploads."""
    t = _tables(spark, tables_dir)
    config = _config(t)
    history = f"{state.new_state_dir(spark, 'uploads')}/history"
    upload_plan.store_uploads(_messages(t), config, history, _buckets(spark))
    return upload_plan.score_history(spark.read.parquet(history), config)


# ---- streams and incremental tables -----------------------------------------
# Each of these runs its streaming query (or batch merges) to completion over
# the input present now, in a fresh folder under the session's shared
# checkpoint folder, and returns the stored result.

def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A file stream of one table, whether stored as a single file or a folder."""
    path = table_path(tables_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return stream_sources.table_stream(spark, tables_dir, name, file_glob=f"{name}.parquet")
    return stream_sources.table_stream(spark, path, name)


def read_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload record delivered once, from the earliest offset."""
    root = state.new_state_dir(spark, "messages")
    query = stream_messages.deliver_messages(
        _stream_of(spark, tables_dir, "feed_messages"), f"{root}/out", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return state.read_batches(
        spark, f"{root}/out",
        "msg_id string, kafka_partition int, kafka_offset bigint, msg_ts timestamp_ntz, value string",
    )


def _score_stream_run(spark: SparkSession, tables_dir: str) -> str:
    t = _tables(spark, tables_dir)
    root = state.new_state_dir(spark, "scoring")
    query = stream_messages.score_message_stream(
        _stream_of(spark, tables_dir, "feed_messages"), _config(t), f"{root}/out", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return f"{root}/out"


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of scoring the upload messages as a stream, one row per user document."""
    return stream_messages.stream_results(spark, _score_stream_run(spark, tables_dir))


def write_result_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON result array written for each usable upload message by the stream."""
    return stream_messages.stream_packed(spark, _score_stream_run(spark, tables_dir))


def _buckets(spark: SparkSession) -> int:
    """Parts of a stored table: one per shuffle partition, the cluster's chosen parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def new_store(spark: SparkSession, tables_dir: str, with_scores: bool) -> stream_daily.DailyFeatureStore:
    """An empty stored daily table under the session's shared folder."""
    config = _config(_tables(spark, tables_dir)) if with_scores else None
    return stream_daily.DailyFeatureStore(
        spark, f"{state.new_state_dir(spark, 'daily')}/store", DEFAULT_AS_OF_YEAR, config, _buckets(spark))


def _store_without_readings(spark: SparkSession, tables_dir: str, with_scores: bool) -> stream_daily.DailyFeatureStore:
    """A store that has everything but the activity readings."""
    t = _tables(spark, tables_dir)
    store = new_store(spark, tables_dir, with_scores)
    store.merge(-1, heart_days=t.heart_days, sleep_logs=t.sleep_logs, profiles=t.profiles)
    return store


def _run_store_stream(spark: SparkSession, tables_dir: str, store: stream_daily.DailyFeatureStore) -> None:
    query = stream_daily.maintain_daily_features(
        _stream_of(spark, tables_dir, "activity_readings"), store, f"{store.root}/checkpoint"
    )
    query.awaitTermination()


def stream_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table maintained from the readings read as a stream."""
    store = _store_without_readings(spark, tables_dir, with_scores=False)
    _run_store_stream(spark, tables_dir, store)
    return store.daily()


def stream_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest scores kept current while the readings stream in."""
    store = _store_without_readings(spark, tables_dir, with_scores=True)
    _run_store_stream(spark, tables_dir, store)
    return store.scores()


def upsert_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table after merging the readings batch by batch, oldest first.

    Each batch holds the readings of one date of ingested_at and is merged as an upsert.
    """
    store = _store_without_readings(spark, tables_dir, with_scores=False)
    readings = _tables(spark, tables_dir).activity_readings
    stream_daily.merge_by_arrival(store, {"activity_readings": readings}, "ingested_at")
    return store.daily()


# ---- message files and publishing -------------------------------------------

def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat tables as upload messages of ten user documents each."""
    return publish_plan.publish_messages(_tables(spark, tables_dir))


def scan_message_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per JSON upload file of ``folder``: file name as msg_id, whole content."""
    return message_files.scan_message_files(spark, folder)


def score_message_folder(spark: SparkSession, folder: str, tables_dir: str,
                         config_id: int = DEFAULT_CONFIG_ID) -> DataFrame:
    """Scores of every upload file of ``folder``, with the configuration from ``tables_dir``."""
    config = _config(_tables(spark, tables_dir), config_id)
    return message_plan.score_message_files(message_files.scan_message_files(spark, folder), config)


def take_in_folder(spark: SparkSession, folder: str, tables_dir: str, out: str, config_id: int = DEFAULT_CONFIG_ID) -> DataFrame:
    """Score the upload files that came to ``folder`` since the last call with the same ``out``; returns all files taken in."""
    config = _config(_tables(spark, tables_dir), config_id)
    stream_files.intake_files(stream_files.file_stream(spark, folder), folder, config, out, f"{out}/checkpoint").awaitTermination()
    return stream_files.taken_files(spark, out)


def write_folder_results(spark: SparkSession, folder: str, tables_dir: str, out: str,
                         config_id: int = DEFAULT_CONFIG_ID) -> None:
    """Write one JSON result array per upload file of ``folder`` to the new folder ``out``."""
    config = _config(_tables(spark, tables_dir), config_id)
    message_plan.write_results_per_file(message_files.scan_message_files(spark, folder), config, out)
