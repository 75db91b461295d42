"""One made-up upload message with results worked out by hand, and one change to it per rule."""

from __future__ import annotations

import copy
import json

import pytest
from pyspark.sql import functions as F

from wearscore.config import ModelConfig
from wearscore.operators.payload import quarantine_bad_messages, split_users, unnest_series, validate_users
from wearscore.plans.messages import format_fas, message_daily, pack_results, quality_report, score_messages, scored_users
from wearscore.plans.publish import number_in_order
from wearscore.plans.scoring import score_by_config
from wearscore.sources.tables import Tables

CONFIG = ModelConfig(
    config_id=1, name="test", features=("calories_mean", "steps", "heart_rate_bpm_mean", "bmi"), window_size=2,
    max_data_staleness=3, deep_learning=False, as_of_year=2022, center=(2.0, 6000.0, 70.0, 25.0),
    scale=(2.0, 2000.0, 10.0, 5.0), model_kind="linear", weights=tuple(map(float, range(1, 9))), bias=10.0)


def series(*records: tuple[str, str]) -> list[dict]:
    return [{"dateTime": when, "value": value} for when, value in records]


def heart(day: str, summary: dict, *values: int) -> dict:
    samples = [{"time": f"{8 + i:02}:00:00", "value": v} for i, v in enumerate(values)]
    return {"activities-heart": [{"dateTime": day, "value": summary}], "activities-heart-intraday": {"dataset": samples}}


# A made-up person with five calorie days, of which three are complete.
PERSON = {
    "userid": "u1",
    "user": {"dateOfBirth": "1990-12-31", "gender": "FEMALE", "weight": 81, "height": 180},
    "activities-calories": series(
        ("2022-05-01 08:00:00", "1"), ("2022-05-02 08:00:00", "1"), ("2022-05-02 09:00:00", "3"),
        ("2022-05-04 08:00:00", "4"), ("2022-05-05 08:00:00", "9")),
    "activities-distance": series(("2022-05-02", "2.5")),
    "activities-steps": series(
        ("2022-05-01", "1000"), ("2022-05-02", "4000"), ("2022-05-03", "5000"), ("2022-05-04", "8000"),
        ("2022-05-04", "1"), ("2022-05-05", "9000"), ("2022-05-06", "7000")),
    "activities-minutesLightlyActive": series(("2022-05-02", "120")),
    "activities-minutesFairlyActive": series(("2022-05-02", "30")),
    "activities-minutesVeryActive": series(("2022-05-02", "10")),
    "activities-minutesSedentary": series(("2022-05-02", "700")),
    "heartrate": [
        heart("2022-05-01", {"restingHeartRate": 58}, 60), heart("2022-05-02", {"restingHeartRate": 55}, 60, 80),
        heart("2022-05-04", {}, 70, 90), heart("2022-05-05", {"restingHeartRate": 57})],
    "sleep": [
        {"dateOfSleep": "2022-05-02", "isMainSleep": True, "levels": {"summary": {"deep": {"minutes": 80}}}},
        {"dateOfSleep": "2022-05-02", "isMainSleep": False, "levels": {"summary": {"deep": {"minutes": 5}}}}],
}


def messages(spark, *values: str | None):
    return spark.createDataFrame([(f"m{i}", v) for i, v in enumerate(values)], "msg_id string, value string")


def changed(path: str, value) -> dict:
    """PERSON with one field set, or removed if ``value`` is ``...``."""
    person = copy.deepcopy(PERSON)
    *parents, last = path.split("/")
    at = person
    for key in parents:
        at = at[int(key) if isinstance(at, list) else key]
    if value is ...:
        del at[last]
    else:
        at[int(last) if isinstance(at, list) else last] = value
    return person


def test_score_and_daily_rows_worked_out_by_hand(spark):
    given = messages(spark, json.dumps([PERSON, {"userid": "u2"}]))
    for precision in ("double", "float"):
        scored = score_messages(given, CONFIG, precision)
        rows = [tuple(r) for r in scored.select("userid", "status", "fas", "timestamp").orderBy("user_pos").collect()]
        assert rows == [("u1", "ok", 26.0, "2022-05-04 00:00:00"), ("u2", "missing_field", None, None)]
    daily = message_daily(given, 2022).filter("in_calendar and user_pos = 0").orderBy("day").select(
        F.dayofmonth("day"), "calories_mean", "steps", "heart_rate_bpm_mean", "resting_heart_rate", "levels_summary_deep_minutes", "age", "gender", "bmi")
    assert [tuple(r) for r in daily.collect()] == [
        (1, 1.0, 1000.0, 60.0, 58.0, None, 32, 1, 25.0), (2, 2.0, 4000.0, 70.0, 55.0, 80.0, 32, 1, 25.0),
        (3, None, 5000.0, None, None, None, 32, 1, 25.0), (4, 4.0, 8000.0, 80.0, 70.0, None, 32, 1, 25.0),
        (5, 9.0, 9000.0, None, None, None, 32, 1, 25.0)]


def test_packed_results_in_input_order(spark):
    given = messages(spark, json.dumps([PERSON, {"userid": "u2"}]), "{}", "42")
    packed = pack_results(scored_users(given, CONFIG))
    assert {r["msg_id"]: json.loads(r["result"]) for r in packed.collect()} == {
        "m0": [{"userid": "u1", "fas": "26.0", "timestamp": "2022-05-04 00:00:00"}, {"userid": "u2", "fas": "nan", "timestamp": "nan"}],
        "m1": []}


def test_status_of_each_broken_document(spark):
    cases = [
        (changed("user", ...), "missing_field"), (changed("userid", ...), "missing_field"),
        (changed("user/height", ...), "missing_field"), (changed("sleep", []), "missing_field"),
        (changed("activities-steps", ...), "missing_field"), (changed("heartrate", ...), "missing_field"),
        (changed("activities-steps", []), "valid"), (changed("user/height", 0), "bad_value"),
        (changed("activities-steps/0/value", "abc"), "bad_value"), (changed("activities-steps/0/dateTime", "soon"), "bad_value"),
        (PERSON, "valid"), ("text", "missing_field")]
    given = messages(spark, json.dumps([doc for doc, _ in cases]))
    got = [r["status"] for r in validate_users(split_users(given)).orderBy("user_pos").collect()]
    assert got == [status for _, status in cases]


def test_only_one_json_value_makes_a_message(spark):
    # Deliberately broken texts.
    cases = {
        '[{"userid": "a"}] xyz': "not_json", "[] []": "not_json", '[{"userid": "a"}': "not_json", "": "not_json", "  ": "not_json",
        None: "not_json", '[],"end":1} x': "not_json", '[1],"x":[2]': "not_json", '[],"a":1': "not_json", "[1],[2]": "not_json",
        "[1]],[[2]": "not_json", "['a']": "not_json", "[NaN]": "not_json", "42": "not_array", "null": "not_array", '{"a": []}': "not_array",
        "{}": None, '""': None, " [] \n": None}
    got = {r["msg_id"]: r["reason"] for r in quarantine_bad_messages(messages(spark, *cases)).collect()}
    assert [got.get(f"m{i}") for i in range(len(cases))] == list(cases.values())


def test_the_last_value_of_a_repeated_key_counts(spark):
    person = json.dumps(PERSON)
    twice = person.replace('"height": 180', '"height": 0, "height": 180').replace('"userid": "u1"', '"userid": "x", "userid": "y"')
    given = messages(spark, f'[{twice}, {person}, {{"userid": 1, "userid": [2, {{"a": 1, "a": 3}}]}}]', f"[{twice}] xyz")
    rows = score_messages(given, CONFIG).select("msg_id", "userid", "status", "fas").orderBy("user_pos").collect()
    assert [tuple(r) for r in rows] == [("m0", "y", "ok", 26.0), ("m0", "u1", "ok", 26.0), ("m0", '[2,{"a":3}]', "missing_field", None)]


def test_messages_of_any_size_keep_their_users(spark):
    # About 150 MB: three users who each have 50 MB of heart rates.
    samples = F.array_join(F.array_repeat(F.lit('{"time":"00:00:00","value":71}'), 1_600_000), ",")
    user = F.concat(F.lit('{"userid":"u","heartrate":['), samples, F.lit("]}"))
    given = spark.range(1).select(F.lit("m").alias("msg_id"), F.concat(F.lit("["), F.array_join(F.array_repeat(user, 3), ","), F.lit("]")).alias("value")).persist()
    assert given.select(F.length("value") > 140_000_000).first()[0]
    assert [r["userid"] for r in split_users(given).select("userid").collect()] == ["u"] * 3


def test_one_absurd_date_does_not_fill_the_calendar(spark):
    early = {"dateTime": "0001-01-01 08:00:00", "value": "1"}
    person = changed("activities-calories", [early, *PERSON["activities-calories"]])
    given = messages(spark, json.dumps([person]))
    assert message_daily(given, 2022, fill_gaps=False).count() < 10
    assert score_messages(given, CONFIG).first()["fas"] == 26.0


def test_multi_value_form_is_decided_per_record(spark):
    mixed = changed("activities-distance", [
        {"dateTime": "2022-05-01", "value": "1.5"}, {"dateTime": "2022-05-02", "value.tracker": "1", "value.manual": "2"}])
    rows = unnest_series(split_users(messages(spark, json.dumps([mixed])))).filter("series = 'distance'").orderBy("seq").collect()
    assert [r["value"] for r in rows] == [1.5, None]


def test_quality_counts_cover_rejected_documents(spark):
    given = messages(spark, json.dumps([PERSON, changed("user", ...)]), "oops")
    got = {(r["msg_id"], r["user_pos"], r["issue"]): r["n"] for r in quality_report(given, CONFIG).collect()}
    assert got == {
        ("m0", 0, "resting_imputed"): 1, ("m0", 1, "resting_imputed"): 1, ("m0", 1, "missing_field"): 1, ("m1", -1, "bad_message"): 1}


@pytest.mark.parametrize("value, text", [
    (26.0, "26.0"), (1.23456789012e-5, "0.0000123456789012"), (-3.3e-14, "-0.000000000000033"), (1e-5, "0.00001"),
    (1.5e7, "15000000.0"), (-1.23456789012e8, "-123456789.012"), (1e22, "1" + "0" * 22 + ".0"), (None, "nan")])
def test_score_text_keeps_every_digit(spark, value, text):
    row = spark.createDataFrame([(value,)], "fas double").select(format_fas(F.col("fas"))).first()
    assert row[0] == text


def test_numbering_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("user_id"))
        got = number_in_order(ids, "user_id", 16)
        assert got.agg(F.countDistinct("idx"), F.min("idx"), F.max("idx")).first() == (400_000, 0, 399_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_no_configuration_gives_no_scores(spark, sf0001):
    assert score_by_config(Tables(spark, sf0001), []).collect() == []
