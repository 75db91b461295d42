"""Message files, publishing and the message scoring path, against brute force."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_frames_equal
from wearscore import jobs
from wearscore.plans import messages as message_plan
from wearscore.plans.publish import publish_messages
from wearscore.series import SERIES_NAMES


def test_scan_keeps_every_file_whole(spark, scratch):
    # Made-up upload files for the test: odd layouts, an empty file and broken JSON.
    contents = {
        "a": '[{"userid": "u1"}]',
        "b": "",
        "c": '  [\n  {"userid": "u2"},\n  {"userid": null}\n]\n',
        "d": '[{"userid": "u3"',
        "e": "{}",
        "f": '""',
        "g": "42",
    }
    for name, text in contents.items():
        Path(f"{scratch}/{name}.json").write_text(text, encoding="utf-8")
    Path(f"{scratch}/ignored.txt").write_text("[]", encoding="utf-8")
    got = {r["msg_id"]: r["value"] for r in jobs.scan_message_folder(spark, scratch).collect()}
    assert got == contents

    files = jobs.scan_message_folder(spark, scratch)
    bad = {r["file"]: r["reason"] for r in message_plan.quarantine_message_files(files).collect()}
    assert bad == {"b": "not_json", "d": "not_json", "g": "not_array"}


def test_score_message_files_equals_message_scores(spark, sf0001, scratch):
    table = pq.read_table(f"{sf0001}/feed_messages.parquet")
    for msg_id, value in zip(table.column("msg_id").to_pylist(), table.column("value").to_pylist()):
        Path(f"{scratch}/{msg_id.replace('/', '_')}.json").write_bytes(value.encode("utf-8"))
    got = jobs.score_message_folder(spark, scratch, sf0001)
    want = jobs.score_messages(spark, sf0001).select(
        F.regexp_replace("msg_id", "/", "_").alias("file"), "user_pos", "userid", "status", "fas", "timestamp"
    )
    assert assert_frames_equal(got, want, ["file", "user_pos"]) > 0


def test_each_upload_file_gets_one_result_array(spark, sf0001, scratch):
    # Made-up uploads: no users, users without any data, and text that is no message.
    uploads = {"none": "[]", "two": '[{"userid": "A1"}, {"userid": 7}]', "broken": "[{", "empty": ""}
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    for name, text in uploads.items():
        (inbox / f"{name}.json").write_text(text)
    out = f"{scratch}/results"
    jobs.write_folder_results(spark, str(inbox), sf0001, out)
    got = {r["file"]: json.loads(r["value"]) for r in spark.read.text(out).collect()}
    rejected = {"fas": "nan", "timestamp": "nan"}
    assert got == {"none": [], "two": [{"userid": "A1"} | rejected, {"userid": 7} | rejected]}


def test_publish_messages_by_brute_force(spark, sf0001):
    rows = jobs.publish_messages(spark, sf0001).orderBy("msg_id").collect()
    docs = [d for r in rows for d in json.loads(r["value"])]
    assert [r["msg_id"] for r in rows] == list(range(len(rows)))
    assert all(len(json.loads(r["value"])) == 10 for r in rows[:-1])

    readings = pq.read_table(f"{sf0001}/activity_readings.parquet").to_pylist()
    users = set()
    for t in ("activity_readings", "heart_days", "sleep_logs", "profiles"):
        users |= set(pq.read_table(f"{sf0001}/{t}.parquet").column("user_id").to_pylist())
    users.discard(None)
    assert [d["userid"] for d in docs] == sorted(users, key=lambda u: u.encode("utf-8"))

    # Each series holds one record per distinct reading id, in id order.
    expected = defaultdict(dict)
    for r in readings:
        if r["metric"] in SERIES_NAMES:
            expected[(r["user_id"], r["metric"])][r["reading_id"]] = r
    for d in docs:
        for key in SERIES_NAMES:
            want = [expected[(d["userid"], key)][i] for i in sorted(expected.get((d["userid"], key), {}))]
            got = d[key]
            assert len(got) == len(want)
            for g, w in zip(got, want):
                assert g["dateTime"] == w["date_time"]
                if w["value_fields"] is not None:
                    assert {k: v for k, v in g.items() if k != "dateTime"} == dict(w["value_fields"])
                else:
                    assert g["value"] == w["value"]

    heart = defaultdict(list)
    for h in sorted(pq.read_table(f"{sf0001}/heart_days.parquet").to_pylist(), key=lambda h: h["heart_day_id"]):
        heart[h["user_id"]].append(h)
    for d in docs:
        assert [o["activities-heart"][0]["dateTime"] for o in d["heartrate"]] == [
            h["summary_date"] for h in heart[d["userid"]]
        ]
        assert [("restingHeartRate" in o["activities-heart"][0]["value"]) for o in d["heartrate"]] == [
            bool(h["resting_present"]) for h in heart[d["userid"]]
        ]


def test_published_messages_score_like_the_tables(spark, sf0001):
    t = jobs._tables(spark, sf0001)
    # One unreadable reading rejects a whole document, while the tables only leave that reading out.
    readable = t.activity_readings.join(jobs.quarantine_bad_readings(spark, sf0001), "reading_id", "left_anti")
    published = publish_messages(t.replaced(activity_readings=readable)).select(
        F.col("msg_id").cast("string").alias("msg_id"),
        F.lit(0).alias("kafka_partition"),
        F.col("msg_id").alias("kafka_offset"),
        F.lit(None).cast("timestamp_ntz").alias("msg_ts"),
        "value",
    )
    scored = message_plan.score_messages(published, jobs._config(t))
    # Every published document gets exactly one result, under its own userid.
    got = sorted(r["userid"] for r in scored.select("userid").collect())
    want = sorted(r["user_id"] for r in jobs._tables(spark, sf0001).profiles.select("user_id").distinct().collect())
    assert len(got) == len(set(got)) == published.count() * 10 - (10 - len(got) % 10) % 10
    assert set(want) <= set(got)
    of_tables = {r["user_id"]: (r["status"], r["fas"]) for r in jobs.latest_scores(spark, sf0001).collect()}
    of_messages = {r["userid"]: (r["status"], r["fas"]) for r in scored.filter("status not in ('missing_field', 'bad_value')").collect()}
    assert any(fas is not None for _, fas in of_messages.values())
    for user, (status, fas) in of_messages.items():
        want_status, want_fas = of_tables[user]
        assert status == want_status and (fas == want_fas or abs(fas - want_fas) < 1e-9), user


@pytest.mark.parametrize("config_id, job", [(1, jobs.score_messages), (1, jobs.score_messages_float32), (2, jobs.score_messages_network)])
def test_scores_equal_plain_numpy_over_the_daily_rows(spark, sf0001, config_id, job):
    config = jobs._config(jobs._tables(spark, sf0001), config_id)
    days = defaultdict(list)
    for r in jobs.message_daily_features(spark, sf0001).select("msg_id", "user_pos", "day", *config.columns).collect():
        if all(r[c] is not None for c in config.columns):
            days[r["msg_id"], r["user_pos"]].append((r["day"], [float(r[c]) for c in config.columns]))
    seen = set()
    for r in job(spark, sf0001).filter("status not in ('missing_field', 'bad_value')").collect():
        window = sorted(days[r["msg_id"], r["user_pos"]])[-config.window_size:]
        seen.add(r["status"])
        if len(window) < config.window_size:
            assert (r["status"], r["fas"]) == ("too_few_days", None)
        elif (window[-1][0] - window[0][0]).days > config.max_data_staleness:
            assert (r["status"], r["fas"]) == ("stale_window", None)
        else:
            vector = ((np.array([x for _, x in window]) - config.center) / config.scale).ravel()
            if config.model_kind == "mlp":
                hidden = np.reshape(config.hidden_weights, (len(config.hidden_bias), -1)) @ vector + config.hidden_bias
                vector = np.maximum(hidden, 0)
            want = vector @ np.array(config.weights) + config.bias
            error = 1e-4 if job is jobs.score_messages_float32 else 1e-9
            assert r["status"] == "ok" and r["fas"] == pytest.approx(want, rel=error, abs=error)
            assert r["timestamp"] == f"{window[-1][0]} 00:00:00"
    assert "ok" in seen


def test_long_histories_are_joined_in_stretches(spark):
    from wearscore.plans.publish import RECORD_KEYS, record_stretches, series_records
    from wearscore.sources.tables import SCHEMAS, Tables

    # Made-up readings of one account, delivered in no order; value i has id i.
    readings = spark.sql("""select id reading_id, 'u' user_id, 'activities-steps' metric, '2026-03-01' date_time, string(id) value,
        cast(null as map<string,string>) value_fields, timestamp_ntz'2026-03-01' ingested_at from range(2500) order by hash(id)""")
    none = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("heart_days", "sleep_logs", "profiles")}
    tables = Tables(spark, "").replaced(activity_readings=readings, **none)
    assert record_stretches(series_records(tables)).count() == 3
    (message,) = publish_messages(tables).collect()
    (document,) = json.loads(message["value"])
    assert [r["value"] for r in document.pop("activities-steps")] == [str(i) for i in range(2500)]
    assert document == {"userid": "u"} | {key: [] for key in RECORD_KEYS if key != "activities-steps"}
