"""Upload files taken in over restarts, results kept current, and stored models next to configured ones."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_frames_equal
from test_streaming import split_table, stage
from wearscore import jobs
from wearscore.config import load_config
from wearscore.functions.scoring import network_score
from wearscore.plans import stored_models
from wearscore.plans.scoring import config_daily, score_history
from wearscore.sources.tables import Tables
from wearscore.streaming import messages as stream_messages
from wearscore.streaming.sources import table_stream
from wearscore.streaming.state import read_batches


def put(folder: Path, name: str, content: bytes) -> None:
    """Let a file appear complete, as an upload does."""
    folder.mkdir(exist_ok=True)
    (folder / f".{name}").write_bytes(content)
    (folder / f".{name}").rename(folder / f"{name}.json")


def test_each_upload_file_is_taken_in_once(spark, sf0001, scratch):
    table = pq.read_table(f"{sf0001}/feed_messages.parquet").slice(0, 12)
    uploads = {m.replace("/", "_"): v.encode() for m, v in zip(table["msg_id"].to_pylist(), table["value"].to_pylist())}
    # Made-up files that are no messages, and one that is Latin-1.
    uploads |= {"latin": '[{"userid": "é"}]'.encode("latin-1"), "wide": "[]".encode("utf-16"), "cut": b"[{", "number": b"42", "none": b"", "void": b"{}"}
    inbox, out = Path(scratch) / "inbox", f"{scratch}/out"
    for half in (0, 1):
        for i, (name, content) in enumerate(uploads.items()):
            if i % 2 == half:
                put(inbox, name, content)
        taken = jobs.take_in_folder(spark, str(inbox), sf0001, out)
    rows = {r["file"]: tuple(r)[1:] for r in taken.collect()}
    assert taken.count() == len(rows) == len(uploads)
    odd = {"latin": "not_utf8", "wide": "not_utf8", "cut": "not_json", "number": "not_array", "none": "not_json", "void": "scored"}
    assert {name: rows.pop(name) for name in odd} == {name: (outcome, 0, 0) for name, outcome in odd.items()}
    scores = jobs.score_messages(spark, sf0001).groupBy(F.translate("msg_id", "/", "_").alias("f")).agg(F.count("*"), F.count_if(F.col("status") == "ok"))
    want = {r["f"]: tuple(r)[1:] for r in scores.collect()}
    assert {f: (users, ok) for f, (_, users, ok) in rows.items()} == {f: want.get(f, (0, 0)) for f in rows}
    written = {p.parent.name.removeprefix("file="): json.loads(p.read_text()) for p in Path(out).glob("results/*/file=*/part-*")}
    assert {f: len(r) for f, r in written.items()} == {f: users for f, (outcome, users, _) in rows.items() if outcome == "scored"} | {"void": 0}


def test_latest_results_and_records_survive_a_restart(spark, sf0001, scratch):
    parts = split_table(f"{sf0001}/feed_messages.parquet", f"{scratch}/cut", 3, "msg_ts")
    config = load_config(Tables(spark, sf0001).model_configs, 1)
    for arriving in (parts[2:], parts[:2]):
        stage(arriving, f"{scratch}/inbox")
        stream = lambda: table_stream(spark, f"{scratch}/inbox", "feed_messages", files_per_trigger=1)
        stream_messages.keep_latest_results(stream(), config, f"{scratch}/latest", f"{scratch}/c1", buckets=3).awaitTermination()
        stream_messages.deliver_messages(stream(), f"{scratch}/records", f"{scratch}/c2").awaitTermination()
    want = jobs.latest_result_per_userid(spark, sf0001)
    assert assert_frames_equal(spark.read.parquet(f"{scratch}/latest").select(*want.columns), want, ["userid"]) > 0
    records = read_batches(spark, f"{scratch}/records")
    assert assert_frames_equal(records, spark.read.parquet(f"{sf0001}/feed_messages.parquet").select(*records.columns), ["msg_id"]) > 0


def test_half_a_batch_stays_unseen(spark, sf0001, scratch):
    from wearscore.streaming.state import finish_batch, read_finished, write_batch

    for batch_id in (0, 1):
        write_batch(spark.range(batch_id + 1), f"{scratch}/rows", batch_id)
    finish_batch(spark, scratch, 0)
    assert read_finished(spark, scratch, "rows", "id long").count() == 1
    records = stream_messages.result_records(spark.createDataFrame([("m", "[]")], "msg_id string, result string"), 7).first()
    assert (records["key"], records["value"], [tuple(h) for h in records["headers"]]) == ("m", "[]", [("batch", b"7")])


def test_stored_models_score_each_window_alike(spark, sf0001):
    tables = Tables(spark, sf0001)
    config = load_config(tables.model_configs, 2)
    rows = {(r["user_id"], r["day"]): r for r in stored_models.trial_stored_models(tables, [config]).collect()}
    model = stored_models.open_model(tables.model_files.filter("config_id = 2").first()["content"])
    windows = score_history(config_daily(tables, config), config).filter("status = 'ok'").collect()
    assert len(windows) == len(rows) > 0
    for w in windows:
        row = rows[w["user_id"], w["day"]]
        assert abs(row["fas"] - w["fas"]) < 1e-9
        alone = stored_models.run_model(model, np.array([w["vector"]]))[0]
        assert abs(row["stored_fas"] - alone) <= 1e-4 * max(1, abs(alone))


def test_files_that_hold_no_fitting_model_give_no_rows(spark, sf0001):
    tables = Tables(spark, sf0001)
    config = load_config(tables.model_configs, 1)
    other = tables.model_files.filter("config_id = 2").first()["content"]
    for content in (None, b"", b"no model", other):
        files = spark.createDataFrame([(1, "x", content)], "config_id long, path string, content binary")
        assert stored_models.trial_stored_models(tables.replaced(model_files=files), [config]).count() == 0


def test_networks_of_any_depth_equal_plain_numpy(spark):
    rng = np.random.default_rng(3)
    sizes = [6, 5, 4, 3, 1]
    layers = [(rng.normal(size=(n, m)), rng.normal(size=n)) for m, n in zip(sizes, sizes[1:])]
    x = rng.normal(size=(20, 6))
    want = x
    for i, (weights, bias) in enumerate(layers):
        want = want @ weights.T + bias
        want = np.maximum(want, 0) if i < len(layers) - 1 else want
    score = network_score(F.col("v"), [(w.ravel().tolist(), b.tolist()) for w, b in layers])
    got = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "i int, v array<double>").orderBy("i").select(score).collect()
    assert np.allclose([r[0] for r in got], want[:, 0])


def test_many_small_results_are_written_by_many_tasks(spark, sf0001, scratch):
    # Made-up uploads without users: their results are tiny.
    for i in range(40):
        put(Path(scratch) / "inbox", f"upload {i}", b"[]")
    jobs.take_in_folder(spark, f"{scratch}/inbox", sf0001, f"{scratch}/out")
    jobs.write_folder_results(spark, f"{scratch}/inbox", sf0001, f"{scratch}/once")
    for written in (list(Path(scratch).glob("out/results/*/file=*/part-*")), list(Path(scratch).glob("once/file=*/part-*"))):
        assert len(written) == 40 and {p.read_text() for p in written} == {"[]\n"}
        assert len({p.name.split("-")[1] for p in written}) > 1
