"""Scores over the combined uploads of each person."""

from __future__ import annotations

from wearscore import jobs
from wearscore.config import load_config
from wearscore.plans import uploads
from wearscore.sources.tables import Tables


def rows(df):
    return {r["userid"]: r for r in df.collect()}


def test_merging_in_batches_equals_one_pass(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    config = load_config(tables.model_configs, 1)
    whole = rows(jobs.score_merged_uploads(spark, sf0001))
    odd, even = (tables.feed_messages.filter(f"kafka_offset % 2 = {r}") for r in (1, 0))
    for batch in (odd, even, odd):
        uploads.store_uploads(batch, config, f"{scratch}/history", buckets=3)
    assert rows(uploads.score_history(spark.read.parquet(f"{scratch}/history"), config)) == whole


def test_one_valid_document_scores_like_its_message(spark, sf0001):
    whole = rows(jobs.score_merged_uploads(spark, sf0001))
    documents = {}
    for r in jobs.score_messages(spark, sf0001).filter("userid is not null").collect():
        documents.setdefault(r["userid"], []).append(r)
    assert set(documents) == set(whole)
    single = 0
    for userid, found in documents.items():
        valid = [r for r in found if r["status"] not in ("missing_field", "bad_value")]
        if not valid:
            assert (whole[userid]["status"], whole[userid]["n_days"]) == ("too_few_days", 0)
        if len(valid) == 1:
            single += 1
            assert whole[userid]["status"] == valid[0]["status"]
            assert (whole[userid]["fas"] is None) == (valid[0]["fas"] is None)
            assert abs((whole[userid]["fas"] or 0) - (valid[0]["fas"] or 0)) < 1e-9
    assert single
