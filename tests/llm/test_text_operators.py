"""Secrets, quality, language, mixing, packing and URL rules on rows made up by the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearscore.llm.language_model import fit_languages, identify_languages
from wearscore.llm.nearest_vectors import nearest_vectors
from wearscore.llm.quality_model import fit_quality, score_quality
from wearscore.llm.quotation_threads import quotation_threads
from wearscore.llm.secret_scan import RULES, find_secrets, trigram_query
from wearscore.llm.sequence_packing import PackingPlan, pack_documents
from wearscore.llm.source_mix import mix_sources, mixed_documents
from wearscore.llm.url_rules import judge_urls


def docs(spark, texts, source="s"):
    rows = [(i, t, source, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double")


def test_secrets_match_the_plain_expressions(spark):
    # Made-up credentials, and texts that look a little like them.
    texts = [
        None, "", "password: token: abcdefghij", "é Token='abcdefgh' TOKEN=short api_key = \"A/b+c.d-e=\"", "AKIA" + "Q" * 12 + " AKIA1",
        "x" + "0a" * 16 + "G " + "0a" * 15, "passwd=" + "f0" * 20, "token=abcdefgh1 " * 3000, "-----BEGIN RSA PRIVATE KEY-----", "to ken=abcdefghij"]
    want = {}
    for i, text in enumerate(texts):
        want[i] = sorted(
            (m.start(), rank, m.end(), r.kind)
            for rank, r in enumerate(RULES)
            for m in re.finditer(r.pattern, text or "", re.A | (re.I if r.any_case else 0)) if len(m[r.group]) >= r.least)
    got = {r["doc_id"]: [tuple(s)[:4] for s in r["secrets"]] for r in find_secrets(docs(spark, texts)).collect()}
    assert got == want
    assert find_secrets(docs(spark, texts).limit(0)).collect() == []
    nameless = find_secrets(docs(spark, texts).withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert sorted([tuple(s)[:4] for s in r["secrets"]] for r in nameless) == sorted(want.values())


def test_trigram_queries():
    three = lambda s: frozenset(s[i: i + 3] for i in range(len(s) - 2))
    assert trigram_query("(secret|api_?key)=+[0-9]") == [{three("secret"), three("apikey"), three("api_key")}]
    assert trigram_query("[0-9a-f]{32,}") == [] and trigram_query("AKIA[A-Z]+xyz") == [{three("akia")}, {three("xyz")}]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["the", "river", "runs", "slowly", "home."], k=rng.randint(3, 200))) for _ in range(200)]
    bad = [" ".join(w + "$$$" for w in t.split()) for t in good]
    table = docs(spark, [*good, *bad, None, ""])
    labels = table.filter("doc_id < 400").select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    scored = {r["doc_id"]: r["score"] for r in score_quality(table, fit_quality(table, labels.filter("doc_id % 2 = 0"))).collect()}
    assert all((scored[i] > 0.5) == (i < 200) for i in range(400) if i % 2) and all(0 <= s <= 1 for s in scored.values())
    constant = fit_quality(table, labels.limit(0))
    assert {r["score"] > 0.9 for r in score_quality(table, constant).collect()} == {True}
    assert score_quality(table.limit(0), constant).collect() == []


def test_language_on_held_out_texts(spark):
    rng = random.Random(6)
    words = {"en": ["the", "with", "shall", "thing"], "fr": ["été", "que", "voilà", "les"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(4, 300))), lang) for i, lang in enumerate(["en", "fr"] * 100)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "fr"), (902, "", None)], "doc_id long, text string, lang string")
    model = fit_languages(table.filter("doc_id % 4 < 2"))
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(table, model).collect()}
    held_out = [(got[i], lang) for i, _, lang in rows if i % 4 >= 2]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert {got[i] for i in (900, 901, 902)} == {"und"}
    assert {r["lang_pred"] for r in identify_languages(table, fit_languages(table.limit(0))).collect()} == {"und"}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7 * 5), s) for i, s in enumerate(["a"] * 300 + ["b"] * 20 + ["c"] * 60 + [None] * 20)]
    table = spark.createDataFrame([*rows, (7, None, "a"), (8, "w " * 5000, "a")], "doc_id long, text string, source string")
    parts = mix_sources(table, [5, 2, 1], slots=4096).toPandas()
    size = {s: g.drop_duplicates(["doc_id", "size"])["size"].sum() for s, g in parts.groupby("source", dropna=False)}
    total = sum(size.values())
    # By hand: shares 5, 2, 1, 5 of 13; a source that would exceed three times its size stops there.
    weights, target = dict(zip(sorted(size, key=lambda s: (s != s, str(s))), [5, 2, 1, 5])), {}
    while True:
        rest, share = total - sum(target.values()), sum(w for s, w in weights.items() if s not in target)
        full = [s for s, w in weights.items() if s not in target and rest * w / share > 3 * size[s]]
        if not full:
            break
        target |= {s: 3 * size[s] for s in full}
    target |= {s: rest * w / share for s, w in weights.items() if s not in target}
    taken = parts.groupby("source", dropna=False)["words"].sum()
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert (parts.groupby(["doc_id", "size"])["words"].sum().reset_index().eval("words <= 3 * size")).all()
    assert parts["slot"].dropna().nunique() <= 4096
    assert mix_sources(table.limit(0), [1]).collect() == []
    mixed = mixed_documents(table.filter("doc_id > 8"), [5, 2, 1])
    copies = mixed.groupBy("doc_id", F.trim("text").alias("text")).count().collect()
    assert mixed.columns == table.columns and copies and all(r["text"] and r["count"] <= 3 for r in copies)


def test_mix_takes_from_a_tiny_source_beside_a_huge_one(spark):
    table = spark.createDataFrame([(1, "w " * 100_000, "a"), (2, "w w", "b"), (3, "w", "c")], "doc_id long, text string, source string")
    parts = mix_sources(table, [1], slots=64).groupBy("doc_id").agg(F.sum("words").alias("words"), F.count("slot").alias("slots"))
    got = {r["doc_id"]: (r["words"], r["slots"]) for r in parts.collect()}
    assert got[2][0] == 6 and got[3][0] == 3 and min(slots for _, slots in got.values()) > 0


@pytest.fixture
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_restores_every_document(spark, tokenizer_path):
    from tokenizers import Tokenizer

    texts = [None, "", "it's a\n\n test", "x  é è", "a <|endoftext|>.b", *("word%d, " % i * i for i in range(1, 60)), "many words " * 3000]
    rows = pack_documents(docs(spark, texts), tokenizer_path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 256 for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]: r["start"] + r["length"]].tobytes()) for r in own)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(docs(spark, []), tokenizer_path).collect() == []


def test_plan_is_close_to_the_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 2049, 20_000), minlength=2049)
    bound = -(-int((counts * np.arange(2049)).sum()) // 2048)
    assert PackingPlan(counts, 2048).sequences <= 1.02 * bound


def test_longest_url_rule_wins(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "x://example.org": ("example.org", "", None, "allow"),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"), "x://a.com/de/#/y": ("a.com", "/de/", "com/de/", "block"),
        "a.com/de/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "x://com?/de/": ("com", "", None, "allow")}
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    assert [tuple(r)[1:] for r in judge_urls(table, rules).orderBy("page_id").collect()] == list(urls.values())
    assert judge_urls(table.limit(0), rules).collect() == []


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    v = rng.normal(size=(300, 8)).astype(np.float32)
    v[100:160] = v[100]  # equal vectors: ties go to the smaller id
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (1005, []), rows[3]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_vectors(table, "vec_id % 20 = 0", k=5, block=64).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    wide = v.astype(float)
    for q in range(0, 300, 20):
        scores = (wide * wide[q]).sum(1)
        assert got[q] == [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
    assert len(got) == 15 and nearest_vectors(table.limit(0), "vec_id = 0").collect() == []


def test_quotes_link_messages(spark):
    # A made-up exchange of mails.
    mails = [
        (1, "Shall we meet?\nOn Monday?"), (2, "> Shall we meet?\n> On  MONDAY?\n\nYes."), (3, ">> shall we meet?\n>> on monday?\n> Yes.\nGood."),
        (4, "> never written\nWhat?"), (5, None), (6, ""), (7, "> Good.\nFine.\n> Yes.\nBye")]
    rows = quotation_threads(spark.createDataFrame(mails, "message_id long, text string")).orderBy("message_id").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (None, 1, 0, "Shall we meet?\nOn Monday?"), (1, 1, 1, "Yes."), (2, 1, 2, "Good."), (None, 4, 0, "What?"), (None, 5, 0, ""),
        (None, 6, 0, ""), (3, 1, 3, "Fine.\nBye")]
    assert quotation_threads(spark.createDataFrame([], "message_id long, text string")).collect() == []


@pytest.mark.parametrize("parts", [1, 64])
def test_common_replies_stay_in_their_conversation(spark, parts):
    # Made-up mails: two conversations with the same short answer.
    mails = [
        (1, "Is the boat ready?"), (2, "> Is the boat ready?\n\nThanks!"), (3, "Is the train late?"), (4, "> Is the train late?\n\nThanks!"),
        (5, ">> Is the boat ready?\n\n> Thanks!\n\nAhoy"), (6, ">> Is the train late?\n\n> Thanks!\n\nBye"), (7, "> Thanks!\n\nFor what?")]
    rows = quotation_threads(spark.createDataFrame(mails, "message_id long, text string"), parts=parts).collect()
    assert {r["message_id"]: (r["reply_to"], r["conversation_id"]) for r in rows} == {
        1: (None, 1), 2: (1, 1), 3: (None, 3), 4: (3, 3), 5: (2, 1), 6: (4, 3), 7: (4, 3)}


def test_trimmed_quotes_match_a_plain_search(spark):
    """Each mail quotes one line, or some, of an earlier paragraph, under a line that announces the quote."""
    # Made-up mails.
    rng = random.Random(3)
    mails, said, want = [], {}, {}
    for i in range(1, 120):
        lines = [f"{rng.choice(['boat', 'train', 'bus'])} {rng.randint(1, 40)} leaves at {rng.randint(1, 12)}" for _ in range(rng.randint(2, 5))]
        quoted = []
        if said and rng.random() < 0.8:
            source = said[rng.choice(list(said))]
            start = rng.randrange(len(source))
            quoted = source[start: start + rng.randint(1, 3)]
            exact = [k for k, v in said.items() if v == quoted]
            longest = max(quoted, key=lambda line: (len(line), line))
            want[i] = max(exact or [k for k, v in said.items() if longest in v])
        announced = ["On Monday, Ann wrote:", ""] if quoted else []
        mails.append((i, "\n".join([*announced, *(f"> {line.upper()}" for line in quoted), "", *lines])))
        said[i] = lines
    rows = quotation_threads(spark.createDataFrame(mails, "message_id long, text string"), parts=5).collect()
    assert {r["message_id"]: r["reply_to"] for r in rows if r["reply_to"]} == want
    assert {r["message_id"]: r["text"].split("\n") for r in rows} == said


def test_only_lines_before_a_quote_announce_it(spark):
    # Made-up mails; the last one quotes a mail that has a quote with its announcement.
    mails = [
        (1, "On Sunday Bob wrote:\nnothing"), (2, "On Monday, Ann wrote:\n> nothing\nSee above:\n> nothing"),
        (3, "> On Monday, Ann wrote:\n>> nothing\n> See above:\nYes")]
    rows = quotation_threads(spark.createDataFrame(mails, "message_id long, text string")).orderBy("message_id").collect()
    assert [(r["reply_to"], r["text"]) for r in rows] == [
        (None, "On Sunday Bob wrote:\nnothing"), (1, "See above:"), (2, "Yes")]
