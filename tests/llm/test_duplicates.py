"""Exact and near duplicates against brute force on texts made up by the test."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearscore.llm import near_duplicates as near_duplicates_module
from wearscore.llm.exact_duplicates import exact_duplicates
from wearscore.llm.graph import connected_components
from wearscore.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id int, size string"


def table(spark, texts):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA)


def word_sets(text: str | None, width: int) -> set:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", "  \n ", "one", "One", "two words", "two  words", "two", "word " * 30_000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([14, 60, 200]))
        for changes in (0, 0, 1, 1, 2, 3, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "new" + rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = list(enumerate(texts, 10))
    sets = {i: word_sets(t, 3) for i, t in docs}
    component = {i: i for i, _ in docs}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates(table(spark, docs), width=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), component[i], component[i] == i) for i, _ in docs}


@pytest.mark.parametrize("block", [1 << 20, 1 << 11])
def test_near_copies_among_many_texts_on_one_template(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", block)
    # Texts that share 100 of 120 words fill one large bucket, but only two pairs are similar enough.
    template = [f"t{i}" for i in range(100)]
    texts = [" ".join(template + [f"own{n}x{i}" for i in range(20)]) for n in range(80)]
    texts[31], texts[51] = texts[30].replace("own30x19", "other"), texts[50].replace("own50x19", "other")
    rows = near_duplicates(table(spark, list(enumerate(texts))), width=1, percent=85, bands=1, rows=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows if not r["kept"]} == {31: 30, 51: 50}


def test_split_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", 1 << 12)
    # Texts of many lengths on one template, with words of their own from a small pool: similar, nearly similar and chained.
    rng = random.Random(8)
    template = [f"t{i}" for i in range(60)]
    pool = [f"p{i}" for i in range(40)]
    docs = [(n, " ".join(template[: rng.randint(52, 60)] + rng.sample(pool, rng.randint(0, 14)))) for n in range(150)]
    sets = {n: set(text.split()) for n, text in docs}
    component = {n: n for n in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates(table(spark, docs), width=1, percent=90, bands=16, rows=1).collect()
    assert 10 < len(set(component.values())) < 140
    assert {r["doc_id"]: r["component_id"] for r in rows} == component


def test_similar_sets_share_a_first_shingle():
    rng = np.random.default_rng(2)
    near = 0
    for _ in range(3000):
        percent = int(rng.choice([50, 80, 85, 100]))
        common = rng.choice(400, rng.integers(1, 60), replace=False)
        x, y, hub = (np.unique(np.concatenate([common, rng.integers(0, 400, rng.integers(0, n))])).astype(np.uint64) for n in (12, 12, 80))
        x, y = sorted((x, y), key=len)
        both = len(np.intersect1d(x, y))
        if 100 * both >= percent * (len(x) + len(y) - both):
            near += 1
            (of_x, counting), (of_y, _) = (near_duplicates_module.first_shingles(s, hub, percent) for s in (x, y))
            assert np.isin(of_x[:counting], of_y).any()
    assert near > 500


def test_near_duplicates_of_no_documents_and_repeated_rows(spark):
    assert near_duplicates(table(spark, [])).collect() == []
    rows = near_duplicates(table(spark, [(1, "a b c"), (1, "a b c"), (None, "a b c")])).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in rows) == [(0, True), (1, True), (1, True)]


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(1, 200)] + [(1001, 1000)]
    random.Random(1).shuffle(chain)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 201), 1), 1000: 1000, 1001: 1000}


TEXTS = [(1, "Same"), (2, "same"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "long " * 50_000), (8, "LONG " * 50_000), (8, "LONG " * 50_000)]


def test_exact_duplicates_keep_one_of_each_text(spark):
    rows = exact_duplicates(table(spark, TEXTS), keep_largest=True).collect()
    got = sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows)
    assert got == [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True),
                   (7, 8, 3, False), (8, 8, 3, True), (8, 8, 3, True)]
    assert {r["text_sha256"] for r in rows if r["doc_id"] == 1} == {hashlib.sha256(b"same").hexdigest()}
    assert {r["keep_id"] for r in exact_duplicates(table(spark, TEXTS)).collect()} == {1, 3, 5, 6, 7}
    assert exact_duplicates(table(spark, [])).collect() == []


def test_exact_duplicates_survive_hash_clashes(spark):
    want = exact_duplicates(table(spark, TEXTS))
    clashing = exact_duplicates(table(spark, TEXTS), hash_of=lambda sha: F.substring(sha, 1, 0))
    assert sorted(map(tuple, clashing.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_empty_bins_borrow_alike():
    from wearscore.llm.near_duplicates import signatures

    one = np.array([5, 1 << 62], np.uint64)
    first, second, none = signatures([one, one.copy(), one[:0]], 100)
    assert (first == second).all() and set(first.tolist()) == {5, 1 << 62} and not none.any()
