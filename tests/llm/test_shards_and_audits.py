"""Shuffled shards, the filter audit and source divergences against brute force on made-up texts."""

from __future__ import annotations

import glob
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from wearscore.llm import filter_audit, source_divergence as divergence
from wearscore.llm.even_shards import exchange_counts, hypergeometric, shuffle_into_shards, write_shards
from wearscore.llm.filter_audit import audit_filters, document_verdicts
from wearscore.llm.source_divergence import source_divergence

# The extra columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, shard string, n int, part int, share int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 1, 1) for row in rows], SCHEMA)


def made_up_documents(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("re", "Un", "Öl", "ma") for b in ("do", "TO", "lit", "né", "sa")] + ["#", "a-b", "%"]
    texts = [None, "", " \n", "A&B", "x" * 20_000] + [" ".join(rng.choices(words, k=rng.choice([3, 55, 90]))) for _ in range(count // 2)]
    return [(i * 3, rng.choice(texts), rng.choice(["en", "de", None]), rng.choice(["web", "news", "forum", None])) for i in range(count)]


def test_draws_follow_the_hypergeometric_distribution(spark):
    total, marked, drawn, tries = 60, 17, 23, 40_000
    draws = spark.range(tries).select(F.expr(hypergeometric(str(total), str(marked), str(drawn), "id")))
    seen = Counter(r[0] for r in draws.collect())
    for k in range(drawn + 1):
        chance = math.comb(marked, k) * math.comb(total - marked, drawn - k) / math.comb(total, drawn)
        assert abs(seen[k] - tries * chance) <= 5 * math.sqrt(tries * chance) + 5
    big = hypergeometric("20000000000", "9000000000", "7000000000", "id")
    draws = [r[0] for r in spark.range(300).select(F.expr(big)).collect()]
    deviation = math.sqrt(7e9 * 0.45 * 0.55 * 13 / 20)
    assert abs(sum(draws) / 300 - 3.15e9) < 5 * deviation / math.sqrt(300)


def test_exchange_counts_keep_both_margins(spark):
    partitions = spark.createDataFrame([(i, i * 37 % 11) for i in range(13)], "partition int, n long")
    total = sum(i * 37 % 11 for i in range(13))
    sizes = F.array(*(F.lit(total // 3 + (i < total % 3)).cast("long") for i in range(3)))
    got = {r["partition"]: r["counts"] for r in exchange_counts(partitions, sizes, 5, 13).collect()}
    assert {p: sum(c) for p, c in got.items()} == {i: i * 37 % 11 for i in range(13)}
    assert [sum(c) for c in zip(*got.values())] == [total // 3 + (i < total % 3) for i in range(3)]


def test_shards_are_equal_and_gapless(spark):
    docs = made_up_documents(300, 1) + [(None, "no id", "en", "web"), (6, "again", "en", "web"), (6, "again", "en", "web")]
    rows = shuffle_into_shards(table(spark, docs), 7).collect()
    key = lambda i, t: (i is None, i or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in rows) == sorted(key(d[0], d[1]) for d in docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [43] * 5 + [44] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shuffle_into_shards(table(spark, docs[::-1]).repartition(5), 7).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert shuffle_into_shards(table(spark, []), 7).collect() == []


def test_neighbours_are_spread_over_all_shards(spark):
    # With uniform shards, two given documents meet in one of 4 shards a quarter of the time.
    docs = table(spark, [(i, str(i), "en", "web") for i in range(60)])
    together = 0
    for seed in range(12):
        shard = {r["doc_id"]: r["shard"] for r in shuffle_into_shards(docs, 4, seed=seed).collect()}
        together += sum(shard[i] == shard[i + 1] for i in range(59))
    assert abs(together / (12 * 59) - 14 / 59) < 0.07


def test_written_shards_hold_every_document_once(spark, scratch):
    docs = made_up_documents(40, 2) + [(3, "twice", "en", "web")] * 2
    write_shards(table(spark, docs), 3, f"{scratch}/shards")
    assert len(glob.glob(f"{scratch}/shards/shard=*")) == 3
    got = spark.read.parquet(f"{scratch}/shards").select("doc_id", "text", "lang", "source").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, docs))


def removals(docs, labels):
    """The audit done one order and one document at a time."""
    smallest, fails = {}, {}
    for i, text, *_ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": smallest[text] < i}
    shapley, out = Counter(), {}
    for part in {source or "" for *_, source in docs}:
        ids = [i for i, _, _, source in docs if (source or "") == part]
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[i][name] for i in ids) - len(gone),
                    sum(fails[i][name] and sum(fails[i].values()) == 1 for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_matches_every_order_done_in_full(spark):
    docs = made_up_documents(200, 3)
    labels = {i: (i % 2, int(i % 5 == 0)) for i, *_ in docs if i % 4}
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        rows = audit_filters(document_verdicts(table(spark, docs), marks), list("ABCDE"), ["good", "toxic"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in counts) for r in rows} == removals(docs, labels)


def test_filter_audit_of_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(document_verdicts(table(spark, []), none), list("ABCDE"), ["good", "toxic"]).collect() == []
    # Rows without an id are never copies, and equal ids aren't smaller than each other.
    docs = table(spark, [(1, "same", None, "s"), (1, "same", None, "s"), (None, "same", None, "s"), (2, "same", None, "s")])
    fails = sorted((r["doc_id"] or 0, r["E"]) for r in document_verdicts(docs, none).collect())
    assert fails == [(0, False), (1, False), (1, False), (2, True)]


@pytest.mark.parametrize("sought,listed", [([], [1]), ([1], []), ([1, 5, 9], [5]), ([0, 3, 70], list(range(0, 100, 7))), ([99], list(range(100)))])
def test_galloping_finds_what_is_listed(sought, listed):
    import numpy as np

    found = filter_audit.standing(np.array(sought, int), np.array(listed, int))
    assert found.tolist() == [x in listed for x in sought]
    assert filter_audit.merged(np.array(sought, int), np.array(listed, int)).tolist() == sorted({*sought, *listed})


def divergences(docs, top):
    """Divergences by whole-number arithmetic over plain counters."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        groups = {source: c for (l, source), c in counts.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        shares, overall = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for source, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in shares.items() if other != source]
            terms = [(-((p[t] - overall[t]) ** 2 // overall[t]), t) for t in kept if groups[source][t] and p[t] > overall[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("shard_shares,text_bytes", [(2_000_000, 1 << 23), (9, 50)])
def test_source_divergence_matches_plain_counters(spark, monkeypatch, shard_shares, text_bytes):
    monkeypatch.setattr(divergence, "SHARD_SHARES", shard_shares)
    monkeypatch.setattr(divergence, "TEXT_BYTES", text_bytes)
    docs = made_up_documents(120, 4) + [(1, None, "fr", "web"), (1, "!", "fr", "news")]
    rows = source_divergence(table(spark, docs), top=5).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == divergences(docs, 5)
    assert source_divergence(table(spark, [])).collect() == []
