"""Find secrets in texts through a trigram index.

A regular expression can only match where certain three-character strings occur.
These are derived from the expression as a Boolean query. The index lists the
documents that hold each trigram; intersecting its lists leaves few candidates,
and only there does the expression run. Rules without mandatory trigrams run on
every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearscore.llm.tables import saved

#: Alternatives that a trigram query may spell out before it settles for less.
MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """What a kind of secret looks like: a match counts if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False


RULES = [
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]


def _strings(items: Iterable) -> set[str] | None:
    """All strings that a parsed expression matches, or None if they are too many."""
    out = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            options = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            options = _strings(value[-1])
        elif kind is op.BRANCH:
            branches = [_strings(b) for b in value[1]]
            options = None if None in branches else set().union(*branches)
        elif kind is op.MAX_REPEAT and value[1] <= 2:
            once = _strings(value[2])
            options = None if once is None else set().union(*(
                {"".join(p) for p in ([""], once, [a + b for a in once for b in once])[n]} for n in range(value[0], value[1] + 1)))
        else:
            options = None
        if options is None or len(out) * len(options) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in options}
    return out


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a text in lower case must hold for ``pattern`` to match in it.

    Every set of the list asks for all trigrams of at least one of its members. An
    empty list asks for nothing.
    """
    stretches: list[set[str]] = [{""}]
    for item in parser.parse(pattern):
        options = _strings([item])
        if options is None:
            stretches.append({""})
        elif len(stretches[-1]) * len(options) > MOST_STRINGS:
            stretches.append(options)
        else:
            stretches[-1] = {a + b for a in stretches[-1] for b in options}
    query = []
    for strings in stretches:
        if min(map(len, strings)) >= 3:
            parts = {frozenset(s[i: i + 3] for i in range(len(s) - 2)) for s in strings}
            query.append({p for p in parts if not any(q < p for q in parts)})
    return query


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def trigram_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """(block, trigram, rows): for each of ``trigrams`` the texts of a block that hold it in any case.

    ``docs`` has (id, text). A block is one partition of it, so that no list outgrows
    one task's share of the texts; ``rows`` holds each id once, as a structure.
    """
    wanted = F.array(*map(F.lit, sorted(trigrams)))
    held = _let(F.lower("text"), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    entries = docs.withColumn("block", F.spark_partition_id()).select("block", F.explode(held).alias("trigram"), F.struct("id").alias("row"))
    return entries.groupBy("block", "trigram").agg(F.collect_set("row").alias("rows"))


def candidates(postings: DataFrame, queries: dict[str, list[set[frozenset[str]]]]) -> DataFrame:
    """(id, kinds): the documents in which the trigram queries of some kinds hold."""
    index = postings.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "rows"))).alias("index"))
    none = F.array().cast(postings.schema["rows"].dataType)
    rows = lambda trigram: F.coalesce(F.try_element_at("index", F.lit(trigram)), none)
    all_of = lambda trigrams: reduce(F.array_intersect, map(rows, sorted(trigrams)))
    any_of = lambda parts: reduce(F.array_union, map(all_of, sorted(parts, key=sorted)))
    answers = F.array(*(
        F.struct(F.lit(kind).alias("kind"), reduce(F.array_intersect, map(any_of, query)).alias("rows")) for kind, query in queries.items()))
    found = index.select(F.explode(answers).alias("answer")).select("answer.kind", F.explode("answer.rows").alias("row"))
    return found.groupBy("row.id").agg(F.collect_set("kind").alias("kinds"))


def _running_totals(sizes: Column, block: int = 256) -> Column:
    """Each number of an array plus all before it, block by block so that long arrays stay cheap."""
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, b: a + b)
    blocks = lambda s: F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / block).cast("int")), lambda b: total(F.slice(s, b * block + 1, block)))
    starts = lambda sums: F.transform(sums, lambda _, i: total(F.slice(sums, 1, i)))
    within = lambda s, before: F.transform(s, lambda _, i: F.get(before, F.floor(i / block).cast("int")) + total(
        F.slice(s, F.floor(i / block).cast("int") * block + 1, i % block + 1)))
    return _let(sizes, lambda s: _let(blocks(s), lambda sums: _let(starts(sums), lambda before: within(s, before))))


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """The places (start, rank, end, kind) of the rule's matches, in code points."""
    pattern = ("(?i)" if rule.any_case else "") + rule.pattern
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group))
    between = F.split(text, pattern, -1)

    def places(found: Column) -> Column:
        steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
        spans = F.zip_with(_running_totals(steps), F.zip_with(found, values, lambda m, v: F.struct(
            F.length(m).alias("size"), F.length(v).alias("value"))), lambda end, m: F.struct(
                (end - m["size"]).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"), m["value"].alias("value")))
        return F.filter(spans, lambda s: s["value"] >= rule.least)

    return F.when(F.regexp_like(text, F.lit(pattern)), _let(matches, places))


def find_secrets(docs: DataFrame, rules: list[SecretRule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The places of all secrets in every text.

    Returns one row per row of ``docs``: ``id_col`` and ``secrets``, an array of
    (start, rank, end, kind, value) in order of start, then of the rule. ``start``
    and ``end`` count code points, ``end`` exclusive; ``value`` is the length of the
    secret itself. Matches of one rule don't overlap.

    Null and empty texts have no secrets. Rows that repeat an id or have none are
    searched one by one. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = {r.kind: query for r in rules if (query := trigram_query(r.pattern))}
    trigrams = {t for query in queries.values() for any_of in query for part in any_of for t in part}
    if trigrams:
        # Written first, so that Spark knows how few they are: only too many to broadcast make it shuffle the texts.
        found = saved(candidates(trigram_postings(docs, trigrams), queries), "secret-candidates").withColumnRenamed("id", "found_id")
        docs = docs.join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
    else:
        docs = docs.withColumn("kinds", F.lit(None).cast("array<string>"))
    text, none = F.col("text"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:int>>")
    spans = [
        F.coalesce(F.when(F.array_contains("kinds", r.kind), _spans(text, r, i)) if r.kind in queries else _spans(text, r, i), none)
        for i, r in enumerate(rules)]
    return docs.select(F.col("id").alias(id_col), F.array_sort(F.concat(*spans)).alias("secrets"))
