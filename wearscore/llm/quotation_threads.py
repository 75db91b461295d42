"""Turn messages that quote each other into conversations without the quotes.

A quoted passage is a run of lines with the same number of ``>`` in front. Its
normalised text is hashed and looked up among the passages that people wrote
themselves, which names the message it comes from. What stands before a passage
tells apart the messages that say the same. A quote that was cut down to some lines
of a passage is found by its longest line.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.llm.tables import saved

QUOTE_MARKS = r"^\s*(?:>\s?)+"

#: Lines by which mail programs announce a quote, in lower case.
ANNOUNCEMENT = r"^(on .+ wrote|am .+ schrieb.*|le .+ a écrit|el .+ escribió) ?:$"

#: How a passage was recognised, best first.
IN_CONTEXT, WHOLE, BY_LINE = range(3)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def read_lines(text: Column) -> Column:
    """(line, level, body) of every line of a text.

    ``level`` counts the quote marks, ``body`` is what follows them without regard to
    case and white space. A line that announces a quote has the level -1 and no body.
    """
    level = lambda line: F.when(F.contains(line, F.lit(">")), F.length(
        F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", ""))).otherwise(0)
    body = lambda line: F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE_MARKS, ""), r"\s+", " ")))
    entry = lambda line, level, body: F.struct(line.alias("line"), level.alias("level"), body.alias("body"))

    def without_announcements(lines: Column) -> Column:
        deeper = lambda line, i: F.get(lines, i)["level"] > line["level"]
        announces = lambda line, i: F.endswith(line["body"], F.lit(":")) & F.regexp_like(line["body"], F.lit(ANNOUNCEMENT)) & (
            deeper(line, i + 1) | ((F.get(lines, i + 1)["body"] == "") & deeper(line, i + 2)))
        return F.transform(lines, lambda line, i: F.when(
            announces(line, i), entry(line["line"], F.lit(-1), F.lit(""))).otherwise(line))

    return _let(F.transform(F.split(text, r"\r?\n"), lambda line: entry(line, level(line), body(line))), without_announcements)


def passage_keys(lines: Column) -> Column:
    """(level, match, key) of every passage: level 0 is the writer's own, 1 a quote, 2 a quote in a quote.

    Blank lines end a passage. Each has a hash of its text, and one of it together with
    the passage before it, if that is quoted at least as deep; both stay the same
    when quoted once more. Passages of several lines add the hashes of all lines
    if they are the writer's own, and that of the longest line if they are quoted.
    """
    # Bodies hold no line breaks or tabs, so these can mark where passages, levels and lines end.
    goes_on = lambda line, i: (F.get(lines, i - 1)["level"] == line["level"]) & (F.get(lines, i - 1)["body"] != "")
    marked = F.transform(lines, lambda line, i: F.when(line["body"] == "", "").when(
        goes_on(line, i), F.concat(F.lit("\r"), line["body"])).otherwise(
        F.concat(F.lit("\n"), line["level"].cast("string"), F.lit("\t"), line["body"])))
    texts = F.filter(F.split(F.array_join(marked, ""), "\n"), lambda passage: passage != "")
    passages = F.transform(texts, lambda passage: F.struct(
        F.substring_index(passage, "\t", 1).cast("int").alias("level"),
        F.md5(F.translate(F.substring_index(passage, "\t", -1), "\r", " ")).alias("hash"),
        F.split(F.substring_index(passage, "\t", -1), "\r").alias("lines")))

    def keys(passage: Column, before: Column) -> Column:
        entry = lambda match, key: F.struct(passage["level"].alias("level"), F.lit(match).alias("match"), key.alias("key"))
        deeper = before["level"] - passage["level"]
        context = F.when(deeper >= 0, entry(IN_CONTEXT, F.md5(F.concat_ws(" ", passage["hash"], deeper, before["hash"]))))
        longest = F.array_max(F.transform(passage["lines"], lambda line: F.struct(F.length(line).alias("size"), line.alias("line"))))["line"]
        looked_up = F.when(passage["level"] == 0, passage["lines"]).otherwise(F.array(longest))
        lines = F.when(F.size(passage["lines"]) > 1, F.transform(looked_up, lambda line: entry(BY_LINE, F.md5(line))))
        return F.concat(F.array_compact(F.array(entry(WHOLE, passage["hash"]), context)), F.coalesce(lines, F.array()))

    return F.flatten(_let(passages, lambda p: F.transform(p, lambda passage, i: keys(passage, F.get(p, i - 1)))))


def latest_holders(found: DataFrame, parts: int) -> DataFrame:
    """(id, level, match, original): for each quote of (id, level, match, key), the latest earlier message that wrote it.

    A message that wrote just the quoted text comes before one in which it is a line
    among others. Keys are looked up within ``parts`` ranges of ids, so one that
    thousands hold isn't one task's work; the latest holder of each range is handed on
    to the next ones.
    """
    edges = found.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [1.0])).first()[0] or []
    part = reduce(Column.__add__, ((F.col("id") > F.lit(e)).cast("int") for e in sorted(set(edges))), F.lit(0))
    own = F.when(F.col("level") == 0, F.col("id"))
    entries = found.select("id", "level", "match", "key", part.alias("part"), F.when(F.col("match") != BY_LINE, own).alias("whole"), own.alias("any"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = entries.groupBy("key", "part").agg(F.max("whole").alias("whole"), F.max("any").alias("any")).select(
        "key", "part", F.max("whole").over(before).alias("handed_whole"), F.max("any").over(before).alias("handed_any"))
    # A message's quotes come before its own words, which can't be their origin.
    within = Window.partitionBy("key", "part").orderBy("id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    quotes = entries.withColumns({name: F.max(name).over(within) for name in ("whole", "any")}).filter("level > 0").join(handed, ["key", "part"])
    whole = F.coalesce("whole", "handed_whole")
    return quotes.select(
        "id", "level", F.when(whole.isNull(), BY_LINE).otherwise(F.col("match")).alias("match"),
        F.coalesce(whole, "any", "handed_any").alias("original")).filter("original < id")


def quotation_threads(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", parts: int = 64) -> DataFrame:
    """Link each message to the one it quotes and number the conversations.

    Ids grow with time. Returns one row per row of ``messages``: ``id_col``,
    ``reply_to`` (the message quoted least deep, of several the latest; null if
    none is known), ``conversation_id`` (its first message), ``depth`` (replies
    before it) and ``text`` without quoted lines and the lines that announce them. In
    the order of conversation_id, depth and id, every message follows the one it answers.

    A passage belongs to the latest earlier message that wrote it after the same
    passage as in the quote, or else to the latest earlier one that wrote it at all, or
    else to the latest one that wrote its longest line. Lines cut in the middle aren't
    found. Null and empty texts quote nothing and give an empty text. Rows that repeat
    an id are one message with the quotes of all. An empty table gives an empty result.
    """
    read = messages.select(F.col(id_col).alias("id"), read_lines(F.coalesce(text_col, F.lit(""))).alias("lines"))
    own = F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["line"])
    read = saved(read.select(
        "id", F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias("text"), passage_keys(F.col("lines")).alias("keys")), "read-messages")
    links = (
        latest_holders(read.select("id", F.inline("keys")), parts)
        .groupBy("id").agg(F.min(F.struct("level", "match", (-F.col("original")).alias("latest")))["latest"].alias("latest"))
        .select("id", (-F.col("latest")).alias("reply_to")))

    links = saved(links, "reply-links")
    answers = links.select(F.col("id").alias("reply_to"), F.lit(True).alias("answers"))
    paths = saved(links.join(answers, "reply_to", "left").select(
        "id", "reply_to", F.col("reply_to").alias("forebear"), F.lit(1).alias("depth"), F.isnull("answers").alias("ended")), "reply-paths")

    # Each round doubles the distance to the known forebear of those that haven't reached their first message.
    ended, under_way = paths.filter("ended"), paths.filter("not ended")
    while not under_way.isEmpty():
        further = ended.union(under_way).select(
            F.col("id").alias("forebear"), F.col("forebear").alias("next"), F.col("depth").alias("more"), F.col("ended").alias("arrives"))
        paths = saved(under_way.drop("ended").join(further, "forebear").select(
            "id", "reply_to", F.col("next").alias("forebear"), (F.col("depth") + F.col("more")).alias("depth"), F.col("arrives").alias("ended")), "reply-paths")
        ended, under_way = ended.union(paths.filter("ended")), paths.filter("not ended")

    return read.join(ended, "id", "left").select(
        F.col("id").alias(id_col), "reply_to", F.coalesce("forebear", "id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "text")
