"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.llm.tables import saved
from wearscore.llm.text_columns import word_count

#: Fractional part of the golden ratio: its multiples spread over [0, 1) as evenly as any sequence can.
GOLDEN = 0.6180339887498949


def named_source(source: Column) -> Column:
    """A key for a source that is never null itself and sorts a missing name last."""
    return F.struct(source.isNull().alias("missing"), source.alias("name"))


def source_targets(sizes: DataFrame, weights: list[float], most_repeats: int = 3) -> DataFrame:
    """Words to take from each source, as a column ``target`` beside those of ``sizes``.

    ``sizes`` has one row per source (source, source_size). Sources in the order of
    their names get ``weights`` in turn and share the total size by weight. No
    target exceeds ``most_repeats`` times its source; the excess goes to the others
    by weight until none is above. This leaves the sources with the least room per
    weight full and the rest at one common level.
    """
    table = F.array(*(F.lit(float(w)) for w in weights))
    place = F.row_number().over(Window.orderBy("source")) - 1
    out = sizes.withColumn("weight", F.element_at(table, place % len(weights) + 1))
    out = out.withColumn("room", F.lit(float(most_repeats)) * F.col("source_size"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source")
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    # The common level if every source with less room per weight is full.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    out = out.withColumn("level", left / F.sum("weight").over(rest))
    out = out.withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("room")).otherwise(common * F.col("weight"))
    return out.select(*sizes.columns, target.alias("target"))


def block_schedule(targets: DataFrame, slots: int = 1 << 18) -> DataFrame:
    """The order in which blocks of the sources are read: (source, block, slot).

    Slot n goes to the source in whose stretch of the cumulative targets the n-th
    multiple of the golden ratio falls, so every part of the schedule holds the
    sources in their target proportions. A source whose stretch is too short to catch
    any multiple gets one slot more, so that none with a target is left out; these
    slots are spread over the schedule. Blocks of a source are numbered from 0.
    Slots and stretches are sorted together; their number doesn't grow with the data.
    """
    in_order = Window.orderBy("source")
    total = F.sum("target").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = targets.filter("target > 0").select(
        (F.sum("target").over(in_order) / total).alias("point"), F.lit(None).cast("long").alias("slot"), "source")
    ends = ends.withColumn("point", F.when(F.lead("point").over(in_order).isNull(), 1.0).otherwise(F.col("point")))
    points = targets.sparkSession.range(slots).select(
        ((F.col("id") * F.lit(GOLDEN)) % 1.0).alias("point"), F.col("id").alias("slot"),
        F.lit(None).cast(targets.schema["source"].dataType).alias("source"))
    downward = Window.orderBy(F.desc("point"), F.col("slot").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    chosen = ends.union(points).withColumn("source", F.last("source", ignorenulls=True).over(downward))
    chosen = chosen.filter("slot is not null and source is not null").select("source", F.col("slot").cast("double").alias("place"))
    missed = targets.filter("target > 0").join(chosen.select("source").distinct(), "source", "left_anti").select(
        "source", (F.row_number().over(in_order) * F.lit(GOLDEN) % 1.0 * slots).alias("place"))
    numbered = chosen.union(missed).select(
        "source", (F.row_number().over(Window.orderBy("place", "source")) - 1).cast("long").alias("slot"))
    return numbered.select(
        "source", (F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1).cast("long").alias("block"), "slot")


def mix_sources(
    docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", most_repeats: int = 3, slots: int = 1 << 18, parts: int = 256,
) -> DataFrame:
    """The parts of documents that the mix reads, one row per part.

    Returns ``id_col``, ``source``, ``size`` (words of the document), ``source_size``,
    ``target``, ``slot`` (place in the schedule), ``start`` (place in the source's
    repeated line) and ``words`` taken. A document that the mix leaves out has one
    row with a null slot and 0 words.

    A source's documents lie end to end in a random order that depends only on
    their ids. This line, read again from its start as often as the target asks,
    is cut into as many equal blocks as the source has slots. So a source gives
    its target to the word, and no document more than ``most_repeats`` times its size.

    Null texts have size 0. Documents with a null source form one source. Rows that
    repeat an id are documents of their own. An empty table gives an empty result.
    """
    key = F.xxhash64(F.lit(7), id_col)
    rows = docs.select(
        F.col(id_col).alias("id"), named_source(F.col(source_col)).alias("source"),
        word_count(F.col(text_col)).alias("size"), key.alias("key"), F.pmod(key, F.lit(parts)).alias("part"))
    rows = saved(rows, "sizes")

    # Places in the source's line: part by part, so that no source is one task's work.
    by_source = Window.partitionBy("source").orderBy("part")
    sums = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")).select(
        "source", "part", (F.sum("part_size").over(by_source) - F.col("part_size")).alias("part_start"),
        F.sum("part_size").over(by_source.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("source_size"))
    sums = saved(sums, "source-parts")
    targets = source_targets(sums.select("source", "source_size").distinct(), weights, most_repeats)
    schedule = saved(block_schedule(targets, slots), "schedule")
    plan = targets.join(schedule.groupBy("source").agg(F.count("*").alias("blocks")), "source", "left").select(
        "source", "target", F.when(F.col("blocks") > 0, F.floor(F.col("target") + 0.5)).otherwise(0).alias("take"), "blocks")

    within = Window.partitionBy("source", "part").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(sums.join(plan, "source"), ["source", "part"])
        .withColumn("at", F.col("part_start") + F.col("before"))
    )
    # Each reading of the document that begins before the target is reached.
    readings = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda n: n * F.col("source_size") + F.col("at")),
        lambda start: (F.col("size") > 0) & (start < F.col("take")))
    read = placed.select("id", "source", "size", "source_size", "target", "take", "blocks", F.explode_outer(readings).alias("start"))
    read = read.withColumn("end", F.expr("least(start + size, take)"))
    # Block b holds the words from b * take div blocks on.
    cut = read.withColumn("block", F.explode_outer(F.expr(
        "case when start is not null then sequence(((start + 1) * blocks - 1) div take, (end * blocks - 1) div take) end")))
    words = F.expr("least(end, (block + 1) * take div blocks) - greatest(start, block * take div blocks)")
    return cut.join(schedule, ["source", "block"], "left").select(
        F.col("id").alias(id_col), F.col("source.name").alias("source"), "size", "source_size", "target", "slot", "start",
        F.coalesce(words, F.lit(0)).alias("words"))


def mixed_documents(docs: DataFrame, weights: list[float], id_col: str = "doc_id", slots: int = 1 << 18, **options) -> DataFrame:
    """``docs`` as the mix reads them, in the order of the schedule: each document as often as its words are taken, rounded.

    A document stands where its first block is read, and its repeats as much later as
    the source's line takes to begin again. So every stretch of the result holds the
    sources in about their target proportions.

    Documents without words add nothing to a mix and are left out. Rows that share an
    id, or have none, are repeated alike.
    """
    parts = mix_sources(docs, weights, id_col, slots=slots, **options)
    # Rows of one id lie at different places of their source's line; what isn't read has one row each.
    sizes = F.when(F.col("line_place").isNull(), F.sum("size")).otherwise(F.max("size"))
    taken = parts.withColumn("line_place", F.col("start") % F.col("source_size")).groupBy(id_col, "line_place").agg(
        F.sum("words").alias("words"), sizes.alias("size"), F.min("slot").alias("slot"), F.max(F.col("source_size") / F.col("target")).alias("again"))
    taken = taken.groupBy(F.col(id_col).alias("_id")).agg(
        F.floor(F.try_divide(F.sum("words"), F.sum("size")) + 0.5).cast("int").alias("_copies"),
        F.min("slot").alias("_slot"), F.max("again").alias("_again")).filter("_copies > 0")
    copies = docs.join(taken, docs[id_col].eqNullSafe(taken["_id"])).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    placed = copies.withColumn("_place", F.col("_slot") + F.col("_copy") * F.col("_again") * slots)
    return placed.repartitionByRange("_place").sortWithinPartitions("_place").select(*docs.columns)
