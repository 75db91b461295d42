"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearscore.llm.tables import saved


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Re-link every node's neighbours to the smallest of them (or to the node itself).

    ``upward`` moves only neighbours larger than the node; otherwise only those
    smaller than it, together with the node. Both keep the components as they are.
    Links may repeat in the result, which is never more than twice as long as ``links``.
    """
    if upward:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = links.join(least, "a")
    if upward:
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b")


def _is_settled(links: DataFrame) -> bool:
    """Whether every node either hangs on one other node or has only nodes hanging on it."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return not ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0").count()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns a > b. Returns (node, component) with the smallest node as component.

    Alternates two re-linking steps until every node hangs on its component's
    smallest node, which takes a logarithmic number of steps even for long
    chains. Nodes without links don't appear; an empty table gives an empty one.
    """
    while True:
        links = saved(_to_smallest(_to_smallest(links, upward=True), upward=False).distinct(), "components")
        if _is_settled(links):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
