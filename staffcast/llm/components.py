"""Connected components of a graph whose nodes have few links each, by repeated contraction.

In every round each node joins the first of its neighbours and itself, and the graph of the joined nodes goes on to the
next. Rounds order nodes by turns by value and by a fresh hash: the first collapses trees that point to small values
at once, the second shrinks any graph by a constant factor in expectation. Only nodes that still have a link enter a
round, so all rounds together handle a small multiple of the linked nodes. No list of a component's members is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.session import stored


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("node")).union(links.select("b")).distinct()


def contracted(nodes: DataFrame, links: DataFrame, turn: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round over linked ``nodes`` (node, low) and their ``links`` (a, b).

    Returns where each node goes (node, into), the joined nodes with their smallest ``low`` and whether they are still
    ``linked`` to others, and the links between them.
    """

    def order(node: str):
        return F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)

    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    first = both.groupBy("node").agg(F.min_by("other", order("other")).alias("other"))
    moves = stored(first.select("node", F.when(order("other") < order("node"), F.col("other")).otherwise(F.col("node")).alias("into")), "components")
    a, b = (moves.select(F.col("node").alias(end), F.col("into").alias(f"{end}_into")) for end in "ab")
    left = links.join(a, "a").join(b, "b").where("a_into <> b_into")
    left = stored(left.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "components")
    joined = nodes.join(moves, "node").groupBy(F.col("into").alias("node")).agg(F.min("low").alias("low"))
    joined = joined.join(_ends(left).withColumn("linked", F.lit(True)), "node", "left").select("node", "low", F.coalesce("linked", F.lit(False)).alias("linked"))
    return moves, stored(joined, "components"), left


def _lows(nodes: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    moves, joined, left = contracted(nodes, links, turn)
    found = joined.where("not linked").select("node", "low")
    if not left.isEmpty():
        found = found.union(_lows(joined.where("linked").select("node", "low"), left, turn + 1))
    return moves.join(found.withColumnRenamed("node", "into"), "into").select("node", "low")


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, low) with ``low`` replaced by the smallest of its component; ``links`` has columns a and b."""
    if links.isEmpty():
        return nodes
    lows = _lows(nodes.join(_ends(links), "node", "left_semi"), links, 0).withColumnRenamed("low", "lowest")
    return nodes.join(lows, "node", "left").select("node", F.coalesce("lowest", "low").alias("low"))
