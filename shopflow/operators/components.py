"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of the links (a, b), the smallest node that it reaches: (node, component_id).

    Contracts the links until none is left: every node moves to the first of
    itself and its neighbours in some order, and the links follow.  The order
    is that of the nodes at first, which settles stars around their smallest
    node at once, and a new random one in each later pass, so that a chain
    shrinks by a constant share and the passes grow with its logarithm.  A node
    with very many neighbours is only ever aggregated, never collected.
    """
    links, moves = stored(edges.where("a <> b").select("a", "b"), "links"), []
    while not moves or not links.isEmpty():
        order = F.col("b") if not moves else F.xxhash64("b", F.lit(len(moves)))
        near = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        moved = near.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order.alias("rank"), "b")).alias("first"))
        moves.append(stored(moved.select("node", F.col("first.b").alias("to")), "moves"))
        for end in "ab":
            links = links.join(moves[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = moves[0]
    for later in moves[1:]:
        later = later.select(F.col("node").alias("to"), F.col("to").alias("next"))
        found = found.join(later, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    if len(moves) == 1:
        return found.withColumnRenamed("to", "component_id")
    found = stored(found, "reached")
    return found.join(found.groupBy("to").agg(F.min("node").alias("component_id")), "to").select("node", "component_id")
