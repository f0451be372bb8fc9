"""Connected components of a large graph in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.session import stored



def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Links each neighbour of a node to the smallest node around it.

    ``edges`` point from the larger ``a`` to the smaller ``b``. Both ways, larger
    neighbours move to the smallest one; otherwise the smaller ones and the node do.
    """
    if both_ways:
        around = edges.union(edges.select("b", "a")).toDF("node", "near")
    else:
        around = edges.toDF("node", "near")
    least = around.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    moved = around.join(least, "node")
    if both_ways:
        new = moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        new = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return new.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` has two columns of comparable node ids. Each round is stored, so that a
    lost executor costs one round; the number of rounds grows with the logarithm of the
    longest chain.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = state
        edges = stored(_star(_star(edges, both_ways=True), both_ways=False), "edges")
