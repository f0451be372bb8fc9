"""Sums over all subtrees of a large tree in few rounds of joins.

The tree shrinks by two alternating steps. *Compress* takes out every node with one child:
pointers that double their reach in each join find where its chain of such nodes ends, and
what lies between. *Rake* takes out all leaves, whose sums are then known, and adds them to
their parents. What remains has at most half the leaves, so the number of rounds grows with
the logarithm of the tree, however deep it is. Afterwards the chains are expanded again, the
last first: a node's sum is that of its chain's end and of the nodes between.

No join has a key that many rows share, except where chains are expanded; there
``looked_up`` spreads them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.session import stored

#: Pieces that the rows of one key are dealt into.
PIECES = 32


def looked_up(rows: DataFrame, table: DataFrame, key: str, spread: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each ``key`` once; rows without match go.

    Rows that share a key are dealt out by ``spread``, so no task has to take them all.
    """
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64(spread), F.lit(PIECES)))
    needed = rows.select(key, "_piece").distinct().join(table, key)
    return rows.join(needed, [key, "_piece"]).drop("_piece")


def _chains(links: DataFrame, values: list[str]) -> DataFrame:
    """For each node with one child the first node below it that has none or several.

    ``links`` has ``node``, its only child as ``end``, and ``values``, which are summed over
    the nodes above the end.
    """
    onward = links.select(F.col("node").alias("end"), F.lit(True).alias("open"))
    reached = stored(links.join(onward, "end", "left").fillna(False, "open"), "chains")
    while not reached.where("open").isEmpty():
        ahead = reached.select(F.col("node").alias("end"), F.struct("end", "open", *values).alias("ahead"))
        jumped = reached.where("open").join(ahead, "end").select(
            "node", F.col("ahead.end").alias("end"), F.col("ahead.open").alias("open"), *[(F.col(v) + F.col(f"ahead.{v}")).alias(v) for v in values]
        )
        reached = stored(reached.where("NOT open").unionByName(jumped), "chains")
    return reached.drop("open")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over the node and all nodes below it.

    ``tree`` has ``node``, ``parent`` (NULL for a root; several roots are fine) and
    ``values``. An empty tree has no sums.
    """
    rounds = []
    left = stored(tree.select("node", "parent", *values), "tree")
    while not left.isEmpty():
        below = left.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n"), F.min("node").alias("child"))
        left = stored(left.join(below.withColumnRenamed("parent", "node"), "node", "left"), "tree")
        only = left.where("n = 1")
        chains = _chains(only.select("node", F.col("child").alias("end"), *values), values)

        # The end of a chain moves up to where the chain began.
        tops = only.join(only.select(F.col("child").alias("node")), "node", "left_anti").select("node", "parent")
        tops = chains.join(tops, "node").select(F.col("end").alias("node"), F.col("parent").alias("above"), F.lit(True).alias("moved"), F.struct(*values).alias("between"))
        rest = left.where("n IS NULL OR n > 1").join(tops, "node", "left")
        rest = stored(rest.withColumn("parent", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent"))), "tree")
        leaves = rest.where("n IS NULL")
        rounds.append((leaves.select("node", *values), chains))

        given = rest.select("parent", F.col("n").isNull().alias("leaf"), "between", *values).where("parent IS NOT NULL")
        shares = [(F.when(F.col("leaf"), F.col(v)).otherwise(0) + F.coalesce(f"between.{v}", F.lit(0))).alias(v) for v in values]
        gains = given.select("parent", *shares).groupBy("parent").agg(F.struct(*[F.sum(v).alias(v) for v in values]).alias("gain"))
        grown = rest.where("n > 1").join(gains.withColumnRenamed("parent", "node"), "node", "left")
        left = stored(grown.select("node", "parent", *[(F.col(v) + F.coalesce(f"gain.{v}", F.lit(0))).alias(v) for v in values]), "tree")

    known = [tree.select("node", *values).limit(0)]
    for leaves, chains in reversed(rounds):
        known.append(leaves)
        ends = reduce(DataFrame.unionByName, known).select(F.col("node").alias("end"), F.struct(*values).alias("total"))
        expanded = looked_up(chains, ends, "end", "node")
        known.append(stored(expanded.select("node", *[(F.col(v) + F.col(f"total.{v}")).alias(v) for v in values]), "subtree-sums"))
    return reduce(DataFrame.unionByName, known)
