"""The tree of shared beginnings of conversations, and what sharing them would save.

Each distinct sequence of first turns is a node; conversations that begin with it are its
members. A node is known by a digest of its sequence. Digests are chained over blocks of
turns, then over blocks of blocks, so that no task has to hold a long conversation. Sums over
subtrees come from ``tree_sums``.

Results for odd input: NULL roles and texts are empty. A NULL turn number comes first; equal
turn numbers are ordered by role, then text. Repeated rows are turns of their own. A
conversation without turns is a member of the root only. Without conversations there is no
node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.tree_sums import looked_up, subtree_sums
from moodcast.session import stored

#: Turns digested in one piece.
BLOCK = 64
#: Consecutive conversation ids written out in one piece.
IDS = 4096
ROOT = ""


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of all turns.

    Rows are sorted by range over all tasks, so one long conversation spreads over many.
    """
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    order = [F.asc_nulls_first("turn"), "role", "text"]
    rows = turns.select("conv_id", "turn", *texts).repartitionByRange("conv_id", *order)
    rows = stored(rows.withColumn("piece", F.spark_partition_id()), "sorted-turns")
    pieces = rows.groupBy("conv_id", "piece").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "piece").orderBy(*order))
    return rows.join(pieces, ["conv_id", "piece"]).select("conv_id", (F.col("before") + within).alias("place"), "role", "text")


def _prefixes(items: DataFrame) -> DataFrame:
    """Digests of each item's sequence up to it (``node``) and up to the one before (``parent``).

    ``items`` has ``conv_id``, ``place`` and ``digest``.
    """
    number = F.floor((F.col("place") - 1) / BLOCK) + 1
    listed = F.array_sort(F.collect_list(F.struct("place", "digest")))
    blocks = items.groupBy("conv_id", number.alias("block")).agg(listed.alias("items"))
    blocks = blocks.withColumn("digests", F.col("items.digest"))
    if items.where(F.col("place") > BLOCK).isEmpty():
        blocks = blocks.withColumns({"before": F.lit(ROOT), "through": F.lit(None).cast("string")})
    else:
        whole = F.sha2(F.array_join("digests", "").cast("binary"), 256)
        upper = _prefixes(stored(blocks.select("conv_id", F.col("block").alias("place"), whole.alias("digest")), "turn-blocks"))
        upper = upper.select("conv_id", F.col("place").alias("block"), F.col("parent").alias("before"), F.col("node").alias("through"))
        blocks = blocks.join(upper, ["conv_id", "block"])
    rows = blocks.select("conv_id", "digests", "before", "through", F.posexplode("items").alias("i", "item"))

    def up_to(length):
        joined = F.concat("before", F.array_join(F.slice("digests", F.lit(1), length), ""))
        digest = F.sha2(joined.cast("binary"), 256)
        return F.when(length == 0, F.col("before")).when((length == BLOCK) & F.col("through").isNotNull(), F.col("through")).otherwise(digest)

    return rows.select("conv_id", "item.place", up_to(F.col("i")).alias("parent"), up_to(F.col("i") + 1).alias("node"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each ``node``'s ascending ``conv_id``, joined by commas, as ``ends_sha256``."""
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if name == node:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d, strict=True)) for d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
    return texts.repartition("node").sortWithinPartitions("node", "range").mapInArrow(hashed, "node string, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the tree of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` has the
    ``conv_id`` of all members, with or without turns.
    """
    members = conversations.select("conv_id").distinct()
    places = stored(numbered(turns), "turns")
    content = F.concat(F.octet_length("role"), F.lit(":"), "role", "text")
    prefixes = _prefixes(places.select("conv_id", "place", F.sha2(content.cast("binary"), 256).alias("digest")))
    sizes = places.select("conv_id", "place", F.octet_length("text").cast("long").alias("size"))
    prefixes = stored(prefixes.join(sizes, ["conv_id", "place"]), "prefixes")

    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("size"))
    nodes = prefixes.groupBy("node").agg(
        F.min("parent").alias("parent"),
        F.min("place").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("size").alias("size"),
    )
    nodes = nodes.unionByName(root)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, "n_children"), "prefix-nodes")

    own = nodes.select(
        "node",
        "parent",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    sums = subtree_sums(own, ["n_leaves", "saved_tokens"])
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "place").alias("node"))
    ends = members.join(last, "conv_id", "left").fillna(ROOT, "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = looked_up(nodes.select("node", "parent"), parents, "parent", "node").select("node", "parent_conv_id")
    return (
        nodes.join(sums, "node")
        .join(named, "node", "left")
        .join(_id_digests(ends), "node", "left")
        .fillna(hashlib.sha256().hexdigest(), "ends_sha256")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    )
