"""Near-duplicate documents by SimHash fingerprints and covering hashing.

Two documents are linked if their 64-bit fingerprints differ in at most ``RADIUS`` bits.
Covering hashing finds every such pair: each bit position has a small nonzero vector
over {0, 1}, and each nonzero vector of the same space gives one table whose mask holds
the positions with an odd product. For any ``RADIUS`` positions some table masks out all
of them, so fingerprints that differ nowhere else share its bucket.

Equal fingerprints are one node, so exact copies cost nothing more. Large buckets are
cut into parts, and each pair of parts is compared on its own, so no task has to hold a
bucket whole. Only links that connect something are returned, never all pairs.

Results for odd input: a text without a word (NULL, empty, blanks) has fingerprint zero
and is linked like any other; a component's id is its smallest id that isn't NULL.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.graph import components
from moodcast.session import stored

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Fingerprints of a bucket that are compared in one piece.
PART = 2048

_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``.

    Every eighth bit of a hash goes into a byte of its own; up to 255 such words add up
    without an overflow from one byte to the next.
    """
    counts = np.empty(64, np.int64)
    starts = np.arange(0, len(hashes), 255)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        counts[shift::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of the word shingles of a text, letters A to Z in lower case."""
    # For bytes, lower() and split() know ASCII letters and ASCII white space only.
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(shingle)), strict=False) if len(tokens) > shingle else [tokens]
    digest = xxhash.xxh64_intdigest
    return _majority(np.array([digest(b" ".join(run), SEED) for run in runs], np.uint64))


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """``simhash`` as a column of signed 64-bit integers."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return hashed(text)


def covering_masks(radius: int = RADIUS, bits: int = 64) -> list[int]:
    """Masks of which one leaves out any given ``radius`` positions."""
    size = (1 << (radius + 1)) - 1
    vectors = [1 + i % size for i in range(bits)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & table).bit_count() % 2) for table in range(1, size + 1)]


def _connected(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first of those it is connected with."""
    roots, open_ = np.arange(len(values)), np.arange(1, len(values))
    for root in range(len(values)):
        if roots[root] != root:
            continue
        open_, queue = open_[open_ != root], [root]
        while queue and len(open_):
            near = np.bitwise_count(values[open_] ^ values[queue.pop()]) <= radius
            found, open_ = open_[near], open_[~near]
            roots[found] = root
            queue.extend(found.tolist())
    return values[roots]


def _roots(fingerprints: Column, radius: int) -> Column:
    @F.arrow_udf("array<long>")
    def connected(lists: pa.Array) -> pa.Array:
        return pa.array(
            [_connected(x.values.to_numpy().view(np.uint64), radius).view(np.int64) for x in lists], pa.list_(pa.int64())
        )

    return connected(fingerprints)


def links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` within the radius."""
    signed = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    tables = F.explode(F.array(*map(F.lit, signed))).alias("mask")
    placed = fingerprints.select("fingerprint", tables).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = placed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    pieces = (
        placed.join(shared, ["mask", "key"])
        .select("*", own.alias("own"), other.alias("other"))
        .groupBy("mask", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    paired = pieces.select(F.explode(F.arrays_zip("members", _roots(F.col("members"), radius).alias("roots"))).alias("x"))
    return paired.select(F.col("x.members").alias("a"), F.col("x.roots").alias("b")).where("a != b").distinct()


def fingerprinted(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of each row, as a stored table."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("fingerprint"))
    return stored(rows, "fingerprints")


def groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct ``fingerprint`` the first document (``id``, ``hash``) of its component."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    nodes = stored(prints.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-nodes")
    joined = components(links(nodes.select("fingerprint"), radius))
    rooted = nodes.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("group"))
    return rooted.drop("first").join(firsts, "root").select("fingerprint", "group.id", "group.hash")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``."""
    prints = fingerprinted(docs, shingle)
    return prints.join(groups(prints, radius), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest id."""
    prints = fingerprinted(docs, shingle)
    first = groups(prints, radius).select(F.col("id").alias("_id"), F.col("hash").alias("_hash")).distinct()
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    # Rows that repeat an id and its text have all got here; one of them stays.
    place = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy(F.lit(0)))
    return whole.join(first, same).withColumn("_place", place).where("_place = 1").select("document.*")
