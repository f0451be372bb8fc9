"""Sharding by sampled splitters: shards of nearly equal bytes, cut from one key order.

The key order is (hash of the text, id), so copies of a text lie side by side and share
a shard unless a boundary falls between them. A sample drawn in proportion to size gives
the splitters of many small key ranges; a range that still holds over twice the mean is
sampled again and subdivided. Sizes summed over ranges, then within each range, give the
byte position of every row, and 16 equal stretches of positions are the shards: sizes
differ by no more than one document.

Results for odd input: a NULL or empty text has size 1 and checksum 0; NULL and repeated
ids are rows like any other.
"""

from __future__ import annotations

from bisect import insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.text import uniform
from moodcast.session import stored

#: Sampled rows per range, on average.
DRAWS = 16
_KEY = ["key", "id", "row"]


def _splitters(rows: DataFrame, totals, ranges: int, seed: int) -> list[tuple[int, int, int]]:
    """Keys that cut ``rows`` into about ``ranges`` parts of like weight.

    Weight is half by bytes and half by rows, so that many tiny texts are cut as well.
    The sample has ``DRAWS`` rows per range, however many rows there are.
    """
    weight = (F.col("size") / F.lit(float(totals["size"])) + F.lit(1.0 / totals["n"])) / 2
    drawn = rows.where(uniform(F.lit(seed), *_KEY) < weight * (ranges * DRAWS)).select(*_KEY)
    place = F.row_number().over(Window.orderBy(*_KEY))
    return [tuple(r)[:3] for r in drawn.withColumn("place", place).where(F.col("place") % DRAWS == 0).collect()]


def _range_of(splitters: list[tuple[int, int, int]]) -> Column:
    """Splitters at or below a row's key, found by binary search."""
    if not splitters:
        return F.lit(0)
    keys, ids, numbers = (F.array(*[F.lit(x).cast("long") for x in column]) for column in zip(*splitters, strict=True))
    own = F.struct(F.col("key").alias("a"), F.col("id").alias("b"), F.col("row").alias("c"))
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]

    def narrowed(low: Column, step: Column) -> Column:
        at = low + step - 1
        below = F.struct(F.get(keys, at).alias("a"), F.get(ids, at).alias("b"), F.get(numbers, at).alias("c")) <= own
        return F.when((low + step <= len(splitters)) & below, low + step).otherwise(low)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), narrowed)


def sharded(docs: DataFrame, shards: int = 16, ranges: int | None = None, seed: int = 11) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``ranges`` is the number of key ranges, two for each shuffle partition by default.
    """
    spark = docs.sparkSession
    ranges = ranges or max(4 * shards, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("key"),
            F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("id"),
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "shard-rows",
    )
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(1)).alias("size")).first()
    splitters = _splitters(rows, totals, ranges, seed) if totals["n"] else []
    while True:
        ranged = rows.withColumn("range", _range_of(splitters))
        loads = ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()
        times = {x["range"]: max(x["n"] / totals["n"], x["bytes"] / totals["size"]) * ranges for x in loads if x["n"] > 1}
        overfull = {k: v for k, v in times.items() if v > 4}
        seed += 1
        more = []
        if overfull:
            part = {"n": sum(x["n"] for x in loads if x["range"] in overfull), "size": sum(x["bytes"] for x in loads if x["range"] in overfull)}
            more = _splitters(ranged.where(F.col("range").isin(list(overfull))), part, round(sum(overfull.values())), seed)
        new = sorted(set(more) - set(splitters))
        if not new:
            break
        for key in new:
            insort(splitters, key)

    by_range = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    before = before.select(
        "range",
        F.coalesce(F.sum("n").over(by_range), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(by_range), F.lit(0)).alias("bytes_before"),
    )
    within = Window.partitionBy("range").orderBy(*_KEY)
    start = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = stored(
        ranged.join(before, "range").select(
            "doc_id",
            "size",
            "text_crc32",
            F.floor(start * shards / F.lit(totals["size"])).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"),
        ),
        "shard-places",
    )
    # One number per shard, so no row has to move for it.
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    start = F.lit([first.get(shard, 0) for shard in range(shards)]).cast("array<long>")[F.col("shard")]
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - start).alias("slot"))
