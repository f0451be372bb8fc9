"""Finds benchmark items inside documents.

1. The windows: an item of n words is looked for in windows of n words. A window can be
   similar to an item only if they share a shingle, so windows are laid where a document
   has a shingle of some item of that length, aligned with it.
2. Their SimHash fingerprints are compared with those of all items through a multi-index:
   64 bits in four blocks. If two fingerprints differ in at most ``RADIUS`` bits, one
   block differs in at most a quarter of that. The items' blocks are entered with all
   such changes, so an equality join finds every fingerprint within the radius.
3. The weighted Jaccard similarity of the shingles, each as often as it occurs, decides.

Windows with the same words are fingerprinted and compared once, so a passage that many
documents share costs no more than one. Words are runs of letters and digits in lower
case. All steps are DataFrame functions.

Results for odd input: texts and items without a word match nothing; items of fewer
words than a shingle match only in full; repeated rows are reported once; a NULL id is
reported as it is.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.text import let
from moodcast.session import stored

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS = 4


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(tokens: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""

    def longer(hashes: Column, words: Column, length: int) -> Column:
        n = F.greatest(F.size(words) - length, F.lit(0))
        return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(words, F.lit(1 + length), n), lambda a, b: F.xxhash64(a, b))

    def runs(words: Column) -> Column:
        hashes = words
        for length in range(1, size):
            hashes = longer(hashes, words, length)
        return hashes

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), runs)


def _simhash(tokens: Column) -> Column:
    """64 bits, each the majority of that bit in the hashes of the words."""

    def majority(hashes: Column) -> Column:
        def with_bit(value: Column, bit: Column) -> Column:
            ones = F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
            return F.when(2 * ones > F.size(hashes), value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(value)

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), majority)


def _counted(shingles: Column) -> Column:
    """Hashes of each shingle with the number of its occurrence, so that sets keep multiplicity.

    Sorting brings equal shingles together, so the work grows with the text, not its square.
    """

    def numbered(s: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(s)), lambda k: k < F.size(s))
        starts = F.filter(places, lambda k: ~F.coalesce(F.get(s, k - 1) == F.get(s, k), F.lit(False)))

        def occurrences(first: Column, following: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), following - first - 1), lambda n: F.xxhash64(F.get(s, first), n))

        return let(starts, lambda b: F.flatten(F.transform(b, lambda k, i: occurrences(k, F.coalesce(F.get(b, i + 1), F.size(s))))))

    return let(F.array_sort(shingles), numbered)


def _block(fingerprint: Column, number: Column) -> Column:
    width = 64 // BLOCKS
    shifted = F.call_function("shiftrightunsigned", fingerprint, number * width)
    return shifted.bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _changes() -> list[int]:
    """All changes of a block that the radius allows."""
    width = 64 // BLOCKS
    return [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(width), n)]


def _items(benchmark: DataFrame) -> DataFrame:
    split = benchmark.select("item_id", _tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    return stored(split.withColumn("n", F.size("tokens")).withColumn("k", F.least("n", F.lit(SHINGLE))), "benchmark-items")


def _signed(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Adds ``fingerprint`` and counted ``shingles`` (of ``k`` words) to rows with ``tokens``."""
    shingles = F.coalesce(*[F.when(F.col("k") == k, _counted(_shingles(F.col("tokens"), k))) for k in sizes])
    return rows.withColumns({"fingerprint": _simhash(F.col("tokens")), "shingles": shingles})


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` found in it, with ``text_hash``, ``start`` and ``similarity``."""
    items = _items(benchmark)
    sizes = [r[0] for r in items.select("k").distinct().collect()] or [SHINGLE]

    tokenised = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _tokens(F.col("text")).alias("tokens"))
    laid = None
    for k in sizes:
        seeds = items.where(F.col("k") == k).select("n", "k", F.posexplode(_shingles(F.col("tokens"), k)).alias("at", "shingle"))
        seeds = stored(seeds.distinct(), "benchmark-shingles")
        found = tokenised.select("doc_id", "text_hash", F.posexplode(_shingles(F.col("tokens"), k)).alias("place", "shingle"))
        found = found.join(seeds, "shingle").select("doc_id", "text_hash", "n", "k", (F.col("place") - F.col("at")).alias("start"))
        laid = found if laid is None else laid.union(found)
    windows = stored(laid.distinct(), "benchmark-windows")

    places = windows.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n", "k")).alias("places"))
    places = stored(places.toDF("_id", "_hash", "places"), "benchmark-places")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    cut = (
        texts.join(places, same)
        .select("_id", "_hash", "places", _tokens(F.col("text")).alias("tokens"))
        .select(
            "_id",
            "_hash",
            F.explode(
                F.transform(
                    "places",
                    lambda p: F.struct(
                        p["start"].alias("start"),
                        p["k"].alias("k"),
                        F.slice(F.col("tokens"), F.greatest(p["start"], F.lit(0)) + 1, p["n"]).alias("tokens"),
                    ),
                )
            ).alias("window"),
        )
        .select("_id", "_hash", "window.*", F.xxhash64("window.tokens", "window.k").alias("content"))
    )
    cut = stored(cut, "benchmark-texts")

    distinct = cut.groupBy("content").agg(F.first(F.struct("tokens", "k")).alias("w")).select("content", "w.*")
    signed = stored(_signed(distinct, sizes).drop("tokens"), "window-fingerprints")
    numbers = F.explode(F.array(*map(F.lit, range(BLOCKS)))).alias("no")
    keyed = signed.select("content", F.col("fingerprint").alias("window_print"), numbers)
    keyed = keyed.withColumn("bits", _block(F.col("window_print"), F.col("no")))
    known = stored(_signed(items, sizes).select("item_id", "fingerprint", "shingles"), "item-fingerprints")
    changes = F.explode(F.lit(_changes()).cast("array<long>")).alias("change")
    index = known.select("item_id", "fingerprint", numbers).select("*", changes)
    index = index.withColumn("bits", _block(F.col("fingerprint"), F.col("no")).bitwiseXOR(F.col("change")))
    within = F.bit_count(F.col("window_print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS
    candidates = keyed.join(index, ["no", "bits"]).where(within).select("content", "item_id").distinct()

    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    jaccard = shared / (F.size("shingles") + F.size("item_shingles") - shared)
    verified = (
        candidates.join(signed.select("content", "shingles"), "content")
        .join(known.select("item_id", F.col("shingles").alias("item_shingles")), "item_id")
        .select("content", "item_id", jaccard.alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return (
        cut.join(verified, "content")
        .groupBy(F.col("_id").alias("doc_id"), F.col("_hash").alias("text_hash"), "item_id")
        .agg(best)
        .select("doc_id", "text_hash", "item_id", (-F.col("best.start")).alias("start"), "best.similarity")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = contaminated(docs, benchmark, similarity).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    found = stored(found.distinct(), "contaminated")
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return whole.join(found, same, "left_anti").select("document.*")
