"""Mixing sources to target weights by pivotal dependent rounding.

A source that should make up 1.4 times its own words takes every document once and
has to spread the remaining 0.4 over whole documents. Pivotal rounding does that with
fractional copy probabilities: it takes two documents, moves probability from one to
the other in a random direction, weighted so that the expected words stay the same,
until one of them is certain to be in or out. One undecided document is left of each
group; groups of these are combined again, level by level, until one is left per
source. Each document keeps its expected number of copies, and the words taken from a
source miss its target by at most half of one document.

A level is a grouped aggregate over groups of about ``GROUP`` documents, whatever the
source, so a source that holds most of the corpus is spread over many tasks.

Results for odd input: documents without a word are never taken; a NULL source is a
source of its own; rows that agree in id, source and text share their copies evenly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.text import let, uniform, words
from moodcast.session import stored

#: Documents that one step of the reduction tree combines, on average.
GROUP = 64
#: No document is taken more often than this.
MAX_COPIES = 3


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``sources`` with ``weight``: the cycle dealt out by name in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), place % len(cycle) + 1))


def source_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words that each source (``source``, ``source_size``, ``weight`` over 0) gives to the mix.

    All words are shared out by weight. A target stops at ``max_copies`` times the size
    of its source, and the rest goes to the others by weight: in the order of the size
    for each unit of weight, the first sources are full and the others get one rate.
    """
    cap = F.col("source_size") * F.lit(float(max_copies))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = sources.withColumns({"_cap": cap, "_rate": left / weight_left, "_place": F.row_number().over(order)})
    open_ = F.when(F.col("_cap") > F.col("_rate") * F.col("weight"), F.struct("_place", "_rate"))
    rate = F.min(open_).over(everything)["_rate"]
    target = F.least(F.col("_cap"), F.coalesce(rate * F.col("weight"), F.col("_cap")))
    return rated.withColumn("target", target).drop("_cap", "_rate", "_place")


def _settled(unit: Column, extra: Column | float) -> Column:
    return unit.withField("p", F.lit(extra).cast("double") if not isinstance(extra, Column) else extra)


def _pivot(a: Column, b: Column, seed: int) -> Column:
    """One step: ``done`` has become integral, ``rest`` carries what is still open."""

    def moved(room: Column) -> Column:
        up = F.least(room["a_up"], room["b_down"])
        down = F.least(room["a_down"], room["b_up"])
        first = F.struct(_settled(a, 1.0).alias("done"), _settled(b, b["p"] - up / b["size"]).alias("rest"))
        second = F.struct(_settled(b, 0.0).alias("done"), _settled(a, a["p"] + up / a["size"]).alias("rest"))
        third = F.struct(_settled(a, 0.0).alias("done"), _settled(b, b["p"] + down / b["size"]).alias("rest"))
        fourth = F.struct(_settled(b, 1.0).alias("done"), _settled(a, a["p"] - down / a["size"]).alias("rest"))
        raise_a = uniform(F.lit(seed), a["order"], b["order"]) * (up + down) < down
        return (
            F.when(raise_a & (room["a_up"] <= room["b_down"]), first)
            .when(raise_a, second)
            .when(room["a_down"] <= room["b_up"], third)
            .otherwise(fourth)
        )

    return let(
        F.struct(
            ((1 - a["p"]) * a["size"]).alias("a_up"),
            (a["p"] * a["size"]).alias("a_down"),
            ((1 - b["p"]) * b["size"]).alias("b_up"),
            (b["p"] * b["size"]).alias("b_down"),
        ),
        moved,
    )


def _reduced(units: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: per group the settled units and the one left open."""
    unit = F.struct("order", "doc_id", "text_hash", "n_rows", "base", "size", "p")
    group = units.groupBy("source", "group", "groups").agg(F.array_sort(F.collect_list(unit)).alias("units"))
    first = F.col("units")[0]
    none = F.slice("units", F.lit(1), F.lit(0))

    def step(state: Column, b: Column) -> Column:
        return let(
            _pivot(state["rest"], b, seed),
            lambda x: F.struct(F.concat(state["done"], F.array(x["done"])).alias("done"), x["rest"].alias("rest")),
        )

    folded = F.aggregate(
        F.slice("units", F.lit(2), F.size("units")), F.struct(none.alias("done"), first.alias("rest")), step
    )
    return group.select("source", "group", "groups", folded.alias("folded"))


def mixed_copies(docs: DataFrame, weights=cyclic_weights, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` adds a column ``weight`` to a table of sources. Returns one row for each
    distinct (``doc_id``, ``source``, ``text_hash``) with ``size``, ``source_size``,
    ``target``, ``n_rows`` (rows that agree in all three) and ``copies`` (of all these
    rows together).
    """
    units = stored(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).alias("size"))
        .groupBy("doc_id", "source", "text_hash")
        .agg(F.first("size").cast("long").alias("size"), F.count("*").alias("n_rows")),
        "mix-units",
    )
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count_if(F.col("size") > 0).alias("n_units")
    )
    # Sources without a word have their place among the weights, but no target.
    full = source_targets(weights(sizes).where("source_size > 0"), max_copies).select("source", "target", "weight")
    targets = stored(
        sizes.join(full.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_source")
        .withColumn("target", F.coalesce("target", F.lit(0.0))),
        "mix-targets",
    )
    renamed = targets.withColumnRenamed("source", "_source")
    rated = units.join(renamed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # Rows that agree in everything are one unit: all but a fraction of one copy is certain.
    expected = F.col("n_rows") * F.col("target") / F.col("source_size")
    groups = F.ceil(F.col("n_units") / GROUP).cast("long")
    level = rated.where("size > 0").select(
        "source",
        "doc_id",
        "text_hash",
        "n_rows",
        "size",
        F.floor(expected).alias("base"),
        (expected - F.floor(expected)).alias("p"),
        F.xxhash64(F.lit(seed), "doc_id", "text_hash").alias("order"),
        groups.alias("groups"),
    )
    level = level.withColumn("group", F.pmod("order", "groups"))
    settled, largest = [], targets.agg(F.max(groups)).first()[0] or 0
    while largest:
        reduced = stored(_reduced(level, seed), "mix-level")
        settled.append(reduced.select("source", F.explode("folded.done").alias("unit")))
        rest = reduced.select("source", "group", "groups", "folded.rest")
        last = F.col("groups") == 1
        nearest = F.col("rest").withField("p", F.when(F.col("rest.p") >= 0.5, 1.0).otherwise(0.0))
        settled.append(rest.where(last).select("source", nearest.alias("unit")))
        level = rest.where(~last).select(
            "source",
            F.floor(F.col("group") / GROUP).alias("group"),
            F.ceil(F.col("groups") / GROUP).alias("groups"),
            "rest.*",
        )
        largest = 0 if largest == 1 else -(-largest // GROUP)
    wordless = units.where("size = 0").select(
        "source", "doc_id", "text_hash", "n_rows", "size", F.lit(0).cast("long").alias("copies")
    )
    taken = [
        x.select(
            "source",
            "unit.doc_id",
            "unit.text_hash",
            "unit.n_rows",
            "unit.size",
            (F.col("unit.base") + F.col("unit.p").cast("long")).alias("copies"),
        )
        for x in settled
    ]
    return (
        reduce(DataFrame.unionByName, [wordless, *taken])
        .join(renamed.select("_source", "source_size", "target"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
    )


def _share(copies: str, n_rows: str, row: Column) -> Column:
    """Copies of the ``row``-th of ``n_rows`` equal rows."""
    each = F.floor(F.col(copies) / F.col(n_rows))
    return each + (row <= F.col(copies) - each * F.col(n_rows)).cast("long")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: size, size and target of its source, and the words taken."""
    rows = mixed_copies(docs, **options).withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    copies = _share("copies", "n_rows", F.col("_row"))
    return rows.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "source", copies.alias("copies")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with all its columns."""
    keys = ["doc_id", "source", "text_hash"]
    copies = mixed_copies(docs, **options).select(*[F.col(k).alias(f"_{k}") for k in keys], "n_rows", "copies")
    decided = F.struct(F.col("n_rows"), F.col("copies"))
    copies = copies.where("copies > 0").select(*[f"_{k}" for k in keys], decided.alias("_mix"))
    hashed = docs.select("doc_id", "source", F.xxhash64("text").alias("_hash"), F.struct("*").alias("document"))
    same = (
        F.col("doc_id").eqNullSafe(F.col("_doc_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("_hash") == F.col("_text_hash"))
    )
    row = F.row_number().over(Window.partitionBy("_doc_id", "_source", "_text_hash").orderBy("_hash"))
    joined = hashed.join(copies, same).withColumn("_row", row)
    times = _share("_mix.copies", "_mix.n_rows", F.col("_row"))
    return (
        joined.withColumn("_times", times)
        .where("_times > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times")))
        .select("document.*")
    )
