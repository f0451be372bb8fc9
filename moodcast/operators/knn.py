"""Exact k-nearest-neighbour search between query points and a large point set.

Scoring every query against every point grows with queries x points. Instead the
search is pruned on a grid pyramid and expressed as equi-joins only:

1. Of the points that agree in all features only the k smallest ids can be among the
   nearest, so the others are left out. Features are whole numbers in a narrow range,
   which bounds what is left, however many tracks there are.
2. Each point is counted in the cells of a pyramid of grids, cell size 2**L.
3. For each query, the smallest level L* whose 3x3x3 block of cells around the
   query holds at least k points gives an upper bound on the k-th smallest
   distance: every point of that block lies within two cells of the query.
4. Only cells that can hold a point within that bound are joined to the points;
   their exact distances are ranked and the k smallest kept. Regions end where the
   points do, and a region of over ``MAX_CELLS`` cells takes those of a coarser grid.

The answer is exact: every point nearer than the k-th neighbour lies in the joined
cells.

Distance is the sum over features of ((x - mean) / scale) ** 2; a feature whose
scale is 0 or NULL adds nothing (its axis is collapsed in the grid).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.session import ensure_checkpoint_dir

_TIE_DIGITS = 9
#: Grid cells that one query is joined to, at most.
MAX_CELLS = 1024


def _term(x: Column, mean: Column, scale: Column) -> Column:
    active = scale.isNotNull() & (scale != 0)
    return F.when(active, F.pow((x - mean) / scale, 2)).otherwise(F.lit(0.0))


def scaled_distance(xs: list[Column], means: list[Column], scales: list[Column]) -> Column:
    total = None
    for x, m, s in zip(xs, means, scales):
        t = _term(x.cast("double"), m, s)
        total = t if total is None else total + t
    return total


def nearest_k(
    points: DataFrame,
    queries: DataFrame,
    *,
    key: list[str],
    features: list[str],
    k: int,
    point_id: str = "track_id",
    scale_suffix: str | None = None,
    within: str | None = None,
) -> DataFrame:
    """The k points nearest each query: ``key..., rank, point_id, distance``.

    ``points`` has ``point_id`` and numeric ``features``; ``queries`` has the
    ``key`` columns and ``<feature>_mean`` columns, plus ``<feature><scale_suffix>``
    scale columns when given (otherwise every scale is 1). Ties at equal distance
    are broken by ``point_id``. ``within`` names a column of both sides: a query then
    sees only the points with its value there.
    """
    if within and scale_suffix:
        raise ValueError("a search within groups takes no scales")
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    d = len(features)
    group = (F.col(within) if within else F.lit(0)).alias("_in")
    pts = points.select(F.col(point_id).alias("_pid"), group, *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    alike = Window.partitionBy("_in", *[f"_x{i}" for i in range(d)]).orderBy("_pid")
    pts = pts.dropna().withColumn("_nth", F.row_number().over(alike)).where(F.col("_nth") <= k).drop("_nth")
    pts = pts.checkpoint(eager=True)
    scale_cols = [
        F.col(f"{f}{scale_suffix}").cast("double") if scale_suffix else F.lit(1.0) for f in features
    ]
    q = queries.select(
        F.struct(*[F.col(c) for c in key]).alias("_q"),
        group,
        *[F.col(f"{f}_mean").cast("double").alias(f"_m{i}") for i, f in enumerate(features)],
        *[s.alias(f"_s{i}") for i, s in enumerate(scale_cols)],
    ).dropna(subset=[f"_m{i}" for i in range(d)])
    active = [F.col(f"_s{i}").isNotNull() & (F.col(f"_s{i}") != 0) for i in range(d)]
    q = q.withColumn("_pat", sum(F.when(a, F.lit(1 << i)).otherwise(F.lit(0)) for i, a in enumerate(active)))
    # Queries are few (markets x contexts); materialise them once in the
    # checkpoint folder so the planning scalars below do not recompute their plan.
    q = q.checkpoint(eager=True)

    # Bounds of points and query means give the pyramid height (a handful of scalars).
    bounds = pts.agg(*[x for i in range(d) for x in (F.min(f"_x{i}"), F.max(f"_x{i}"))]).first()
    # One pass over the materialised queries gives their bounds and scale patterns.
    qstats = q.agg(*[x for i in range(d) for x in (F.min(f"_m{i}"), F.max(f"_m{i}"))],
                   F.collect_set("_pat").alias("_pats")).first()
    qbounds = list(qstats)[: 2 * d] if qstats is not None else None
    if bounds is None or bounds[0] is None or qbounds is None or qbounds[0] is None:
        return _empty(spark, queries, key, point_id)
    span = 0.0
    for i in range(d):
        lo = min(bounds[2 * i], qbounds[2 * i])
        hi = max(bounds[2 * i + 1], qbounds[2 * i + 1])
        span = max(span, hi - lo)
    top_level = max(0, math.ceil(math.log2(span + 2.0)))
    levels = list(range(top_level + 1))
    patterns = sorted(qstats["_pats"])

    results = []
    if 0 in patterns:
        results.append(_all_ties(pts, q.where(F.col("_pat") == 0), k))
    graded = [p for p in patterns if p != 0]
    if graded:
        results.append(_grid_search(pts, q.where(F.col("_pat") != 0), d, k, graded, levels, list(bounds)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*[F.col(f"_q.{c}").alias(c) for c in key], "rank", F.col("_pid").alias(point_id), "distance")


def _empty(spark, queries: DataFrame, key: list[str], point_id: str) -> DataFrame:
    fields = [f for f in queries.schema.fields if f.name in key]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return spark.createDataFrame([], f"{schema}, rank int, `{point_id}` string, distance double")


def _all_ties(pts: DataFrame, q: DataFrame, k: int) -> DataFrame:
    """Queries whose every scale is 0: all points tie at 0, so the k smallest ids win."""
    first = [r["_pid"] for r in pts.select("_pid").orderBy("_pid").limit(k).collect()]
    picks = F.array(*[F.lit(p) for p in first]) if first else F.array().cast("array<string>")
    return q.select("_q", F.posexplode(picks).alias("pos", "_pid")).select(
        "_q", (F.col("pos") + 1).cast("int").alias("rank"), "_pid", F.lit(0.0).alias("distance")
    )


def _cell(x: Column, level: Column) -> Column:
    return F.floor(x / F.pow(F.lit(2.0), level)).cast("long")


def _grid_search(pts, q, d, k, patterns, levels, bounds) -> DataFrame:
    """The search for queries with a scale; ``bounds`` are the least and largest value of each feature."""

    def masked(col: Column, i: int) -> Column:
        # Collapsed axes put every point in cell 0.
        return F.when((F.col("_pat").bitwiseAND(F.lit(1 << i))) != 0, col).otherwise(F.lit(0.0))

    # Pyramid of cell counts, one per scale pattern and level.
    pyramid_src = pts.withColumn("_pat", F.explode(F.array(*[F.lit(p) for p in patterns]))).withColumn(
        "_lvl", F.explode(F.array(*[F.lit(v) for v in levels]))
    )
    cells = [_cell(masked(F.col(f"_x{i}"), i), F.col("_lvl")).alias(f"_c{i}") for i in range(d)]
    pyramid = pyramid_src.select("_in", "_pat", "_lvl", *cells).groupBy("_in", "_pat", "_lvl", *[f"_c{i}" for i in range(d)]).agg(
        F.count(F.lit(1)).alias("_n")
    )

    # Count points in the 3x3x3 block around each query at every level.
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    blocks = q.withColumn("_lvl", F.explode(F.array(*[F.lit(v) for v in levels])))
    for i in range(d):
        active_i = (F.col("_pat").bitwiseAND(F.lit(1 << i))) != 0
        home = _cell(masked(F.col(f"_m{i}"), i), F.col("_lvl"))
        blocks = blocks.withColumn(f"_o{i}", F.explode(F.when(active_i, offsets).otherwise(F.array(F.lit(0)))))
        blocks = blocks.withColumn(f"_c{i}", home + F.col(f"_o{i}"))
    # One query becomes many rows here and below, which Spark's size estimates don't see. A merge
    # join keeps them off the driver, where a broadcast would gather them.
    counted = (
        blocks.hint("merge").join(pyramid, ["_in", "_pat", "_lvl", *[f"_c{i}" for i in range(d)]])
        .groupBy("_q", "_lvl")
        .agg(F.sum("_n").alias("_n"))
    )
    chosen = counted.groupBy("_q").agg(F.min(F.when(F.col("_n") >= k, F.col("_lvl"))).alias("_best"))
    q2 = q.join(chosen, "_q", "left").withColumn("_lvl", F.coalesce(F.col("_best"), F.lit(levels[-1])))
    q2 = q2.checkpoint(eager=True)

    # Upper bound on the k-th distance, then the ranges that can beat it.
    size = F.pow(F.lit(2.0), F.col("_lvl"))
    bound = None
    for i in range(d):
        s = F.col(f"_s{i}")
        term = F.when(s.isNotNull() & (s != 0), F.pow(F.lit(2.0) * size / s, 2)).otherwise(F.lit(0.0))
        bound = term if bound is None else bound + term
    region = q2.withColumn("_bound", bound)
    for i in range(d):
        # A hair of slack keeps a point lying exactly on the bound inside the region.
        half = F.sqrt(F.col("_bound")) * F.abs(F.col(f"_s{i}")) * (1 + 1e-9) + 1e-9
        least, largest = F.lit(bounds[2 * i]), F.lit(bounds[2 * i + 1])
        region = region.withColumns({
            f"_lo{i}": masked(F.greatest(F.col(f"_m{i}") - half, least), i),
            f"_hi{i}": masked(F.least(F.col(f"_m{i}") + half, largest), i),
        })

    # The finest grid from the query's level on that covers its region with few cells.
    def n_cells(level: Column) -> Column:
        sides = [_cell(F.col(f"_hi{i}"), level) - _cell(F.col(f"_lo{i}"), level) + 1 for i in range(d)]
        return reduce(lambda a, b: a * b, [F.greatest(x, F.lit(0)).cast("double") for x in sides])

    fitting = F.filter(F.array(*map(F.lit, levels)), lambda v: (v >= F.col("_lvl")) & (n_cells(v) <= MAX_CELLS))
    region = region.withColumn("_lvl", F.coalesce(F.get(fitting, F.lit(0)), F.lit(levels[-1])))
    # A range that ends before it starts lies beyond all points.
    for i in range(d):
        lo, hi = _cell(F.col(f"_lo{i}"), F.col("_lvl")), _cell(F.col(f"_hi{i}"), F.col("_lvl"))
        region = region.withColumn(f"_c{i}", F.explode(F.when(lo <= hi, F.sequence(lo, hi))))

    used = sorted({(r["_pat"], r["_lvl"]) for r in region.select("_pat", "_lvl").distinct().collect()})
    combos = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(v).alias("v")) for p, v in used])
    placed = pts.withColumn("_combo", F.explode(combos)).select(
        "_pid", "_in", *[f"_x{i}" for i in range(d)], F.col("_combo.p").alias("_pat"), F.col("_combo.v").alias("_lvl")
    )
    placed = placed.select("*", *[_cell(masked(F.col(f"_x{i}"), i), F.col("_lvl")).alias(f"_c{i}") for i in range(d)])

    pairs = region.select("_q", "_in", "_pat", "_lvl", "_bound", *[f"_c{i}" for i in range(d)],
                          *[f"_m{i}" for i in range(d)], *[f"_s{i}" for i in range(d)]).hint("merge").join(
        placed, ["_in", "_pat", "_lvl", *[f"_c{i}" for i in range(d)]]
    )
    dist = scaled_distance([F.col(f"_x{i}") for i in range(d)], [F.col(f"_m{i}") for i in range(d)],
                           [F.col(f"_s{i}") for i in range(d)])
    scored = pairs.select("_q", "_pid", dist.alias("distance"), "_bound").where(
        F.col("distance") <= F.col("_bound") * (1 + 1e-12) + 1e-9
    )
    w = Window.partitionBy("_q").orderBy(F.round("distance", _TIE_DIGITS), "_pid")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("_q", F.col("rank").cast("int").alias("rank"), "_pid", "distance")
    )
