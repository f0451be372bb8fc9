"""Types of music in the feature store, and how often each market plays them in each weather.

Tracks with the same features are one weighted point, so the work is bounded by the range of
the features, not by the number of tracks.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.operators.profile import CONTEXT, context_centroids, usable_profile
from moodcast.schemas import FEATURES
from moodcast.session import stored

#: k-means ends in a local optimum; the best of so many starts is kept.
STARTS = 12


def type_centers(candidates: DataFrame, k: int = 5, starts: int = STARTS) -> list[list[float]]:
    """Centres of ``k`` types by their features, sorted by the first.

    With fewer than ``k`` distinct feature values, each of them is a type.
    """
    points = stored(candidates.groupBy(*FEATURES).agg(F.count("*").cast("double").alias("weight")), "feature-points")
    few = [[float(r[f]) for f in FEATURES] for r in points.limit(k + 1).collect()]
    if len(few) <= k:
        return sorted(few)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points).select("features", "weight").persist()
    models = [KMeans(k=k, weightCol="weight", seed=seed, maxIter=200, tol=1e-3).fit(vectors) for seed in range(starts)]
    full = [m for m in models if len(m.clusterCenters()) == k]
    best = min(full or models, key=lambda m: m.summary.trainingCost)
    vectors.unpersist()
    return sorted(c.tolist() for c in best.clusterCenters())


def music_types_by_context(profile: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """One row per market, context and type with its share of the context's profile rows."""
    centers = type_centers(candidates, k)
    rows = stored(usable_profile(profile).select(*CONTEXT, *FEATURES), "usable-profile")
    if not centers:
        centers = [[0.0] * len(FEATURES)]  # without tracks there are no contexts either

    def distance(center: list[float]) -> F.Column:
        return sum((F.pow(F.col(f) - x, 2) for f, x in zip(FEATURES, center, strict=True)), F.lit(0.0))

    nearest = F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(i).alias("type")) for i, c in enumerate(centers, 1)]))
    counts = rows.select(*CONTEXT, nearest["type"].alias("type")).groupBy(*CONTEXT, "type").agg(F.count("*").alias("n"))
    named = [
        F.struct(F.lit(i).alias("type"), *[F.lit(x).alias(f"{f}_center") for f, x in zip(FEATURES, c, strict=True)])
        for i, c in enumerate(centers, 1)
    ]
    grid = context_centroids(rows).select(*CONTEXT, F.col("n_rows").alias("context_rows"), F.explode(F.array(*named)).alias("t"))
    grid = grid.select(*CONTEXT, "t.*", "context_rows")
    n = F.coalesce("n", F.lit(0))
    return grid.join(counts, [*CONTEXT, "type"], "left").select(
        *CONTEXT, "type", *[f"{f}_center" for f in FEATURES], n.alias("n_rows"), "context_rows", (n / F.col("context_rows")).alias("share")
    )
