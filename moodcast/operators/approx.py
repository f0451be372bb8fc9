"""Cheap, bounded-error summaries of the profile and chart, refreshable often.

All three are single aggregations with mergeable partial states (HyperLogLog++,
Greenwald-Khanna quantile sketches, partial sums), so Spark combines them
map-side and no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.operators.profile import CONTEXT, usable_profile
from moodcast.schemas import FEATURES

# Relative standard deviation of the HyperLogLog++ distinct count; 1% keeps every
# estimate within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.1, 0.5, 0.9]
TOP_ARTISTS = 20


def approx_distinct_tracks_per_context(profile: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = profile.where(F.col("weather_code").isNotNull() & F.col("temp_code").isNotNull())
    return rows.groupBy(*CONTEXT).agg(
        F.approx_count_distinct("track_id", rsd).cast("double").alias("approx_tracks"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def approx_feature_quantiles_per_context(profile: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    long = usable_profile(profile).unpivot(CONTEXT, FEATURES, "feature", "value")
    q = F.percentile_approx("value", QUANTILES, accuracy)
    return long.groupBy(*CONTEXT, "feature").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        *CONTEXT, "feature", "n",
        F.col("q")[0].cast("int").alias("p10"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p90"),
    )


def top_artists_by_streams(chart: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """Each market's k heaviest-streamed artists.

    Per-artist totals are partial sums combined map-side; the top-k per market is
    cut before the shuffle as well. The totals are exact, which satisfies any
    error bound a sketch would.
    """
    totals = (
        chart.where(F.col("artist_names").isNotNull())
        .groupBy("market", "artist_names")
        .agg(F.sum("streams").alias("total"))
        .where(F.col("total").isNotNull())
    )
    w = Window.partitionBy("market").orderBy(F.desc("total"), "artist_names")
    return (
        totals.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= k)
        .select("market", "artist_names", F.col("total").cast("double").alias("est_streams"))
    )
