"""The profile: fresh chart tracks with their audio features and the day's weather context.

Centroids and spread per (market, weather_code, temp_code) describe what a market
plays in each kind of weather; recommendations aim at the centroid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.charts import STEADY_SELLER_DAYS, fresh_entries
from moodcast.operators.features import complete_features
from moodcast.schemas import FEATURES

CONTEXT = ["market", "weather_code", "temp_code"]
PROFILE_COLUMNS = [
    "market", "dt", "track_id", "artist_names", "track_name", "streams",
    "bpm", "danceability", "happiness", "weather_code", "temp_code",
]


def build_profile(chart: DataFrame, store: DataFrame, markets: DataFrame, days: DataFrame,
                  max_days: int = STEADY_SELLER_DAYS) -> DataFrame:
    """One row per (market, dt, track_id) of fresh chart entries.

    Features are kept only when all three are known (otherwise all three are
    NULL and the row stays); a day without weather keeps NULL codes.
    """
    fresh = (
        fresh_entries(chart, max_days)
        .where(F.col("track_id").isNotNull())
        .groupBy("market", "dt", "track_id")
        .agg(F.min(F.struct("rank", "artist_names", "track_name", "streams")).alias("r"))
        .select("market", "dt", "track_id", "r.artist_names", "r.track_name", "r.streams")
    )
    # Only weather of the markets' stations can match. As a filter, this reaches the rows that
    # ``days`` is computed from, so the other stations' are neither parsed nor moved.
    local = days.where(F.col("stn").isin(markets.select("station")))
    context = local.select(F.col("stn").alias("station"), "dt", "weather_code", "temp_code")
    return (
        fresh.join(complete_features(store), "track_id", "left")
        .join(markets.select("market", "station"), "market", "left")
        .join(context, ["station", "dt"], "left")
        .select(*PROFILE_COLUMNS)
    )


def usable_profile(profile: DataFrame) -> DataFrame:
    """Profile rows with both codes and all three features known."""
    return profile.dropna(subset=["weather_code", "temp_code", *FEATURES])


def context_centroids(profile: DataFrame) -> DataFrame:
    """Plain means per context: a track counts once per day it charted; streams are no weight."""
    return usable_profile(profile).groupBy(*CONTEXT).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        *[F.avg(c).alias(f"{c}_mean") for c in FEATURES],
    )


def context_feature_stats(profile: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_rows")]
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd")]
    stats = usable_profile(profile).groupBy(*CONTEXT).agg(*aggs)
    # stddev_samp of one row is NULL under ANSI-off and NaN otherwise; make it NULL.
    return stats.select(
        *CONTEXT, "n_rows",
        *[x for c in FEATURES for x in (
            F.col(f"{c}_mean"),
            F.when(F.col("n_rows") > 1, F.col(f"{c}_sd")).alias(f"{c}_sd"),
        )],
    )


def context_has_history(markets: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every market times the 24 contexts, with the centroid's row count (0 if none)."""
    grid = markets.select(
        "market",
        F.explode(F.sequence(F.lit(0), F.lit(3))).alias("weather_code"),
    ).withColumn("temp_code", F.explode(F.sequence(F.lit(0), F.lit(5))))
    counts = centroids.select(*CONTEXT, "n_rows")
    return grid.join(counts, CONTEXT, "left").select(
        *CONTEXT,
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_rows") > 0, F.lit(False)).alias("has_history"),
    )


def cut_comparison(chart: DataFrame, store: DataFrame, markets: DataFrame, days: DataFrame,
                   cuts: Sequence[int | None] = (7, 14, 30, 60, 90, None)) -> DataFrame:
    """How clearly weather contexts differ in music when long-running hits are cut at various ages.

    ``within_ratio`` compares a feature's variance within contexts with that over all rows:
    around 1 contexts don't differ, and the lower, the more they do. None cuts nothing.

    A track's age decides which cuts leave it in, so rows are summed once by the youngest
    such cut, and each cut adds up the sums of those below it.
    """
    ages = sorted(c for c in cuts if c is not None)
    named = chart.where(F.col("track_id").isNotNull())
    tracks = named.groupBy("market", "dt", "track_id").agg(F.min("days_on_chart").alias("days_on_chart"), F.lit(1).alias("rank"))
    tracks = tracks.withColumns({"artist_names": F.lit(""), "track_name": F.lit(""), "streams": F.lit(0)})
    first = F.coalesce(*[F.when(F.col("days_on_chart") < age, i) for i, age in enumerate(ages)], F.lit(len(ages)))
    classes = tracks.select("market", "dt", "track_id", first.alias("first"))
    rows = build_profile(tracks.withColumn("days_on_chart", F.lit(0)), store, markets, days)
    rows = usable_profile(rows).join(classes, ["market", "dt", "track_id"])

    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("long").alias("x")) for f in FEATURES]))
    sums = [F.count("*").alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q")]
    small = rows.select(*CONTEXT, "first", values.alias("v")).select(*CONTEXT, "first", "v.*").groupBy(*CONTEXT, "first", "feature").agg(*sums)
    wanted = [i for i, c in enumerate([*ages, None]) if c in cuts]
    cut = F.explode(F.filter(F.lit(wanted), lambda i: i >= F.col("first"))).alias("cut")
    contexts = small.select("*", cut).groupBy(*CONTEXT, "feature", "cut").agg(*[F.sum(c).alias(c) for c in "nsq"])

    def squares(n: Column, s: Column, q: Column) -> Column:
        """Summed squared differences from the mean; whole numbers keep a spread of 0 exact."""
        exact = n.cast("decimal(18,0)") * q.cast("decimal(20,0)") - s.cast("decimal(19,0)") * s.cast("decimal(19,0)")
        return exact.cast("double") / n

    columns = [F.col(c) for c in "nsq"]
    per_market = contexts.groupBy("market", "cut", "feature").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_contexts"),
        F.sum(squares(*columns)).alias("within"),
        squares(*map(F.sum, columns)).alias("total"),
    )
    spare = F.col("n_rows") - F.col("n_contexts")
    ratio = (F.col("within") / spare) / (F.col("total") / (F.col("n_rows") - 1))
    return per_market.select(
        "market", F.get(F.lit(ages), F.col("cut")).alias("max_days"), "feature", "n_rows", "n_contexts",
        F.when((spare > 0) & (F.col("total") > 0), ratio).alias("within_ratio"),
    )


def context_shift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Market-days whose weather context differs between two loads of the profile."""

    def contexts(profile: DataFrame, prefix: str) -> DataFrame:
        return profile.groupBy("market", "dt").agg(
            F.first("weather_code").alias(f"{prefix}_weather"),
            F.first("temp_code").alias(f"{prefix}_temp"),
            F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_tracks"),
        )

    same = F.col("old_weather").eqNullSafe(F.col("new_weather")) & F.col("old_temp").eqNullSafe(F.col("new_temp"))
    return (
        contexts(before, "old")
        .join(contexts(after, "new"), ["market", "dt"])
        .where(~same)
        .select("market", "dt", "old_weather", "old_temp", "new_weather", "new_temp", F.col("old_tracks").alias("n_tracks"))
    )
