"""Reports over the profile, the chart and day contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.operators.profile import CONTEXT
from moodcast.schemas import FEATURES

TOP_STREAMED_K = 10
LIFT_MIN_ROWS = 20


def with_context(profile: DataFrame) -> DataFrame:
    return profile.where(F.col("weather_code").isNotNull() & F.col("temp_code").isNotNull())


def top_streamed_per_context(profile: DataFrame, k: int = TOP_STREAMED_K) -> DataFrame:
    totals = (
        with_context(profile)
        .groupBy(*CONTEXT, "track_id")
        .agg(F.sum("streams").cast("bigint").alias("total_streams"), F.count(F.lit(1)).cast("bigint").alias("n_days"))
        .where(F.col("total_streams").isNotNull())
    )
    w = Window.partitionBy(*CONTEXT).orderBy(F.desc("total_streams"), "track_id")
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*CONTEXT, F.col("rank").cast("int").alias("rank"), "track_id", "total_streams", "n_days")
    )


def artist_context_lift(profile: DataFrame, min_rows: int = LIFT_MIN_ROWS) -> DataFrame:
    rows = with_context(profile).where(F.col("artist_names").isNotNull())
    cell = rows.groupBy(*CONTEXT, "artist_names").agg(F.count(F.lit(1)).alias("n"))
    # The other counts add up these, so the profile is computed once.
    ctx = cell.groupBy(*CONTEXT).agg(F.sum("n").alias("ctx_n"))
    art = cell.groupBy("market", "artist_names").agg(F.sum("n").alias("art_n"))
    total = cell.groupBy("market").agg(F.sum("n").alias("total"))
    joined = (
        cell.join(art.where(F.col("art_n") >= min_rows), ["market", "artist_names"])
        .join(ctx, CONTEXT)
        .join(total, "market")
    )
    return joined.select(
        *CONTEXT, "artist_names",
        F.col("n").cast("bigint").alias("n"),
        F.col("ctx_n").cast("bigint").alias("ctx_n"),
        F.col("art_n").cast("bigint").alias("art_n"),
        ((F.col("n") / F.col("ctx_n")) / (F.col("art_n") / F.col("total"))).alias("lift"),
    )


def _market_day_weather(chart: DataFrame, markets: DataFrame, days: DataFrame) -> DataFrame:
    per_day = chart.groupBy("market", "dt").agg(
        F.sum("streams").alias("day_streams"), F.count("streams").alias("n_streams")
    )
    context = days.select(F.col("stn").alias("station"), "dt", "weather_code", "ta_mean")
    return per_day.join(markets.select("market", "station"), "market").join(context, ["station", "dt"])


def streams_by_weather(chart: DataFrame, markets: DataFrame, days: DataFrame) -> DataFrame:
    return (
        _market_day_weather(chart, markets, days)
        .groupBy("market", "weather_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_days"), F.sum("day_streams").cast("bigint").alias("total_streams"))
        .withColumn("mean_daily_streams", F.col("total_streams") / F.col("n_days"))
    )


def temperature_streams_correlation(chart: DataFrame, markets: DataFrame, days: DataFrame) -> DataFrame:
    counted = _market_day_weather(chart, markets, days).where(
        (F.col("n_streams") > 0) & F.col("ta_mean").isNotNull()
    ).select("market", F.col("ta_mean").alias("x"), F.col("day_streams").cast("double").alias("y"))
    # Pearson from centred sums: the means come first, so large stream counts do
    # not cancel catastrophically.
    # Rounding leaves a tiny variance of equal values, so that is told by their range.
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    means = counted.groupBy("market").agg(
        F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count(F.lit(1)).alias("n"), varies.alias("varies")
    )
    centred = counted.join(means, "market").select(
        "market", "n", "varies", (F.col("x") - F.col("mx")).alias("dx"), (F.col("y") - F.col("my")).alias("dy")
    )
    sums = centred.groupBy("market", "n", "varies").agg(
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    ok = F.col("varies") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return sums.select(
        "market",
        F.col("n").cast("bigint").alias("n_days"),
        F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("pearson"),
    )


def feature_drift_by_month(profile: DataFrame) -> DataFrame:
    return (
        profile.dropna(subset=FEATURES)
        .groupBy("market", F.substring("dt", 1, 6).alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), *[F.avg(c).alias(f"{c}_mean") for c in FEATURES])
    )


def weather_feature_contrast(profile: DataFrame) -> DataFrame:
    rows = profile.dropna(subset=["weather_code", *FEATURES])
    wet = F.col("weather_code").isin(2, 3)
    dry = F.col("weather_code").isin(0, 1)
    agg = rows.groupBy("market").agg(
        F.count_if(wet).cast("bigint").alias("n_wet"),
        F.count_if(dry).cast("bigint").alias("n_dry"),
        *[F.avg(F.when(wet, F.col(c))).alias(f"{c}_wet") for c in FEATURES],
        *[F.avg(F.when(dry, F.col(c))).alias(f"{c}_dry") for c in FEATURES],
    )
    both = (F.col("n_wet") > 0) & (F.col("n_dry") > 0)
    return agg.select(
        "market", "n_wet", "n_dry",
        *[F.when(both, F.col(f"{c}_wet") - F.col(f"{c}_dry")).alias(f"{c}_diff") for c in FEATURES],
    )

