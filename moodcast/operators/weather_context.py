"""Weather contexts of station-days and station-hours, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions.dates import next_day_key, to_date_key
from moodcast.functions.weather import (
    temp_code,
    temp_code_from_sum,
    weather_code,
    weather_code_from_sums,
)
from moodcast.schemas import CLASSIFICATION_MEASURES

# Measures are reported with at most two decimals; summing them as decimals keeps
# day means exact, so a mean of 0.1, 0.2 and -0.3 is 0, not 1.9e-17. Values beyond
# that type are no measures and count as missing.
EXACT = "decimal(24,2)"
SNAPSHOT_HHMM = "0700"


def daily_context(obs: DataFrame) -> DataFrame:
    """One row per (stn, dt): means of the six measures and the day's context."""
    aggs = [F.count(F.lit(1)).alias("n_obs")]
    for m in CLASSIFICATION_MEASURES:
        exact = F.col(m).try_cast(EXACT)
        aggs.append(F.try_sum(exact).alias(f"{m}_sum"))
        aggs.append(F.count(exact).alias(f"{m}_n"))
    days = obs.groupBy("stn", "dt").agg(*aggs)
    sums = {m: F.col(f"{m}_sum") for m in CLASSIFICATION_MEASURES}
    counts = {m: F.col(f"{m}_n") for m in CLASSIFICATION_MEASURES}
    means = [
        F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_sum").cast("double") / F.col(f"{m}_n")).alias(f"{m}_mean")
        for m in ["ta", "rn", "rn_day", "sd_hr3", "sd_day", "ca_tot"]
    ]
    return days.select(
        "stn",
        "dt",
        F.col("n_obs").cast("bigint").alias("n_obs"),
        *means,
        weather_code_from_sums(sums, counts).alias("weather_code"),
        temp_code_from_sum(F.col("ta_sum"), F.col("ta_n")).alias("temp_code"),
    )


def with_row_codes(obs: DataFrame, *, strict: bool = False) -> DataFrame:
    """Adds the weather_code and temp_code of each observation's own values."""
    return obs.withColumn(
        "weather_code",
        weather_code(F.col("sd_day"), F.col("sd_hr3"), F.col("rn"), F.col("rn_day"), F.col("ca_tot"),
                     rn_requires_rn_day=strict),
    ).withColumn("temp_code", temp_code(F.col("ta")))


def hourly_codes(obs: DataFrame) -> DataFrame:
    return with_row_codes(obs).select(
        "stn", "tm", "dt", F.substring("tm", 9, 2).cast("int").alias("hour"), "weather_code", "temp_code"
    )


def snapshot_observations(obs: DataFrame, hhmm: str = SNAPSHOT_HHMM) -> DataFrame:
    """The single observation at ``hhmm`` of each station-day, with its own codes."""
    return with_row_codes(obs.where(F.substring("tm", 9, 4) == hhmm))


def snapshot_codes_strict(obs: DataFrame) -> DataFrame:
    snap = snapshot_observations(obs).withColumn(
        "strict_code",
        weather_code(F.col("sd_day"), F.col("sd_hr3"), F.col("rn"), F.col("rn_day"), F.col("ca_tot"),
                     rn_requires_rn_day=True),
    )
    return snap.select("stn", "dt", "weather_code", "strict_code",
                       (F.col("weather_code") != F.col("strict_code")).alias("differs"))


def request_snapshot_context(requests: DataFrame, markets: DataFrame, obs: DataFrame) -> DataFrame:
    """Each request with the 07:00 context of its market's station on the requested day."""
    req = requests.withColumn("dt", to_date_key(F.col("ds"))).where(F.col("dt").isNotNull())
    snap = snapshot_observations(obs).select(
        F.col("stn").alias("station"), F.col("dt"), "weather_code", "temp_code"
    )
    return (
        req.join(markets.select("market", "station"), "market")
        .join(snap, ["station", "dt"])
        .select("request_id", "market", "dt", "station", "weather_code", "temp_code")
    )


def station_missing_rates(obs: DataFrame) -> DataFrame:
    per_station = obs.groupBy("stn").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.countDistinct("dt").alias("n_days"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in CLASSIFICATION_MEASURES],
    )
    stacked = per_station.unpivot(["stn", "n_obs", "n_days"], CLASSIFICATION_MEASURES, "measure", "n_null")
    return stacked.select(
        "stn",
        "measure",
        F.col("n_obs").cast("bigint").alias("n_obs"),
        F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_null") / F.col("n_obs")).alias("null_share"),
        (F.col("n_days") * 24).cast("bigint").alias("n_hours_expected"),
        (F.col("n_days") * 24 - F.col("n_obs")).cast("bigint").alias("n_missing_hours"),
    )


def hourly_gaps(obs: DataFrame) -> DataFrame:
    """Hours 00..23 of each observed station-day with no observation."""
    seen = obs.select("stn", "dt", F.substring("tm", 9, 2).alias("hh")).distinct()
    expected = (
        obs.select("stn", "dt").distinct()
        .withColumn("hh", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))))
    )
    return expected.join(seen, ["stn", "dt", "hh"], "left_anti").select(
        "stn", "dt", F.concat("dt", "hh", F.lit("00")).alias("tm")
    )


def context_day_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("stn", F.substring("dt", 1, 6).alias("month"), "weather_code", "temp_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days")
    )


def context_transitions(days: DataFrame) -> DataFrame:
    """Counts of day-to-next-calendar-day context pairs per station (equi-join on the next day)."""
    known = days.where(F.col("weather_code").isNotNull() & F.col("temp_code").isNotNull())
    today = known.select("stn", F.col("dt"), F.col("weather_code").alias("from_weather"),
                         F.col("temp_code").alias("from_temp"))
    tomorrow = known.select("stn", F.col("dt").alias("next_dt"), F.col("weather_code").alias("to_weather"),
                            F.col("temp_code").alias("to_temp"))
    return (
        today.withColumn("next_dt", next_day_key(F.col("dt")))
        .join(tomorrow, ["stn", "next_dt"])
        .groupBy("stn", "from_weather", "from_temp", "to_weather", "to_temp")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"))
    )


def snapshot_vs_daily(obs: DataFrame, days: DataFrame) -> DataFrame:
    snap = snapshot_observations(obs).select(
        "stn", "dt", F.col("weather_code").alias("snap_w"), F.col("temp_code").alias("snap_t")
    )
    daily = days.select("stn", "dt", F.col("weather_code").alias("day_w"), F.col("temp_code").alias("day_t"))
    same_w = F.coalesce(F.col("snap_w") == F.col("day_w"), F.lit(False))
    same_t = F.coalesce(F.col("snap_t") == F.col("day_t"), F.lit(False))
    return (
        snap.join(daily, ["stn", "dt"])
        .groupBy("stn")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_days"),
            F.count_if(same_w).cast("bigint").alias("n_same_weather"),
            F.count_if(same_w & same_t).cast("bigint").alias("n_same_context"),
        )
        .withColumn("agreement", F.col("n_same_context") / F.col("n_days"))
    )
