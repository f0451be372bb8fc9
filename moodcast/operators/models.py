"""Context models: nearest-centroid assignment, its hold-out test, and a next-day forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions.dates import key_to_date, next_day_key
from moodcast.operators.profile import context_centroids, usable_profile
from moodcast.schemas import FEATURES

DEFAULT_CUTOFF = "20240501"
TIE = 1e-9
#: Pieces that the rows of one market are dealt into.
PIECES = 32


def _with_centroids(rows: DataFrame, centroids: DataFrame) -> DataFrame:
    """Adds ``near``: a market's centroids as (distance, weather_code, temp_code, n_rows).

    A market has at most 24 centroids (4 weather codes x 6 bands), kept in one array, so no
    row is multiplied. Rows are dealt into pieces by track, since one market may hold a
    large part of them.
    """
    pieces = F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece")
    fields = F.struct("weather_code", "temp_code", "n_rows", *[f"{c}_mean" for c in FEATURES])
    markets = centroids.groupBy("market").agg(F.collect_list(fields).alias("centroids")).select("*", pieces)

    def measured(c: F.Column) -> F.Column:
        distance = sum((F.pow(F.col(f) - c[f"{f}_mean"], 2) for f in FEATURES), F.lit(0.0))
        return F.struct(distance.alias("distance"), c["weather_code"].alias("wc"), c["temp_code"].alias("tc"), c["n_rows"].alias("n"))

    placed = rows.withColumn("piece", F.pmod(F.xxhash64("track_id"), F.lit(PIECES)).cast("int"))
    return placed.join(markets, ["market", "piece"]).withColumn("near", F.transform("centroids", measured)).drop("piece", "centroids")


def nearest_centroid_assignment(chart: DataFrame, candidates: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each market's charted, complete tracks assigned to the nearest of its centroids."""
    charted = chart.where(F.col("track_id").isNotNull()).select("market", "track_id").distinct()
    best = _with_centroids(charted.join(candidates, "track_id"), centroids).withColumn("b", F.array_min("near"))
    return best.select(
        "market", "track_id",
        F.col("b.wc").alias("weather_code"), F.col("b.tc").alias("temp_code"), F.col("b.distance").alias("distance"),
    )


def holdout_accuracy(profile: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Accuracy of centroids learned before ``cutoff`` on usable rows from ``cutoff`` on.

    A test row is right when its true context is among the nearest training
    centroids of its market (ties within 1e-9). The baseline always guesses the
    market's most frequent training context(s).
    """
    rows = usable_profile(profile)
    train = context_centroids(rows.where(F.col("dt") < cutoff))
    test = _with_centroids(rows.where(F.col("dt") >= cutoff), train)
    own = F.filter("near", lambda c: (c["wc"] == F.col("weather_code")) & (c["tc"] == F.col("temp_code")))
    per_row = test.select("market", F.array_min("near")["distance"].alias("best"), F.get(own, F.lit(0)).alias("own"))
    per_row = per_row.select("market", "best", F.col("own.distance").alias("true_d"), F.col("own.n").alias("true_n"))
    modal = train.groupBy("market").agg(F.max("n_rows").alias("modal_n"))
    correct = F.coalesce(F.col("true_d") <= F.col("best") + TIE, F.lit(False))
    in_mode = F.coalesce(F.col("true_n") == F.col("modal_n"), F.lit(False))
    return (
        per_row.join(modal, "market")
        .groupBy("market")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_test"),
            F.count_if(correct).cast("bigint").alias("n_correct"),
            F.count_if(in_mode).alias("n_mode"),
        )
        .select("market", "n_test", "n_correct",
                (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
                (F.col("n_mode") / F.col("n_test")).alias("baseline"))
    )


def context_forecast(days: DataFrame, transitions: DataFrame) -> DataFrame:
    """Next-day context per station from a first-order Markov chain over its day contexts.

    The forecast for the day after each station's latest classified day is the
    most frequent next context observed after the same context at that station
    (ties to the lower codes); with no such history it persists today's context.
    """
    known = days.where(F.col("weather_code").isNotNull() & F.col("temp_code").isNotNull())
    latest = known.groupBy("stn").agg(F.max(F.struct("dt", "weather_code", "temp_code")).alias("l")).select(
        "stn", F.col("l.dt").alias("last_dt"),
        F.col("l.weather_code").alias("from_weather"), F.col("l.temp_code").alias("from_temp"),
    )
    totals = transitions.groupBy("stn", "from_weather", "from_temp").agg(F.sum("n_pairs").alias("n_from"))
    ranked = transitions.withColumn(
        "r",
        F.row_number().over(
            Window.partitionBy("stn", "from_weather", "from_temp").orderBy(F.desc("n_pairs"), "to_weather", "to_temp")
        ),
    ).where(F.col("r") == 1)
    best = ranked.join(totals, ["stn", "from_weather", "from_temp"])
    joined = latest.join(best, ["stn", "from_weather", "from_temp"], "left")
    has = F.col("n_from").isNotNull()
    return joined.select(
        "stn", "last_dt",
        next_day_key(F.col("last_dt")).alias("forecast_dt"),
        "from_weather", "from_temp",
        F.when(has, F.col("to_weather")).otherwise(F.col("from_weather")).alias("weather_code"),
        F.when(has, F.col("to_temp")).otherwise(F.col("from_temp")).alias("temp_code"),
        F.when(has, F.col("n_pairs") / F.col("n_from")).alias("probability"),
        F.coalesce(F.col("n_from"), F.lit(0)).cast("bigint").alias("n_history"),
        F.when(has, F.lit("markov")).otherwise(F.lit("persistence")).alias("method"),
    )



def forecast_backtest(days: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Scores the Markov next-day forecast on days from ``cutoff`` on, per station.

    Transitions are learned from pairs whose next day is before ``cutoff``; each
    later pair is predicted from its first day's context (the most frequent next
    context after it, ties to the lower codes; today's context when it was never
    seen). The persistence baseline predicts that tomorrow repeats today.
    """
    known = days.where(F.col("weather_code").isNotNull() & F.col("temp_code").isNotNull())
    today = known.select("stn", "dt", F.col("weather_code").alias("fw"), F.col("temp_code").alias("ft"))
    tomorrow = known.select("stn", F.col("dt").alias("next_dt"), F.col("weather_code").alias("tw"),
                            F.col("temp_code").alias("tt"))
    pairs = today.withColumn("next_dt", next_day_key(F.col("dt"))).join(tomorrow, ["stn", "next_dt"])
    counts = pairs.where(F.col("next_dt") < cutoff).groupBy("stn", "fw", "ft", "tw", "tt").agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.withColumn(
        "r", F.row_number().over(Window.partitionBy("stn", "fw", "ft").orderBy(F.desc("n"), "tw", "tt"))
    ).where(F.col("r") == 1).select("stn", "fw", "ft", F.col("tw").alias("pw"), F.col("tt").alias("pt"))
    test = pairs.where(F.col("dt") >= cutoff).join(best, ["stn", "fw", "ft"], "left")
    pw = F.coalesce(F.col("pw"), F.col("fw"))
    pt = F.coalesce(F.col("pt"), F.col("ft"))
    hit = (pw == F.col("tw")) & (pt == F.col("tt"))
    same = (F.col("fw") == F.col("tw")) & (F.col("ft") == F.col("tt"))
    return test.groupBy("stn").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.count_if(hit).cast("bigint").alias("n_correct"),
        F.count_if(same).cast("bigint").alias("n_persistence_correct"),
    ).select(
        "stn", "n_test", "n_correct",
        (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
        (F.col("n_persistence_correct") / F.col("n_test")).alias("persistence_accuracy"),
    )


def weather_regression(profile: DataFrame, markets: DataFrame, days: DataFrame) -> DataFrame:
    """How temperature and wet weather move each audio feature of a market, apart from the season.

    A least-squares fit over days of the day's mean feature on the day's mean temperature,
    on whether it was wet, and on the days since the market's first one. The fit is solved
    from the correlations of the three inputs, so each market needs one small aggregate.
    All coefficients are NULL where the inputs don't settle the fit.
    """
    weather = days.where(F.col("ta_mean").isNotNull()).select(F.col("stn").alias("station"), "dt", "ta_mean", "weather_code")
    inputs = ["ta", "wet", "trend"]
    daily = (
        profile.dropna(subset=FEATURES)
        .groupBy("market", "dt")
        .agg(*[F.avg(f).alias(f) for f in FEATURES])
        .join(markets.select("market", "station").distinct(), "market")
        .join(weather, ["station", "dt"])
        .select(
            "market",
            F.col("ta_mean").alias("ta"),
            F.coalesce(F.col("weather_code").isin(2, 3), F.lit(False)).cast("double").alias("wet"),
            F.unix_date(key_to_date(F.col("dt"))).cast("double").alias("trend"),
            *FEATURES,
        )
        .unpivot(["market", *inputs], FEATURES, "feature", "y")
    )
    pairs = [("ta", "wet"), ("ta", "trend"), ("wet", "trend")]
    sums = daily.groupBy("market", "feature").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("y").alias("y_mean"),
        F.var_pop("y").alias("y_var"),
        (F.min("y") == F.max("y")).alias("constant"),
        F.min("trend").alias("first_day"),
        *[F.avg(x).alias(f"{x}_mean") for x in inputs],
        *[F.when(F.min(x) < F.max(x), F.stddev_pop(x)).alias(f"{x}_sd") for x in inputs],
        *[F.covar_pop(x, "y").alias(f"{x}_y") for x in inputs],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
    )
    sums = sums.withColumns({f"{a}_{b}": F.col(f"{a}_{b}") / (F.col(f"{a}_sd") * F.col(f"{b}_sd")) for a, b in pairs})

    def r(a: str, b: str) -> F.Column:
        return F.lit(1.0) if a == b else F.col(f"{a}_{b}" if (a, b) in pairs else f"{b}_{a}")

    def cofactor(a: str, b: str) -> F.Column:
        # Rows and columns taken cyclically carry the sign.
        i, j = inputs.index(a), inputs.index(b)
        (p, q), (s, t) = ([inputs[(k + 1) % 3], inputs[(k + 2) % 3]] for k in (i, j))
        return r(p, s) * r(q, t) - r(p, t) * r(q, s)

    determinant = sum(r("ta", x) * cofactor("ta", x) for x in inputs)
    settled = (F.col("n_days") > len(inputs)) & (determinant > TIE)
    solved = sums.withColumns({
        f"{a}_coef": F.when(
            settled,
            sum(cofactor(a, b) * F.col(f"{b}_y") / F.col(f"{b}_sd") for b in inputs) / determinant / F.col(f"{a}_sd"),
        )
        for a in inputs
    })
    centre = {"ta": F.col("ta_mean"), "wet": F.col("wet_mean"), "trend": F.col("trend_mean") - F.col("first_day")}
    explained = sum(F.col(f"{x}_coef") * F.col(f"{x}_y") for x in inputs)
    return solved.select(
        "market",
        "feature",
        "n_days",
        (F.col("y_mean") - sum(F.col(f"{x}_coef") * centre[x] for x in inputs)).alias("intercept"),
        *[f"{x}_coef" for x in inputs],
        F.when(~F.col("constant"), explained / F.col("y_var")).alias("r2"),
    )
