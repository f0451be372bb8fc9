"""Replays recommendations as they would have been made on each day, from what was known by then.

A day's history is a running sum over the days before it, so each profile row is read once
for all later days. The tracks known by a day change daily. For the nearest search every
track belongs to one span of days of each length 1, 2, 4, ..., and the days up to any given
one are a few such spans: each request searches those and keeps the best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions.dates import key_to_date
from moodcast.operators.knn import nearest_k
from moodcast.operators.profile import CONTEXT, usable_profile
from moodcast.schemas import FEATURES
from moodcast.session import stored


def _known_tracks(store: DataFrame) -> DataFrame:
    """Complete tracks with ``since``, the first day that begins after they were stored."""
    complete = store.dropna(subset=FEATURES).select(
        "track_id", *FEATURES, F.date_add(F.to_date("stored_at"), 1).alias("since")
    )
    return complete.where("since IS NOT NULL")


def _with_history(groups: DataFrame, profile: DataFrame, known: DataFrame) -> DataFrame:
    """``groups`` with the number and feature means of the profile rows usable by their day.

    A row counts from the day after it charted, or from when its track is known.
    """
    rows = usable_profile(profile).join(known.select("track_id", "since"), "track_id")
    first = F.greatest(F.date_add(key_to_date(F.col("dt")), 1), F.col("since"))
    sums = [F.sum(f).cast("bigint").alias(f) for f in FEATURES]
    gains = rows.groupBy(*CONTEXT, first.alias("day")).agg(F.count("*").alias("n"), *sums)
    asked = groups.select(*CONTEXT, "day", "dt", F.lit(0).cast("bigint").alias("n"), *[F.lit(0).cast("bigint").alias(f) for f in FEATURES])
    until = Window.partitionBy(*CONTEXT).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = gains.withColumn("dt", F.lit(None).cast("string")).unionByName(asked)
    totals = totals.select(*CONTEXT, "day", "dt", *[F.sum(c).over(until).alias(c) for c in ("n", *FEATURES)])
    return totals.where("dt IS NOT NULL AND n > 0").select(
        *CONTEXT, "day", "dt", F.col("n").alias("n_history"), *[(F.col(f) / F.col("n")).alias(f"{f}_mean") for f in FEATURES]
    )


def _nearest_known(groups: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """The k tracks nearest each group's means among those known by its day."""
    first, last = groups.agg(F.min("day"), F.max("day")).first()
    n_days = (last - first).days + 1 if first else 1
    lengths = range(n_days.bit_length())

    def span(length: int, number):
        return F.struct(F.lit(length).alias("length"), number.cast("int").alias("number"))

    place = F.greatest(F.date_diff("since", F.lit(first)), F.lit(0))
    spans = F.array(*[span(i, F.shiftright(place, i)) for i in lengths])
    tracks = known.where(place < n_days).select("track_id", *FEATURES, F.explode(spans).alias("span"))
    days = F.date_diff("day", F.lit(first)) + 1
    parts = [F.when(F.shiftright(days, i) % 2 == 1, span(i, F.shiftright(days, i) - 1)) for i in lengths]
    asked = groups.withColumn("span", F.explode(F.array_compact(F.array(*parts))))
    found = nearest_k(tracks, asked, key=["market", "dt", "span"], features=FEATURES, k=k, within="span")
    order = Window.partitionBy("market", "dt").orderBy(F.round("distance", 9), "track_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("market", "dt", "rank", "track_id", "distance")


def _baseline(groups: DataFrame, known: DataFrame, chart: DataFrame) -> DataFrame:
    """For each group with a chart that day: the share of all known tracks that it holds."""
    days = groups.select("day").distinct()
    until = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = known.groupBy(F.col("since").alias("day")).agg(F.count("*").alias("n"))  # one row a day
    counts = counts.withColumn("asked", F.lit(False)).union(days.select("day", F.lit(0), F.lit(True)))
    counts = counts.select("day", "asked", F.sum("n").over(until).alias("n_known")).where("asked").drop("asked")

    charted = chart.select("market", "dt", "track_id").distinct().join(groups.select("market", "dt", "day"), ["market", "dt"])
    charted = charted.join(known.select("track_id", "since"), "track_id", "left")
    hits = charted.groupBy("market", "dt", "day").agg(F.count_if(F.col("since") <= F.col("day")).alias("hits"))
    return hits.join(counts, "day").select("market", "dt", (F.col("hits") / F.col("n_known")).alias("baseline"))


def recommendation_backtest(snapshot: DataFrame, profile: DataFrame, store: DataFrame, chart: DataFrame,
                            k: int = 3) -> DataFrame:
    """The k tracks that each requested market-day would have got, and whether it charted them.

    ``baseline`` is the share of all tracks known by then that the day's chart holds. It and
    ``charted`` are NULL where the day has no chart. Days without history have no rows.
    """
    known = stored(_known_tracks(store), "known-tracks")
    groups = snapshot.dropna(subset=["weather_code", "temp_code"]).select(*CONTEXT, "dt").distinct()
    groups = groups.withColumn("day", key_to_date(F.col("dt")))
    groups = stored(_with_history(groups, profile, known), "replayed-days")
    picks = _nearest_known(groups, known, k)
    played = chart.select("market", "dt", "track_id").distinct().withColumn("played", F.lit(True))
    return (
        picks.join(groups.select(*CONTEXT, "dt", "n_history"), ["market", "dt"])
        .join(_baseline(groups, known, chart), ["market", "dt"], "left")
        .join(played, ["market", "dt", "track_id"], "left")
        .select(
            "market", "dt", "weather_code", "temp_code", "n_history", "rank", "track_id", "distance",
            F.when(F.col("baseline").isNotNull(), F.coalesce("played", F.lit(False))).alias("charted"),
            "baseline",
        )
    )
