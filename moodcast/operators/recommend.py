"""Recommendations: the stored tracks nearest to what a market plays in the day's weather.

Each (market, context) is scored once; requests join to the scores. A request
whose context has no usable history falls back to reproducible random picks from
the market's chart history.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions.dates import iso_day, next_day_key, to_date_key
from moodcast.operators.knn import nearest_k
from moodcast.operators.profile import CONTEXT
from moodcast.schemas import FEATURES
from moodcast.session import ensure_checkpoint_dir

DEFAULT_K = 3
ZSCORE_K = 5
# Seed of the fallback's hash order; a different seed gives a different, equally
# reproducible pick.
FALLBACK_SEED = "moodcast-fallback-v1"
# The fallback rotates with the weekday, so consecutive fallback days differ while
# re-runs of one day agree.
FALLBACK_ROTATION_DAYS = 7

RECOMMENDATION_SCHEMA = (
    "market string, dt string, weather_code int, temp_code int, rank int, track_id string, "
    "artist_names string, track_name string, strategy string, distance double"
)
RECOMMENDATION_COLUMNS = [
    "market", "dt", "weather_code", "temp_code", "rank", "track_id", "artist_names", "track_name",
    "strategy", "distance",
]


def nearest_tracks_per_context(centroids: DataFrame, candidates: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k candidates with the smallest squared distance to each context centroid."""
    return nearest_k(candidates, centroids, key=CONTEXT, features=FEATURES, k=k)


def zscore_nearest_tracks(stats: DataFrame, candidates: DataFrame, k: int = ZSCORE_K) -> DataFrame:
    """Nearest after scaling each feature by the context's standard deviation."""
    return nearest_k(candidates, stats, key=CONTEXT, features=FEATURES, k=k, scale_suffix="_sd")


def requested_days(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct (market, dt) of requests for known markets with a valid day."""
    return (
        requests.withColumn("dt", to_date_key(F.col("ds")))
        .where(F.col("dt").isNotNull())
        .select("market", "dt")
        .distinct()
        .join(markets.select("market"), "market", "left_semi")
    )


def fallback_picks(chart: DataFrame, k: int = DEFAULT_K, seed: str = FALLBACK_SEED) -> DataFrame:
    """k tracks per (market, slot) from the market's chart history, by a seeded hash order.

    ``slot`` is the weekday (0..6). Only a top-k per market and slot is kept, and
    Spark cuts it per partition before the shuffle, so a market with a huge
    history never gathers in one task.
    """
    tracks = chart.where(F.col("track_id").isNotNull()).select("market", "track_id").distinct()
    scored = tracks.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(FALLBACK_ROTATION_DAYS - 1)))
    ).withColumn("h", F.xxhash64(F.lit(seed), "market", "slot", "track_id"))
    w = Window.partitionBy("market", "slot").orderBy("h", "track_id")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("market", "slot", F.col("rank").cast("int").alias("rank"), "track_id")
    )


def _slot(dt):
    return (F.dayofweek(F.try_to_date(dt, "yyyyMMdd")) - 1) % FALLBACK_ROTATION_DAYS


def picks_for_days(days: DataFrame, picks: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        days.select("market", "dt", _slot(F.col("dt")).alias("slot"))
        .join(picks, ["market", "slot"])
        .join(catalog.select("track_id", "artist_names", "track_name"), "track_id", "left")
        .select("market", "dt", "rank", "track_id", "artist_names", "track_name")
    )


def random_fallback_tracks(days: DataFrame, chart: DataFrame, catalog: DataFrame, k: int = DEFAULT_K,
                           seed: str = FALLBACK_SEED) -> DataFrame:
    """k distinct tracks from the market's chart history for each (market, dt).

    The pick is the same on every run and rotates with the weekday, so
    consecutive fallback days differ.
    """
    return picks_for_days(days, fallback_picks(chart, k, seed), catalog)


def answer_groups(groups: DataFrame, scores: DataFrame, centroids: DataFrame, picks: DataFrame,
                  catalog: DataFrame) -> DataFrame:
    """Recommendation rows for (market, dt, weather_code, temp_code) groups from precomputed parts."""
    known = centroids.select(*CONTEXT)
    nearest_groups = groups.join(known, CONTEXT, "left_semi")
    random_groups = groups.join(known, CONTEXT, "left_anti")
    names = catalog.select("track_id", "artist_names", "track_name")
    nearest = (
        nearest_groups.join(scores, CONTEXT)
        .join(names, "track_id", "left")
        .withColumn("strategy", F.lit("nearest"))
    )
    fallback = (
        picks_for_days(random_groups.select("market", "dt"), picks, catalog)
        .join(random_groups, ["market", "dt"])
        .withColumn("strategy", F.lit("random"))
        .withColumn("distance", F.lit(None).cast("double"))
    )
    return nearest.select(*RECOMMENDATION_COLUMNS).unionByName(fallback.select(*RECOMMENDATION_COLUMNS))


def recommend(
    snapshot: DataFrame,
    centroids: DataFrame,
    candidates: DataFrame,
    chart: DataFrame,
    catalog: DataFrame,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Three named tracks per requested (market, dt).

    ``snapshot`` holds each request's 07:00 context. Contexts with a centroid get
    the nearest stored tracks; all others, a NULL code included, get the
    fallback. Every centroid is scored once (at most 24 per market),
    independent of which days asked for it; requests then join to the scores.
    """
    groups = snapshot.select("market", "dt", "weather_code", "temp_code").distinct()
    return recommend_groups(groups, centroids, candidates, chart, catalog, k)


def next_day_groups(markets: DataFrame, days: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each market with the day after its station's latest one, and the context expected then.

    The codes are NULL where the forecast doesn't reach that day.
    """
    latest = days.groupBy("stn").agg(next_day_key(F.max("dt")).alias("dt"))
    expected = forecast.select("stn", F.col("forecast_dt").alias("dt"), "weather_code", "temp_code")
    return (
        markets.select("market", F.col("station").alias("stn")).distinct()
        .join(latest.join(expected, ["stn", "dt"], "left"), "stn")
        .select("market", "dt", "weather_code", "temp_code")
    )


def recommend_groups(groups: DataFrame, centroids: DataFrame, candidates: DataFrame, chart: DataFrame,
                     catalog: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """k named tracks for each (market, dt, weather_code, temp_code) in ``groups``."""
    # Centroids are few (markets x 24) and feed both the scoring and the split
    # between nearest and fallback groups: materialise them once.
    ensure_checkpoint_dir(centroids.sparkSession)
    centroids = centroids.checkpoint(eager=True)
    # Groups are few too (one per market and day). Their context comes from all observations,
    # which each use of them would read again.
    groups = groups.checkpoint(eager=True)
    scores = nearest_tracks_per_context(centroids, candidates, k)
    return answer_groups(groups, scores, centroids, fallback_picks(chart, k), catalog)


def request_days(requests: DataFrame, markets: DataFrame, snapshot: DataFrame) -> DataFrame:
    per_day = (
        requests.withColumn("dt", to_date_key(F.col("ds")))
        .where(F.col("dt").isNotNull())
        .groupBy("market", "dt")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    known = markets.select("market").distinct().withColumn("known_market", F.lit(True))
    snaps = snapshot.select("market", "dt").distinct().withColumn("has_snapshot", F.lit(True))
    return (
        per_day.join(known, "market", "left")
        .join(snaps, ["market", "dt"], "left")
        .select(
            "market", "dt", "n_requests", "first_requested_at", "last_requested_at",
            F.coalesce("known_market", F.lit(False)).alias("known_market"),
            F.coalesce("has_snapshot", F.lit(False)).alias("has_snapshot"),
        )
    )


def recommendation_coverage(recs: DataFrame, days: DataFrame) -> DataFrame:
    groups = recs.select("market", "dt", "strategy").distinct()
    per_market = groups.groupBy("market").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.count_if(F.col("strategy") == "nearest").cast("bigint").alias("n_nearest"),
        F.count_if(F.col("strategy") == "random").cast("bigint").alias("n_random"),
    )
    unserved = (
        days.where(F.col("known_market") & ~F.col("has_snapshot"))
        .groupBy("market")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_unserved"))
    )
    return per_market.join(unserved, "market", "left").select(
        "market", "n_days", "n_nearest", "n_random",
        (F.col("n_nearest") / F.col("n_days")).alias("nearest_share"),
        F.coalesce("n_unserved", F.lit(0)).cast("bigint").alias("n_unserved"),
    )


def recommendation_documents(recs: DataFrame) -> DataFrame:
    """One JSON array per (market, dt), items in rank order with keys in a fixed order."""
    item = F.struct("rank", F.struct("track_id", "artist_names", "track_name").alias("item"))
    grouped = recs.groupBy("market", "dt").agg(F.sort_array(F.collect_list(item)).alias("items"))
    items = F.transform("items", lambda x: x["item"])
    return grouped.select(
        "market",
        "dt",
        F.concat(F.lit("recommendations/"), F.col("market"), F.lit("/"), iso_day(F.col("dt")), F.lit(".json")).alias("path"),
        F.size("items").cast("int").alias("n_items"),
        F.to_json(items, {"ignoreNullFields": "false"}).alias("json"),
    )


#: ``str.format`` fields: ``market``, ``day`` and ``tracks`` here, and below those of a track.
DIGEST = "# Music for today's weather\n\n## {market} - {day}\n\n{tracks}"
DIGEST_TRACK = "{rank}. **{title}** - {artist}\n   {link}"


def _filled(template: str, fields: dict[str, Column]) -> Column:
    """``template`` as a column: ``{name}`` stands for a field, doubled braces for themselves."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if name is not None:
            parts.append(fields[name].cast("string"))
    return F.concat(F.lit(""), *parts)


def recommendation_digest(recs: DataFrame, template: str = DIGEST, track_template: str = DIGEST_TRACK,
                          link_prefix: str = "https://open.spotify.com/track/") -> DataFrame:
    """A short message per (market, dt): by default Markdown with the date and numbered picks.

    ``template`` may name ``market``, ``day`` and ``tracks``, ``track_template`` ``rank``,
    ``title``, ``artist``, ``link`` and ``track_id``.
    """
    item = F.struct("rank", "track_id", "artist_names", "track_name")
    grouped = recs.groupBy("market", "dt").agg(F.sort_array(F.collect_list(item)).alias("items"))

    def line(x: Column) -> Column:
        return _filled(track_template, {
            "rank": x["rank"],
            "title": F.coalesce(x["track_name"], F.lit("(unknown title)")),
            "artist": F.coalesce(x["artist_names"], F.lit("(unknown artist)")),
            "link": F.concat(F.lit(link_prefix), x["track_id"]),
            "track_id": x["track_id"],
        })

    tracks = F.array_join(F.transform("items", line), "\n")
    message = _filled(template, {"market": F.col("market"), "day": iso_day(F.col("dt")), "tracks": tracks})
    return grouped.select("market", "dt", F.size("items").cast("int").alias("n_items"), message.alias("message"))


def request_latency(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Seconds from the 07:00 snapshot to the requests of each weather context.

    Quantiles are exact. Ranks are counted by hour and then within the hour, so that no
    task sorts all requests of a frequent context.
    """
    # By calendar fields, so no session time zone shifts the clock.
    at = F.col("requested_at")
    days = F.date_diff(F.to_date(at), F.try_to_date("dt", "yyyyMMdd"))
    minutes = (days * 24 + F.hour(at) - 7) * 60 + F.minute(at)
    late = minutes.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")
    rows = snapshot.join(requests.select("request_id", "requested_at"), "request_id")
    rows = rows.select("weather_code", "temp_code", "market", "dt", late.alias("late"))
    rows = rows.withColumn("context", F.struct("weather_code", "temp_code"))
    totals = rows.groupBy("context").agg(
        F.count("*").alias("n_requests"), F.countDistinct("market", "dt").alias("n_days"),
        F.min("late").alias("min"), F.max("late").alias("max"),
    )
    hour = F.floor(F.col("late") / 3_600_000_000).alias("hour")
    values = rows.groupBy("context", hour, "late").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("context").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = values.groupBy("context", "hour").agg(F.sum("n").alias("n"))
    hours = hours.select("context", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("n").over(Window.partitionBy("context", "hour").orderBy("late"))
    ranked = values.withColumn("within", within).join(hours, ["context", "hour"])
    ranked = ranked.select("context", "late", (F.col("before") + F.col("within")).alias("up_to"))

    def quantile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("n_requests"), F.col("late"))).alias(f"p{percent}")

    found = ranked.join(totals, "context").groupBy("context").agg(*map(quantile, (10, 50, 90)))
    seconds = [(F.col(c) / 1e6).alias(f"{c}_s") for c in ("min", "p10", "p50", "p90", "max")]
    return totals.join(found, "context").select("context.*", "n_requests", "n_days", *seconds)


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """``new`` recommendations of market-days that are ``added`` or ``changed`` against ``old``.

    A day has changed if its strategy or tracks differ; other codes or distances alone
    leave its published file as it is.
    """

    def days(recs: DataFrame, name: str) -> DataFrame:
        tracks = F.array_sort(F.collect_list(F.struct("rank", "strategy", "track_id")))
        return recs.groupBy("market", "dt").agg(tracks.alias(name))

    both = days(new, "new").join(days(old, "old"), ["market", "dt"], "left")
    change = F.when(F.col("old").isNull(), "added").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    marked = both.select("market", "dt", change.alias("change")).where("change IS NOT NULL")
    return new.join(marked, ["market", "dt"]).select(*RECOMMENDATION_COLUMNS, "change")


def repeated_share(recs: DataFrame) -> DataFrame:
    """Per market, the share of recommended tracks that the day before had as well."""
    groups = recs.select("market", "dt").distinct()
    pairs = groups.join(groups.select("market", next_day_key(F.col("dt")).alias("dt")), ["market", "dt"], "left_semi")
    before = recs.select("market", next_day_key(F.col("dt")).alias("dt"), "track_id").distinct()
    later = recs.join(pairs, ["market", "dt"], "left_semi").select("market", "dt", "track_id")
    marked = later.join(before.withColumn("repeated", F.lit(True)), ["market", "dt", "track_id"], "left")
    counted = marked.groupBy("market", "dt").agg(F.count(F.lit(1)).alias("n"), F.count("repeated").alias("r"))
    return counted.groupBy("market").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("n").alias("n_tracks"),
        F.sum("r").alias("n_repeated"),
        (F.sum("r") / F.sum("n")).alias("repeat_share"),
    )


def fallback_rotation(picks: DataFrame) -> DataFrame:
    """Per market and week, whether the random picks differ between the days and within each day."""
    days = picks.groupBy("market", "dt").agg(
        F.array_sort(F.collect_set("track_id")).alias("tracks"), F.count(F.lit(1)).alias("n")
    )
    monday = F.date_format(F.date_trunc("week", F.try_to_date("dt", "yyyyMMdd")), "yyyyMMdd")
    return (
        days.groupBy("market", monday.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum("n").alias("n_picks"),
            F.sum(F.col("n") - F.size("tracks")).alias("n_repeats"),
            F.countDistinct("tracks").alias("n_sets"),
        )
        .withColumn("rotates", F.col("n_sets") == F.col("n_days"))
    )
