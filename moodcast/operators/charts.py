"""Raw daily chart files to the typed chart, and reports over the chart.

A chart file is ``charts/<market>/<YYYY-MM-DD>.csv``; its path is the only source
of market and day. A file may be loaded more than once, and only its latest load
counts. Every step is an aggregation or an equi-join, each of which Spark
combines map-side, so a market or file holding much of the data never lands on a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions.dates import next_day_key, prev_day_key
from moodcast.functions.text import safe_bigint, safe_int, track_id_from_uri, trimmed

FILE_PATTERN = r"^charts/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
# Days on chart at or above which a track is a long-running hit, left out of profiles.
STEADY_SELLER_DAYS = 30

CHART_COLUMNS = [
    "market", "dt", "rank", "track_id", "artist_names", "track_name", "days_on_chart", "streams", "loaded_at",
]


def _with_file_keys(rows: DataFrame) -> DataFrame:
    market = F.regexp_extract("file_name", FILE_PATTERN, 1)
    iso = F.regexp_extract("file_name", FILE_PATTERN, 2)
    day = F.try_to_date(F.when(F.col("file_name").rlike(FILE_PATTERN), iso), "yyyy-MM-dd")
    return (
        rows.withColumn("market", F.when(day.isNotNull(), market))
        .withColumn("dt", F.date_format(day, "yyyyMMdd"))
        .withColumn("rank_int", F.when(trimmed(F.col("rank")).rlike(r"^[0-9]+$"), trimmed(F.col("rank")).try_cast("int")))
        .withColumn("rank_int", F.when(F.col("rank_int") > 0, F.col("rank_int")))
    )


def _latest_loads(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_name").agg(F.max("loaded_at").alias("latest_loaded_at"))


def classify_chart_rows(rows: DataFrame) -> DataFrame:
    """Every raw row with ``drop_reason``: NULL when kept, else the first rule it breaks."""
    keyed = _with_file_keys(rows).join(_latest_loads(rows), "file_name", "left")
    # Smallest line_no per (file, load, rank): duplicates of a rank lose to it.
    first_line = (
        keyed.where(F.col("rank_int").isNotNull())
        .groupBy("file_name", "loaded_at", "rank_int")
        .agg(F.min("line_no").alias("first_line_no"))
    )
    with_first = keyed.join(first_line, ["file_name", "loaded_at", "rank_int"], "left")
    reason = (
        F.when(F.col("dt").isNull(), F.lit("file_name"))
        .when(F.col("loaded_at") < F.col("latest_loaded_at"), F.lit("superseded"))
        .when(F.col("rank_int").isNull(), F.lit("rank"))
        .when(F.col("line_no") > F.col("first_line_no"), F.lit("duplicate_rank"))
    )
    return with_first.withColumn("drop_reason", reason)


def clean_chart_rows(rows: DataFrame) -> DataFrame:
    """Kept rows with typed columns plus the raw fields later checks read.

    Keeps what ``classify_chart_rows`` gives no reason to drop, but moves the rows only
    once: superseded loads go by a join with one small row per file, and one window
    finds the first line of each rank.
    """
    current = rows.join(_latest_loads(rows), "file_name").where(
        ~F.coalesce(F.col("loaded_at") < F.col("latest_loaded_at"), F.lit(False))
    )
    keyed = _with_file_keys(current).where(F.col("dt").isNotNull() & F.col("rank_int").isNotNull())
    first_line = F.min("line_no").over(Window.partitionBy("file_name", "loaded_at", "rank_int"))
    repeats = F.col("loaded_at").isNotNull() & (F.col("line_no") > F.col("first_line_no"))
    kept = keyed.withColumn("first_line_no", first_line).where(~F.coalesce(repeats, F.lit(False)))
    return kept.select(
        "market",
        "dt",
        F.col("rank_int").alias("rank"),
        track_id_from_uri(F.col("uri")).alias("track_id"),
        "artist_names",
        "track_name",
        safe_int(F.col("days_on_chart")).alias("days_on_chart"),
        safe_bigint(F.col("streams")).alias("streams"),
        "loaded_at",
        "previous_rank",
        "row_id",
        "line_no",
    )


def clean_chart(rows: DataFrame) -> DataFrame:
    """One typed row per (market, dt, rank) from the latest load of each file."""
    return clean_chart_rows(rows).select(*CHART_COLUMNS)


def file_day() -> Column:
    """The chart day in ``file_name``; 'none' where there is no valid one."""
    day = F.try_to_date(F.regexp_extract("file_name", FILE_PATTERN, 2), "yyyy-MM-dd")
    named = F.coalesce(F.col("file_name").rlike(FILE_PATTERN), F.lit(False))
    return F.coalesce(F.when(named, F.date_format(day, "yyyyMMdd")), F.lit("none"))


def reject_days(rejects: DataFrame) -> DataFrame:
    """Adds ``reject_day``, the chart day in the file's name; 'none' where there is no valid one."""
    return rejects.withColumn("reject_day", file_day())


def chart_rejects(rows: DataFrame) -> DataFrame:
    return classify_chart_rows(rows).where(F.col("drop_reason").isNotNull()).select(
        "row_id", "file_name", "loaded_at", "line_no", "rank", F.col("drop_reason").alias("reason")
    )


def chart_load_audit(rows: DataFrame) -> DataFrame:
    rank_ok = trimmed(F.col("rank")).rlike(r"^[0-9]+$") & (trimmed(F.col("rank")).try_cast("int") > 0)
    loads = rows.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.coalesce(rank_ok, F.lit(False))).alias("n_header"),
        F.count_if(F.col("uri").isNull() | (F.col("uri") == "")).alias("n_null_track"),
        F.count_if(safe_bigint(F.col("streams")).isNull()).alias("n_bad_streams"),
    )
    per_file = loads.groupBy("file_name").agg(
        F.max("loaded_at").alias("latest"), F.count(F.lit(1)).alias("n_loads")
    )
    return loads.join(per_file, "file_name").select(
        "file_name",
        "loaded_at",
        *[F.col(c).cast("bigint").alias(c) for c in ["n_rows", "n_header", "n_null_track", "n_bad_streams"]],
        (F.col("loaded_at") == F.col("latest")).alias("is_latest"),
        F.col("n_loads").cast("bigint").alias("n_loads"),
    )


def fresh_entries(chart: DataFrame, max_days: int = STEADY_SELLER_DAYS) -> DataFrame:
    """Rows of tracks that are not long-running hits; NULL days_on_chart is dropped."""
    return chart.where(F.col("days_on_chart") < max_days)


def daily_track_ids(chart: DataFrame) -> DataFrame:
    return (
        chart.where(F.col("track_id").isNotNull())
        .groupBy("market", "dt", "track_id")
        .agg(F.min("rank").alias("best_rank"))
    )


def latest_chart_day(chart: DataFrame) -> DataFrame:
    per_day = chart.groupBy("market", "dt").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("track_id").alias("n_tracks")
    )
    return per_day.groupBy("market").agg(F.max(F.struct("dt", "n_rows", "n_tracks")).alias("m")).select(
        "market",
        F.col("m.dt").alias("latest_dt"),
        F.col("m.n_rows").cast("bigint").alias("n_rows"),
        F.col("m.n_tracks").cast("bigint").alias("n_tracks"),
    )


def track_catalog(chart: DataFrame) -> DataFrame:
    """One display name per track from its latest appearance (greatest dt, market, then smallest rank)."""
    per_day = (
        chart.where(F.col("track_id").isNotNull())
        .groupBy("track_id", "market", "dt")
        .agg(F.min(F.struct("rank", "artist_names", "track_name")).alias("best"))
    )
    latest = F.struct(F.col("dt"), F.col("market"), (-F.col("best.rank")).alias("neg_rank"),
                      F.col("best.artist_names").alias("artist_names"), F.col("best.track_name").alias("track_name"))
    return per_day.groupBy("track_id").agg(
        F.max(latest).alias("last"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).cast("bigint").alias("n_chart_days"),
        F.countDistinct("market").cast("bigint").alias("n_markets"),
    ).select(
        "track_id",
        F.col("last.artist_names").alias("artist_names"),
        F.col("last.track_name").alias("track_name"),
        "first_dt",
        "last_dt",
        "n_chart_days",
        "n_markets",
    )


def missing_chart_days(chart: DataFrame, markets: DataFrame) -> DataFrame:
    """Calendar days from each market's start to the last charted day with no chart."""
    start = F.try_to_date(F.col("since"), "yyyy-MM-dd")
    end = F.try_to_date(chart.agg(F.max("dt")).scalar(), "yyyyMMdd")
    expected = markets.select(
        "market",
        F.explode(F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day")))).alias("day"),
    ).select("market", F.date_format("day", "yyyyMMdd").alias("dt"))
    present = chart.select("market", "dt").distinct()
    return expected.join(present, ["market", "dt"], "left_anti")


def recovered_chart_days(chart_rows: DataFrame, markets: DataFrame) -> DataFrame:
    """What the next day's chart reveals of days that never landed.

    Its rows name their rank of the day before. Tracks that had left the chart by then
    can't be recovered, nor can streams. Where several rows name one rank, the
    best-placed wins.
    """
    missing = missing_chart_days(chart_rows, markets)
    reported = trimmed(F.col("previous_rank"))
    rank = F.when(reported.rlike(r"^[0-9]+$"), reported.try_cast("int"))
    next_day = chart_rows.select(
        "market", prev_day_key(F.col("dt")).alias("dt"), rank.alias("before"),
        F.struct("rank", "track_id", "artist_names", "track_name", (F.col("days_on_chart") - 1).alias("days_on_chart")).alias("row"),
    )
    lost = next_day.where("before > 0").join(missing, ["market", "dt"], "left_semi")
    best = lost.groupBy("market", "dt", F.col("before").alias("rank")).agg(F.min("row").alias("row"))
    return best.select("market", "dt", "rank", "row.track_id", "row.artist_names", "row.track_name", "row.days_on_chart")


def previous_rank_check(chart_rows: DataFrame) -> DataFrame:
    """Compares each row's reported previous rank with the market's chart of the day before."""
    rows = chart_rows.where(F.col("track_id").isNotNull())
    days = chart_rows.select("market", F.col("dt").alias("prev_dt")).distinct()
    prev_best = daily_track_ids(chart_rows).select(
        "market", F.col("dt").alias("prev_dt"), "track_id", F.col("best_rank").alias("prev_best")
    )
    checked = (
        rows.withColumn("prev_dt", prev_day_key(F.col("dt")))
        .join(days, ["market", "prev_dt"], "left_semi")
        .join(prev_best, ["market", "prev_dt", "track_id"], "left")
    )
    reported = safe_int(F.col("previous_rank"))
    expected = F.coalesce(F.col("prev_best"), F.lit(-1))
    return checked.select(
        "market", "dt", "rank", "track_id",
        reported.alias("reported"),
        expected.alias("expected"),
        F.coalesce(reported == expected, F.lit(False)).alias("agrees"),
    )


def _best_row_per_track_day(chart: DataFrame) -> DataFrame:
    return (
        chart.where(F.col("track_id").isNotNull())
        .groupBy("market", "dt", "track_id")
        .agg(F.min(F.struct("rank", "days_on_chart")).alias("b"))
        .select("market", "dt", "track_id", F.col("b.rank").alias("rank"), F.col("b.days_on_chart").alias("days_on_chart"))
    )


def days_on_chart_check(chart: DataFrame) -> DataFrame:
    best = _best_row_per_track_day(chart)
    prev = best.select("market", "track_id", F.col("dt").alias("prev_dt"), F.col("days_on_chart").alias("prev_days"))
    joined = best.withColumn("prev_dt", prev_day_key(F.col("dt"))).join(prev, ["market", "track_id", "prev_dt"])
    expected = F.col("prev_days") + 1
    return joined.select(
        "market", "dt", "track_id",
        F.col("days_on_chart").alias("reported"),
        expected.alias("expected"),
        F.coalesce(F.col("days_on_chart") == expected, F.lit(False)).alias("agrees"),
    )


def chart_track_lifetimes(chart: DataFrame) -> DataFrame:
    return (
        chart.where(F.col("track_id").isNotNull())
        .groupBy("market", "track_id")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.countDistinct("dt").cast("bigint").alias("n_days"),
            F.min("rank").alias("best_rank"),
            F.sum("streams").cast("bigint").alias("total_streams"),
            F.max("days_on_chart").alias("max_days_on_chart"),
        )
    )


def chart_rank_volatility(chart: DataFrame) -> DataFrame:
    best = _best_row_per_track_day(chart).select("market", "dt", "track_id", "rank")
    nxt = best.select("market", "track_id", F.col("dt").alias("next_dt"), F.col("rank").alias("next_rank"))
    pairs = best.withColumn("next_dt", next_day_key(F.col("dt"))).join(nxt, ["market", "track_id", "next_dt"])
    change = F.abs(F.col("next_rank") - F.col("rank"))
    return pairs.groupBy("market", "track_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )


def steady_seller_share(chart: DataFrame, max_days: int = STEADY_SELLER_DAYS) -> DataFrame:
    agg = chart.groupBy("market", "dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("days_on_chart") >= max_days).cast("bigint").alias("n_steady"),
        F.count_if(F.col("days_on_chart").isNull()).cast("bigint").alias("n_unknown"),
    )
    known = F.col("n_rows") - F.col("n_unknown")
    return agg.withColumn("steady_share", F.when(known > 0, F.col("n_steady") / known))


def market_day_loads(rows: DataFrame) -> DataFrame:
    """The latest load per (market, dt) among ``rows``, counting every row of a valid file name."""
    return (
        _with_file_keys(rows)
        .where(F.col("dt").isNotNull())
        .groupBy("market", "dt")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
