"""Track pages to audio features, and upkeep of the feature store and failure ledger.

The store holds one record per track and the first stored record always wins:
newer pages never rewrite it. A track counts as stored once any successful page
(HTTP 200 with a body) exists for it, even when the page lacks every metric; only
tracks with no successful page go to the failure ledger for a retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions.dates import is_valid_yyyymmdd
from moodcast.functions.pages import bpm_from_html, card_metric_from_html, has_feature_cards
from moodcast.schemas import FEATURES

STORE_COLUMNS = ["track_id", "bpm", "danceability", "happiness", "stored_at"]


def page_features(pages: DataFrame) -> DataFrame:
    """Features of every successfully fetched page (status 200 with html)."""
    html = F.col("html")
    return pages.where((F.col("status") == 200) & html.isNotNull()).select(
        "page_id",
        "track_id",
        "fetched_at",
        bpm_from_html(html).alias("bpm"),
        card_metric_from_html(html, "danceability").alias("danceability"),
        card_metric_from_html(html, "happiness").alias("happiness"),
        has_feature_cards(html).alias("has_cards"),
    )


def earliest_page_features(pages: DataFrame) -> DataFrame:
    """Per track, the features of its earliest successful page (least fetched_at, then page_id)."""
    first = F.min(F.struct("fetched_at", "page_id", *FEATURES))
    return page_features(pages).groupBy("track_id").agg(first.alias("p")).select(
        "track_id",
        *[F.col(f"p.{c}").alias(c) for c in FEATURES],
        F.col("p.fetched_at").alias("fetched_at"),
        F.col("p.page_id").alias("page_id"),
    )


def new_store_records(store: DataFrame, pages: DataFrame) -> DataFrame:
    """Records for tracks absent from the store that have a successful page."""
    # Known tracks go first, so only pages of new ones are parsed.
    unknown = pages.join(store.select("track_id"), "track_id", "left_anti")
    return (
        earliest_page_features(unknown)
        .select("track_id", *FEATURES, F.col("fetched_at").alias("stored_at"))
    )


def insert_if_absent(store: DataFrame, pages: DataFrame) -> DataFrame:
    """The whole store after merging page features; existing records are never changed."""
    return store.select(*STORE_COLUMNS).unionByName(new_store_records(store, pages))


def charted_track_days(chart: DataFrame) -> DataFrame:
    return chart.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


def tracks_missing_features(chart: DataFrame, store: DataFrame) -> DataFrame:
    return charted_track_days(chart).join(store.select("track_id"), "track_id", "left_anti")


def refresh_outcomes(chart: DataFrame, store: DataFrame, pages: DataFrame) -> DataFrame:
    """For each charted track the store lacks: 'stored' with its earliest page, else 'failed'."""
    work = tracks_missing_features(chart, store).select("track_id", F.col("last_dt").alias("date"))
    found = earliest_page_features(pages.join(work.select("track_id"), "track_id", "left_semi"))
    joined = work.join(found, "track_id", "left")
    stored = F.col("page_id").isNotNull()
    return joined.select(
        "track_id",
        F.when(stored, F.lit("stored")).otherwise(F.lit("failed")).alias("outcome"),
        *[F.col(c) for c in FEATURES],
        "page_id",
        "date",
    )


def ledger_entries(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("track_id", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_entries")
    ).withColumn("date_ok", is_valid_yyyymmdd(F.col("date")))


def retry_candidates(ledger: DataFrame, store: DataFrame) -> DataFrame:
    return (
        ledger.groupBy("track_id", "date").agg(F.count(F.lit(1)).cast("bigint").alias("n_entries"))
        .join(store.select("track_id"), "track_id", "left_anti")
    )


def remaining_ledger(ledger: DataFrame, store: DataFrame, pages: DataFrame) -> DataFrame:
    """Ledger entries still failing: not stored and without any successful page."""
    recovered = page_features(pages.join(ledger.select("track_id"), "track_id", "left_semi")).select("track_id")
    return (
        ledger.select("track_id", "date").distinct()
        .join(store.select("track_id"), "track_id", "left_anti")
        .join(recovered, "track_id", "left_anti")
    )


def complete_features(store: DataFrame) -> DataFrame:
    """Tracks with all three features known, narrowed to int: the recommendation candidates."""
    return store.dropna(subset=FEATURES).select("track_id", *[F.col(c).cast("int").alias(c) for c in FEATURES])


def feature_coverage_by_day(chart: DataFrame, store: DataFrame) -> DataFrame:
    tracks = chart.where(F.col("track_id").isNotNull()).select("market", "dt", "track_id").distinct()
    flags = store.select(
        "track_id",
        F.lit(True).alias("stored"),
        (F.col("bpm").isNotNull() & F.col("danceability").isNotNull() & F.col("happiness").isNotNull()).alias("complete"),
    )
    return (
        tracks.join(flags, "track_id", "left")
        .groupBy("market", "dt")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_tracks"),
            F.count_if(F.coalesce(F.col("stored"), F.lit(False))).cast("bigint").alias("n_stored"),
            F.count_if(F.coalesce(F.col("complete"), F.lit(False))).cast("bigint").alias("n_complete"),
        )
        .withColumn("complete_share", F.col("n_complete") / F.col("n_tracks"))
    )


def fetch_outcomes_by_day(pages: DataFrame) -> DataFrame:
    return pages.groupBy(F.date_format("fetched_at", "yyyyMMdd").alias("fetch_day"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_attempts"),
        F.countDistinct("track_id").cast("bigint").alias("n_tracks"),
        F.count("html").cast("bigint").alias("n_with_html"),
    )


def feature_store_quality(store: DataFrame) -> DataFrame:
    n_missing = sum(F.col(c).isNull().cast("int") for c in FEATURES)
    return store.withColumn("n_missing", n_missing.cast("int")).groupBy("n_missing").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tracks"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}_null") for c in FEATURES],
        F.min("stored_at").alias("first_stored_at"),
        F.max("stored_at").alias("last_stored_at"),
    )


def stored_feature_changes(store: DataFrame, pages: DataFrame) -> DataFrame:
    """Features that a track's newest page with cards would fill or change in the store."""
    known = page_features(pages.join(store.select("track_id"), "track_id", "left_semi")).where("has_cards")
    newest = known.groupBy("track_id").agg(F.max(F.struct("fetched_at", "page_id", *FEATURES)).alias("page"))
    pairs = [
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("stored_value"), F.col(f"page.{c}").cast("bigint").alias("page_value"))
        for c in FEATURES
    ]
    changed = F.col("page_value").isNotNull() & ~F.col("page_value").eqNullSafe(F.col("stored_value"))
    return (
        store.join(newest, "track_id")
        .select("track_id", F.explode(F.array(*pairs)).alias("x"), "page.page_id", "stored_at", "page.fetched_at")
        .select("track_id", "x.*", "page_id", "stored_at", "fetched_at")
        .where(changed)
        .select(
            "track_id",
            "feature",
            F.when(F.col("stored_value").isNull(), "filled").otherwise("changed").alias("change"),
            "stored_value",
            "page_value",
            "page_id",
            "stored_at",
            "fetched_at",
        )
    )
