"""Named jobs over a folder of raw tables.

Each function takes ``(spark, root)``, where ``root`` holds the raw tables as
``<name>.parquet``, and returns a lazy DataFrame. Jobs share their building blocks,
so e.g. every profile report reads the same ``build_profile`` plan, and Spark
plans each job as one DAG from the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.operators import analytics, approx, backtest, charts, features, models, music_types, observations, profile, recommend
from moodcast.operators import weather_context as wx
from moodcast.session import stored
from moodcast.sources.tables import read_table


# Tables whose rows go through text parsing: worth spreading over all cores.
_PARSED = {"weather_lines", "track_pages"}


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, spread=name in _PARSED)


# Shared derivations --------------------------------------------------------

def _obs(spark, root) -> DataFrame:
    return observations.observations(_read(spark, root, "weather_lines"))


def _measures(spark, root) -> DataFrame:
    """Observations with what contexts need of them."""
    return observations.measures(_read(spark, root, "weather_lines"))


def _days(spark, root) -> DataFrame:
    return wx.daily_context(_measures(spark, root))


def _chart_rows(spark, root) -> DataFrame:
    return charts.clean_chart_rows(_read(spark, root, "chart_rows"))


def _chart(spark, root) -> DataFrame:
    return charts.clean_chart(_read(spark, root, "chart_rows"))


def _store(spark, root) -> DataFrame:
    return _read(spark, root, "track_features")


def _profile(spark, root) -> DataFrame:
    return profile.build_profile(
        _chart(spark, root), _store(spark, root), _read(spark, root, "markets"), _days(spark, root)
    )


def _centroids(spark, root) -> DataFrame:
    return profile.context_centroids(_profile(spark, root))


def _snapshot(spark, root) -> DataFrame:
    return wx.request_snapshot_context(
        _read(spark, root, "rec_requests"), _read(spark, root, "markets"), _measures(spark, root)
    )


def _catalog(spark, root) -> DataFrame:
    return charts.track_catalog(_chart(spark, root))


# Observations and weather --------------------------------------------------

def ingest_observations(spark, root):
    """Typed observations, one per (stn, tm), latest fetch winning."""
    return _obs(spark, root)


def observation_rejects(spark, root):
    """Payload lines that look like data but cannot be parsed."""
    return observations.rejected_lines(_read(spark, root, "weather_lines"))


def observation_conflicts(spark, root):
    """Station-hours reported more than once with differing values."""
    return observations.observation_conflicts(_read(spark, root, "weather_lines"))


def daily_weather_context(spark, root):
    """Each station-day's means and (weather_code, temp_code)."""
    return _days(spark, root)


def hourly_weather_codes(spark, root):
    """Each observation's own codes."""
    return wx.hourly_codes(_obs(spark, root))


def snapshot_request_context(spark, root):
    """Each request with its market station's 07:00 context."""
    return _snapshot(spark, root)


def snapshot_codes_strict(spark, root):
    """07:00 codes under the standard and the stricter rain rule."""
    return wx.snapshot_codes_strict(_obs(spark, root))


def station_day_files(spark, root, station: int = 108, first_hour: int = 0, last_hour: int = 23, exempt=()):
    """One station's observations, written as one CSV file per day and read back."""
    from moodcast.session import work_dir
    from moodcast.sinks.station_files import write_station_days
    from moodcast.sources.files import read_station_days

    out = work_dir(spark, "station-days")
    obs = observations.observations(_read(spark, root, "weather_lines"), exempt)
    write_station_days(observations.station_hours(obs, station, first_hour, last_hour), out)
    return read_station_days(spark, out)


def station_missing_rates(spark, root):
    """How often each classification input is missing per station."""
    return wx.station_missing_rates(_obs(spark, root))


def hourly_gaps(spark, root):
    """Missing hours of observed station-days."""
    return wx.hourly_gaps(_obs(spark, root))


def snapshot_vs_daily_context(spark, root):
    """Agreement of the 07:00 snapshot context with the day-mean context."""
    obs = _obs(spark, root)
    return wx.snapshot_vs_daily(obs, wx.daily_context(obs))


def context_day_counts(spark, root):
    """Days per station, month and context."""
    return wx.context_day_counts(_days(spark, root))


def context_transitions(spark, root):
    """Day-to-next-day context pairs per station."""
    return wx.context_transitions(stored(_days(spark, root), "days"))


def weather_context_forecast(spark, root):
    """Next-day context per station from a Markov chain over its day contexts."""
    days = stored(_days(spark, root), "days")
    return models.context_forecast(days, wx.context_transitions(days))


# Charts ----------------------------------------------------------------------

def clean_chart(spark, root):
    """Typed chart, one row per (market, dt, rank) from each file's latest load."""
    return _chart(spark, root)


def chart_rejects(spark, root):
    """Raw chart rows the cleaner drops, with the reason."""
    return charts.chart_rejects(_read(spark, root, "chart_rows"))


def chart_load_audit(spark, root):
    """Every load of every chart file, with quality counts."""
    return charts.chart_load_audit(_read(spark, root, "chart_rows"))


def missing_chart_days(spark, root):
    """Days each market's chart never landed."""
    return charts.missing_chart_days(_chart(spark, root), _read(spark, root, "markets"))


def latest_chart_day(spark, root):
    """Each market's most recent chart day."""
    return charts.latest_chart_day(_chart(spark, root))


def daily_track_ids(spark, root):
    """Distinct tracks per market-day, the feature-collection work list."""
    return charts.daily_track_ids(_chart(spark, root))


def track_catalog(spark, root):
    """One display name per track from its latest chart appearance."""
    return _catalog(spark, root)


def fresh_chart_entries(spark, root):
    """Chart rows of tracks that are not long-running hits."""
    return charts.fresh_entries(_chart(spark, root)).drop("loaded_at")


def previous_rank_check(spark, root):
    """Reported previous rank against the market's chart of the day before."""
    return charts.previous_rank_check(_chart_rows(spark, root))


def days_on_chart_check(spark, root):
    """Days-on-chart advancing by one on consecutive days."""
    return charts.days_on_chart_check(_chart(spark, root))


def chart_track_lifetimes(spark, root):
    """Each track's run on each market's chart."""
    return charts.chart_track_lifetimes(_chart(spark, root))


def chart_rank_volatility(spark, root):
    """Day-to-day rank movement per market and track."""
    return charts.chart_rank_volatility(_chart(spark, root))


def steady_seller_share(spark, root):
    """Share of long-running hits per market-day."""
    return charts.steady_seller_share(_chart(spark, root))


# Features --------------------------------------------------------------------

def page_features(spark, root):
    """Features extracted from every successful page."""
    return features.page_features(_read(spark, root, "track_pages"))


def refresh_features(spark, root):
    """Outcome of collecting features for charted tracks the store lacks."""
    return features.refresh_outcomes(_chart(spark, root), _store(spark, root), _read(spark, root, "track_pages"))


def features_insert_if_absent(spark, root):
    """The store after merging page features; the first record wins."""
    return features.insert_if_absent(_store(spark, root), _read(spark, root, "track_pages"))


def tracks_missing_features(spark, root):
    """Charted tracks without a stored record."""
    return features.tracks_missing_features(_chart(spark, root), _store(spark, root))


def retry_candidates(spark, root):
    """Ledger entries whose track is still not stored."""
    return features.retry_candidates(_read(spark, root, "fetch_failures"), _store(spark, root))


def retry_failed_features(spark, root):
    """The ledger after a retry against fetched pages has stored what it recovered."""
    from moodcast.plans.retry import retry_failures
    from moodcast.session import work_dir
    from moodcast.sources.ledger import read_ledger

    out = work_dir(spark, "retry")
    ledger, store = f"{out}/failures", f"{out}/feature_store"
    _read(spark, root, "fetch_failures").write.parquet(ledger)
    _store(spark, root).write.parquet(store)
    retry_failures(spark, ledger, store, _read(spark, root, "track_pages"), "parquet")
    return read_ledger(spark, ledger)


def complete_features(spark, root):
    """Stored tracks with all three features, as int."""
    return features.complete_features(_store(spark, root))


def feature_coverage_by_day(spark, root):
    """Stored and complete shares of each market-day's tracks."""
    return features.feature_coverage_by_day(_chart(spark, root), _store(spark, root))


def fetch_outcomes_by_day(spark, root):
    """Page fetch attempts per day and HTTP status."""
    return features.fetch_outcomes_by_day(_read(spark, root, "track_pages"))


def failure_ledger_entries(spark, root):
    """Distinct ledger entries with a date check."""
    return features.ledger_entries(_read(spark, root, "fetch_failures"))


def feature_store_quality(spark, root):
    """Store completeness by number of missing features."""
    return features.feature_store_quality(_store(spark, root))


# Profile ---------------------------------------------------------------------

def build_profile(spark, root):
    """Fresh chart tracks with features and the day's weather context."""
    return _profile(spark, root)


def context_centroids(spark, root):
    """Mean features per market and context."""
    return _centroids(spark, root)


def context_feature_stats(spark, root):
    """Count, mean and spread of each feature per market and context."""
    return profile.context_feature_stats(_profile(spark, root))


def context_has_history(spark, root):
    """Whether each market's 24 contexts have usable history."""
    return profile.context_has_history(_read(spark, root, "markets"), _centroids(spark, root))


# Recommendations --------------------------------------------------------------

def nearest_tracks_per_context(spark, root):
    """The 3 stored tracks nearest each context centroid."""
    return recommend.nearest_tracks_per_context(_centroids(spark, root), features.complete_features(_store(spark, root)))


def zscore_nearest_tracks(spark, root):
    """The 5 stored tracks nearest each context after scaling by spread."""
    stats = profile.context_feature_stats(_profile(spark, root))
    return recommend.zscore_nearest_tracks(stats, features.complete_features(_store(spark, root)))


def random_fallback_tracks(spark, root):
    """Reproducible random picks for each requested market-day."""
    days = recommend.requested_days(_read(spark, root, "rec_requests"), _read(spark, root, "markets"))
    chart = _chart(spark, root)
    return recommend.random_fallback_tracks(days, chart, charts.track_catalog(chart))


def recommend_tracks(spark, root):
    """Three named tracks per requested market-day, nearest or fallback."""
    return _recommended(spark, root, *_shared(spark, root))


def _recommended(spark, root, obs, chart) -> DataFrame:
    return recommend.recommend(
        wx.request_snapshot_context(_read(spark, root, "rec_requests"), _read(spark, root, "markets"), obs),
        _history(spark, root, wx.daily_context(obs), chart),
        features.complete_features(_store(spark, root)),
        chart,
        charts.track_catalog(chart),
    )


def _shared(spark, root) -> tuple[DataFrame, DataFrame]:
    """Observations (what contexts need of them) and the clean chart, each computed once."""
    return stored(_measures(spark, root), "observations"), stored(_chart(spark, root), "chart")


def _history(spark, root, days, chart) -> DataFrame:
    """Centroids of each market's contexts."""
    built = profile.build_profile(chart, _store(spark, root), _read(spark, root, "markets"), days)
    return profile.context_centroids(built)


def next_day_recommendations(spark, root):
    """Each market's three tracks for tomorrow, by the weather expected then."""
    obs, chart = _shared(spark, root)
    days = stored(wx.daily_context(obs), "days")
    forecast = models.context_forecast(days, wx.context_transitions(days))
    return recommend.recommend_groups(
        recommend.next_day_groups(_read(spark, root, "markets"), days, forecast),
        _history(spark, root, days, chart),
        features.complete_features(_store(spark, root)),
        chart,
        charts.track_catalog(chart),
    )


def recommendation_backtest(spark, root):
    """What each requested day would have got from earlier history alone, and whether it charted."""
    obs, chart = _shared(spark, root)
    markets = _read(spark, root, "markets")
    return backtest.recommendation_backtest(
        wx.request_snapshot_context(_read(spark, root, "rec_requests"), markets, obs),
        profile.build_profile(chart, _store(spark, root), markets, wx.daily_context(obs)),
        _store(spark, root),
        chart,
    )


def request_days(spark, root):
    """Requests collapsed to one row per market and day."""
    return recommend.request_days(_read(spark, root, "rec_requests"), _read(spark, root, "markets"), _snapshot(spark, root))


def recommendation_coverage(spark, root):
    """Per market: requested days served by history versus fallback."""
    obs, chart = _shared(spark, root)
    requests, markets = _read(spark, root, "rec_requests"), _read(spark, root, "markets")
    days = recommend.request_days(requests, markets, wx.request_snapshot_context(requests, markets, obs))
    return recommend.recommendation_coverage(_recommended(spark, root, obs, chart), days)


def publish_recommendations(spark, root):
    """One JSON document per market-day, as published."""
    return recommend.recommendation_documents(recommend_tracks(spark, root))


def recommendation_digest(spark, root):
    """A short Markdown message per market-day."""
    return recommend.recommendation_digest(recommend_tracks(spark, root))


# Reports -----------------------------------------------------------------------

def top_streamed_per_context(spark, root):
    return analytics.top_streamed_per_context(_profile(spark, root))


def artist_context_lift(spark, root):
    return analytics.artist_context_lift(_profile(spark, root))


def streams_by_weather(spark, root):
    return analytics.streams_by_weather(_chart(spark, root), _read(spark, root, "markets"), _days(spark, root))


def temperature_streams_correlation(spark, root):
    return analytics.temperature_streams_correlation(_chart(spark, root), _read(spark, root, "markets"), _days(spark, root))


def feature_drift_by_month(spark, root):
    return analytics.feature_drift_by_month(_profile(spark, root))


def weather_feature_contrast(spark, root):
    return analytics.weather_feature_contrast(_profile(spark, root))


def approx_distinct_tracks_per_context(spark, root):
    return approx.approx_distinct_tracks_per_context(_profile(spark, root))


def approx_feature_quantiles_per_context(spark, root):
    return approx.approx_feature_quantiles_per_context(_profile(spark, root))


def approx_top_artists_by_streams(spark, root):
    return approx.top_artists_by_streams(_chart(spark, root))


def nearest_centroid_context_model(spark, root):
    return models.nearest_centroid_assignment(
        _chart(spark, root), features.complete_features(_store(spark, root)), _centroids(spark, root)
    )


def context_model_holdout_accuracy(spark, root):
    return models.holdout_accuracy(_profile(spark, root))


# Storage round trips and whole-chain runs ---------------------------------------
# These jobs write under a fresh folder of the session's checkpoint root and
# return what they wrote, read back.

def warehouse_load(spark, root):
    """Profile days loaded into a warehouse table, replacing the loaded days."""
    import uuid

    from moodcast.session import work_dir
    from moodcast.sinks.warehouse import load_days

    table = f"profile_{uuid.uuid4().hex[:12]}"
    location = work_dir(spark, "warehouse")
    rows = _profile(spark, root)
    columns = [c for c in rows.columns if c != "dt"] + ["dt"]
    rows.limit(0).select(*columns).write.partitionBy("dt").option("path", location).format("parquet").saveAsTable(table)
    load_days(spark, rows, table)
    return spark.table(table).select(*profile.PROFILE_COLUMNS)


def recommendation_file_scan(spark, root):
    """Published recommendation files read back into rows, in written order."""
    from moodcast.session import work_dir
    from moodcast.sinks.documents import write_documents
    from moodcast.sources.recommendation_files import report_unreadable, scan_documents

    out = work_dir(spark, "documents")
    docs = recommend.recommendation_documents(recommend_tracks(spark, root))
    write_documents(docs, out).write.format("noop").mode("overwrite").save()
    rows, unreadable = scan_documents(spark, out)
    report_unreadable(unreadable, f"{out}/unreadable")
    return rows


def backfill_range(spark, root):
    """Rebuilds every table for all days with weather or a chart; rows per table and day."""
    from moodcast.plans.pipeline import backfill, raw_span
    from moodcast.session import work_dir

    out = work_dir(spark, "backfill")
    return backfill(spark, root, out, *raw_span(spark, root, out))


def daily_refresh_run(spark, root):
    """Runs the whole chain for the latest charted day; rows per table written.

    All days are built first, so that the day's recommendations rest on the whole history,
    as they do where the chain runs every day.
    """
    from moodcast.plans.pipeline import backfill, daily_refresh
    from moodcast.session import work_dir

    out = work_dir(spark, "daily")
    day = _chart(spark, root).agg(F.max("dt").alias("d")).first()["d"]
    backfill(spark, root, out)
    return daily_refresh(spark, root, out, day)


# Streaming ------------------------------------------------------------------------
# Each job streams the raw table through the same merge a landing folder would
# get, with a fresh checkpoint, and returns the resulting table.

def _table_glob(root: str, name: str) -> str:
    # A glob that matches exactly one table: file stream sources take folders or globs.
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


_SNAPSHOT_OBS = ["stn", "tm", "dt", "ta", "rn", "rn_day", "sd_hr3", "sd_day", "ca_tot"]


def weather_feature_regression(spark, root):
    """What temperature, wet weather and the season do to each market's audio features."""
    days = stored(_days(spark, root), "days")
    markets = _read(spark, root, "markets")
    built = profile.build_profile(_chart(spark, root), _store(spark, root), markets, days)
    return models.weather_regression(built, markets, days)


def context_forecast_backtest(spark, root):
    """Next-day context forecast scored on later days against a persistence baseline."""
    return models.forecast_backtest(stored(_days(spark, root), "days"))


def recommendation_overlap(spark, root):
    """Share of recommended tracks repeated from the day before, per market."""
    return recommend.repeated_share(recommend_tracks(spark, root))


def fallback_rotation_check(spark, root):
    """Whether random picks rotate over each week and never repeat a track within a day."""
    return recommend.fallback_rotation(random_fallback_tracks(spark, root))


def profile_context_shift(spark, root):
    """Market-days that weather corrections moved to another context."""
    (obs, chart), markets = _shared(spark, root), _read(spark, root, "markets")
    corrected = observations.corrected(obs, _read(spark, root, "weather_corrections"))
    before, after = (
        profile.build_profile(chart, _store(spark, root), markets, wx.daily_context(x)) for x in (obs, corrected)
    )
    return profile.context_shift(before, after)


def stored_feature_changes(spark, root):
    """What the newest pages would fill or change in the feature store."""
    return features.stored_feature_changes(_store(spark, root), _read(spark, root, "track_pages"))


def request_latency_by_context(spark, root):
    """How long after the 07:00 snapshot requests arrive in each weather context."""
    return recommend.request_latency(stored(_snapshot(spark, root), "snapshot"), _read(spark, root, "rec_requests"))


def fresh_cut_comparison(spark, root):
    """How clearly weather contexts differ in music under several cuts for long-running hits."""
    return profile.cut_comparison(
        stored(_chart(spark, root), "chart"), _store(spark, root), _read(spark, root, "markets"), _days(spark, root)
    )


def recovered_chart_days(spark, root):
    """Chart days that never landed, as far as the next day's file reveals them.

    They are kept in a table of their own, and a day leaves it once its own file lands.
    """
    from moodcast.plans.recovery import update_recovered_days
    from moodcast.session import work_dir

    return update_recovered_days(_read(spark, root, "chart_rows"), _read(spark, root, "markets"), work_dir(spark, "recovered"))


def republish_after_corrections(spark, root):
    """Recommendations that weather corrections change, with their files written anew."""
    from moodcast.session import work_dir
    from moodcast.sinks.documents import write_documents

    obs, chart = _shared(spark, root)
    old = stored(_recommended(spark, root, obs, chart), "recommendations")
    corrected = observations.corrected(_obs(spark, root), _read(spark, root, "weather_corrections"))
    corrected = stored(corrected.select(*_SNAPSHOT_OBS), "corrected-observations")
    changed = stored(recommend.changed_days(old, _recommended(spark, root, corrected, chart)), "changed-recommendations")
    documents = recommend.recommendation_documents(changed)
    write_documents(documents, work_dir(spark, "republished")).write.format("noop").mode("overwrite").save()
    return changed


def music_types_by_context(spark, root):
    """Types of music in the feature store and their share in each market's weather contexts."""
    return music_types.music_types_by_context(_profile(spark, root), features.complete_features(_store(spark, root)))
