"""Audit jobs on small rows and against plain recounts of their inputs."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

from moodcast import queries as Q
from moodcast.operators import features, observations, profile, recommend


def _day(dt, shift=0):
    return (date(int(dt[:4]), int(dt[4:6]), int(dt[6:])) + timedelta(days=shift)).strftime("%Y%m%d")


def test_recommendation_overlap(spark, data_dir):
    recs = Q.recommend_tracks(spark, f"{data_dir}/sf0.001").cache()
    tracks = defaultdict(list)
    for r in recs.collect():
        tracks[r.market, r.dt].append(r.track_id)
    expected = defaultdict(lambda: [0, 0, 0])
    for (market, dt), later in tracks.items():
        before = tracks.get((market, _day(dt, -1)))
        if before:
            counts = expected[market]
            counts[0] += 1
            counts[1] += len(later)
            counts[2] += sum(t in before for t in later)
    got = {r.market: [r.n_pairs, r.n_tracks, r.n_repeated] for r in recommend.repeated_share(recs).collect()}
    assert got == expected and got


def test_fallback_rotation(spark):
    picks = [("kr", "20240101", t) for t in "abc"] + [("kr", "20240102", t) for t in "cba"] + [("kr", "20240108", t) for t in "abb"]
    rows = recommend.fallback_rotation(spark.createDataFrame(picks, "market string, dt string, track_id string")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("kr", "20240101", 2, 6, 0, 1, False),
        ("kr", "20240108", 1, 3, 1, 1, True),
    ]


def test_corrections_replace_whole_observations(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{root}/weather_corrections.parquet")
    obs = observations.observations(spark.read.parquet(f"{root}/weather_lines.parquet")).cache()
    after = observations.corrected(obs, lines).cache()
    keys = {(r.stn, r.tm) for r in after.select("stn", "tm").collect()}
    assert after.count() == len(keys) >= obs.count()
    ids = {r.correction_id for r in lines.select("correction_id").collect()}
    newest = after.where("fetched_at >= '2024-01-01'").join(lines.selectExpr("correction_id line_id", "issued_at fetched_at"), ["line_id", "fetched_at"])
    assert 0 < newest.count() <= len(ids)
    few = obs.select("stn", "tm", "ta")
    assert observations.corrected(few, lines).exceptAll(after.select("stn", "tm", "ta")).count() == 0


def test_forecast_backtest_parses_the_weather_lines_once(spark, data_dir):
    scored = Q.context_forecast_backtest(spark, f"{data_dir}/sf0.001")
    assert not any("weather_lines" in file for file in scored.inputFiles())


def test_context_shift(spark):
    schema = "market string, dt string, weather_code int, temp_code int"
    before = spark.createDataFrame([("a", "1", 0, 1), ("a", "1", 0, 1), ("a", "2", 0, None), ("b", "1", 3, 3)], schema)
    after = spark.createDataFrame([("a", "1", 2, 1), ("a", "1", 2, 1), ("a", "2", 0, None), ("b", "1", None, 3)], schema)
    got = sorted(tuple(r) for r in profile.context_shift(before, after).collect())
    assert got == [("a", "1", 0, 1, 2, 1, 2), ("b", "1", 3, 3, None, 3, 1)]


def test_stored_feature_changes(spark, monkeypatch):
    when = [datetime(2024, 1, d) for d in (1, 2, 3)]
    store = [("a", 100, None, 5, when[0]), ("b", 90, 1, 1, when[0])]
    store = spark.createDataFrame(store, "track_id string, bpm long, danceability long, happiness long, stored_at timestamp_ntz")
    pages = [(1, "a", when[2], 100, 7, 6, True), (2, "a", when[1], 1, 1, 1, True), (3, "b", when[2], 5, 5, 5, False), (4, "c", when[2], 5, 5, 5, True)]
    pages = spark.createDataFrame(
        pages, "page_id long, track_id string, fetched_at timestamp_ntz, bpm long, danceability long, happiness long, has_cards boolean"
    )
    monkeypatch.setattr(features, "page_features", lambda p: p)
    got = features.stored_feature_changes(store, pages).collect()
    assert sorted(tuple(r)[:6] for r in got) == [("a", "danceability", "filled", None, 7, 1), ("a", "happiness", "changed", 5, 6, 1)]
